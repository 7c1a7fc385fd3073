"""The four raw extracts: users and three sheets of per-country metrics. All raw values are strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.sources.tables import read_table

# Columns of each country sheet, in source file order.
SHEET_COLUMNS = {
    "buyers": """
        country buyers topbuyers topbuyerratio femalebuyers malebuyers topfemalebuyers topmalebuyers
        femalebuyersratio topfemalebuyersratio boughtperwishlistratio boughtperlikeratio topboughtperwishlistratio
        topboughtperlikeratio totalproductsbought totalproductswished totalproductsliked toptotalproductsbought
        toptotalproductswished toptotalproductsliked meanproductsbought meanproductswished meanproductsliked
        topmeanproductsbought topmeanproductswished topmeanproductsliked meanofflinedays topmeanofflinedays
        meanfollowers meanfollowing topmeanfollowers topmeanfollowing
    """.split(),
    "sellers": """
        country sex nbsellers meanproductssold meanproductslisted meansellerpassrate totalproductssold
        totalproductslisted meanproductsbought meanproductswished meanproductsliked totalbought totalwished
        totalproductsliked meanfollowers meanfollows percentofappusers percentofiosusers meanseniority
    """.split(),
    "countries": """
        country sellers topsellers topsellerratio femalesellersratio topfemalesellersratio femalesellers malesellers
        topfemalesellers topmalesellers countrysoldratio bestsoldratio toptotalproductssold totalproductssold
        toptotalproductslisted totalproductslisted topmeanproductssold topmeanproductslisted meanproductssold
        meanproductslisted meanofflinedays topmeanofflinedays meanfollowers meanfollowing topmeanfollowers
        topmeanfollowing
    """.split(),
}

EXTRACT_NAMES = ("users", *SHEET_COLUMNS)


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract from ``data_dir``, where the three sheets share the ``market_sheets`` table."""
    if name == "users":
        return read_table(spark, data_dir, "market_users")
    return (
        read_table(spark, data_dir, "market_sheets")
        .filter(col("sheet") == name)
        .select(*SHEET_COLUMNS[name])
    )


def get_metric_types(name: str) -> dict[str, str]:
    """Map a sheet's metric columns to data types: decimal for ratios, means and percentages, and int for counts."""
    return {
        column: (
            "decimal(10,2)"
            if any(keyword in column for keyword in ("ratio", "mean", "percent"))
            else "int"
        )
        for column in SHEET_COLUMNS[name]
        if column not in ("country", "sex")
    }
