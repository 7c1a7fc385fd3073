"""Rental listings: full reload from CSV files and export for a partner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.functions.columns import as_struct_type
from weirhouse.functions.parsing import parse_columns
from weirhouse.plans.workspace import temporary_steps
from weirhouse.sources.files import scan_all_files
from weirhouse.sources.formats import (
    CSV,
    PARQUET,
    CORRUPT_RECORD_COLUMN,
    export_quoted_csv,
    read_csv_fields,
)

LISTING_SCHEMA = """
    id bigint, name string, host_id int, host_name string, neighbourhood_group string, neighbourhood string,
    latitude decimal(18,16), longitude decimal(18,16), room_type string, price string, minimum_nights int,
    number_of_reviews int, last_review string, reviews_per_month string, calculated_host_listings_count int,
    availability_365 int, number_of_reviews_ltm int, license string
"""


@temporary_steps()
def reload_listings(spark: SparkSession, source: str, table: str) -> None:
    """Overwrite the listings table with the records that have all 18 fields. Null strings become empty strings."""
    column_types = {
        column.name: column.dataType.simpleString()
        for column in as_struct_type(LISTING_SCHEMA)
    }
    file_format = CSV.with_options(recursiveFileLookup=True)
    records = scan_all_files(
        spark,
        source,
        lambda path, _: read_csv_fields(spark, path, list(column_types), file_format),
    )
    valid_records = records.filter(col(CORRUPT_RECORD_COLUMN).isNull()).select(
        *column_types
    )
    PARQUET.write(parse_columns(valid_records, column_types).fillna(""), table)


def export_listings(spark: SparkSession, table: str, export: str) -> DataFrame:
    """Export the listings table as CSV with every field quoted, then read back and return the export."""
    return export_quoted_csv(PARQUET.read(spark, table, LISTING_SCHEMA), export)
