"""Gold layer: a denormalised table of users joined with their country's metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weirhouse.operators.combine import full_outer_join_all, full_join_skewed

# Columns selected from each silver table. In the gold table they are prefixed with the source table's name.
GOLD_COLUMNS = {
    "users": [
        "productssold",
        "productswished",
        "account_age_years",
        "account_age_group",
        "hasanyapp",
        "socialnbfollowers",
        "flag_long_title",
    ],
    "countries": [
        "sellers",
        "topsellers",
        "femalesellers",
        "malesellers",
        "topfemalesellers",
        "topmalesellers",
    ],
    "buyers": [
        "buyers",
        "topbuyers",
        "femalebuyers",
        "malebuyers",
        "topfemalebuyers",
        "topmalebuyers",
    ],
    "sellers": ["nbsellers", "sex", "meanproductssold", "meanproductslisted"],
}

# Aliases for columns whose name would otherwise repeat the table prefix.
COLUMN_ALIASES = {
    "buyers": "total",
    "topbuyers": "top",
    "femalebuyers": "female",
    "malebuyers": "male",
    "topfemalebuyers": "topfemale",
    "topmalebuyers": "topmale",
    "nbsellers": "total",
}


def build_wide_table(silver_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join the four silver tables on ``country``, typically giving one row per user and seller sex.

    The three small sheets are joined first, so the users table, which is skewed on ``country``, is joined only once.
    """

    def select_gold_columns(table: str) -> DataFrame:
        columns = (
            col(name).alias(f"{table}_{COLUMN_ALIASES.get(name, name)}")
            for name in GOLD_COLUMNS[table]
        )
        return silver_dfs[table].select("country", *columns)

    users_df, *sheet_dfs = map(select_gold_columns, GOLD_COLUMNS)
    return full_join_skewed(
        users_df, full_outer_join_all(sheet_dfs, ["country"]), ["country"]
    )
