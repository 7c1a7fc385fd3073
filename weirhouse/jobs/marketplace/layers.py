"""Load the bronze, silver and gold layers. Each reads the persisted upstream layer and overwrites its own tables."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from weirhouse.jobs.marketplace.extracts import EXTRACT_NAMES
from weirhouse.jobs.marketplace.gold import build_wide_table
from weirhouse.jobs.marketplace.silver import (
    clean_buyers,
    clean_countries,
    clean_sellers,
    clean_users,
)
from weirhouse.operators.combine import union_by_name
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.sources.formats import PARQUET


def write_bronze_table(extract_df: DataFrame, bronze: str, name: str) -> None:
    """Write one extract to the bronze layer unchanged."""
    PARQUET.write(extract_df, f"{bronze}/{name}")


def load_bronze(spark: SparkSession, raw: str, bronze: str) -> None:
    """Copy the four raw marketplace extracts unchanged from their Parquet directories into bronze tables."""
    map_concurrently(
        spark,
        lambda name: write_bronze_table(
            spark.read.parquet(f"{raw}/{name}"), bronze, name
        ),
        EXTRACT_NAMES,
    )


def get_layer_stats(spark: SparkSession, layer_dir: str) -> DataFrame:
    """Return the row count and distinct country count of each table in the bronze or silver layer."""
    return union_by_name(
        spark.read.parquet(f"{layer_dir}/{name}").agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("country").alias("country_count"),
        )
        for name in EXTRACT_NAMES
    )


def load_silver_table(
    spark: SparkSession, bronze: str, silver: str, name: str, today: dt.date
) -> DataFrame:
    """Clean one bronze table, write it to the silver layer and return it."""
    cleaners = {
        "users": partial(clean_users, today=today),
        "buyers": clean_buyers,
        "sellers": clean_sellers,
        "countries": clean_countries,
    }
    return PARQUET.store(
        cleaners[name](spark.read.parquet(f"{bronze}/{name}")), f"{silver}/{name}"
    )


def load_marketplace(
    spark: SparkSession, raw: str, lake: str, today: dt.date
) -> DataFrame:
    """Run the marketplace load from the raw extracts through bronze and silver, and return the gold table."""
    bronze = f"{lake}/bronze"
    silver = f"{lake}/silver"
    load_bronze(spark, raw, bronze)
    silver_dfs = map_concurrently(
        spark,
        lambda name: load_silver_table(spark, bronze, silver, name, today),
        EXTRACT_NAMES,
    )
    return PARQUET.store(
        build_wide_table(dict(zip(EXTRACT_NAMES, silver_dfs))),
        f"{lake}/gold/users_by_country",
    )
