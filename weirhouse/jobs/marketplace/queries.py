"""Queries that run the marketplace jobs on the ``market_users`` and ``market_sheets`` tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from weirhouse.jobs.marketplace.extracts import read_extract
from weirhouse.jobs.marketplace.layers import load_silver_table, write_bronze_table
from weirhouse.plans.workspace import new_run_dir
from weirhouse.sources.layout import write_chunks
from weirhouse.sources.tables import read_table

REPORTING_DATE = dt.date(2025, 1, 1)


def market_silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed users table."""
    return _build_silver_table(spark, data_dir, "users")


def market_silver_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed buyer metrics per country, with derived indicators."""
    return _build_silver_table(spark, data_dir, "buyers")


def market_silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed seller metrics per country and sex, with size and pass rate categories."""
    return _build_silver_table(spark, data_dir, "sellers")


def market_silver_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed top-seller metrics per country, with derived indicators."""
    return _build_silver_table(spark, data_dir, "countries")


def market_user_chunks(
    spark: SparkSession, data_dir: str, chunks: int = 5
) -> DataFrame:
    """Export users as consecutive CSV chunks for a staged upload and return each user's row and chunk number."""
    users_df = read_table(spark, data_dir, "market_users")
    chunked_df = write_chunks(
        users_df, new_run_dir(spark, "chunks"), ["user_id"], chunks
    )
    return chunked_df.select("row_no", "chunk_no", "user_id", "country")


def _build_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake_dir = new_run_dir(spark, "marketplace")
    write_bronze_table(read_extract(spark, data_dir, name), f"{lake_dir}/bronze", name)
    return load_silver_table(
        spark, f"{lake_dir}/bronze", f"{lake_dir}/silver", name, REPORTING_DATE
    )
