"""Dimension tables and surrogate key generation.

Surrogate keys are assigned sequentially in natural key order, so they are deterministic for a given input. Existing
keys never change. All functions expect natural keys to be unique and non-null.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    explode,
    lit,
    make_date,
    quarter,
    sequence,
    weekofyear,
    year,
)

from weirhouse.functions.dates import date_key, day_name
from weirhouse.operators.merge import find_missing_rows, upsert
from weirhouse.operators.ordering import with_row_number
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.warehouse.bucketed import BucketedTable
from weirhouse.warehouse.edits import find_new_rows
from weirhouse.warehouse.stored import StoredTable


def with_surrogate_keys(
    members: DataFrame, key: str, natural_key: Sequence[str], *, after: int = 0
) -> DataFrame:
    """Add a sequential surrogate ``key`` as the first column, starting at ``after + 1``."""
    return with_row_number(members, key, natural_key, start=after + 1).select(
        key, *members.columns
    )


@temporary_steps()
def extend_dimension(
    table: StoredTable, members: DataFrame, key: str, natural_key: Sequence[str]
) -> int:
    """Append new members to the dimension and return the number inserted. Existing rows are not rewritten."""
    return table.append(
        _with_next_surrogate_keys(
            table, find_new_rows(table, members, natural_key), key, natural_key
        )
    )


@temporary_steps()
def merge_dimension(
    table: BucketedTable,
    members: DataFrame,
    key: str,
    *,
    update_columns: Sequence[str] | None = None,
    version: str | None = None,
) -> int:
    """Upsert members into the dimension and return the total number of new and matched members.

    Updates follow ``merge.upsert`` semantics. Only buckets in which an existing member changes are rewritten.
    """
    if not table.exists():
        return table.append(with_surrogate_keys(members, key, [table.key]))
    members = materialise(members, "members")
    existing_df = materialise(table.read_keys(members), "known-members")
    updated_df = upsert(
        existing_df,
        members,
        [table.key],
        update_columns=update_columns,
        version=version,
        insert=False,
    )
    new_df = _with_next_surrogate_keys(
        table, find_missing_rows(existing_df, members, [table.key]), key, [table.key]
    )
    table.exchange(existing_df, updated_df.unionByName(new_df))
    return members.count()


def build_date_dimension(
    spark: SparkSession, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Build a date dimension with one row per day, ISO 8601 week numbers and English day and month names."""
    days_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return _derive_date_attributes(
        days_df, date_add(lit(start_date), col("id").cast("int"))
    )


def build_date_dimension_for_years(years_df: DataFrame) -> DataFrame:
    """Build a date dimension covering every day of each year in the ``year`` column. See ``build_date_dimension``."""
    start_date, end_date = (
        make_date("year", lit(month), lit(day)) for month, day in ((1, 1), (12, 31))
    )
    days_df = (
        years_df.select("year")
        .distinct()
        .select(explode(sequence(start_date, end_date)).alias("date"))
    )
    return _derive_date_attributes(days_df, col("date"))


def _derive_date_attributes(days_df: DataFrame, date_column: Column) -> DataFrame:
    return days_df.select(
        date_key(date_column).alias("date_key"),
        date_column.alias("full_date"),
        dayofmonth(date_column).alias("day"),
        F.month(date_column).alias("month"),
        quarter(date_column).alias("quarter"),
        year(date_column).alias("year"),
        weekofyear(date_column).alias("week"),
        day_name(date_column).alias("day_name"),
        date_format(date_column, "MMMM").alias("month_name"),
    )


def _with_next_surrogate_keys(
    table: StoredTable | BucketedTable,
    new_members_df: DataFrame,
    key: str,
    natural_key: Sequence[str],
) -> DataFrame:
    max_key = table.read().agg(F.max(key)).first()[0] if table.exists() else None
    return with_surrogate_keys(new_members_df, key, natural_key, after=max_key or 0)
