"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from weirhouse.operators.combine import union_by_name
from weirhouse.plans.workspace import materialise


class DataCheckError(Exception):
    """Raised when a data quality check that a job depends on fails."""


def find_rows_with_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which any of the required columns is null."""
    return rows.filter(
        functools.reduce(operator.or_, (col(name).isNull() for name in columns))
    )


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, simple or composite, with their ``row_count``."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def repeated_key_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their distinct row count, ``versions``: 1 means redelivery, more a conflict."""
    key_struct = struct(*keys)
    duplicate_keys_df = materialise(
        repeated_keys(rows, keys).select(key_struct.alias("_key")), "repeated-keys"
    )
    # If the duplicate keys are small enough to broadcast, Spark pushes this join below the first aggregation, so only
    # their rows are compared. Otherwise the aggregation collapses exact duplicates before they can skew the join.
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .join(duplicate_keys_df, key_struct == col("_key"), "left_semi")
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
    )


def orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Mapping[str, str]
) -> DataFrame:
    """Return the foreign keys missing from the parent, with their ``orphan_rows``. Keys containing a null are ignored.

    ``keys`` maps child columns to parent columns. Both sides are reduced to their distinct keys before the join.
    """
    keys_not_null = functools.reduce(
        operator.and_, (col(name).isNotNull() for name in keys)
    )
    child_keys_df = (
        child.filter(keys_not_null).groupBy(*keys).agg(count("*").alias("orphan_rows"))
    )
    parent_keys_df = parent.select(*keys.values()).toDF(*keys).distinct()
    return child_keys_df.join(parent_keys_df, list(keys), "left_anti")


def count_violations(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the ``failures`` of each rule in a single pass. A rule is a SQL predicate that matches invalid rows."""
    count_exprs = [
        struct(
            lit(name).alias("test_name"), count_if(expr(predicate)).alias("failures")
        )
        for name, predicate in rules.items()
    ]
    counts_df = rows.agg(array(*count_exprs).alias("counts")).select(inline("counts"))
    return counts_df.withColumn("passed", col("failures") == 0)


def run_checks(checks: Mapping[str, DataFrame], only: str | None = None) -> DataFrame:
    """Return one row per check with its ``failures`` and whether it ``passed``. Set ``only`` to run a single check."""
    if only is not None and only not in checks:
        raise ValueError(f"No check is named {only}; choose from {', '.join(checks)}.")
    counts_df = union_by_name(
        violations_df.agg(lit(name).alias("test_name"), count("*").alias("failures"))
        for name, violations_df in checks.items()
        if only in (None, name)
    )
    return counts_df.withColumn("passed", col("failures") == 0)


def assert_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` with a few example rows if there are any violations."""
    if examples := violations_df.take(5):
        raise DataCheckError(
            f"{message}, for example: {[example.asDict() for example in examples]}"
        )
