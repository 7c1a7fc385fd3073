"""Combine DataFrames with unions, skew-tolerant joins and lookups, and impute missing values."""

import functools
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when

from weirhouse.operators.ordering import with_row_number
from weirhouse.plans.concurrency import map_concurrently

_UNLIMITED_PARTITIONS = 2**31 - 1


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[Any, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's label as a leading column named ``label_col``."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def full_outer_join_all(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join all DataFrames on ``keys``. Null keys never match.

    Spark can neither broadcast a full outer join nor split its skewed partitions, so use ``full_join_skewed`` if a
    key may be hot.
    """
    return functools.reduce(
        lambda left, right: left.join(right, list(keys), "full"), dfs
    )


def join_skewed(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join with a skewed left side, typically against an aggregate on the join keys.

    Adaptive query execution broadcasts ``other_df`` if it is small at runtime and otherwise splits each hot key across
    tasks. Splitting requires both sides to come directly from a shuffle, which is not the case for an aggregate already
    partitioned by the keys. Coalescing to more partitions than exist moves no data but hides that partitioning.
    """
    return skewed_df.join(other_df.coalesce(_UNLIMITED_PARTITIONS), list(keys), how)


def left_join_nullable_key(
    left_df: DataFrame, right_df: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Left join on a skewed key that is often null. Null-key rows never match and are salted by ``row_id_col``."""

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("_salt", when(col(key).isNull(), salt).otherwise(0))

    joined_df = join_skewed(
        add_salt(left_df, F.hash(row_id_col)),
        add_salt(right_df, lit(1)),
        [key, "_salt"],
        "left",
    )
    return joined_df.drop("_salt")


def full_join_skewed(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a full outer join with a skewed left side.

    The result is the union of a left join, which Spark broadcasts or splits depending on size, and the unmatched
    right rows, which need only the left side's distinct keys.
    """
    unmatched_df = other_df.join(
        skewed_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return union_by_name([join_skewed(skewed_df, other_df, keys, "left"), unmatched_df])


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, value_col: str, default: Any = None
) -> DataFrame:
    """Add ``value_col`` from a lookup table, preserving the row count. Duplicate keys resolve to the minimum value."""
    joined_df = join_skewed(
        df, lookup_df.groupBy(key).agg(F.min(value_col).alias(value_col)), [key], "left"
    )
    return joined_df.select(
        *df.columns, coalesce(value_col, lit(default)).alias(value_col)
    )


def impute_mean(df: DataFrame, column: str, *, scale: int = 2) -> DataFrame:
    """Replace nulls with the column mean, rounded half up. An all-null column stays null."""
    mean = F.round(try_divide(F.sum(column), count(column)), scale).cast(
        df.schema[column].dataType
    )
    return df.withColumn(column, coalesce(column, df.agg(mean).scalar()))


def cross_join_axes(*axes: DataFrame) -> DataFrame:
    """Return the Cartesian product of the axes, for reports that must show empty cells.

    Cells are generated as a range of ids and joined to each axis by position, so the work is distributed
    evenly according to the output size and no axis has to fit in memory.
    """
    spark = axes[0].sparkSession

    def index_axis(axis_df: DataFrame) -> tuple[DataFrame, int]:
        indexed_df = with_row_number(axis_df, "_position", axis_df.columns, start=0)
        return indexed_df, indexed_df.count()

    indexed_axes = map_concurrently(spark, index_axis, axes)
    cells_df = spark.range(math.prod(length for _, length in indexed_axes)).toDF(
        "_cell"
    )
    stride = 1
    for axis_df, length in indexed_axes:
        cells_df = cells_df.withColumn(
            "_position", expr(f"_cell div {stride} % {length}")
        ).join(axis_df, "_position")
        stride *= length
    return cells_df.drop("_cell", "_position")
