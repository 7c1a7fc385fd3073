"""Data profiling: counts, value frequencies, summary statistics and quantiles."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    desc,
    exists,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from weirhouse.operators.combine import union_by_name
from weirhouse.operators.ordering import (
    BLOCK_ID_COLUMN,
    BLOCK_POSITION_COLUMN,
    sort_into_blocks,
    with_group_row_number,
)
from weirhouse.plans.literals import create_literal_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its data type and exact row, non-null and distinct counts."""
    columns_by_type = itertools.groupby(
        sorted(rows.dtypes, key=lambda column: column[1]), key=lambda column: column[1]
    )
    # Run one narrow aggregation per data type; a count_distinct per column would shuffle full-width rows for each.
    counts_df = union_by_name(
        _count_values(rows, [name for name, _ in columns])
        .groupBy("column_name")
        .agg(
            F.sum("frequency").alias("row_count"),
            F.sum(when(col("column_value").isNotNull(), col("frequency"))).alias(
                "non_null_count"
            ),
            count("column_value").alias("distinct_count"),
        )
        for _, columns in columns_by_type
    )
    dtypes_df = create_literal_table(
        rows.sparkSession, rows.dtypes, "column_name string, data_type string"
    )
    return dtypes_df.join(counts_df, "column_name", "left").fillna(0)


def value_frequencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's non-null values by frequency, then by value. Mixed column types are cast to string."""
    if len({rows.schema[name].dataType for name in columns}) > 1:
        rows = rows.select(*(col(name).cast("string") for name in columns))
    counts_df = _count_values(rows, columns).filter(col("column_value").isNotNull())
    return with_group_row_number(
        counts_df, "rank_no", ["column_name"], [desc("frequency"), "column_value"]
    )


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    numeric_df = rows.select(*(col(name).cast("double") for name in columns))
    stat_exprs = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    return (
        numeric_df.agg(array(*stat_exprs).alias("moments"))
        .select(inline("moments"))
        .join(
            compute_exact_quantiles(numeric_df, columns, QUARTILES),
            "column_name",
            "left",
        )
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value"
        )
    )


def compute_exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles by linear interpolation at sorted position ``probability * (n - 1)``.

    Returns one row per column that has non-null values. Spark's ``percentile`` collects all distinct values in a
    single task. Here they are counted and sorted into blocks instead, and only the blocks that contain a target
    position are scanned in order.
    """
    counts_df = _count_values(rows, columns).filter(col("column_value").isNotNull())
    blocks_df = sort_into_blocks(counts_df, ["column_name", "column_value"])
    positions = {
        name: probability * (col("total") - 1)
        for name, probability in probabilities.items()
    }
    target_positions = array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        )
    )

    def contains_position(position: Column, length_column: str) -> Column:
        return (col("start") <= position) & (
            position < col("start") + col(length_column)
        )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(
                when(
                    contains_position(round_fn(position), "frequency"),
                    col("column_value"),
                )
            )
            for round_fn in (floor, ceil)
        )
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position % 1)
        )

    column_window = Window.partitionBy("column_name")
    target_blocks_df = (
        blocks_df.groupBy("column_name", BLOCK_ID_COLUMN)
        .agg(F.sum("frequency").alias("size"))
        .withColumn(
            "start",
            F.sum("size").over(column_window.orderBy(BLOCK_ID_COLUMN)) - col("size"),
        )
        .withColumn("total", F.sum("size").over(column_window))
        .filter(
            exists(
                target_positions, lambda position: contains_position(position, "size")
            )
        )
    )
    block_window = Window.partitionBy("column_name", BLOCK_ID_COLUMN).orderBy(
        BLOCK_POSITION_COLUMN
    )
    return (
        blocks_df.join(target_blocks_df, ["column_name", BLOCK_ID_COLUMN])
        .withColumn(
            "start",
            col("start") + F.sum("frequency").over(block_window) - col("frequency"),
        )
        .groupBy("column_name")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )


def compute_approx_quartiles(
    rows: DataFrame, keys: Sequence[str], column: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact non-null count and approximate quartiles per key, with a rank error of at most ``rank_error``.

    Keys with only null values are omitted. Each task emits one small sketch per key, so no sort is needed and hot
    keys add no extra cost.
    """
    approx_quartiles = percentile_approx(
        column, list(QUARTILES.values()), round(1 / rank_error)
    )
    return (
        rows.filter(col(column).isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("value_count"), approx_quartiles.alias("quartiles"))
        .select(
            *keys,
            "value_count",
            *(col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES))
        )
    )


def compute_numeric_means(
    rows: DataFrame, group_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute the row count and the mean of every numeric column, grouped by the named expressions."""
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    grouped = rows.groupBy(
        *(expression.alias(name) for name, expression in group_exprs.items())
    )
    return grouped.agg(
        count("*").alias("row_count"),
        *(avg(name).alias(name) for name in numeric_columns)
    )


def histogram(rows: DataFrame, column: str, bins: int) -> DataFrame:
    """Count the finite values in ``bins`` equal-width bins between the min and max, including empty bins.

    Each bin includes its ``low`` edge; the last bin also includes its ``high`` edge.
    """
    if bins < 1:
        raise ValueError("There must be at least one bin.")
    values_df = rows.select(col(column).cast("double").alias("value")).filter(
        F.abs("value") < math.inf
    )
    min_value, max_value = (
        lit(bound).cast("double")
        for bound in values_df.agg(F.min("value"), F.max("value")).first()
    )
    bin_width = (max_value - min_value) / bins
    bin_no = col("bin_no")
    bin_index = zeroifnull(floor(try_divide(col("value") - min_value, bin_width)))
    counts_df = values_df.groupBy(
        least(bin_index, lit(bins - 1)).alias("bin_no")
    ).count()
    return counts_df.join(
        rows.sparkSession.range(bins).toDF("bin_no"), "bin_no", "right"
    ).select(
        bin_no,
        (min_value + bin_no * bin_width).alias("low"),
        (min_value + (bin_no + 1) * bin_width).alias("high"),
        zeroifnull("count").alias("value_count"),
    )


def _count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "column_value")
    return unpivoted_df.groupBy("column_name", "column_value").agg(
        count("*").alias("frequency")
    )
