"""Order-dependent operations on a whole table or group that avoid a single-partition sort.

A window such as ``row_number() over (order by ...)`` sorts each group in a single task. These operators instead
range-partition the table into sorted blocks of similar size, process each block independently, and combine the
results using one summary row per block. A skewed group simply spans several blocks.
"""

import itertools
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from weirhouse.functions.columns import ColumnOrName, unique_column_name
from weirhouse.plans.workspace import materialise

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ID_COLUMN = "_block"
BLOCK_POSITION_COLUMN = "_place"

# monotonically_increasing_id stores the row number within the partition in the lower 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def sort_into_blocks(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``BLOCK_ID_COLUMN``, increasing with ``order``, and ``BLOCK_POSITION_COLUMN``, zero-based within each block.

    Block boundaries are sampled and can differ between evaluations, so the result is materialised before use.
    """
    return materialise(_placed(rows, order), "sorted")


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[ColumnOrName], *, start: int = 1
) -> DataFrame:
    """Number all rows consecutively in ``order``. Ties are broken arbitrarily."""
    block_col = unique_column_name(rows, BLOCK_ID_COLUMN)
    position_col = unique_column_name(rows, BLOCK_POSITION_COLUMN)
    blocks_df = materialise(_placed(rows, order, block_col, position_col), "sorted")
    block_sizes = dict(blocks_df.groupBy(block_col).count().collect())
    preceding_sizes = (
        block_sizes.get(block_id, 0) for block_id in range(max(block_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(preceding_sizes, initial=start)
    )
    return blocks_df.withColumn(
        name, expr(f"array({offsets_sql})[{block_col}] + {position_col}")
    ).drop(block_col, position_col)


def with_group_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Number the rows of each key from 1 in ``order``. Null keys form their own group."""
    blocks_df = _sort_groups_into_blocks(rows, keys, order)
    preceding_row_count = F.sum("_size").over(
        Window.partitionBy("_group").orderBy(BLOCK_ID_COLUMN)
    ) - col("_size")
    offsets_df = (
        blocks_df.groupBy("_group", BLOCK_ID_COLUMN)
        .agg(
            count("*").alias("_size"),
            F.min(BLOCK_POSITION_COLUMN).alias("_first_place"),
        )
        .select(
            "_group",
            BLOCK_ID_COLUMN,
            (preceding_row_count - col("_first_place") + 1).alias("_offset"),
        )
    )
    row_number = (col("_offset") + col(BLOCK_POSITION_COLUMN)).alias(name)
    return blocks_df.join(offsets_df, ["_group", BLOCK_ID_COLUMN]).select(
        *rows.columns, row_number
    )


def backfill(
    rows: DataFrame,
    column: str,
    output_col: str,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Copy ``column`` to ``output_col``, filling nulls with the next non-null value for the same key in ``order``.

    Each block is filled directly after the sort. Only runs of nulls that reach a block boundary are shuffled again.
    """
    block_col, position_col, group_col, carry_col = (
        unique_column_name(rows, base_name)
        for base_name in (BLOCK_ID_COLUMN, BLOCK_POSITION_COLUMN, "_group", "_carried")
    )
    descending_df = _placed(
        rows.withColumn(output_col, col(column)),
        [*keys, *map(desc, order)],
        block_col,
        position_col,
    )
    filled_df = descending_df.mapInArrow(
        lambda batches: _forward_fill_batches(batches, output_col, keys),
        descending_df.schema,
    )
    blocks_df = materialise(filled_df, "filled").withColumn(group_col, struct(*keys))
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        blocks_df.groupBy(group_col, block_col)
        .agg(max_by(output_col, position_col).alias(carry_col))
        .withColumn(carry_col, last(carry_col, ignorenulls=True).over(preceding_window))
    )
    gaps_df = (
        blocks_df.filter(col(output_col).isNull())
        .join(carry_df, [group_col, block_col])
        .withColumn(output_col, col(carry_col))
    )
    return (
        blocks_df.filter(col(output_col).isNotNull())
        .unionByName(gaps_df.drop(carry_col))
        .drop(block_col, position_col, group_col)
    )


def get_top_n(
    rows: DataFrame, name: str, order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows in ``order``, numbered from 1. Each task emits at most ``n`` rows."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).withColumn(name, rank.cast("bigint"))


def slice_rows(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    *,
    start: int = 0,
    stop: int | None = None,
    step: int = 1,
    include_stop: bool = False,
) -> DataFrame:
    """Return every ``step``-th row from position ``start`` to ``stop``, adding its zero-based position as ``name``."""
    if start < 0 or step < 1 or (stop is not None and stop < 0):
        raise ValueError(
            "A slice needs positions of at least 0 and a step of at least 1."
        )
    position = col(name)
    in_slice = (position >= start) & ((position - start) % step == 0)
    if stop is not None:
        in_slice &= (position <= stop) if include_stop else (position < stop)
    return with_row_number(rows, name, order, start=0).filter(in_slice)


def _placed(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    block_col: str = BLOCK_ID_COLUMN,
    position_col: str = BLOCK_POSITION_COLUMN,
) -> DataFrame:
    # Break ties in ``order`` by input partition id, so that large runs of duplicates are also split across
    # blocks. Unlike a random salt, this is deterministic when a task is retried.
    return (
        rows.withColumn(block_col, spark_partition_id())
        .repartitionByRange(*order, block_col)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                block_col: spark_partition_id(),
                position_col: monotonically_increasing_id().bitwiseAND(
                    _ROW_IN_PARTITION_MASK
                ),
            }
        )
    )


def _sort_groups_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort into blocks and pack the keys into a ``_group`` struct, which serves as a null-safe join key."""
    return sort_into_blocks(rows, [*keys, *order]).withColumn("_group", struct(*keys))


def _forward_fill_batches(
    batches: Iterator[pa.RecordBatch], column: str, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Forward-fill nulls in ``column`` of a sorted block with the last non-null value for the same keys."""
    last_row = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*last_row, batch])
        is_fill_source = combined[column].is_valid().to_numpy(zero_copy_only=False)
        for key in keys:
            is_fill_source[1:] |= (
                np.diff(combined[key].dictionary_encode("encode").indices) != 0
            )
        source_indices = np.maximum.accumulate(
            np.where(is_fill_source, np.arange(len(combined)), 0)
        )
        combined = combined.set_column(
            combined.schema.get_field_index(column),
            combined.field(column),
            combined[column].take(source_indices),
        )
        yield combined.slice(len(last_row))
        last_row = [combined.slice(len(combined) - 1)]
