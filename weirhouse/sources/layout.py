"""Partitioning, clustering and file layout helpers for writes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    hour,
    lpad,
    month,
    regexp_replace,
    spark_partition_id,
    year,
)

from weirhouse.functions.columns import ColumnOrName, as_expression, unique_column_name
from weirhouse.operators.ordering import with_row_number
from weirhouse.plans.workspace import temporary_steps
from weirhouse.sources.formats import CSV, PARQUET

CLUSTER_KEY = "cluster_key"

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def rebalance_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance the rows for a write partitioned by ``columns``.

    Without this, every task writes a small file to every partition. Unlike ``repartition``, a rebalance splits
    skewed partitions across multiple tasks.
    """
    return rows.hint("rebalance", *columns)


def repartition_by_range(
    rows: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Range-partition the rows by ``columns`` into ``tasks`` partitions (default: the shuffle partition count).

    Use this for high-cardinality partitioned writes, where cost is per file and ``rebalance_by`` would size tasks
    by bytes alone. Skewed values are spread across multiple tasks.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_column = unique_column_name(rows, "origin")
    return (
        rows.withColumn(salt_column, spark_partition_id())
        .repartitionByRange(tasks, *columns, salt_column)
        .drop(salt_column)
    )


def encode_partition_value(value: ColumnOrName) -> Column:
    """Prefix ``~`` to the values Spark stores as null (``""``, ``NULL_PARTITION_VALUE``) and their escaped forms."""
    return regexp_replace(value, rf"\A(?=~*(?:{NULL_PARTITION_VALUE})?\z)", "~")


def decode_partition_value(value: ColumnOrName) -> Column:
    """Reverse ``encode_partition_value``. Filters on the decoded value still benefit from partition pruning."""
    return regexp_replace(value, rf"\A~(?=~*(?:{NULL_PARTITION_VALUE})?\z)", "")


def with_time_partitions(
    rows: DataFrame, timestamp: ColumnOrName, partition_columns: Sequence[str]
) -> DataFrame:
    """Add the requested ``year``, ``month``, ``day`` or ``hour`` columns, zero-padded to sort chronologically."""
    extractors = {"year": year, "month": month, "day": dayofmonth, "hour": hour}
    return rows.withColumns(
        {
            name: lpad(
                extractors[name](timestamp).cast("string"),
                4 if name == "year" else 2,
                "0",
            )
            for name in partition_columns
        }
    )


def write_clustered(
    rows: DataFrame, folder: str, key: Column | str, files: int | None = None
) -> DataFrame:
    """Write Parquet files clustered by the expression ``key``, with key ranges overlapping only at their boundaries.

    The key is stored as ``CLUSTER_KEY`` so that filters on it can skip data using file statistics. At most ``files``
    files are written (default: the shuffle partition count), and a skewed key is spread across several of them.
    """
    clustered_df = repartition_by_range(
        rows.withColumn(CLUSTER_KEY, as_expression(key)), CLUSTER_KEY, tasks=files
    )
    return PARQUET.store(clustered_df.sortWithinPartitions(CLUSTER_KEY), folder)


@temporary_steps()
def write_chunks(
    rows: DataFrame, folder: str, order: Sequence[str], chunks: int
) -> DataFrame:
    """Sort the rows and write them as consecutive, equal-sized CSV chunks. Only the last chunk may be smaller.

    Each chunk is a ``chunk_no=N`` partition, numbered from 1, and each row has a zero-based ``row_no``.
    """
    if chunks < 1:
        raise ValueError("There must be at least one chunk.")
    numbered_df = with_row_number(rows, "row_no", order, start=0)
    chunk_size = max(1, math.ceil(numbered_df.count() / chunks))
    chunked_df = numbered_df.withColumn(
        "chunk_no", expr(f"int(row_no div {chunk_size} + 1)")
    )
    return CSV.store(
        chunked_df.sortWithinPartitions("chunk_no", "row_no"),
        folder,
        partition_by=["chunk_no"],
    )
