"""Isolate the hot keys of a skewed table so that they can be processed separately."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_distinct,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

HOT_BUCKET = 0


def route_hot_keys(
    df: DataFrame, key: str, *, hot_keys: int, other_buckets: int
) -> DataFrame:
    """Add ``bucket``: 0 for the ``hot_keys`` most frequent non-null keys, and 1, 2, ... round-robin for other rows.

    A bucket is a label, not a Spark partition, so the hot bucket is still processed by many tasks.
    """
    hot_keys_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .count()
        .orderBy(desc("count"), key)
        .limit(hot_keys)
        .agg(collect_list(key))
    )
    # Offset the round-robin by partition ID so that buckets stay balanced even with many small partitions.
    round_robin_index = (
        monotonically_increasing_id() % 2**33 + spark_partition_id()
    ) % other_buckets
    bucket = when(array_contains(hot_keys_df.scalar(), col(key)), HOT_BUCKET).otherwise(
        round_robin_index + 1
    )
    return df.withColumn("bucket", bucket.cast("int"))


def count_keys_per_bucket(routed_df: DataFrame, key: str) -> DataFrame:
    """Count the distinct non-null keys in each bucket."""
    return routed_df.groupBy("bucket").agg(count_distinct(key).alias("distinct_keys"))
