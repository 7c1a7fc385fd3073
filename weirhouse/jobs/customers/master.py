"""The customer master table, loaded from CSV files. Loads are incremental: a missing customer is left unchanged."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from weirhouse.operators.history import ChangeTrackingSpec
from weirhouse.sources.formats import CSV
from weirhouse.streaming.sinks import start_foreach_batch
from weirhouse.warehouse.tracked import TrackedTable

CUSTOMER_TRACKING = ChangeTrackingSpec(
    "customer_id",
    ("first_name", "last_name", "email", "street", "city", "state", "country"),
)

FEED_SCHEMA = """
    line_id bigint, customer_id bigint, first_name string, last_name string, email string,
    street string, city string, state string, country string, is_delete boolean, loaded_at timestamp_ntz
"""


def get_customer_table(
    spark: SparkSession, folder: str, *, keep_history: bool = True
) -> TrackedTable:
    """Return the change-tracked customer table stored in ``folder``."""
    return TrackedTable(spark, folder, CUSTOMER_TRACKING, keep_history=keep_history)


def start_customer_loads(
    spark: SparkSession,
    inbox: str,
    folder: str,
    keep_history: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that merges each customer CSV file in ``inbox`` once into the current and history tables.

    Files are tracked by the checkpoint and never deleted, so one that arrives during a merge goes into a later batch.
    A malformed record fails the job, because skipping it could miss a delete or leave a customer stale.
    """
    table = get_customer_table(spark, folder, keep_history=keep_history)
    feed = CSV.read_stream(spark, inbox, FEED_SCHEMA, mode="FAILFAST")
    return start_foreach_batch(
        feed, folder, lambda delivery, batch_id: table.apply(delivery), every=every
    )


def apply_delivery(delivery: DataFrame, folder: str) -> None:
    """Merge one batch of customer records into the stored tables. Handles late, partial and duplicate batches."""
    get_customer_table(delivery.sparkSession, folder).apply(delivery)


def customers_as_of(
    spark: SparkSession, folder: str, time: dt.datetime, inclusive: bool = True
) -> DataFrame:
    """Return a snapshot of the customer table as of ``time``, or just before it if ``inclusive`` is false."""
    return get_customer_table(spark, folder).as_of(time, inclusive=inclusive)


def restore_customers(
    spark: SparkSession, folder: str, to: dt.datetime, loaded_at: dt.datetime
) -> None:
    """Restore the customer table to its state at ``to`` with a new load at ``loaded_at``, preserving all history."""
    get_customer_table(spark, folder).restore(to, loaded_at=loaded_at)


def load_summary(feed: DataFrame) -> DataFrame:
    """Count the input records and the inserted, updated and deleted customers for each load in a customer feed."""
    before, after = col("before"), col("after")
    change_counts = (
        CUSTOMER_TRACKING.changes(CUSTOMER_TRACKING.final_lines(feed))
        .groupBy("loaded_at")
        .agg(
            count_if(before.isNull()).alias("inserted"),
            count_if(before.isNotNull() & after.isNotNull()).alias("updated"),
            count_if(after.isNull()).alias("deleted"),
        )
    )
    return (
        feed.groupBy("loaded_at")
        .agg(count("*").alias("lines"))
        .join(change_counts, "loaded_at", "left")
        .fillna(0)
    )
