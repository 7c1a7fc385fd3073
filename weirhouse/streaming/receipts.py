"""An audit log of record counts per consumer, which distinguishes an idle source from a job that did not run."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirhouse.plans.literals import create_literal_table
from weirhouse.streaming.sinks import Stream, start_foreach_batch
from weirhouse.warehouse.stored import StoredTable

RECEIPT_SCHEMA = "run_started timestamp_ntz, batch_no bigint, records_received bigint"


def receipts(spark: SparkSession, folder: str) -> StoredTable:
    """Return the receipts table of the consumer that writes to ``folder``."""
    return StoredTable(spark, f"{folder}/receipts")


def run_with_receipts(
    stream_df: Stream,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    *,
    every: str | None = None,
) -> None:
    """Run a stream until it terminates, logging one receipt per batch, or a zero-count receipt if there are none."""
    spark = stream_df.sparkSession
    receipts_table = receipts(spark, folder)
    run_started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    previous_batch_id = receipts_table.last_batch

    def write_receipt(batch_id: int | None, record_count: int) -> None:
        receipts_table.append(
            create_literal_table(
                spark, [(run_started, batch_id, record_count)], RECEIPT_SCHEMA
            ),
            batch_id,
        )

    def process_and_log_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        write_receipt(batch_id, batch_df.count())

    start_foreach_batch(
        stream_df, folder, process_and_log_batch, every=every
    ).awaitTermination()
    if receipts_table.last_batch == previous_batch_id:
        write_receipt(None, 0)
