"""Streaming sinks that can be stopped at any time and restarted without data loss or duplicates.

With ``every=None``, a query processes all available data and stops, which suits scheduled jobs. With a trigger interval
such as ``"1 minute"``, it keeps running. The checkpoint is stored inside the output directory, so the two are retained
or deleted together.
"""

from collections.abc import Callable, Sequence
from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.workspace import cached, temporary_steps
from weirhouse.sources.formats import PARQUET, FileFormat
from weirhouse.warehouse.stored import StoredTable

Stream = Annotated[DataFrame, "a streaming DataFrame"]


def start_file_sink(
    stream_df: Stream,
    folder: str,
    file_format: FileFormat = PARQUET,
    *,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append the stream to a directory. Spark readers of that directory only see files from committed batches."""
    writer = stream_df.writeStream.format(file_format.source).options(
        **file_format.write_options
    )
    return _configure_checkpoint_and_trigger(
        writer.partitionBy(*partition_by), folder, every
    ).start(folder)


def start_foreach_batch(
    stream_df: Stream,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    return _configure_checkpoint_and_trigger(
        stream_df.writeStream.foreachBatch(temporary_steps()(process_batch)),
        folder,
        every,
    ).start()


def start_multi_table_sink(
    stream_df: Stream,
    folder: str,
    split_batch: Callable[[DataFrame], dict[str, DataFrame]],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch to multiple stored tables in ``folder``. ``split_batch`` returns a DataFrame per table name.

    The batch is cached so that it is computed once. Each table tracks its last committed batch ID, so a batch that
    was written to only some of the tables is completed on restart.
    """

    def append_to_tables(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            table_dfs = split_batch(batch_df)
            map_concurrently(
                spark,
                lambda name: StoredTable(spark, f"{folder}/{name}").append(
                    table_dfs[name], batch_id
                ),
                table_dfs,
            )

    return start_foreach_batch(stream_df, folder, append_to_tables, every=every)


def _configure_checkpoint_and_trigger(
    writer: DataStreamWriter, folder: str, every: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", f"{folder}/_checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
