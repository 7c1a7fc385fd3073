"""Streaming ingestion of JSON Lines files that other systems write to a landing directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.columns import Schema
from weirhouse.sources.formats import (
    JSON_LINES,
    CORRUPT_RECORD_COLUMN,
    with_corrupt_record_column,
)
from weirhouse.streaming.sinks import start_foreach_batch


def start_json_inbox(
    spark: SparkSession,
    landing_dir: str,
    schema: Schema,
    write_batch: Callable[[DataFrame, int], object],
    *,
    folder: str,
    errors: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass valid records from new files to ``write_batch`` and quarantine corrupt records in ``errors``.

    Corrupt records, which do not match the schema, are counted as ``write_batch`` reads its input, so it must
    consume the entire DataFrame. The files are only read a second time if corrupt records were found.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_corrupt = col(CORRUPT_RECORD_COLUMN).isNotNull()
        observation = Observation()
        observed_df = batch_df.observe(
            observation, count_if(is_corrupt).alias("unreadable")
        )
        write_batch(
            observed_df.filter(~is_corrupt).drop(CORRUPT_RECORD_COLUMN, "_file"),
            batch_id,
        )
        if observation.get["unreadable"]:
            corrupt_df = (
                batch_df.filter(is_corrupt)
                .select("_file", CORRUPT_RECORD_COLUMN)
                .toDF("raw_file", "line")
            )
            JSON_LINES.write(corrupt_df, f"{errors}/{get_batch_dir_name(batch_id)}")

    stream_df = JSON_LINES.read_stream(
        spark, landing_dir, with_corrupt_record_column(schema)
    )
    return start_foreach_batch(
        stream_df.withColumn("_file", col("_metadata.file_name")),
        folder,
        process_batch,
        every=every,
    )


def get_batch_dir_name(batch_id: int) -> str:
    """Return a deterministic directory name for a batch, so that a replay after a restart overwrites its output."""
    return f"run-{batch_id:08d}"
