"""Replay a topic from given offsets and track consumer progress."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from weirhouse.filesystem import FileSystem
from weirhouse.operators.ordering import with_group_row_number
from weirhouse.sources.formats import PARQUET
from weirhouse.streaming.receipts import run_with_receipts
from weirhouse.streaming.sinks import Stream, start_file_sink
from weirhouse.streaming.topics import (
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    filter_from_offsets,
    subscribe,
)
from weirhouse.warehouse.stored import StoredTable


def peek(messages: DataFrame, topic: str, count: int = 10) -> DataFrame:
    """Return the earliest messages of a topic to preview its contents."""
    return (
        subscribe(messages, topic).orderBy("arrived_at", *POSITION_COLUMNS).limit(count)
    )


def start_replay(
    messages: Stream,
    topic: str,
    starting_offsets: Mapping[int, int],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Replay a topic into ``folder`` from the given partition offsets, reading unlisted partitions from the beginning.

    ``starting_offsets`` applies only to the first run. A restart ignores it and resumes from the checkpoint.
    """
    offsets = _get_initial_offsets(messages.sparkSession, folder, starting_offsets)
    return start_file_sink(
        filter_from_offsets(subscribe(messages, topic), offsets), folder, every=every
    )


def read_replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the replayed messages, adding ``replay_no`` as a 1-based row number within each topic partition."""
    replayed_df = PARQUET.read(spark, folder, MESSAGE_SCHEMA).drop("topic")
    numbered_df = with_group_row_number(
        replayed_df, "replay_no", ["partition_no"], ["msg_offset"]
    )
    return numbered_df.select(
        *POSITION_COLUMNS, "replay_no", "msg_key", "msg_value", "arrived_at"
    )


def get_offsets_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of ``messages`` consumed, ``first_offset`` and ``next_offset`` to read per topic partition."""
    return StoredTable(spark, f"{folder}/positions")


def run_progress_tracker(
    messages: Stream, folder: str, every: str | None = None
) -> None:
    """Commit the offsets of every topic partition after each micro-batch, and log the records received."""

    def commit_offsets(batch_df: DataFrame, batch_id: int) -> None:
        table = get_offsets_table(batch_df.sparkSession, folder)
        offset_ranges_df = (
            batch_df.unionByName(table.read()) if table.exists() else batch_df
        )
        merged_df = offset_ranges_df.groupBy("topic", "partition_no").agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("next_offset").alias("next_offset"),
        )
        table.replace(merged_df, batch_id)

    message_offsets_df = messages.select(
        "topic",
        "partition_no",
        lit(1).alias("messages"),
        col("msg_offset").alias("first_offset"),
        (col("msg_offset") + 1).alias("next_offset"),
    )
    run_with_receipts(message_offsets_df, folder, commit_offsets, every=every)


def _get_initial_offsets(
    spark: SparkSession, folder: str, offsets: Mapping[int, int]
) -> dict[int, int]:
    fs = FileSystem(spark, folder)
    path = f"{folder}/_starting_offsets.json"
    if not fs.exists(path):
        fs.create_text(path, json.dumps(dict(offsets)), draft=f"{path}.draft")
    return {
        int(partition_no): offset
        for partition_no, offset in json.loads(fs.read_text(path)).items()
    }
