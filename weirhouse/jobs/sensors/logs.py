"""Decode and summarize base64 sensor logs, most of which contain JSON with a window end and record count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    regexp_extract,
    struct,
    to_json,
    try_parse_json,
    when,
    window,
)

from weirhouse.functions.text import decode_base64
from weirhouse.operators.json_decoding import decode_object, decode_variant
from weirhouse.operators.ordering import get_top_n
from weirhouse.streaming.receipts import run_with_receipts
from weirhouse.streaming.sinks import Stream
from weirhouse.streaming.topics import POSITION_COLUMNS, subscribe
from weirhouse.warehouse.stored import StoredTable

TOPIC = "sensor_logs"

# Matches a non-empty JSON string window_end immediately followed by an unsigned integer record_count.
_WINDOW_COUNT_PATTERN = r'"window_end"\s*:\s*("(?:[^"\\]++|\\.)++")\s*,\s*"record_count"\s*:\s*(\d++)(?![.eE])'


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode each log record into ``payload``, dropping records that are not base64-encoded UTF-8."""
    records = subscribe(messages, TOPIC).select(
        *POSITION_COLUMNS, "arrived_at", decode_base64("msg_value").alias("payload")
    )
    return records.filter(col("payload").isNotNull())


def parse_log_entries(messages: DataFrame) -> DataFrame:
    """Decode log records and add a JSON ``message`` column, wrapping plain text as ``{"raw": ...}``."""
    is_json = col("value").isNotNull()
    message = when(is_json, col("payload")).otherwise(
        to_json(struct(col("payload").alias("raw")))
    )
    entries = decode_variant(decode_payloads(messages), "payload", "value")
    return entries.withColumns({"is_json": is_json, "message": message}).drop("value")


def get_log_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of decoded log entries."""
    return StoredTable(spark, f"{folder}/entries")


def run_log_decoder(messages: Stream, folder: str, every: str | None = None) -> None:
    """Append each decoded sensor log record to the log table once, and track the number of records received."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_log_table(batch_df.sparkSession, folder).append(
            parse_log_entries(batch_df), batch_id
        )

    run_with_receipts(subscribe(messages, TOPIC), folder, append_batch, every=every)


def recent_counts(entries: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest entries, extracting the window end and record count from JSON payloads where present."""
    latest_entries = get_top_n(
        entries,
        "rank_no",
        [desc(name) for name in ("arrived_at", *POSITION_COLUMNS)],
        count,
    )
    window_end_json, count_text = (
        regexp_extract("payload", _WINDOW_COUNT_PATTERN, group) for group in (1, 2)
    )
    record_count = when(col("value").isNotNull(), count_text.try_cast("bigint"))
    return decode_variant(latest_entries, "payload", "value").select(
        col("rank_no").cast("int"),
        *POSITION_COLUMNS,
        "arrived_at",
        when(
            record_count.isNotNull(), try_parse_json(window_end_json).cast("string")
        ).alias("window_end"),
        record_count.alias("record_count"),
    )


def binned_counts(entries: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Compute the maximum, minimum and mean logged record count per tumbling window of arrival time."""
    valid_entries = decode_object(entries, "payload", "record_count bigint").filter(
        col("record_count") >= 0
    )
    return valid_entries.groupBy(
        window("arrived_at", size)["start"].alias("bin_start")
    ).agg(
        F.max("record_count").alias("max_rc"),
        F.min("record_count").alias("min_rc"),
        avg("record_count").alias("avg_rc"),
    )
