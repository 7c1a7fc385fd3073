"""Publish air-quality measurement files with varying schemas as messages for downstream jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, from_json

from weirhouse.functions.columns import is_true
from weirhouse.jobs.sensors.air_quality import READING_FIELDS, TOPIC
from weirhouse.operators.csv_records import parse_records_by_header
from weirhouse.operators.ordering import with_group_row_number
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.sources.files import list_files, read_whole_files
from weirhouse.streaming.topics import encode_messages, read_published, send_messages

# Message headers: the source file and record number, and the sequence number within the location.
_HEADERS = {"file_path": "string", "record_no": "bigint", "sequence_no": "bigint"}


class PublishStats(NamedTuple):
    """Counts of matching files and of records read, sent and failed."""

    files: int
    read: int
    sent: int
    failed: int


@temporary_steps()
def publish_measurements(
    spark: SparkSession, folder: str, prefix: str, destination: str, partitions: int = 3
) -> PublishStats:
    """Publish records from CSV files whose paths start with ``prefix`` as JSON messages keyed by location.

    The destination is a message folder or ``kafka://SERVERS``. Each location's messages go to one partition, ordered
    by file path and record number. Records with an unclosed quote or no location are skipped and counted as failed.
    """
    matches_prefix = col("file_path").startswith(prefix)
    records = materialise(
        parse_records_by_header(
            read_whole_files(spark, folder).filter(matches_prefix), READING_FIELDS
        ),
        "records",
    )
    is_valid = is_true(col("is_readable") & (col("location_id") != ""))
    sequenced_records = with_group_row_number(
        records.filter(is_valid),
        "sequence_no",
        ["location_id"],
        ["file_path", "record_no"],
    )
    field_mapping = {name: name for name in READING_FIELDS}
    messages = encode_messages(
        sequenced_records,
        TOPIC,
        field_mapping,
        key="location_id",
        partitions=partitions,
        headers=list(_HEADERS),
        keep_nulls=True,
    )
    send_messages(messages, destination, numbered_by="sequence_no")
    read_count, sent_count = records.agg(count("*"), count_if(is_valid)).first()
    return PublishStats(
        list_files(spark, folder).filter(matches_prefix).count(),
        read_count,
        sent_count,
        read_count - sent_count,
    )


def read_measurement_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read published messages with their source metadata, decoding payload fields into lowercase-named columns."""
    reading = from_json(
        "msg_value", ", ".join(f"{name} string" for name in READING_FIELDS)
    )
    reading_columns = (
        col("reading")[name].alias(name.lower()) for name in READING_FIELDS
    )
    messages = read_published(spark, folder, _HEADERS).withColumn("reading", reading)
    return messages.select(
        "file_path",
        "record_no",
        "msg_key",
        "sequence_no",
        "msg_value",
        *reading_columns,
    )
