"""Utilities for reading and writing Kafka-style topic messages as DataFrames.

Consumers accept any DataFrame matching ``MESSAGE_SCHEMA``, whether it is read from a broker or from files.
Producers emit the columns expected by Spark's Kafka sink, so their output can be written to either.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_entries,
    pmod,
    struct,
    to_json,
    when,
)

from weirhouse.functions.columns import ColumnOrName, Schema, as_column
from weirhouse.functions.dates import from_instant
from weirhouse.operators.json_decoding import decode_object
from weirhouse.sources.formats import PARQUET
from weirhouse.streaming.sinks import Stream

MESSAGE_SCHEMA = """
    topic string, partition_no int, msg_offset bigint, msg_key string, msg_value string, arrived_at timestamp_ntz
"""

# Columns that uniquely identify a message within a topic.
POSITION_COLUMNS = ("partition_no", "msg_offset")

BROKER_PREFIX = "kafka://"

# Kafka's sentinel value for the earliest offset in a partition.
_EARLIEST_OFFSET = -2


def read_kafka(spark: SparkSession, address: str) -> Stream:
    """Read a message stream from Kafka. Requires Spark's Kafka connector package.

    See ``build_kafka_source_options`` for the address format.
    """
    # minPartitions splits the offset range of a busy partition, which would otherwise be read by a single task.
    options = {
        **build_kafka_source_options(address),
        "minPartitions": spark.conf.get("spark.sql.shuffle.partitions"),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def build_kafka_source_options(address: str) -> dict[str, str]:
    """Build Kafka source options from ``kafka://SERVERS/TOPICS`` or ``kafka://SERVERS/TOPIC@OFFSETS``.

    The first form reads from the earliest offsets. The second lists a starting offset for every partition in order,
    where an empty entry means earliest: ``@98,,`` seeks to offset 98 in the first of three partitions. Earlier
    messages are never fetched from the broker.
    """
    servers, _, topic_spec = address.removeprefix(BROKER_PREFIX).partition("/")
    topics, separator, offsets = topic_spec.partition("@")
    partition_offsets = {
        i: int(offset or _EARLIEST_OFFSET)
        for i, offset in enumerate(offsets.split(","))
    }
    starting_offsets = (
        json.dumps({topics: partition_offsets}) if separator else "earliest"
    )
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        from_instant("timestamp").alias("arrived_at"),
    )


def subscribe(messages_df: DataFrame, *topics: str) -> DataFrame:
    """Filter messages to the given topics."""
    return messages_df.filter(col("topic").isin(*topics))


def decode_topic(messages_df: DataFrame, topic: str, schema: Schema) -> DataFrame:
    """Return all messages in a topic with their JSON values parsed using ``schema``. See ``decode_object``."""
    return decode_object(subscribe(messages_df, topic), "msg_value", schema)


def get_rejection_reason(required_fields: Sequence[str]) -> Column:
    """Return the rejection reason for a decoded message, or null if it is valid.

    The reason is ``unreadable`` if the value is not a JSON object, or ``missing_<field>`` for the first required
    field that is null.
    """
    reason = when(~col("is_object"), "unreadable")
    for name in required_fields:
        reason = reason.when(col(name).isNull(), f"missing_{name}")
    return reason


def filter_from_offsets(
    messages_df: DataFrame, offsets: Mapping[int, int]
) -> DataFrame:
    """Keep messages at or after each partition's starting offset. Unlisted partitions are not filtered."""
    for partition_no, offset in offsets.items():
        messages_df = messages_df.filter(
            (col("partition_no") != partition_no) | (col("msg_offset") >= offset)
        )
    return messages_df


def encode_messages(
    df: DataFrame,
    topic: str,
    fields: Mapping[str, ColumnOrName],
    *,
    key: ColumnOrName,
    partitions: int,
    headers: Sequence[str] = (),
    keep_nulls: bool = False,
) -> DataFrame:
    """Serialize each row as a message with a UTF-8 key, a JSON value of ``fields`` and string-encoded ``headers``.

    The topic partition is a hash of the key, so messages with the same key share a partition. This only adds a column
    and does not shuffle, so a hot key is still written by many tasks. Null fields are omitted unless ``keep_nulls``
    is set.
    """
    key_bytes = _encode_utf8(as_column(key))
    payload = struct(
        *(as_column(column).alias(name) for name, column in fields.items())
    )
    value = to_json(payload, {"ignoreNullFields": not keep_nulls})
    header_entries = array(
        *(struct(lit(name), _encode_utf8(col(name))) for name in headers)
    )
    return df.select(
        lit(topic).alias("topic"),
        pmod(F.hash(key_bytes), partitions).alias("partition"),
        key_bytes.alias("key"),
        _encode_utf8(value).alias("value"),
        header_entries.cast("array<struct<key: string, value: binary>>").alias(
            "headers"
        ),
    )


def send_messages(
    df: DataFrame, destination: str, *, numbered_by: str | None = None
) -> None:
    """Append encoded messages to the broker at ``kafka://SERVERS`` or a directory partitioned by topic and partition.

    ``numbered_by`` names a sequence number header used to order each key's messages. Kafka only preserves arrival
    order, so each topic partition is then written by a single task. In a directory, a hot key can span multiple
    files, whose names sort in message order.
    """
    is_kafka = destination.startswith(BROKER_PREFIX)
    if numbered_by:
        sort_columns = ["topic", "partition", "key", _get_header(numbered_by, "bigint")]
        repartitioned_df = (
            df.repartition("topic", "partition")
            if is_kafka
            else df.repartitionByRange(*sort_columns)
        )
        df = repartitioned_df.sortWithinPartitions(*sort_columns)
    if is_kafka:
        options = {
            "kafka.bootstrap.servers": destination.removeprefix(BROKER_PREFIX),
            "kafka.enable.idempotence": True,
        }
        df.write.save(format="kafka", mode="append", **options)
    else:
        PARQUET.write(
            df, destination, mode="append", partition_by=["topic", "partition"]
        )


def read_published(
    spark: SparkSession, path: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a producer's Parquet output, decoding key and value as strings and ``headers`` as typed columns."""
    schema = "topic string, partition int, key binary, value binary, headers array<struct<key: string, value: binary>>"
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(
            "topic",
            "partition",
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
            *(
                _get_header(name, data_type).alias(name)
                for name, data_type in (headers or {}).items()
            ),
        )
    )


def _get_header(name: str, data_type: str) -> Column:
    return map_from_entries("headers")[name].cast("string").cast(data_type)


def _encode_utf8(value: Column) -> Column:
    return value.cast("string").cast("binary")
