"""Archive raw messages beyond the broker's retention period and monitor them for schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, try_variant_get
from pyspark.sql.streaming import StreamingQuery

from weirhouse.operators.json_decoding import decode_variant, get_json_type
from weirhouse.sources.formats import JSON_LINES
from weirhouse.sources.layout import rebalance_by, with_time_partitions
from weirhouse.streaming.sinks import Stream, start_foreach_batch
from weirhouse.streaming.topics import MESSAGE_SCHEMA

_HOURLY_PARTITION_COLUMNS = ["year", "month", "day", "hour"]


def start_archiving(
    messages: Stream,
    folder: str,
    rows_per_file: int = 500_000,
    every: str | None = None,
) -> StreamingQuery:
    """Write each raw message exactly once as gzipped JSON Lines, partitioned by topic and arrival hour."""
    gzip_format = JSON_LINES.with_options(
        compression="gzip", maxRecordsPerFile=rows_per_file
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rebalanced_df = rebalance_by(
            with_time_partitions(batch_df, "arrived_at", _HOURLY_PARTITION_COLUMNS),
            "topic",
            *_HOURLY_PARTITION_COLUMNS,
        )
        partition_columns = ["topic", *_HOURLY_PARTITION_COLUMNS, "delivery"]
        gzip_format.replace_folders(
            rebalanced_df.withColumn("delivery", lit(batch_id)),
            folder,
            partition_columns,
        )

    return start_foreach_batch(messages, folder, write_batch, every=every)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived messages with their topic and time partition columns, which allow partition pruning."""
    schema = f"{MESSAGE_SCHEMA}, year int, month int, day int, hour int"
    return JSON_LINES.read(spark, folder, schema, strict=True).drop("delivery")


def field_history(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival time per topic, top-level JSON field and JSON type.

    A renamed field appears as one field ending and another starting; a type change appears as a second ``kind``.
    """
    fields = try_variant_get("document", "$", "map<string, variant>")
    return (
        decode_variant(messages, "msg_value", "document")
        .select("topic", "arrived_at", explode(fields).alias("field", "value"))
        .groupBy("topic", "field", get_json_type(col("value")).alias("kind"))
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
