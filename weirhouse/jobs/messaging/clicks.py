"""Archive click events as Avro and build visitor profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode_outer, max_by, struct, to_json

from weirhouse.functions.text import url_last_segment
from weirhouse.operators.json_decoding import decode_keyed_rows
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.plans.workspace import cached
from weirhouse.sources.formats import AVRO, JSON_LINES
from weirhouse.streaming.topics import (
    POSITION_COLUMNS,
    decode_topic,
    get_rejection_reason,
)

TOPIC = "click_events"
CLICK_SCHEMA = """
    email string, timestamp string, uri string, number int,
    attributes map<string, struct<element: string, content: string>>
"""
REQUIRED_FIELDS = ("email", "timestamp", "uri", "number")


def archive_clicks(messages: DataFrame, archive: str, rejects: str) -> None:
    """Overwrite the archive with the clicks that match the schema, and write the rest to ``rejects`` with a reason."""
    validated_df = decode_topic(messages, TOPIC, CLICK_SCHEMA).withColumn(
        "reason", get_rejection_reason(REQUIRED_FIELDS)
    )
    clicks_df = validated_df.filter(col("reason").isNull()).select(
        *POSITION_COLUMNS, *REQUIRED_FIELDS, "attributes"
    )
    rejected_df = validated_df.filter(col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "reason", "msg_value"
    )
    with cached(validated_df):
        run_concurrently(
            messages.sparkSession,
            lambda: AVRO.write(clicks_df, archive, recordName="Click"),
            lambda: JSON_LINES.write(rejected_df, rejects),
        )


def read_click_attributes(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archive using its embedded schema: one row per click attribute, or one row for a click with none."""
    exploded_df = AVRO.read(spark, archive, None).select(
        "*", explode_outer("attributes").alias("label", "attribute")
    )
    return exploded_df.select(
        *POSITION_COLUMNS,
        "label",
        "attribute.element",
        "attribute.content",
        "email",
        col("timestamp").alias("click_time"),
        "uri",
        url_last_segment("uri").alias("page"),
        "number",
    )


def build_visitor_profiles(messages: DataFrame) -> DataFrame:
    """Return the click count and the latest element and content per email address and attribute label."""
    clicks_df = decode_topic(
        messages, TOPIC, "email string, attributes variant"
    ).filter(col("email").isNotNull())
    json_df = clicks_df.select(
        "email",
        "arrived_at",
        *POSITION_COLUMNS,
        to_json("attributes").alias("attributes"),
    )
    latest = max_by(
        struct("element", "content"), struct("arrived_at", *POSITION_COLUMNS)
    )
    return (
        decode_keyed_rows(
            json_df, "attributes", "element string, content string", "label"
        )
        .groupBy("email", "label")
        .agg(count("*").alias("clicks"), latest.alias("latest"))
        .select("email", "label", "clicks", "latest.*")
    )
