"""Parse, enrich and aggregate air-quality readings, which arrive as JSON objects with string values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, from_json, to_date, upper
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.parsing import parse_as
from weirhouse.sources.formats import JSON_LINES
from weirhouse.streaming.sinks import Stream, start_file_sink
from weirhouse.streaming.topics import (
    POSITION_COLUMNS,
    decode_topic,
    encode_messages,
    read_published,
)
from weirhouse.streaming.windows import aggregate_by_window

TOPIC = "air_quality"
COUNTS_TOPIC = "air_quality_counts"

# Maps each reading field to the type its string value is parsed as.
READING_FIELDS = {
    "location_id": "string",
    "location_name": "string",
    "parameter_of_AQI": "string",
    "value_of_AQI": "double",
    "unit": "string",
    "datetimeUtc": "string",
    "datetimeLocal": "string",
    "timezone": "string",
    "latitude": "double",
    "longitude": "double",
    "country_iso": "string",
    "isMobile": "boolean",
    "isMonitor": "boolean",
    "owner_name": "string",
    "provider": "string",
}


def enrich_readings(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages into typed readings with lowercase column names, and add derived columns.

    ``value_in_fahrenheit`` is computed for every parameter but is only meaningful for temperatures.
    """
    readings = decode_topic(
        messages, TOPIC, ", ".join(f"{name} string" for name in READING_FIELDS)
    ).filter("is_object")
    typed_columns = [
        parse_as(name, data_type).alias(name.lower())
        for name, data_type in READING_FIELDS.items()
    ]
    return readings.select(*POSITION_COLUMNS, *typed_columns).withColumns(
        {
            "parameter_uppercase": upper("parameter_of_aqi"),
            "value_in_fahrenheit": col("value_of_aqi") * 1.8 + 32,
        }
    )


def start_enriching(
    messages: Stream,
    folder: str,
    rows_per_file: int = 100_000,
    every: str | None = None,
) -> StreamingQuery:
    """Write each typed, enriched air-quality reading once to JSON files of at most ``rows_per_file`` rows."""
    json_format = JSON_LINES.with_options(maxRecordsPerFile=rows_per_file)
    return start_file_sink(enrich_readings(messages), folder, json_format, every=every)


def read_enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the enriched readings written so far."""
    fields_ddl = ", ".join(
        f"{name.lower()} {data_type}" for name, data_type in READING_FIELDS.items()
    )
    schema = f"partition_no int, msg_offset bigint, {fields_ddl}, parameter_uppercase string, value_in_fahrenheit double"
    return JSON_LINES.read(spark, folder, schema, strict=True)


def compute_daily_levels(readings: DataFrame) -> DataFrame:
    """Deduplicate measurements and compute their count, mean and peak per location, parameter, unit and UTC day."""
    series_keys = ["location_id", "parameter_of_aqi", "unit"]
    measurements = readings.select(
        *series_keys,
        parse_as("datetimeutc", "timestamp_ntz").alias("measured_at"),
        "value_of_aqi",
    )
    return (
        measurements.dropna(subset=["measured_at", "value_of_aqi"])
        .distinct()
        .groupBy(*series_keys, to_date("measured_at").alias("measured_on"))
        .agg(
            count("*").alias("measurements"),
            avg("value_of_aqi").alias("mean_value"),
            F.max("value_of_aqi").alias("peak_value"),
        )
    )


def count_readings_per_minute(messages: DataFrame) -> DataFrame:
    """Count readings in one-minute tumbling windows of arrival time. Streams use a five-second watermark."""
    readings = decode_topic(messages, TOPIC, "struct<>").filter("is_object")
    counts = aggregate_by_window(
        readings,
        "arrived_at",
        {"record_count": count("*")},
        size="1 minute",
        lateness="5 seconds",
    )
    return counts.select("window_end", "record_count")


def start_minute_counts(
    messages: Stream, folder: str, every: str | None = None
) -> StreamingQuery:
    """Publish the air-quality reading count of each finalized one-minute window as a JSON message."""
    counts = count_readings_per_minute(messages)
    field_mapping = {name: name for name in counts.columns}
    count_messages = encode_messages(
        counts, COUNTS_TOPIC, field_mapping, key="window_end", partitions=1
    )
    return start_file_sink(count_messages, folder, every=every)


def read_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published messages and decode the per-minute counts."""
    parsed_value = from_json(
        "msg_value", "window_end timestamp_ntz, record_count bigint"
    )
    return (
        read_published(spark, folder)
        .select(parsed_value.alias("count"))
        .select("count.*")
    )
