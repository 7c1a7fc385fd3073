"""Sensor queries that run on the ``topic_messages`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.jobs.sensors import air_quality, logs
from weirhouse.plans.workspace import new_run_dir
from weirhouse.sources.tables import read_table, stream_table


def air_quality_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed and enriched readings, without the two datetime string columns."""
    run_dir = new_run_dir(spark, "readings")
    air_quality.start_enriching(
        _read_topic_messages(spark, data_dir), run_dir
    ).awaitTermination()
    return air_quality.read_enriched_readings(spark, run_dir).drop(
        "datetimeutc", "datetimelocal"
    )


def air_quality_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published reading count for each closed one-minute window."""
    run_dir = new_run_dir(spark, "reading-counts")
    air_quality.start_minute_counts(
        _read_topic_messages(spark, data_dir), run_dir
    ).awaitTermination()
    return air_quality.read_minute_counts(spark, run_dir)


def air_quality_daily_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean and peak for each parameter and location."""
    messages = read_table(spark, data_dir, "topic_messages")
    return air_quality.compute_daily_levels(air_quality.enrich_readings(messages))


def log_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log decoder and return the stored table of decoded records."""
    run_dir = new_run_dir(spark, "sensor-log")
    logs.run_log_decoder(stream_table(spark, data_dir, "topic_messages"), run_dir)
    return logs.get_log_table(spark, run_dir).read()


def log_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest log entries with the window end and record count parsed from their text."""
    return logs.recent_counts(
        logs.decode_payloads(read_table(spark, data_dir, "topic_messages"))
    )


def log_binned_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics of the logged record counts in five-minute bins."""
    return logs.binned_counts(
        logs.decode_payloads(read_table(spark, data_dir, "topic_messages"))
    )


def _read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")
