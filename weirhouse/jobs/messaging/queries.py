"""Queries that run the messaging jobs on the ``topic_messages`` and ``landed_files`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.jobs.landing_area import landed_files
from weirhouse.jobs.messaging import archive, bike_feeds, clicks, consumers, purchases
from weirhouse.plans.workspace import new_run_dir
from weirhouse.sources.tables import read_table, stream_table


def purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every purchase message: accepted, or the reason it was quarantined."""
    run_dir = new_run_dir(spark, "purchases")
    purchases.start_quarantine(
        _read_topic_messages(spark, data_dir), run_dir
    ).awaitTermination()
    return purchases.read_purchase_statuses(spark, run_dir)


def purchase_drift_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the purchases quarantined only because of schema drift from ``amount`` to ``amount_pennies``."""
    run_dir = new_run_dir(spark, "purchases")
    purchases.start_quarantine(
        _read_topic_messages(spark, data_dir), run_dir
    ).awaitTermination()
    return purchases.recovered_purchases(spark, run_dir)


def purchase_high_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of the derived stream of purchases with an amount above 20."""
    run_dir = new_run_dir(spark, "purchases")
    purchases.start_high_value(
        _read_topic_messages(spark, data_dir), run_dir
    ).awaitTermination()
    return purchases.read_high_value_purchases(spark, run_dir)


def click_avro_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the clicks as Avro and read them back with one row per attribute."""
    run_dir = new_run_dir(spark, "clicks")
    messages = read_table(spark, data_dir, "topic_messages")
    clicks.archive_clicks(messages, f"{run_dir}/archive", f"{run_dir}/rejects")
    return clicks.read_click_attributes(spark, f"{run_dir}/archive")


def click_visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of every click attribute for each visitor."""
    return clicks.build_visitor_profiles(read_table(spark, data_dir, "topic_messages"))


def bike_feed_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route both bike-share feeds to their topics and return the station messages."""
    return bike_feeds.route_feeds(
        landed_files(spark, data_dir, "bike_feeds"), new_run_dir(spark, "stations")
    )


def bike_station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest information and status for each station."""
    return bike_feeds.station_availability(landed_files(spark, data_dir, "bike_feeds"))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the purchase topic from offset 98 in partition 0 and from the earliest offset in the other partitions."""
    run_dir = new_run_dir(spark, "replay")
    messages = stream_table(spark, data_dir, "topic_messages")
    consumers.start_replay(
        messages, purchases.TOPIC, {0: 98}, run_dir
    ).awaitTermination()
    return consumers.read_replayed_messages(spark, run_dir)


def topic_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all topics to the end and return the committed offsets."""
    run_dir = new_run_dir(spark, "progress")
    consumers.run_progress_tracker(
        stream_table(spark, data_dir, "topic_messages"), run_dir
    )
    return consumers.get_offsets_table(spark, run_dir).read()


def topic_hourly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all messages, partitioned by topic and hour, and read them back."""
    run_dir = new_run_dir(spark, "message-archive")
    archive.start_archiving(
        stream_table(spark, data_dir, "topic_messages"), run_dir
    ).awaitTermination()
    return archive.read_archive(spark, run_dir)


def topic_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per topic: the JSON fields, their types and when each was first and last seen."""
    return archive.field_history(read_table(spark, data_dir, "topic_messages"))


def _read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")
