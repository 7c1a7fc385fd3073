"""Convert raw JSON Lines trip messages into refined CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirhouse.filesystem import FileSystem
from weirhouse.sources.formats import CSV, JSON_LINES
from weirhouse.streaming.json_inbox import get_batch_dir_name, start_json_inbox

TRIP_SCHEMA = """
    trip_id string, vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    passenger_count int, trip_distance double,
    pickup_borough string, pickup_location string, dropoff_borough string, dropoff_location string,
    payment_type string, rate_code string, trip_type string,
    fare_amount double, tip_amount double, tolls_amount double, total_amount double,
    congestion_surcharge double, airport_fee double, event_time timestamp_ntz
"""

REFINED_PATTERN = "run-*"

# Violation condition for each data quality rule. Violating trips are reported but kept, since they were charged.
TRIP_VIOLATION_CONDITIONS = {
    "vendor_known": "vendor_id IS NULL",
    "places_known": "pickup_location IS NULL OR dropoff_location IS NULL",
    "ends_after_start": "dropoff_datetime < pickup_datetime",
    "distance_positive": "trip_distance <= 0",
    "amount_not_negative": "total_amount < 0",
    "sent_within_a_day": "event_time > dropoff_datetime + INTERVAL 1 DAY",
}


def land_trips(trips: DataFrame, raw: str) -> None:
    """Append a batch of trip messages to the raw folder as JSON Lines files."""
    JSON_LINES.write(trips, raw, mode="append")


def start_refining(
    spark: SparkSession, raw: str, refined: str, errors: str, every: str | None = None
) -> StreamingQuery:
    """Convert each new raw trip file to refined CSV exactly once, quarantining malformed lines in ``errors``."""

    def write_batch(trips: DataFrame, batch_id: int) -> None:
        CSV.write(trips, f"{refined}/{get_batch_dir_name(batch_id)}")

    return start_json_inbox(
        spark, raw, TRIP_SCHEMA, write_batch, folder=refined, errors=errors, every=every
    )


def read_refined_trips(
    spark: SparkSession, refined: str, pattern: str = REFINED_PATTERN
) -> DataFrame:
    """Read trips from the refined files or folders whose names match a glob pattern."""
    matching_names = FileSystem(spark, refined).glob(refined, pattern)
    if not matching_names:
        raise FileNotFoundError(f"Nothing in {refined} matches {pattern}.")
    return CSV.read(
        spark,
        [f"{refined}/{name}" for name in matching_names],
        TRIP_SCHEMA,
        strict=True,
    )
