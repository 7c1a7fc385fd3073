"""Split bike-share feed documents into one message per station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    from_json,
    posexplode,
    to_json,
    when,
)

from weirhouse.operators.dedup import keep_last_per_key
from weirhouse.operators.json_decoding import (
    decode_object,
    is_json_object,
    get_variant_value,
)
from weirhouse.sources.files import WholeFiles
from weirhouse.sources.formats import PARQUET

INFORMATION_TOPIC = "bikes_station_information"
STATUS_TOPIC = "bikes_station_status"

# Maps each feed's path prefix to the topic for its station messages.
FEED_TOPICS = {
    "bike_feeds/information/": INFORMATION_TOPIC,
    "bike_feeds/status/": STATUS_TOPIC,
}


def build_station_messages(files: WholeFiles) -> DataFrame:
    """Explode each feed's ``data.stations`` array into one message per element, preserving all its fields."""
    topic = coalesce(
        *(
            when(col("file_path").startswith(prefix), name)
            for prefix, name in FEED_TOPICS.items()
        )
    )
    feeds_df = files.withColumn("topic", topic).filter(col("topic").isNotNull())
    # Variants do not preserve number formatting, so objects are forwarded as their original JSON text.
    raw_stations = from_json("file_text", "data struct<stations: array<string>>")[
        "data"
    ]["stations"]
    stations_df = (
        decode_object(feeds_df, "file_text", "data struct<stations: array<variant>>")
        .withColumns({"value": col("data.stations"), "text": raw_stations})
        .filter(col("value").isNotNull())
        .select(
            "*", posexplode(arrays_zip("value", "text")).alias("station_no", "station")
        )
    )
    value = col("station.value")
    return stations_df.select(
        *files.drop("file_text").columns,
        "station_no",
        "topic",
        get_variant_value(value, "$.station_id", "string").alias("station_id"),
        coalesce(
            when(is_json_object(value), col("station.text")), to_json(value)
        ).alias("msg_value"),
    )


def route_feeds(files: WholeFiles, folder: str) -> DataFrame:
    """Write the station messages of each bike-share feed, partitioned by topic, and return them."""
    return PARQUET.store(
        build_station_messages(files.select("file_path", "file_text")),
        folder,
        partition_by=["topic"],
    )


def station_availability(files: WholeFiles) -> DataFrame:
    """Return each bike station's name, capacity and available bikes and docks from its latest record in each feed."""
    keyed_df = build_station_messages(files).filter(col("station_id").isNotNull())
    latest_df = keep_last_per_key(
        keyed_df, ["topic", "station_id"], ["landed_at", "file_path", "station_no"]
    )
    schema = (
        "name string, capacity int, num_bikes_available int, num_docks_available int"
    )

    def get_topic_value(topic: str, column: str) -> Column:
        return F.max(when(col("topic") == topic, col(column)))

    return (
        decode_object(latest_df, "msg_value", schema)
        .groupBy("station_id")
        .agg(
            get_topic_value(INFORMATION_TOPIC, "name").alias("name"),
            get_topic_value(INFORMATION_TOPIC, "capacity").alias("capacity"),
            get_topic_value(STATUS_TOPIC, "num_bikes_available").alias("free_bikes"),
            get_topic_value(STATUS_TOPIC, "num_docks_available").alias("free_docks"),
            get_topic_value(STATUS_TOPIC, "landed_at").alias("status_at"),
        )
    )
