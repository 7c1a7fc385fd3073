"""Price tick ingestion: publish ticks as messages, land them as hourly CSV partitions, and parse their types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, make_timestamp_ntz, replace
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.columns import as_struct_type
from weirhouse.functions.parsing import parse_as
from weirhouse.operators.ordering import backfill
from weirhouse.sources.formats import CSV, PARQUET
from weirhouse.sources.layout import rebalance_by, with_time_partitions
from weirhouse.streaming.sinks import Stream, start_file_sink
from weirhouse.streaming.topics import encode_messages, read_published, send_messages

TOPIC = "price_ticks"
RAW_TICK_SCHEMA = """
    tick_id bigint, symbol string, price double, price_change double,
    change_percent string, volume string, tick_time string
"""
CLEAN_TICK_SCHEMA = """
    tick_id bigint, symbol string, price double, price_change double,
    change_percent double, volume bigint, tick_time timestamp_ntz, landed_hour timestamp_ntz
"""

# Maps tick message fields to column names.
MESSAGE_FIELDS = {
    "symbol": "symbol",
    "price": "price",
    "change": "price_change",
    "percent_change": "change_percent",
    "volume": "volume",
    "timestamp": "tick_time",
}
_MESSAGE_SCHEMA = "symbol string, price double, change double, percent_change string, volume string, timestamp string"
_HOUR_PARTITION_COLUMNS = ["year", "month", "day", "hour"]


def publish_ticks(raw_ticks: DataFrame, destination: str, partitions: int = 3) -> None:
    """Publish unvalidated price ticks as JSON messages keyed by symbol, with ``tick_id`` as a header.

    The destination is a message folder or ``kafka://SERVERS``.
    """
    messages = encode_messages(
        raw_ticks,
        TOPIC,
        MESSAGE_FIELDS,
        key="symbol",
        partitions=partitions,
        headers=("tick_id",),
    )
    send_messages(messages, destination)


def read_published_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published messages and add the raw tick columns decoded from each payload."""
    messages = read_published(spark, folder, {"tick_id": "bigint"})
    tick_columns = (
        col("tick")[field].alias(column) for field, column in MESSAGE_FIELDS.items()
    )
    return messages.withColumn("tick", from_json("msg_value", _MESSAGE_SCHEMA)).select(
        *messages.columns, *tick_columns
    )


def start_landing(
    raw_ticks: Stream,
    landing: str,
    rows_per_file: int = 100_000,
    every: str | None = None,
) -> StreamingQuery:
    """Stream ticks to CSV files of at most ``rows_per_file`` rows, partitioned by the hour of ``landed_at``."""
    ticks = with_time_partitions(
        raw_ticks, "landed_at", _HOUR_PARTITION_COLUMNS
    ).select(*as_struct_type(RAW_TICK_SCHEMA).names, *_HOUR_PARTITION_COLUMNS)
    csv_format = CSV.with_options(maxRecordsPerFile=rows_per_file)
    return start_file_sink(
        rebalance_by(ticks, *_HOUR_PARTITION_COLUMNS),
        landing,
        csv_format,
        partition_by=_HOUR_PARTITION_COLUMNS,
        every=every,
    )


def stream_landed_ticks(spark: SparkSession, landing: str) -> Stream:
    """Read the landed files as a stream of typed ticks, deriving ``landed_hour`` from the partition columns."""
    partition_schema = ", ".join(f"{name} int" for name in _HOUR_PARTITION_COLUMNS)
    raw_ticks = CSV.read_stream(
        spark, landing, f"{RAW_TICK_SCHEMA}, {partition_schema}"
    )
    landed_hour = make_timestamp_ntz(*_HOUR_PARTITION_COLUMNS, lit(0), lit(0))
    return (
        parse_ticks(raw_ticks)
        .withColumn("landed_hour", landed_hour)
        .drop(*_HOUR_PARTITION_COLUMNS)
    )


def start_cleaning(
    spark: SparkSession, landing: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Process each landed file once and append the typed ticks to a Parquet folder."""
    return start_file_sink(stream_landed_ticks(spark, landing), folder, every=every)


def read_cleaned_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed ticks written so far."""
    return PARQUET.read(spark, folder, CLEAN_TICK_SCHEMA)


def parse_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Parse string columns into their target types. Unparseable values become null; no rows are dropped."""
    return raw_ticks.withColumns(
        {
            "change_percent": parse_as(replace("change_percent", lit("%")), "double"),
            "volume": parse_as("volume", "bigint"),
            "tick_time": parse_as("tick_time", "timestamp_ntz"),
        }
    )


def fill_price_gaps(raw_ticks: DataFrame) -> DataFrame:
    """Drop ticks without a valid timestamp and add ``filled_price``, backfilled from the symbol's next known price."""
    ticks = (
        parse_ticks(raw_ticks)
        .select("tick_id", "symbol", "tick_time", "price")
        .dropna(subset=["tick_time"])
    )
    return backfill(
        ticks, "price", "filled_price", ["symbol"], ["tick_time", "tick_id"]
    )
