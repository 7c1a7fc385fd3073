"""Queries that run the price jobs on ``topic_messages``, ``price_ticks`` and ``landed_files`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.columns import as_struct_type
from weirhouse.jobs.landing_area import landed_files
from weirhouse.jobs.prices import bars, coins, tick_metrics, ticks
from weirhouse.plans.workspace import new_run_dir
from weirhouse.sources.tables import read_table, stream_table
from weirhouse.streaming.topics import POSITION_COLUMNS


def stock_bars_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the price bars in date partitions and read them back."""
    landing_dir = _land_bars(spark, data_dir, new_run_dir(spark, "bars"))
    columns = as_struct_type(bars.BAR_SCHEMA).names
    return bars.read_landed_bars(spark, landing_dir).select(
        *POSITION_COLUMNS, "year", "month", "day", *columns
    )


def stock_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed bar with the daily metrics for its batch date, symbol and date."""
    run_dir = new_run_dir(spark, "bars")
    landing_dir = _land_bars(spark, data_dir, run_dir)
    metrics_dir = f"{run_dir}/metrics"
    run_dates = bars.store_daily_metrics(
        spark,
        landing_dir,
        metrics_dir,
        list(bars.get_latest_delivery_by_date(spark, landing_dir)),
    )
    metrics_df = bars.read_daily_metrics(spark, metrics_dir, run_dates, in_bulk=True)
    return metrics_df.select(
        *POSITION_COLUMNS, "run_date", "symbol", "date", *bars.METRICS
    )


def stock_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the daily prices warehouse table."""
    return bars.run_price_job(
        _read_topic_messages(spark, data_dir), new_run_dir(spark, "bars")
    )


def stock_tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each tick as a message and return the messages with their decoded fields."""
    run_dir = new_run_dir(spark, "tick-messages")
    ticks.publish_ticks(read_table(spark, data_dir, "price_ticks"), run_dir)
    return ticks.read_published_ticks(spark, run_dir).select(
        "tick_id",
        "topic",
        "msg_key",
        "msg_value",
        "price",
        "price_change",
        "change_percent",
        "volume",
        "tick_time",
    )


def stock_tick_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks from their hourly CSV partitions and return them with parsed column types."""
    run_dir = new_run_dir(spark, "ticks")
    landing_dir = _land_ticks(spark, data_dir, run_dir)
    cleaned_dir = f"{run_dir}/cleaned"
    ticks.start_cleaning(spark, landing_dir, cleaned_dir).awaitTermination()
    return ticks.read_cleaned_ticks(spark, cleaned_dir)


def stock_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's metrics for closed 15-minute and one-hour windows, paired by window start."""
    run_dir = new_run_dir(spark, "ticks")
    landing_dir = _land_ticks(spark, data_dir, run_dir)
    metrics_dir = f"{run_dir}/metrics"
    tick_metrics.start_paired_metrics(
        spark, landing_dir, metrics_dir
    ).awaitTermination()
    return tick_metrics.read_paired_metrics(spark, metrics_dir)


def stock_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current metrics for every sliding window, including late ticks."""
    run_dir = new_run_dir(spark, "tick-panes")
    tick_stream = ticks.parse_ticks(stream_table(spark, data_dir, "price_ticks"))
    tick_metrics.start_running_metrics(tick_stream, run_dir).awaitTermination()
    return tick_metrics.read_running_metrics(spark, run_dir)


def stock_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into one OHLCV bar per symbol and hour."""
    return tick_metrics.hourly_bars(
        ticks.parse_ticks(read_table(spark, data_dir, "price_ticks"))
    )


def price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing prices in each symbol's series with the next non-null price."""
    return ticks.fill_price_gaps(read_table(spark, data_dir, "price_ticks"))


def coin_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the top ten coins by market cap from each snapshot and return the history table."""
    run_dir = new_run_dir(spark, "coins")
    coins.load_snapshots(landed_files(spark, data_dir, "coins"), run_dir)
    return coins.get_coin_history_table(spark, run_dir).read()


def _read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _land_bars(spark: SparkSession, data_dir: str, run_dir: str) -> str:
    landing_dir = f"{run_dir}/landing"
    bars.start_landing(
        _read_topic_messages(spark, data_dir), landing_dir, f"{run_dir}/rejects"
    ).awaitTermination()
    return landing_dir


def _land_ticks(spark: SparkSession, data_dir: str, run_dir: str) -> str:
    landing_dir = f"{run_dir}/landing"
    ticks.start_landing(
        stream_table(spark, data_dir, "price_ticks"), landing_dir
    ).awaitTermination()
    return landing_dir
