"""Moving average, volatility and volume over sliding windows of parsed ticks.

Late data is handled in two ways. The watermarked jobs emit each window once, when it closes, and evict its state.
``start_running_metrics`` includes every tick regardless of lateness, so it may update any window.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    to_date,
    transform,
    try_divide,
    var_pop,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.dates import truncate_to_hour
from weirhouse.jobs.prices.ticks import stream_landed_ticks
from weirhouse.operators.combine import union_with_label
from weirhouse.sources.formats import PARQUET
from weirhouse.streaming.sinks import Stream, start_foreach_batch, start_file_sink
from weirhouse.streaming.windows import window_start, aggregate_by_window
from weirhouse.warehouse.stored import StoredTable
from weirhouse.warehouse.summaries import accumulate


class SlidingWindow(NamedTuple):
    """The duration and slide interval of a sliding window."""

    size: str
    slide: str


SHORT = SlidingWindow("15 minutes", "5 minutes")
LONG = SlidingWindow("1 hour", "10 minutes")
WINDOWS = {"15m": SHORT, "1h": LONG}
WATERMARK_DELAY = "5 minutes"

# Panes are tumbling windows of this duration. Every sliding window consists of a whole number of panes.
_PANE_DURATION = "5 minutes"

_PAIRED_SCHEMA = """
    window_start timestamp_ntz, window_15m_end timestamp_ntz, window_1h_end timestamp_ntz, ma_15m double, ma_1h double,
    volatility_15m double, volatility_1h double, volume_sum_15m bigint, volume_sum_1h bigint, symbol string
"""
_AVERAGE_SCHEMA = "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, ticks bigint, ma double"


def compute_paired_metrics(ticks: DataFrame) -> DataFrame:
    """Compute metrics for short and long windows with the same start, omitting pairs whose short window is empty.

    The short window is a prefix of the long one, so a single aggregation computes both. Joining two aggregations on
    window start would have no watermark to evict state by, so the join state would grow without bound.
    """
    short_size = expr(f"INTERVAL {SHORT.size}")
    in_short_window = col("tick_time") < window_start() + short_size
    short_price = when(in_short_window, col("price"))
    short_volume = when(in_short_window, col("volume"))
    metrics = {
        "ma_15m": avg(short_price),
        "ma_1h": avg("price"),
        "volatility_15m": stddev_samp(short_price),
        "volatility_1h": stddev_samp("price"),
        "volume_sum_15m": F.sum(short_volume),
        "volume_sum_1h": F.sum("volume"),
    }
    windowed = _aggregate_with_watermark(
        ticks, LONG, {**metrics, "has_short_tick": bool_or(in_short_window)}
    )
    return windowed.filter("has_short_tick").select(
        "symbol",
        "window_start",
        (col("window_start") + short_size).alias("window_15m_end"),
        col("window_end").alias("window_1h_end"),
        *metrics,
    )


def start_paired_metrics(
    spark: SparkSession, landing: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append metrics for closed 15-minute and one-hour windows of landed ticks as Parquet, partitioned by symbol.

    With ``every="1 minute"``, the query keeps running and polls for new files every minute.
    """
    metrics_df = compute_paired_metrics(stream_landed_ticks(spark, landing))
    # Even a hot symbol has only one row per ten minutes here, so one task per symbol avoids small files without skew.
    return start_file_sink(
        metrics_df.repartition("symbol"), folder, partition_by=["symbol"], every=every
    )


def read_paired_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the paired window metrics written so far."""
    metrics_df = PARQUET.read(spark, folder, _PAIRED_SCHEMA)
    # An empty-string partition value is read back as null, so restore it.
    return metrics_df.select(
        coalesce("symbol", lit("")).alias("symbol"), *metrics_df.drop("symbol").columns
    )


def start_closed_averages(
    ticks: Stream, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each symbol's 15-minute moving average once its window closes. Late ticks for that window are dropped."""
    averages = _aggregate_with_watermark(
        ticks, SHORT, {"ticks": count("*"), "ma": avg("price")}
    )
    return start_file_sink(averages, folder, every=every)


def read_closed_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the moving averages written so far."""
    return PARQUET.read(spark, folder, _AVERAGE_SCHEMA)


def start_running_metrics(
    ticks: Stream, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update price statistics per symbol and five-minute pane, including arbitrarily late ticks.

    A tick belongs to nine windows but only one pane, so only panes are stored; ``read_running_metrics`` merges them.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch_df.sparkSession, folder, partition_by="day")
        accumulate(
            table,
            _aggregate_panes(batch_df),
            lambda panes: _merge_pane_stats(panes, ["symbol", "pane_start", "day"]),
            batch_id,
        )

    return start_foreach_batch(
        ticks.select("symbol", "tick_time", "price", "volume"),
        folder,
        merge_batch,
        every=every,
    )


def read_running_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics for every non-empty short and long window, including windows that are still open.

    Each pane is shuffled once per day on which one of its windows starts, and exploded into windows after the shuffle.
    """
    first_day = to_date(expr(f"pane_start - INTERVAL {LONG.size}"))
    start_days = explode(array_distinct(array(first_day, "day")))
    panes = (
        StoredTable(spark, folder)
        .read()
        .withColumn("day", start_days)
        .repartition("symbol", "day")
    )

    def roll_up_panes(spec: SlidingWindow) -> DataFrame:
        windowed = panes.withColumn(
            "window", explode(_assign_sliding_windows("pane_start", spec))
        )
        return _merge_pane_stats(
            windowed.filter(to_date("window.start") == col("day")),
            ["symbol", "day", "window"],
        )

    return union_with_label(
        "window_size", {label: roll_up_panes(spec) for label, spec in WINDOWS.items()}
    ).select(
        "symbol",
        "window_size",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "ticks",
        col("mean").alias("ma"),
        when(col("prices") > 1, sqrt(col("squares") / (col("prices") - 1))).alias(
            "volatility"
        ),
        "volume_sum",
    )


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """Return an OHLCV bar for each symbol and hour that has ticks, along with the previous non-null close.

    Ticks with a null price still count towards volume.
    """
    sort_key = when(col("price").isNotNull(), struct("tick_time", "tick_id"))
    bars = (
        ticks.dropna(subset=["tick_time"])
        .groupBy("symbol", truncate_to_hour("tick_time").alias("bar_start"))
        .agg(
            min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", sort_key).alias("close"),
            F.sum("volume").alias("volume"),
        )
    )
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy("bar_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bars.withColumn(
        "previous_close", last("close", ignorenulls=True).over(preceding_window)
    )


def _assign_sliding_windows(time_col: str, spec: SlidingWindow) -> Column:
    """Return the sliding windows containing a timestamp. Unlike ``F.window``, exploding them preserves partitioning."""
    size, slide = (
        expr(f"INTERVAL {duration}").cast("interval second") for duration in spec
    )
    midnight = to_date(time_col).cast("timestamp_ntz")
    latest_start = (
        midnight + call_function("div", col(time_col) - midnight, slide) * slide
    )
    offsets = sequence(lit(0), call_function("div", size, slide) - 1)
    starts = transform(offsets, lambda offset: latest_start - offset * slide)
    return transform(
        starts, lambda start: struct(start.alias("start"), (start + size).alias("end"))
    )


def _aggregate_with_watermark(
    ticks: DataFrame, spec: SlidingWindow, aggregates: Mapping[str, Column]
) -> DataFrame:
    size, slide = spec
    return aggregate_by_window(
        ticks,
        "tick_time",
        aggregates,
        size=size,
        slide=slide,
        lateness=WATERMARK_DELAY,
        keys=["symbol"],
    )


def _aggregate_panes(ticks: DataFrame) -> DataFrame:
    """Compute tick and price counts, mean price, sum of squared deviations and total volume per symbol and pane."""
    return (
        ticks.groupBy(
            "symbol", window("tick_time", _PANE_DURATION)["start"].alias("pane_start")
        )
        .agg(
            count("*").alias("ticks"),
            count("price").alias("prices"),
            _stabilize_mean(avg("price"), F.min("price"), F.max("price")).alias("mean"),
            (var_pop("price") * count("price")).alias("squares"),
            F.sum("volume").alias("volume_sum"),
        )
        .withColumn("day", to_date("pane_start"))
    )


def _merge_pane_stats(panes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge pane statistics by ``keys`` (at most 12 panes per group), as if computed directly from their ticks.

    Squared deviations are recentred on the combined mean (parallel variance algorithm). Deriving them from sums of
    squared prices would cause catastrophic cancellation when prices are high and nearly constant.
    """
    group_window = Window.partitionBy(*keys)
    weighted_mean = try_divide(
        F.sum(col("mean") * col("prices")).over(group_window),
        F.sum("prices").over(group_window),
    )
    combined_mean = _stabilize_mean(
        weighted_mean,
        F.min("mean").over(group_window),
        F.max("mean").over(group_window),
    )
    squared_deviations = (
        col("squares") + col("prices") * (col("mean") - col("common_mean")) ** 2
    )
    return (
        panes.withColumn("common_mean", combined_mean)
        .groupBy(*keys)
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum("prices").alias("prices"),
            F.max("common_mean").alias("mean"),
            F.sum(squared_deviations).alias("squares"),
            F.sum("volume_sum").alias("volume_sum"),
        )
    )


def _stabilize_mean(mean: Column, min_value: Column, max_value: Column) -> Column:
    """Use the exact value when min equals max, so rounding error cannot give a constant price non-zero volatility."""
    return when(min_value == max_value, min_value).otherwise(mean)
