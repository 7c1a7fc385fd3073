"""Batch price job: land bar messages by date, compute daily metrics and upsert them into a warehouse table.

The run date is the ``batch_date`` of the bars. Each source batch resends recent trading days, possibly with revisions,
so the latest batch containing a trading day takes precedence. A delivery is one micro-batch of the landing stream.
"""

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from weirhouse.filesystem import FileSystem
from weirhouse.operators.combine import join_skewed
from weirhouse.operators.dedup import keep_last_per_key
from weirhouse.plans.workspace import cached, materialise, temporary_steps
from weirhouse.sources.formats import CSV, PARQUET
from weirhouse.sources.layout import (
    encode_partition_value,
    decode_partition_value,
    rebalance_by,
    with_time_partitions,
)
from weirhouse.sources.small_folders import (
    read_small_partitions,
    write_small_partitions,
)
from weirhouse.streaming.sinks import Stream, start_foreach_batch
from weirhouse.streaming.topics import POSITION_COLUMNS, decode_topic
from weirhouse.warehouse.edits import upsert_rows
from weirhouse.warehouse.stored import StoredTable

log = logging.getLogger(__name__)

TOPIC = "stock_bars"
BAR_SCHEMA = """
    symbol string, date date, open double, high double, low double, close double, volume bigint,
    batch_id string, batch_date date
"""
METRICS = [
    "daily_open",
    "daily_high",
    "daily_low",
    "daily_close",
    "daily_volume",
    "daily_change",
]

_LANDED_SCHEMA = (
    f"partition_no int, msg_offset bigint, arrived_at timestamp_ntz, {BAR_SCHEMA}"
)
_METRICS_SCHEMA = f"""
    {_LANDED_SCHEMA}, daily_open double, daily_high double, daily_low double, daily_close double,
    daily_volume bigint, daily_change double, run_date date
"""
_DAY_PARTITION_COLUMNS = ["year", "month", "day"]
_METRICS_PARTITION_COLUMNS = ["run_date", "symbol"]


def start_landing(
    messages: Stream, landing: str, rejects: str, every: str | None = None
) -> StreamingQuery:
    """Land price bar messages as CSV partitioned by batch date, and append invalid messages to a rejects table.

    Each micro-batch writes its own ``delivery`` subpartition of a date, so a replay overwrites only its own output.
    """
    rejects_table = StoredTable(messages.sparkSession, rejects)
    is_valid = (
        col("symbol").isNotNull()
        & col("date").isNotNull()
        & col("batch_date").isNotNull()
    )

    def write_batch(df: DataFrame, delivery_id: int) -> None:
        with cached(df):
            bars = with_time_partitions(
                df.filter(is_valid).drop("msg_value"),
                "batch_date",
                _DAY_PARTITION_COLUMNS,
            )
            rebalanced = rebalance_by(bars, *_DAY_PARTITION_COLUMNS).withColumn(
                "delivery", lit(delivery_id)
            )
            CSV.replace_folders(
                rebalanced, landing, [*_DAY_PARTITION_COLUMNS, "delivery"]
            )
            if num_rejected := rejects_table.append(
                df.filter(~is_valid).select(*POSITION_COLUMNS, "msg_value"), delivery_id
            ):
                log.warning(
                    "%d unusable bar messages were set aside in %s.",
                    num_rejected,
                    rejects,
                )

    decoded = (
        decode_topic(messages, TOPIC, BAR_SCHEMA)
        .withColumn("msg_value", when(~is_valid, col("msg_value")))
        .drop("topic", "msg_key", "is_object")
    )
    return start_foreach_batch(decoded, landing, write_batch, every=every)


def read_landed_bars(spark: SparkSession, landing: str) -> DataFrame:
    """Read all landed bars, including the ``year``, ``month`` and ``day`` partition columns."""
    return CSV.read(
        spark, landing, f"{_LANDED_SCHEMA}, year int, month int, day int", strict=True
    ).drop("delivery")


def get_latest_delivery_by_date(
    spark: SparkSession, landing: str
) -> dict[dt.date, int]:
    """Return the latest delivery ID for each run date that has landed bars."""
    latest_by_date = {}
    for folder in FileSystem(spark, landing).glob(
        landing, "year=*/month=*/day=*/delivery=*"
    ):
        year, month, day, delivery_id = (
            int(segment.partition("=")[2]) for segment in folder.split("/")
        )
        run_date = dt.date(year, month, day)
        latest_by_date[run_date] = max(
            delivery_id, latest_by_date.get(run_date, delivery_id)
        )
    return latest_by_date


def with_daily_metrics(bars: DataFrame) -> DataFrame:
    """Add the daily open, high, low, close, volume and percent change per batch date, symbol and date to each bar.

    Aggregates and joins back instead of using a window function, so a skewed symbol is not sorted in a single task.
    """
    group_keys = ["batch_date", "symbol", "date"]
    arrival_order = struct("arrived_at", *POSITION_COLUMNS)
    daily_metrics = bars.groupBy(*group_keys).agg(
        min_by("open", arrival_order).alias("daily_open"),
        F.max("high").alias("daily_high"),
        F.min("low").alias("daily_low"),
        max_by("close", arrival_order).alias("daily_close"),
        F.sum("volume").alias("daily_volume"),
    )
    pct_change = try_divide(col("daily_close") - col("daily_open"), "daily_open") * 100
    return join_skewed(
        bars, daily_metrics.withColumn("daily_change", pct_change), group_keys
    )


@temporary_steps()
def store_daily_metrics(
    spark: SparkSession, landing: str, metrics: str, run_dates: Sequence[dt.date]
) -> list[dt.date]:
    """Write the landed bars for ``run_dates`` with their daily metrics, and return the dates that had data.

    All dates are staged in a single write, partitioned by run date and symbol. Each date is then published with a
    directory rename, and any previous output for it is kept under ``_replaced``. Other dates are left unchanged.
    """
    latest_deliveries = get_latest_delivery_by_date(spark, landing)
    for run_date in sorted(set(run_dates) - latest_deliveries.keys()):
        log.warning("No bars have landed for the run date %s.", run_date)
    dates_with_data = sorted(latest_deliveries.keys() & run_dates)
    if not dates_with_data:
        return []

    input_paths = [
        f"{landing}/year={day.year:04}/month={day.month:02}/day={day.day:02}"
        for day in dates_with_data
    ]
    bars = materialise(
        CSV.read(
            spark, input_paths, _LANDED_SCHEMA, strict=True, recursiveFileLookup=True
        ),
        "bars",
    )
    metrics_df = with_daily_metrics(bars).withColumns(
        {"run_date": col("batch_date"), "symbol": encode_partition_value("symbol")}
    )
    fs = FileSystem(spark, metrics)
    attempt_id = uuid.uuid4().hex
    staging_dir = f"{metrics}/_draft-{attempt_id}"
    try:
        write_small_partitions(metrics_df, staging_dir, _METRICS_PARTITION_COLUMNS)
        for name in map(_run_partition_name, dates_with_data):
            _publish_staged_output(
                fs,
                f"{staging_dir}/{name}",
                f"{metrics}/{name}",
                f"{metrics}/_replaced/{attempt_id}/{name}",
            )
    finally:
        fs.remove(staging_dir)
    return dates_with_data


def read_daily_metrics(
    spark: SparkSession,
    metrics: str,
    run_dates: Sequence[dt.date],
    *,
    in_bulk: bool = False,
) -> DataFrame:
    """Read the bars and metrics for ``run_dates``. Raise ``FileNotFoundError`` if any output is missing or incomplete.

    By default, filters on ``symbol`` benefit from partition pruning. ``in_bulk`` reads the same files without pruning,
    but lists them on the executors, which is much faster when all symbols are needed.
    """
    partition_names = [_run_partition_name(run_date) for run_date in run_dates]
    partition_dirs = [f"{metrics}/{name}" for name in partition_names]
    fs = FileSystem(spark, metrics)
    if incomplete_dirs := [
        folder for folder in partition_dirs if not fs.exists(f"{folder}/_SUCCESS")
    ]:
        raise FileNotFoundError(
            f"There are no finished metrics in {', '.join(incomplete_dirs)}."
        )
    if in_bulk:
        metrics_df = read_small_partitions(
            spark, metrics, partition_names, _METRICS_SCHEMA, _METRICS_PARTITION_COLUMNS
        )
    else:
        metrics_df = PARQUET.read(
            spark, partition_dirs, _METRICS_SCHEMA, basePath=metrics
        )
    return metrics_df.withColumn("symbol", decode_partition_value("symbol"))


def load_daily_prices(
    metrics: DataFrame, table: StoredTable, delivery_id: int | None = None
) -> None:
    """Upsert metrics from any run dates by symbol and date. Idempotent, even when an older load is replayed."""
    keys = ["symbol", "date"]
    updates = metrics.select(
        *keys, *METRICS, col("run_date").cast("timestamp_ntz").alias("last_updated")
    )
    upsert_rows(
        table,
        keep_last_per_key(updates, keys, ["last_updated"]),
        keys,
        version="last_updated",
        batch=delivery_id,
    )


def run_price_job(
    messages: Stream, folder: str, run_dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """Land pending price bars, compute and upsert their daily metrics, and return the daily prices table.

    Without ``run_dates``, the job runs incrementally on the dates with new deliveries since the last incremental run.
    """
    spark = messages.sparkSession
    landing = f"{folder}/landing"
    metrics = f"{folder}/metrics"
    table = StoredTable(spark, f"{folder}/daily_prices", partition_by="date")
    start_landing(messages, landing, f"{folder}/rejects").awaitTermination()

    pending = {}
    if run_dates is None:
        last_loaded = table.last_batch
        latest_deliveries = get_latest_delivery_by_date(spark, landing)
        pending = {
            day: delivery_id
            for day, delivery_id in latest_deliveries.items()
            if last_loaded is None or delivery_id > last_loaded
        }
    dates_with_data = store_daily_metrics(
        spark, landing, metrics, run_dates or list(pending)
    )
    metrics_df = read_daily_metrics(spark, metrics, dates_with_data, in_bulk=True)
    load_daily_prices(metrics_df, table, max(pending.values(), default=None))
    return table.read()


def _publish_staged_output(
    fs: FileSystem, staging_dir: str, target_dir: str, backup_dir: str
) -> None:
    fs.create_text(f"{staging_dir}/_SUCCESS", "", draft=f"{staging_dir}/_SUCCESS.draft")
    if fs.exists(target_dir):
        fs.make_folder(backup_dir.rpartition("/")[0])
        fs.rename(target_dir, backup_dir)
    fs.rename(staging_dir, target_dir)


def _run_partition_name(run_date: dt.date) -> str:
    return f"run_date={run_date}"
