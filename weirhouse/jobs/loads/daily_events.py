"""Idempotent incremental load of event counts per day and user."""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, to_date

from weirhouse.filesystem import FileSystem
from weirhouse.functions.dates import in_interval
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.formats import CSV
from weirhouse.sources.layout import rebalance_by

_DAILY_COUNT_SCHEMA = "user_id bigint, event_count bigint"


def count_daily_events(
    events: DataFrame,
    folder: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> None:
    """Count events per day and user in ``[start, end)``, overwriting only the CSV partitions in that range."""
    spark = events.sparkSession
    counts = (
        events.filter(in_interval("ts", start, end) & col("user_id").isNotNull())
        .groupBy(to_date("ts").alias("event_date"), "user_id")
        .agg(count("*").alias("event_count"))
    )
    existing_dates = _list_partition_dates(spark, folder)
    write_metrics = Observation()
    observed_counts = rebalance_by(counts, "event_date").observe(
        write_metrics, collect_set("event_date").alias("days")
    )
    CSV.replace_folders(observed_counts, folder, ["event_date"])

    # Clear partitions in the date range that no longer have any events, so they do not keep stale counts.
    for day in existing_dates - set(write_metrics.get["days"]):
        if (start is None or start <= day) and (end is None or day < end):
            CSV.write(
                create_literal_table(spark, [], _DAILY_COUNT_SCHEMA),
                f"{folder}/event_date={day}",
            )


def read_daily_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the event counts from all date partitions."""
    counts = CSV.read(
        spark, folder, f"{_DAILY_COUNT_SCHEMA}, event_date date", strict=True
    )
    return counts.select("event_date", "user_id", "event_count")


def _list_partition_dates(spark: SparkSession, folder: str) -> set[dt.date]:
    partition_dirs = FileSystem(spark, folder).glob(folder, "event_date=*")
    return {
        dt.date.fromisoformat(name.removeprefix("event_date="))
        for name in partition_dirs
    }
