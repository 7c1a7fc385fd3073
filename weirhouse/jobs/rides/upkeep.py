"""Daily revenue per vendor, updated incrementally from a stream of trip messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from weirhouse.streaming.sinks import Stream, start_foreach_batch
from weirhouse.warehouse.stored import StoredTable
from weirhouse.warehouse.summaries import accumulate


def get_daily_revenue_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the daily revenue table, which has one row per trip date and vendor."""
    return StoredTable(spark, folder, partition_by="trip_date")


def start_daily_revenue(
    trips: Stream, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update daily trip counts and revenue per vendor, including late-arriving trips.

    The stored table is the only state, so no watermark drops late trips and no state accumulates in memory.
    """
    trip_measures = trips.select(
        to_date("pickup_datetime").alias("trip_date"),
        "vendor_id",
        lit(1).alias("total_trips"),
        col("total_amount").alias("total_revenue"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        accumulate(
            get_daily_revenue_table(batch_df.sparkSession, folder),
            _sum_daily_totals(batch_df),
            _sum_daily_totals,
            batch_id,
        )

    return start_foreach_batch(trip_measures, folder, merge_batch, every=every)


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("trip_date", "vendor_id").agg(
        F.sum("total_trips").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
    )
