"""Pivot tables and aggregations of taxi trips."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from weirhouse.operators.combine import full_outer_join_all, cross_join_axes
from weirhouse.plans.workspace import materialise

# Maps each payment type included in the revenue pivot to its output column name.
PAYMENT_TYPE_COLUMNS = {
    "Credit card": "credit_card",
    "Cash": "cash",
    "No charge": "no_charge",
    "Dispute": "dispute",
    "Unknown": "unknown_type",
}


def pivot_revenue_by_payment_type(
    trips_df: DataFrame, columns: Mapping[str, str] = PAYMENT_TYPE_COLUMNS
) -> DataFrame:
    """Pivot revenue to one row per pickup location and one column per listed payment type; empty cells are null."""
    filtered_df = trips_df.filter(col("pickup_location").isNotNull())
    pivot_df = (
        filtered_df.groupBy("pickup_location")
        .pivot("payment_type", list(columns))
        .sum("total_amount")
    )
    return pivot_df.toDF("pickup_location", *columns.values())


def count_trips_by_location(trips_df: DataFrame) -> DataFrame:
    """Count departures and arrivals per location. ``aligned_sum`` propagates nulls; ``traffic`` treats them as 0."""

    def count_by(location_col: str, count_col: str) -> DataFrame:
        filtered_df = trips_df.filter(col(location_col).isNotNull())
        return filtered_df.groupBy(col(location_col).alias("location_name")).agg(
            count("*").alias(count_col)
        )

    joined_df = full_outer_join_all(
        [
            count_by("pickup_location", "departures"),
            count_by("dropoff_location", "arrivals"),
        ],
        ["location_name"],
    )
    return joined_df.withColumns(
        {
            "aligned_sum": col("departures") + col("arrivals"),
            "traffic": zeroifnull("departures") + zeroifnull("arrivals"),
        }
    )


def build_daily_activity_grid(
    trips_df: DataFrame, start_date: dt.date, num_days: int
) -> DataFrame:
    """Count trips for every combination of vendor, pickup location and day, filling missing combinations with 0."""
    day_offset = datediff("pickup_datetime", lit(start_date))
    day_no = when(day_offset.between(0, num_days - 1), day_offset).alias("day_no")
    counts_df = materialise(
        trips_df.groupBy("vendor_id", "pickup_location", day_no).count(), "activity"
    )
    vendors_df, locations_df = (
        counts_df.select(name).dropna().distinct()
        for name in ("vendor_id", "pickup_location")
    )
    return (
        cross_join_axes(vendors_df, locations_df)
        .withColumn("day_no", explode(sequence(lit(0), lit(num_days - 1), lit(1))))
        .join(counts_df, ["vendor_id", "pickup_location", "day_no"], "left")
        .withColumns(
            {
                "trip_date": date_add(lit(start_date), "day_no"),
                "trips": zeroifnull("count"),
            }
        )
        .drop("count")
    )
