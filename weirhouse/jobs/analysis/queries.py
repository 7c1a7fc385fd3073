"""Queries that run the analysis operators on the tables in a data directory."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    desc_nulls_last,
    month,
    trunc,
    try_divide,
)

from weirhouse.functions import draws
from weirhouse.functions.dates import in_time_of_day_range, in_periods
from weirhouse.functions.user_defined import (
    Record,
    flat_map_rows,
    make_pandas_udf,
    make_scalar_udf,
)
from weirhouse.jobs.analysis import products, trips, vocabulary
from weirhouse.jobs.analysis.cluster_check import cluster_check
from weirhouse.jobs.analysis.orders import OrderFilter, aggregate_by_filter
from weirhouse.operators import profiling, quality
from weirhouse.operators.combine import union_with_label
from weirhouse.operators.ordering import slice_rows
from weirhouse.operators.routing import count_keys_per_bucket, route_hot_keys
from weirhouse.operators.sampling import estimate_row_count
from weirhouse.plans.workspace import materialise, new_run_dir
from weirhouse.sources.tables import read_table

log = logging.getLogger(__name__)


def reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: find customer and restaurant IDs in food orders that have no parent row."""
    orders_df = read_table(spark, data_dir, "food_orders")

    def find_orphans(parent: str) -> DataFrame:
        join_key = f"{parent}_id"
        orphans_df = quality.orphan_keys(
            orders_df,
            read_table(spark, data_dir, f"food_{parent}s"),
            {join_key: join_key},
        )
        return orphans_df.withColumnRenamed(join_key, "missing_id")

    return union_with_label(
        "reference_name",
        {parent: find_orphans(parent) for parent in ("customer", "restaurant")},
    )


def repeated_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip IDs and count the distinct row versions of each."""
    return quality.repeated_key_versions(
        read_table(spark, data_dir, "ride_trips"), ["trip_id"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and distinct count of each trip column."""
    return profiling.profile_columns(read_table(spark, data_dir, "ride_trips"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the main numeric trip columns."""
    columns = [
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    ]
    return profiling.describe(read_table(spark, data_dir, "ride_trips"), columns)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for the status, payment method and address of food orders."""
    columns = ["order_status", "payment_method", "delivery_address"]
    return profiling.value_frequencies(
        read_table(spark, data_dir, "food_orders"), columns
    )


def approx_row_count(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Estimate the row counts of three large tables from a 10% sample, with 95% confidence intervals."""
    estimates = {
        table_name: estimate_row_count(
            read_table(spark, data_dir, table_name), fraction=0.1, seed=seed
        )
        for table_name in ("ride_trips", "food_orders", "price_ticks")
    }
    return union_with_label("table_name", estimates)


def approx_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quartiles per pickup location."""
    trips_df = read_table(spark, data_dir, "ride_trips")
    quartiles_df = profiling.compute_approx_quartiles(
        trips_df, ["pickup_location"], "fare_amount"
    )
    return quartiles_df.withColumnRenamed("value_count", "fares")


def fare_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Count trips in equal-width fare bins."""
    return profiling.histogram(
        read_table(spark, data_dir, "ride_trips"), "fare_amount", bins
    )


def ride_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric trip metric per pickup month."""
    trips_df = read_table(spark, data_dir, "ride_trips").drop("vendor_id")
    return profiling.compute_numeric_means(
        trips_df, {"pickup_month": trunc("pickup_datetime", "month")}
    )


def revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per pickup location, pivoted by payment type."""
    return trips.pivot_revenue_by_payment_type(
        read_table(spark, data_dir, "ride_trips")
    )


def location_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per location."""
    return trips.count_trips_by_location(read_table(spark, data_dir, "ride_trips"))


def vendor_day_grid(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2024, 1, 1),
    days: int = 60,
) -> DataFrame:
    """Count trips for every combination of vendor, pickup location and day, including those with no trips."""
    return trips.build_daily_activity_grid(
        read_table(spark, data_dir, "ride_trips"), first_day, days
    )


def hot_key_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per bucket and pickup location, routing the two busiest locations to dedicated buckets."""
    key = "pickup_location"
    routed_df = route_hot_keys(
        read_table(spark, data_dir, "ride_trips").select(key),
        key,
        hot_keys=2,
        other_buckets=2,
    )
    counts_df = materialise(
        routed_df.groupBy("bucket", key).agg(count("*").alias("row_count")), "buckets"
    )
    log.info(
        "Different locations per bucket: %s",
        dict(count_keys_per_bucket(counts_df, key).collect()),
    )
    return counts_df


def order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mid-priced card or wallet orders whose instructions contain "gate" or whose address starts with "1"."""
    order_filter = OrderFilter(
        payment_methods=["Card", "Wallet"],
        excluded_status="cancelled",
        least_amount=20,
        greatest_amount=600,
        instructions_contain="gate",
        address_starts_with="1",
    )
    matched_df = order_filter.run(
        read_table(spark, data_dir, "food_orders"),
        read_table(spark, data_dir, "food_restaurants"),
    )
    columns = [
        "order_id",
        "restaurant_id",
        "total_amount",
        "delivery_address",
        "delivery_instructions",
    ]
    return matched_df.select(
        *columns, (col("total_amount") > 100).alias("is_expensive")
    )


def period_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order totals for calendar periods, period ranges, a month across all years and a time-of-day range."""
    order_date = col("order_date")
    filters = {
        "year": in_periods(order_date, "2023"),
        "month": in_periods(order_date, "2024-05"),
        "day": in_periods(order_date, "2024-01-15"),
        "years": in_periods(order_date, "2022", "2023"),
        "minutes": in_periods(order_date, "2024-01-15 10:30", "2024-01-15 10:45"),
        "any_march": month(order_date) == 3,
        "clock": in_time_of_day_range(order_date, dt.time(10, 30), dt.time(10, 45)),
    }
    return aggregate_by_filter(read_table(spark, data_dir, "food_orders"), filters)


def sorted_row_slice(
    spark: SparkSession,
    data_dir: str,
    start: int = 10,
    step: int = 2,
    stop: int | None = None,
    include_stop: bool = False,
) -> DataFrame:
    """Return a positional slice of orders sorted by descending price; by default, every second row from index 10."""
    orders_df = read_table(spark, data_dir, "orders").select(
        "o_orderkey", "o_totalprice"
    )
    order_by = [desc_nulls_last("o_totalprice"), "o_orderkey"]
    sliced_df = slice_rows(
        orders_df,
        "row_no",
        order_by,
        start=start,
        step=step,
        stop=stop,
        include_stop=include_stop,
    )
    return sliced_df.select("row_no", *orders_df.columns)


def product_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the products partitioned by name and build the price report from the stored data."""
    stored_df = products.write_partitioned_by_name(
        read_table(spark, data_dir, "part"), new_run_dir(spark, "products")
    )
    return products.build_price_report(stored_df)


def range_join_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cluster check with ``n`` set to ten times the ``lineitem`` row count."""
    return cluster_check(spark, 10 * read_table(spark, data_dir, "lineitem").count())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word and character in the documents."""
    return vocabulary.count_tokens(read_table(spark, data_dir, "documents"), "text")


def keyed_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise product names with a Python flat map and group the words by first letter."""

    def tokenise_name(row: Record) -> list[Record]:
        return [{"word": word} for word in row["p_name"].split(" ") if word]

    names_df = read_table(spark, data_dir, "part").select("p_name").dropna()
    return vocabulary.group_words_by_initial(
        flat_map_rows(names_df, tokenise_name, "word string")
    )


def custom_value_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive trip metrics using scalar and pandas UDFs, safe division, and half-up and half-even rounding."""
    cube_udf = make_scalar_udf(lambda passengers: passengers**3, "bigint")
    double_udf = make_pandas_udf(lambda distances: distances * 2, "double")
    return read_table(spark, data_dir, "ride_trips").select(
        "trip_id",
        cube_udf("passenger_count").alias("passengers_cubed"),
        double_udf("trip_distance").alias("distance_doubled"),
        try_divide("fare_amount", "trip_distance").alias("fare_per_mile"),
        F.round("fare_amount").alias("fare_half_up"),
        bround("fare_amount").alias("fare_half_even"),
    )


def random_columns(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Generate four independent, seeded random values for each order."""
    key = "o_orderkey"
    return read_table(spark, data_dir, "orders").select(
        key,
        draws.uniform(key, f"{seed} uniform").alias("uniform_value"),
        draws.normal(key, f"{seed} normal").alias("normal_value"),
        draws.random_int(key, f"{seed} whole", 4, 39).cast("int").alias("int_value"),
        draws.random_utc_date(key, f"{seed} date", 1_500_000_000, 1_700_000_000).alias(
            "random_date"
        ),
    )
