"""Reporting models materialized as tables from the ride star schema, and their data tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from weirhouse.jobs.rides.star import RideStar
from weirhouse.operators.ordering import get_top_n, with_row_number
from weirhouse.operators.quality import find_rows_with_nulls, repeated_keys, run_checks
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.workspace import temporary_steps
from weirhouse.sources.formats import PARQUET


def revenue_by_vendor(star: RideStar) -> DataFrame:
    """Rank vendors by total revenue."""
    totals = _aggregate_by_dimension(
        star.fact_trips, star.dim_vendor, "vendor_key"
    ).select("vendor_id", "revenue")
    return with_row_number(totals, "rank_no", [_order_by_revenue_desc(), "vendor_id"])


def revenue_by_payment(star: RideStar) -> DataFrame:
    """Rank payment types by total revenue."""
    totals = _aggregate_by_dimension(
        star.fact_trips, star.dim_payment, "payment_key"
    ).select("payment_type", "revenue")
    return with_row_number(
        totals, "rank_no", [_order_by_revenue_desc(), "payment_type"]
    )


def daily_fare(star: RideStar) -> DataFrame:
    """Compute the daily mean of the fact table's ``avg_fare``. The mean is not weighted by trip count."""
    return star.fact_trips.groupBy("trip_date").agg(
        avg("avg_fare").alias("avg_daily_fare")
    )


def top_routes(star: RideStar, count: int = 10) -> DataFrame:
    """Return the top routes by revenue. A route is a pickup and dropoff location pair, regardless of borough."""
    route_columns = ["pickup_location", "dropoff_location"]
    totals = (
        _aggregate_by_dimension(star.fact_trips, star.dim_location, "location_key")
        .groupBy(*route_columns)
        .agg(F.sum("revenue").alias("revenue"), F.sum("trips").alias("trips"))
    )
    return get_top_n(
        totals, "rank_no", [_order_by_revenue_desc(), *route_columns], count
    )


MODELS = {
    model.__name__: model
    for model in (revenue_by_vendor, revenue_by_payment, daily_fare, top_routes)
}


@temporary_steps()
def build_model(star: RideStar, name: str, models: str) -> DataFrame:
    """Build one model, overwrite its table in the ``models`` folder, and return it."""
    return PARQUET.store(MODELS[name](star), f"{models}/{name}")


def build_models(
    spark: SparkSession, star: str, models: str, only: str | None = None
) -> None:
    """Rebuild all ride reporting models, or only the named one, from the stored star schema."""
    star_tables = RideStar.read(spark, star)
    map_concurrently(
        spark,
        lambda name: build_model(star_tables, name, models),
        [only] if only else MODELS,
    )


def check_models(
    spark: SparkSession, star: str, models: str, only: str | None = None
) -> DataFrame:
    """Run all data tests, or only the named one, on the stored fact table and vendor revenue model."""
    fact_trips = RideStar.read(spark, star).fact_trips
    vendor_revenue = spark.read.parquet(f"{models}/revenue_by_vendor")
    checks = {
        "vendor_id_not_null": find_rows_with_nulls(vendor_revenue, ["vendor_id"]),
        "vendor_id_unique": repeated_keys(vendor_revenue, ["vendor_id"]),
        "revenue_not_null": find_rows_with_nulls(vendor_revenue, ["revenue"]),
        "revenue_not_negative": fact_trips.filter(F.round("total_revenue", 2) < 0),
    }
    return run_checks(checks, only)


def _aggregate_by_dimension(
    fact: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    totals = fact.groupBy(join_key).agg(
        F.sum("total_revenue").alias("revenue"), F.sum("total_trips").alias("trips")
    )
    return totals.join(dimension, join_key)


def _order_by_revenue_desc() -> Column:
    """Sort by revenue descending, rounded to cents because floating-point sums vary slightly between runs."""
    return F.round("revenue", 2).desc_nulls_last()
