"""Queries that run the ride jobs against the ``ride_trips`` table in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from weirhouse.jobs.rides.codes import (
    VENDORS,
    publish_codes,
    totals_by_vendor_and_rate,
    with_payment_code,
)
from weirhouse.jobs.rides.fare_model import score_later_trips
from weirhouse.jobs.rides.models import build_model, check_models
from weirhouse.jobs.rides.refine import TRIP_VIOLATION_CONDITIONS
from weirhouse.jobs.rides.star import load_star
from weirhouse.operators.quality import count_violations
from weirhouse.plans.workspace import new_run_dir
from weirhouse.sources.tables import read_table


def ride_revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by total revenue."""
    return _build_star_model(
        spark, data_dir, "revenue_by_vendor", new_run_dir(spark, "rides")
    )


def ride_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by total revenue."""
    return _build_star_model(
        spark, data_dir, "revenue_by_payment", new_run_dir(spark, "rides")
    )


def ride_daily_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average fare trend."""
    return _build_star_model(spark, data_dir, "daily_fare", new_run_dir(spark, "rides"))


def ride_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue."""
    return _build_star_model(spark, data_dir, "top_routes", new_run_dir(spark, "rides"))


def ride_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests on the fact table and vendor revenue model, and return the results."""
    run_dir = new_run_dir(spark, "rides")
    _build_star_model(spark, data_dir, "revenue_by_vendor", run_dir)
    return check_models(spark, f"{run_dir}/star", f"{run_dir}/models")


def ride_code_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the payment type code for each trip."""
    run_dir = new_run_dir(spark, "ride-codes")
    publish_codes(spark, run_dir)
    return with_payment_code(
        read_table(spark, data_dir, "ride_trips").select("trip_id", "payment_type"),
        run_dir,
    )


def ride_vendor_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tolls by vendor and rate, with vendor names and rate descriptions."""
    run_dir = new_run_dir(spark, "rides")
    trips = read_table(spark, data_dir, "ride_trips")
    publish_codes(spark, f"{run_dir}/codes")
    star = load_star(trips, f"{run_dir}/star", VENDORS.read(spark, f"{run_dir}/codes"))
    return totals_by_vendor_and_rate(trips, star.dim_vendor, f"{run_dir}/codes")


def ride_fare_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 2, 15)
) -> DataFrame:
    """Predict fares for trips on or after ``cutoff`` with a model trained on earlier trips."""
    return score_later_trips(read_table(spark, data_dir, "ride_trips"), cutoff)


def ride_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that violate each data quality rule. A trip counts toward every rule it violates."""
    return count_violations(
        read_table(spark, data_dir, "ride_trips"), TRIP_VIOLATION_CONDITIONS
    )


def _build_star_model(
    spark: SparkSession, data_dir: str, model_name: str, run_dir: str
) -> DataFrame:
    star = load_star(read_table(spark, data_dir, "ride_trips"), f"{run_dir}/star")
    return build_model(star, model_name, f"{run_dir}/models")
