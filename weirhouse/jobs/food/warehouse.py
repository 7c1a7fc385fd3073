"""The food warehouse tables and their audited loads.

Loads are idempotent, so reruns do not create duplicates. Surrogate keys are stable across loads, so the fact table
stays valid even if a run stops before it is rebuilt.
"""

import datetime as dt
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from weirhouse.functions.dates import date_key, in_interval
from weirhouse.jobs.food import reports
from weirhouse.jobs.food.tables import (
    PATTERN_GRAIN,
    RESTAURANT_ATTRIBUTES,
    build_customer_profiles,
    get_latest_restaurants,
    build_order_patterns,
)
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.warehouse.audit import AuditLog, RowCounts
from weirhouse.warehouse.bucketed import BucketedTable
from weirhouse.warehouse.dimensions import build_date_dimension, merge_dimension
from weirhouse.warehouse.stored import StoredTable

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

FACT_TABLE = "fact_order_patterns"
FACT_COLUMNS = [
    "customer_key",
    "restaurant_key",
    *PATTERN_GRAIN,
    "order_count",
    "total_spent",
    "avg_basket_size",
    "preferred_cuisine",
    "meal_period",
    "preferred_order_day",
    "preferred_delivery_address",
    "avg_delivery_distance",
]


class FoodWarehouse:
    """The dimension, fact and audit tables in one warehouse directory, loaded as of ``today``."""

    def __init__(self, spark: SparkSession, folder: str, today: dt.date) -> None:
        self.folder = folder
        self.dates = StoredTable(spark, f"{folder}/dim_date")
        self.customers = BucketedTable(spark, f"{folder}/dim_customers", "customer_id")
        self.restaurants = BucketedTable(
            spark, f"{folder}/dim_restaurants", "restaurant_id"
        )
        self.fact = StoredTable(
            spark, f"{folder}/{FACT_TABLE}", partition_by="order_month"
        )
        self.audit = AuditLog(spark, folder, today)
        self._spark = spark
        self._today = today

    def load_dates(self) -> None:
        """Overwrite the date dimension."""
        self.dates.replace(
            build_date_dimension(self._spark, CALENDAR_START, CALENDAR_END)
        )

    def load_customers(self, customers: DataFrame, orders: DataFrame) -> None:
        """Merge customer profiles into the customer dimension."""
        with self._audited("stg_orders", "dim_customers") as counts:
            profiles = build_customer_profiles(customers, orders, self._today)
            counts.inserted = merge_dimension(self.customers, profiles, "customer_key")

    def load_restaurants(self, restaurants: DataFrame) -> None:
        """Merge the latest restaurant records into the restaurant dimension."""
        with self._audited("stg_restaurants", "dim_restaurants") as counts:
            latest = get_latest_restaurants(restaurants, *RESTAURANT_ATTRIBUTES)
            counts.inserted = merge_dimension(
                self.restaurants, latest, "restaurant_key"
            )

    def load_fact(self, orders: DataFrame, since: dt.date | None = None) -> None:
        """Write the order pattern fact table, partitioned by month, with surrogate keys from the stored dimensions.

        With ``since``, only months with an order staged on or after that date are rebuilt, including late-arriving
        orders. Other partitions still reflect the cuisines and dimension members they were built with.
        """
        with self._audited("stg_orders", FACT_TABLE) as counts:
            if since is None or not self.fact.exists():
                counts.inserted = self.fact.replace(self._fact_rows(orders))
            else:
                dated_orders = orders.dropna(subset=["order_date"]).withColumn(
                    "order_month", _to_month_key(date_key("order_date"))
                )
                affected_months = self.fact.partitions_of(
                    dated_orders.filter(in_interval("load_timestamp", since))
                )
                rebuilt_rows = self._fact_rows(
                    dated_orders.filter(col("order_month").isin(affected_months))
                )
                counts.inserted = self.fact.replace_partitions(
                    rebuilt_rows, affected_months
                )

    def load(
        self,
        orders: DataFrame,
        customers: DataFrame,
        restaurants: DataFrame,
        since: dt.date | None = None,
    ) -> None:
        """Load the three dimensions, then the fact table."""

        def load_audited_dimensions() -> None:
            self.load_customers(customers, orders)
            self.load_restaurants(restaurants)

        run_concurrently(self._spark, self.load_dates, load_audited_dimensions)
        self.load_fact(orders, since)

    def _fact_rows(self, orders: DataFrame) -> DataFrame:
        patterns = build_order_patterns(
            orders,
            self.customers.read().select("customer_id", "customer_key"),
            self.restaurants.read().select(
                "restaurant_id", "restaurant_key", "cuisine_type"
            ),
        )
        return patterns.select(
            *FACT_COLUMNS, _to_month_key(col("date_key")).alias("order_month")
        )

    def _audited(self, source: str, target: str) -> AbstractContextManager[RowCounts]:
        return self.audit.record(f"JOB_{source}_TO_{target}_LOAD", source, target)


def load_warehouse(
    orders: DataFrame,
    customers: DataFrame,
    restaurants: DataFrame,
    folder: str,
    today: dt.date,
    since: dt.date | None = None,
) -> DataFrame:
    """Load the food warehouse from its three staging tables and return the audit log.

    With ``since``, only the monthly fact partitions with orders staged on or after that date are rebuilt.
    """
    warehouse = FoodWarehouse(orders.sparkSession, folder, today)
    warehouse.load(orders, customers, restaurants, since)
    return warehouse.audit.read()


def read_report(
    spark: SparkSession, folder: str, report: str, cuisine: str = "Italian"
) -> DataFrame:
    """Answer one of the food reports from the stored warehouse: cuisines, cuisine-customers, weekdays or peaks."""
    warehouse = FoodWarehouse(spark, folder, dt.date.today())
    fact = warehouse.fact.read()
    match report:
        case "cuisines":
            return reports.count_patterns_by_cuisine(fact)
        case "cuisine-customers":
            return reports.cuisine_customers(fact, warehouse.customers.read(), cuisine)
        case "weekdays":
            return reports.rank_weekdays_by_spend(fact)
        case "peaks":
            return reports.get_max_spend_by_restaurant(
                fact, warehouse.restaurants.read()
            )
    raise ValueError(f"No report is named {report}.")


def _to_month_key(day_key: Column) -> Column:
    return floor(day_key / 100).cast("int")
