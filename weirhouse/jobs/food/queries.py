"""Food queries over the ``food_orders``, ``food_customers`` and ``food_restaurants`` tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.jobs.food import reports
from weirhouse.jobs.food.tables import (
    PATTERN_GRAIN,
    get_latest_customers,
    get_latest_restaurants,
    build_order_patterns,
)
from weirhouse.jobs.food.warehouse import (
    FACT_TABLE,
    FACT_COLUMNS,
    FoodWarehouse,
    load_warehouse,
)
from weirhouse.plans.workspace import new_run_dir
from weirhouse.sources.tables import read_table
from weirhouse.warehouse.edits import audited_delete, audited_update

REPORTING_DATE = dt.date(2025, 1, 1)


def food_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial warehouse load and return its audit log."""
    audit_log = load_warehouse(
        *_read_staging_tables(spark, data_dir),
        new_run_dir(spark, "food"),
        REPORTING_DATE
    )
    return audit_log.drop("error_message")


def food_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the customer dimension."""
    warehouse = _create_empty_warehouse(spark)
    warehouse.load_customers(
        read_table(spark, data_dir, "food_customers"),
        read_table(spark, data_dir, "food_orders"),
    )
    return warehouse.customers.read()


def food_dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the restaurant dimension."""
    warehouse = _create_empty_warehouse(spark)
    warehouse.load_restaurants(read_table(spark, data_dir, "food_restaurants"))
    return warehouse.restaurants.read()


def food_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension and return it with the order count for each day."""
    warehouse = _create_empty_warehouse(spark)
    warehouse.load_dates()
    return reports.count_orders_per_day(
        warehouse.dates.read(), read_table(spark, data_dir, "food_orders")
    )


def food_fact_order_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the order pattern fact table."""
    return _load_warehouse(spark, data_dir).fact.read().select(*FACT_COLUMNS)


def food_fact_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an audited update sets ``total_spent`` to 300 for one day's rows."""
    warehouse = _load_warehouse(spark, data_dir)
    audited_update(
        spark,
        warehouse.folder,
        FACT_TABLE,
        {"total_spent": "300"},
        "date_key = 20240115",
    )
    return warehouse.fact.read().select(*PATTERN_GRAIN, "order_count", "total_spent")


def food_fact_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an audited delete of all rows dated before 2023."""
    warehouse = _load_warehouse(spark, data_dir)
    audited_delete(spark, warehouse.folder, FACT_TABLE, "date_key < 20230101")
    return warehouse.fact.read().select(*PATTERN_GRAIN, "order_count", "total_spent")


def food_cuisine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order patterns per cuisine."""
    return reports.count_patterns_by_cuisine(
        _build_patterns_from_staging(*_read_staging_tables(spark, data_dir))
    )


def food_cuisine_customers(
    spark: SparkSession, data_dir: str, cuisine: str = "Italian"
) -> DataFrame:
    """Return the order patterns for one cuisine, joined to customer details."""
    orders, customers, restaurants = _read_staging_tables(spark, data_dir)
    contacts = get_latest_customers(customers, "email", "city")
    cuisine_restaurants = get_latest_restaurants(restaurants, "cuisine_type").filter(
        col("cuisine_type") == cuisine
    )
    patterns = build_order_patterns(
        orders.join(cuisine_restaurants, "restaurant_id", "left_semi"),
        contacts.select("customer_id"),
        cuisine_restaurants,
    )
    return reports.cuisine_customers(patterns, contacts, cuisine)


def food_spend_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by total spend."""
    return reports.rank_weekdays_by_spend(
        _build_patterns_from_staging(*_read_staging_tables(spark, data_dir))
    )


def food_restaurant_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum order pattern spend per restaurant name, by cuisine and overall."""
    orders, customers, restaurants = _read_staging_tables(spark, data_dir)
    restaurant_names = get_latest_restaurants(restaurants, "restaurant_name")
    return reports.get_max_spend_by_restaurant(
        _build_patterns_from_staging(orders, customers, restaurants), restaurant_names
    )


def food_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with a trailing seven-day total."""
    return reports.rolling_sales(read_table(spark, data_dir, "food_orders"))


def _read_staging_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("food_orders", "food_customers", "food_restaurants")
    ]


def _build_patterns_from_staging(
    orders: DataFrame, customers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    restaurant_cuisines = get_latest_restaurants(restaurants, "cuisine_type")
    return build_order_patterns(
        orders, customers.select("customer_id").distinct(), restaurant_cuisines
    )


def _create_empty_warehouse(spark: SparkSession) -> FoodWarehouse:
    return FoodWarehouse(spark, new_run_dir(spark, "food"), REPORTING_DATE)


def _load_warehouse(spark: SparkSession, data_dir: str) -> FoodWarehouse:
    warehouse = _create_empty_warehouse(spark)
    warehouse.load(*_read_staging_tables(spark, data_dir))
    return warehouse
