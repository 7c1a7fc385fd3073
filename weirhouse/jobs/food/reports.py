"""Reports over order patterns, either read from the fact table or computed directly from staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    desc_nulls_last,
    explode,
    expr,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from weirhouse.jobs.food.tables import PATTERN_GRAIN
from weirhouse.operators.combine import join_skewed
from weirhouse.operators.ordering import get_top_n

_DAYS_PER_WEEK = 7


def count_patterns_by_cuisine(patterns: DataFrame) -> DataFrame:
    """Count the order patterns per preferred cuisine."""
    return patterns.groupBy("preferred_cuisine").agg(count("*").alias("fact_rows"))


def cuisine_customers(
    patterns: DataFrame, customers: DataFrame, cuisine: str
) -> DataFrame:
    """Return the order patterns for one cuisine, joined to customer details."""
    cuisine_patterns = patterns.filter(col("preferred_cuisine") == cuisine).select(
        *PATTERN_GRAIN, "order_count", "total_spent"
    )
    return join_skewed(cuisine_patterns, customers, ["customer_id"]).select(
        *cuisine_patterns.columns, "full_name", "email", "city"
    )


def rank_weekdays_by_spend(patterns: DataFrame) -> DataFrame:
    """Rank the days of the week by total spend, highest first."""
    spend = F.sum("total_spent").cast("decimal(18,2)")
    totals = patterns.groupBy("preferred_order_day").agg(spend.alias("total_spent"))
    return get_top_n(
        totals,
        "rank_no",
        [desc_nulls_last("total_spent"), "preferred_order_day"],
        _DAYS_PER_WEEK,
    )


def get_max_spend_by_restaurant(
    patterns: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return the maximum order pattern spend per restaurant name and cuisine, and per name across all cuisines."""
    max_by_cuisine = (
        patterns.groupBy("restaurant_id", "preferred_cuisine")
        .agg(F.max("total_spent").alias("peak"))
        .join(restaurants, "restaurant_id")
        .groupBy("restaurant_name", "preferred_cuisine")
        .agg(F.max("peak").alias("cuisine_peak"))
    )
    return max_by_cuisine.withColumn(
        "restaurant_peak", expr("max(cuisine_peak) OVER (PARTITION BY restaurant_name)")
    )


def count_orders_per_day(dates: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every row of the date dimension with its order count, or 0 if it has no orders."""
    counts = orders.groupBy(to_date("order_date").alias("full_date")).count()
    return dates.join(counts, "full_date", "left").select(
        *dates.columns, zeroifnull("count").alias("order_count")
    )


def rolling_sales(orders: DataFrame, days: int = 7) -> DataFrame:
    """For each day with orders, return its sales and the total over the trailing ``days`` days, inclusive.

    Each daily total is exploded to the dates it contributes to, which avoids a single-partition window.
    """
    dated_orders = orders.filter(col("order_date").isNotNull())
    daily_sales = dated_orders.groupBy(to_date("order_date").alias("sold_on")).agg(
        F.sum("total_amount").alias("sales")
    )
    is_same_day = col("sold_on") == col("sales_date")
    return (
        daily_sales.withColumn(
            "sales_date", explode(sequence("sold_on", date_add("sold_on", days - 1)))
        )
        .groupBy("sales_date")
        .agg(
            bool_or(is_same_day).alias("has_orders"),
            F.sum(when(is_same_day, col("sales")))
            .cast("decimal(18,2)")
            .alias("day_sales"),
            F.sum("sales").cast("decimal(18,2)").alias("rolling_sales"),
        )
        .filter("has_orders")
        .drop("has_orders")
    )
