"""Business rules that transform staging data into the food warehouse's dimension rows and order patterns.

Customers and restaurants are deduplicated by id, keeping the latest load. Orders are neither deduplicated nor filtered
by status.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    datediff,
    lit,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from weirhouse.functions.dates import completed_years_between, date_key, day_name
from weirhouse.operators.combine import join_skewed
from weirhouse.operators.dedup import keep_last_per_key

CUSTOMER_NAME_COLUMNS = ["first_name", "last_name"]
CUSTOMER_CONTACT_COLUMNS = ["email", "phone", "address", "city", "state", "zip_code"]
RESTAURANT_ATTRIBUTES = [
    "restaurant_name",
    "cuisine_type",
    "city",
    "state",
    "zip_code",
    "phone",
    "email",
    "is_active",
]
PATTERN_GRAIN = ["customer_id", "restaurant_id", "date_key", "preferred_order_hour"]


def get_latest_customers(staging_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per customer, with names and ``columns``. ``full_name`` is null if either name is."""
    full_name = concat("first_name", lit(" "), "last_name").alias("full_name")
    latest = _latest(staging_df, "customer_id", [*CUSTOMER_NAME_COLUMNS, *columns])
    return latest.select("customer_id", *CUSTOMER_NAME_COLUMNS, full_name, *columns)


def get_latest_restaurants(staging_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per restaurant, active or not, with the given columns."""
    return _latest(staging_df, "restaurant_id", columns)


def build_customer_profiles(
    staging_df: DataFrame, orders: DataFrame, today: dt.date
) -> DataFrame:
    """Build one row per customer with spend segment, loyalty tier, tenure and first and last order dates.

    Reports depend on two counterintuitive rules: ``age_group`` is based on years since registration, and a customer
    with null total spend falls through to PLATINUM.
    """
    order_stats = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("spend"),
        count("*").alias("orders"),
        to_date(F.min("order_date")).alias("first_order_date"),
        to_date(F.max("order_date")).alias("last_order_date"),
    )
    tenure_years = completed_years_between("registration_date", lit(today))
    spend = col("spend")
    order_count = zeroifnull("orders")
    age_group = (
        when(tenure_years <= 25, "18-25")
        .when(tenure_years <= 35, "26-35")
        .when(tenure_years <= 50, "36-50")
        .otherwise("50+")
    )
    segment = (
        when(spend < 500, "REGULAR").when(spend <= 2000, "GOLD").otherwise("PLATINUM")
    )
    tier = (
        when(order_count < 5, "NEW").when(order_count <= 15, "LOYAL").otherwise("VIP")
    )
    customers = get_latest_customers(
        staging_df, *CUSTOMER_CONTACT_COLUMNS, "registration_date"
    )
    return customers.join(order_stats, "customer_id", "left").select(
        *customers.drop("registration_date").columns,
        age_group.alias("age_group"),
        segment.alias("customer_segment"),
        tier.alias("loyalty_tier"),
        "registration_date",
        "first_order_date",
        "last_order_date",
        datediff(lit(today), "registration_date").alias("customer_tenure_days"),
        lit(today).alias("start_date"),
        lit(True).alias("current_flag"),
        lit(1).alias("version_number"),
    )


def build_order_patterns(
    orders: DataFrame, customers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Aggregate orders by customer, restaurant, day and hour, dropping unmatched customers and restaurants.

    ``customers`` and ``restaurants`` must be unique by id, and their other columns are passed through; the latter
    must include ``cuisine_type``. Orders are aggregated before the joins.
    """
    hour = col("preferred_order_hour")
    meal_period = (
        when(hour.between(6, 11), "Breakfast")
        .when(hour.between(12, 16), "Lunch")
        .when(hour.between(17, 21), "Dinner")
        .otherwise("Late Night")
    )
    totals = (
        orders.filter(col("order_date").isNotNull())
        .withColumns(
            {
                "order_day": to_date("order_date"),
                "preferred_order_hour": F.hour("order_date"),
            }
        )
        .groupBy("customer_id", "restaurant_id", "order_day", "preferred_order_hour")
        .agg(
            count("*").alias("order_count"),
            F.sum("total_amount").cast("decimal(18,2)").alias("total_spent"),
            try_divide(F.sum("total_amount"), count("total_amount"))
            .cast("decimal(10,2)")
            .alias("avg_basket_size"),
            F.max("delivery_address").alias("preferred_delivery_address"),
        )
    )
    joined = join_skewed(
        join_skewed(totals, restaurants, ["restaurant_id"]), customers, ["customer_id"]
    )
    derived_columns = {
        "date_key": date_key("order_day"),
        "preferred_order_day": day_name("order_day"),
        "preferred_cuisine": col("cuisine_type"),
        "meal_period": meal_period,
        # Placeholder: orders do not include a delivery distance yet.
        "avg_delivery_distance": lit(None).cast("decimal(8,2)"),
    }
    return joined.withColumns(derived_columns).drop("order_day", "cuisine_type")


def _latest(staging_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    return keep_last_per_key(
        staging_df.select(key, *columns, "load_timestamp"), [key], ["load_timestamp"]
    ).select(key, *columns)
