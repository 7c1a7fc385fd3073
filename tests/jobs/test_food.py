import datetime as dt
from decimal import Decimal

from tests.support import (
    assert_matches_sql,
    at,
    records,
    collect_sorted_rows,
    stop_before_writing,
)
from weirhouse.jobs.food import expected_sql
from weirhouse.jobs.food.reports import rolling_sales
from weirhouse.jobs.food.tables import build_customer_profiles, build_order_patterns
from weirhouse.jobs.food.warehouse import FoodWarehouse, load_warehouse, read_report
from weirhouse.operators.quality import orphan_keys
from weirhouse.sources.tables import read_table

TODAY = dt.date(2025, 1, 1)
CONTACT_FIELDS_DDL = """
    email string, phone string, address string, city string, state string, zip_code string, load_timestamp timestamp_ntz
"""
CUSTOMER_SCHEMA = f"customer_id bigint, first_name string, last_name string, registration_date date, {CONTACT_FIELDS_DDL}"
RESTAURANT_SCHEMA = f"restaurant_id bigint, restaurant_name string, cuisine_type string, is_active boolean, {CONTACT_FIELDS_DDL}"
ORDER_SCHEMA = """
    customer_id bigint, restaurant_id bigint, order_date timestamp_ntz,
    total_amount decimal(10,2), delivery_address string, load_timestamp timestamp_ntz
"""


def make_order(
    customer_id: int = 1, hour: int = 12, amount: str | None = None, **overrides
) -> dict:
    base_order = {
        "customer_id": customer_id,
        "restaurant_id": 1,
        "order_date": at(f"2024-01-15 {hour:02}:59"),
    }
    return {**base_order, "total_amount": amount and Decimal(amount), **overrides}


def test_customer_segment_loyalty_tier_and_age_group_boundaries(spark):
    cases = [
        ("499.99", 4, dt.date(1999, 1, 2), ("REGULAR", "NEW", "18-25")),
        ("500", 5, dt.date(1999, 1, 1), ("GOLD", "LOYAL", "26-35")),
        ("2000", 15, dt.date(1989, 1, 1), ("GOLD", "LOYAL", "36-50")),
        ("2000.01", 16, dt.date(1974, 1, 1), ("PLATINUM", "VIP", "50+")),
        (None, 0, None, ("PLATINUM", "NEW", "50+")),
    ]
    customers = [
        {"customer_id": customer_id, "registration_date": case[2]}
        for customer_id, case in enumerate(cases)
    ]
    orders = [
        make_order(customer_id, amount=None if i else spend)
        for customer_id, (spend, order_count, *_) in enumerate(cases)
        for i in range(order_count)
    ]
    profiles_df = build_customer_profiles(
        records(spark, CUSTOMER_SCHEMA, *customers),
        records(spark, ORDER_SCHEMA, *orders),
        TODAY,
    )
    profile_rows = collect_sorted_rows(
        profiles_df, "customer_id", "customer_segment", "loyalty_tier", "age_group"
    )
    assert [row[1:] for row in profile_rows] == [case[3] for case in cases]


def test_meal_period_boundaries_and_avg_basket_size_rounding(spark):
    meal_period_by_hour = {
        5: "Late Night",
        6: "Breakfast",
        11: "Breakfast",
        12: "Lunch",
        16: "Lunch",
        17: "Dinner",
        21: "Dinner",
        22: "Late Night",
    }
    orders = [make_order(hour=hour) for hour in meal_period_by_hour] + [
        make_order(hour=5, amount="-0.01"),
        make_order(hour=5, amount="-0.02"),
    ]
    patterns_df = build_order_patterns(
        records(spark, ORDER_SCHEMA, *orders),
        spark.sql("SELECT 1L customer_id"),
        spark.sql("SELECT 1L restaurant_id, '' cuisine_type"),
    )
    assert (
        dict(collect_sorted_rows(patterns_df, "preferred_order_hour", "meal_period"))
        == meal_period_by_hour
    )
    assert collect_sorted_rows(
        patterns_df.filter("order_count = 3"), "avg_basket_size"
    ) == [(Decimal("-0.02"),)]


def test_rerun_after_failure_leaves_no_duplicates_or_orphan_keys(spark, folder):
    versions = [
        {"load_timestamp": at("2024-01-01")},
        {"load_timestamp": at("2024-02-01")},
    ] * 2
    customers_df = records(
        spark,
        CUSTOMER_SCHEMA,
        *(
            {"customer_id": customer_id, **version}
            for customer_id in (1, 2)
            for version in versions
        ),
    )
    restaurants_df = records(
        spark,
        RESTAURANT_SCHEMA,
        {"restaurant_id": 1, "cuisine_type": "Thai", **versions[0]},
        {
            "restaurant_id": 1,
            **versions[1],
        },
    )
    orders_df = records(
        spark,
        ORDER_SCHEMA,
        make_order(),
        make_order(),
        make_order(2),
        make_order(99),
        make_order(order_date=None),
        make_order(restaurant_id=None),
    )
    warehouse = FoodWarehouse(spark, folder, TODAY)
    with stop_before_writing("fact_order_patterns"):
        warehouse.load(orders_df, customers_df, restaurants_df)
    warehouse.load(orders_df, customers_df, restaurants_df)

    fact_df = warehouse.fact.read()
    assert collect_sorted_rows(
        fact_df, "customer_id", "order_count", "preferred_cuisine"
    ) == [(1, 2, None), (2, 1, None)]
    dimensions = {
        "customer_key": warehouse.customers,
        "restaurant_key": warehouse.restaurants,
        "date_key": warehouse.dates,
    }
    for join_key, dim_table in dimensions.items():
        assert orphan_keys(fact_df, dim_table.read(), {join_key: join_key}).isEmpty()
    audit_rows = collect_sorted_rows(
        warehouse.audit.read(), "audit_id", "load_status", "records_inserted"
    )
    assert [row[1:] for row in audit_rows] == [
        ("SUCCESS", 2),
        ("SUCCESS", 1),
        ("FAILED", None),
        ("SUCCESS", 2),
        ("SUCCESS", 1),
        ("SUCCESS", 2),
    ]


def test_customer_surrogate_key_is_stable_when_lower_id_is_inserted(spark, folder):
    warehouse = FoodWarehouse(spark, folder, TODAY)
    orders_df = records(spark, ORDER_SCHEMA)
    warehouse.load_customers(
        records(spark, CUSTOMER_SCHEMA, {"customer_id": 7, "city": "Old"}), orders_df
    )
    warehouse.load_customers(
        records(
            spark,
            CUSTOMER_SCHEMA,
            {"customer_id": 7, "city": "New"},
            {"customer_id": 3},
        ),
        orders_df,
    )
    assert collect_sorted_rows(
        warehouse.customers.read(), "customer_key", "customer_id", "city"
    ) == [(1, 7, "New"), (2, 3, None)]


def test_incremental_load_rebuilds_only_month_partitions_with_new_orders(spark, folder):
    customers_df = records(spark, CUSTOMER_SCHEMA, {"customer_id": 1})
    restaurants_df = records(spark, RESTAURANT_SCHEMA, {"restaurant_id": 1})
    initial_orders = [
        make_order(order_date=at(day), load_timestamp=at(day))
        for day in ("2024-01-15", "2024-02-15")
    ]
    late_order = make_order(
        order_date=at("2024-01-15"), load_timestamp=at("2024-03-01 02:00")
    )
    warehouse = FoodWarehouse(spark, folder, TODAY)
    warehouse.load(
        records(spark, ORDER_SCHEMA, *initial_orders), customers_df, restaurants_df
    )
    february_files = {
        path for path in warehouse.fact.read().inputFiles() if "=202402" in path
    }
    warehouse.load_fact(
        records(spark, ORDER_SCHEMA, *initial_orders, late_order),
        since=dt.date(2024, 3, 1),
    )

    assert collect_sorted_rows(warehouse.fact.read(), "date_key", "order_count") == [
        (20240115, 2),
        (20240215, 1),
    ]
    assert february_files and february_files < set(warehouse.fact.read().inputFiles())


def test_warehouse_reports_match_reference_sql_on_staging_tables(
    spark, data_dir, sql, folder
):
    staging_dfs = (
        read_table(spark, data_dir, name)
        for name in ("food_orders", "food_customers", "food_restaurants")
    )
    load_warehouse(*staging_dfs, folder, TODAY)
    reference_queries = {
        "cuisines": expected_sql.FOOD_CUISINE_COUNTS,
        "cuisine-customers": expected_sql.FOOD_CUISINE_CUSTOMERS,
        "weekdays": expected_sql.FOOD_SPEND_BY_WEEKDAY,
        "peaks": expected_sql.FOOD_RESTAURANT_PEAK,
    }
    for report_name, query in reference_queries.items():
        assert_matches_sql(read_report(spark, folder, report_name), sql.sql(query))


def test_rolling_sales_window_covers_current_and_six_preceding_days(spark):
    sales = [(1, "1"), (1, "2"), (7, "10"), (8, "100"), (20, None)]
    orders_df = records(
        spark,
        ORDER_SCHEMA,
        *(
            make_order(amount=total, order_date=at(f"2024-01-{day:02}"))
            for day, total in sales
        ),
    )
    assert [row[1:] for row in collect_sorted_rows(rolling_sales(orders_df))] == [
        (3, 3),
        (10, 13),
        (100, 110),
        (None, None),
    ]
