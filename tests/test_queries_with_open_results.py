"""Tests for queries that SQL can only partly verify: surrogate keys, wall-clock times, random values and JSON."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_keys_one_to_one,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_query,
)
from weirhouse.jobs.analysis import queries as analysis
from weirhouse.jobs.customers import queries as customers
from weirhouse.jobs.food import expected_sql as food_sql
from weirhouse.jobs.food import queries as food
from weirhouse.jobs.loans import expected_sql as loans_sql
from weirhouse.jobs.loans import queries as loans
from weirhouse.jobs.messaging import expected_sql as messaging_sql
from weirhouse.jobs.messaging import queries as messaging
from weirhouse.jobs.prices import expected_sql as prices_sql
from weirhouse.jobs.prices import queries as prices


@pytest.mark.parametrize(
    ("query", "statement", "entities"),
    [
        (food.food_dim_customer, food_sql.FOOD_DIM_CUSTOMER_WITHOUT_KEYS, ["customer"]),
        (
            food.food_dim_restaurant,
            food_sql.FOOD_DIM_RESTAURANT_WITHOUT_KEYS,
            ["restaurant"],
        ),
        (
            food.food_fact_order_patterns,
            food_sql.FOOD_FACT_ORDER_PATTERNS_WITHOUT_KEYS,
            ["customer", "restaurant"],
        ),
        (
            loans.loan_dim_customer,
            loans_sql.LOAN_DIM_CUSTOMER_WITHOUT_KEYS,
            ["customer"],
        ),
        (loans.loan_dim_device, loans_sql.LOAN_DIM_DEVICE_WITHOUT_KEYS, ["device"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_table_with_surrogate_keys(spark, data_dir, sql, query, statement, entities):
    result_df = run_query(query, spark, data_dir)
    assert_matches_sql(
        result_df, sql.sql(statement), ignore=[f"{entity}_key" for entity in entities]
    )
    for entity in entities:
        assert_keys_one_to_one(result_df, f"{entity}_key", f"{entity}_id")


def test_food_warehouse_load_audit_log(spark, data_dir, sql):
    audit_df = run_query(food.food_warehouse_load, spark, data_dir)
    time_columns = ["load_start_time", "load_end_time"]
    assert_matches_sql(
        audit_df,
        sql.sql(food_sql.FOOD_WAREHOUSE_LOAD_WITHOUT_TIMES),
        ignore=time_columns,
    )
    assert all(
        start <= end for start, end in collect_sorted_rows(audit_df, *time_columns)
    )


def test_customer_history_passes_data_quality_checks(spark, data_dir):
    checks_df = run_query(customers.customer_history_check, spark, data_dir)
    assert collect_sorted_rows(checks_df, "failures", "passed") == [(0, True)] * 5


def test_fraud_rings_match_bfs_connected_components(spark, data_dir, sql):
    neighbours = defaultdict(set)
    events = sql.sql(
        "SELECT e.customer.customer_id, device.device_id, device.ip_address FROM loan_events e"
    )
    for customer, *identifiers in events.filter("customer_id IS NOT NULL").fetchall():
        identifier_nodes = {
            pair for pair in zip(("device", "address"), identifiers) if pair[1]
        }
        neighbours[customer] |= identifier_nodes
        for identifier_node in identifier_nodes:
            neighbours[identifier_node].add(customer)
    expected, visited = [], set()
    for root in sorted(node for node in neighbours if isinstance(node, str)):
        frontier, members = {root} - visited, []
        while frontier:
            visited |= frontier
            members += [node for node in frontier if isinstance(node, str)]
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        expected += [(member, root, len(members)) for member in members]
    assert_same_rows(
        collect_sorted_rows(run_query(loans.loan_fraud_rings, spark, data_dir)),
        expected,
    )


def test_published_ticks_round_trip_through_json(spark, data_dir, sql):
    messages_df = run_query(prices.stock_tick_publish, spark, data_dir)
    assert_matches_sql(
        messages_df,
        sql.sql(prices_sql.STOCK_TICK_PUBLISH_WITHOUT_VALUE),
        ignore=["msg_value"],
    )
    json_keys = ("symbol", "price", "change", "percent_change", "volume", "timestamp")
    columns = (
        "msg_key",
        "price",
        "price_change",
        "change_percent",
        "volume",
        "tick_time",
    )
    for payload, *values in collect_sorted_rows(messages_df, "msg_value", *columns):
        assert json.loads(payload) == {
            key: value for key, value in zip(json_keys, values) if value is not None
        }


def test_station_messages_contain_full_json_element(spark, data_dir, sql):
    messages_df = run_query(messaging.bike_feed_route, spark, data_dir)
    assert_matches_sql(
        messages_df,
        sql.sql(messaging_sql.BIKE_FEED_ROUTE_WITHOUT_VALUE),
        ignore=["msg_value"],
    )
    feeds = dict(
        sql.sql(
            "SELECT file_path, file_text FROM landed_files WHERE folder = 'bike_feeds'"
        ).fetchall()
    )
    for path, index, payload in collect_sorted_rows(
        messages_df, "file_path", "station_no", "msg_value"
    ):
        assert json.dumps(json.loads(payload)) == json.dumps(
            json.loads(feeds[path])["data"]["stations"][index]
        )


def test_approx_row_counts_are_within_tolerance_and_deterministic(spark, data_dir, sql):
    estimates = collect_sorted_rows(
        run_query(analysis.approx_row_count, spark, data_dir)
    )
    assert len(estimates) == 3 and estimates == collect_sorted_rows(
        run_query(analysis.approx_row_count, spark, data_dir)
    )
    for table, sample_count, estimate, low, high in estimates:
        actual = len(sql.table(table))
        assert estimate == 10 * sample_count and 0 <= low <= estimate <= high
        assert abs(estimate - actual) <= 15 * math.sqrt(actual) + 50
        assert 8 * math.sqrt(estimate) <= high - low <= 16 * math.sqrt(estimate) + 50


def test_approx_fare_quartiles_are_within_rank_error(spark, data_dir, sql):
    priced_trips = sql.table("ride_trips").filter("fare_amount IS NOT NULL")
    fares = dict(
        priced_trips.aggregate(
            "pickup_location, list_sort(list(fare_amount))"
        ).fetchall()
    )
    rows = collect_sorted_rows(
        run_query(analysis.approx_fare_quartiles, spark, data_dir)
    )
    assert {pickup: count for pickup, count, *_ in rows} == {
        pickup: len(values) for pickup, values in fares.items()
    }
    for pickup, count, *quartiles in rows:
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            ranks = [
                rank
                for rank, fare in enumerate(fares[pickup], start=1)
                if fare == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_routing_isolates_hot_keys_and_balances_other_buckets(spark, data_dir, sql):
    trip_counts = dict(
        sql.sql(
            "SELECT pickup_location, count(*) FROM ride_trips GROUP BY 1"
        ).fetchall()
    )
    hot_keys = sorted(
        trip_counts.keys() - {None}, key=lambda pickup: (-trip_counts[pickup], pickup)
    )[:2]
    pickup_counts = Counter()
    bucket_counts = Counter()
    for bucket, pickup, count in collect_sorted_rows(
        run_query(analysis.hot_key_routing, spark, data_dir)
    ):
        assert (bucket == 0) == (pickup in hot_keys)
        pickup_counts[pickup] += count
        bucket_counts[bucket] += count
    assert pickup_counts == trip_counts and sorted(bucket_counts) == [0, 1, 2]
    assert abs(bucket_counts[1] - bucket_counts[2]) <= 6 * math.sqrt(
        bucket_counts[1] + bucket_counts[2]
    )


def test_random_columns_match_distributions_and_are_uncorrelated(spark, data_dir, sql):
    result_df = run_query(analysis.random_columns, spark, data_dir)
    assert collect_sorted_rows(result_df, "o_orderkey") == sorted(
        sql.sql("SELECT o_orderkey FROM orders").fetchall()
    )
    samples = np.array(
        result_df.selectExpr(
            "uniform_value", "normal_value", "int_value", "unix_date(random_date)"
        ).collect()
    )
    first_day = 1.5e9 / 86_400
    last_day = 1.7e9 / 86_400
    means = np.array([0.5, 0, 21.5, (first_day + last_day - 1) / 2])
    std_devs = np.array(
        [1, math.sqrt(12), math.sqrt(36**2 - 1), last_day - first_day]
    ) / math.sqrt(12)
    tolerance = 5 / math.sqrt(len(samples))
    assert (abs(samples.mean(axis=0) - means) <= tolerance * std_devs).all()
    assert (abs(samples.std(axis=0) / std_devs - 1) <= tolerance).all()
    assert (abs(np.corrcoef(samples.T) - np.eye(4)) <= tolerance).all()
    assert (
        0 <= samples[:, 0].min()
        and samples[:, 0].max() < 1
        and set(samples[:, 2]) == set(range(4, 40))
    )
