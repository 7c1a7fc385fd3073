"""Tests for the customer jobs. All personal data is synthetic."""

import datetime as dt

from tests.support import (
    at,
    delete_last_commit,
    records,
    collect_sorted_rows,
    write_files,
)
from weirhouse.jobs.customers import contacts, master
from weirhouse.jobs.customers.cleanup import standardise_customers
from weirhouse.jobs.customers.release import PUBLIC, release_customers

HEADER = "line_id,customer_id,first_name,last_name,email,street,city,state,country,is_delete,loaded_at\n"
CUSTOMER_SCHEMA = """
    customer_id bigint, first_name string, last_name string, email string, phone string, address string, city string,
    zip_code string, registration_date date
"""


def line(line_id: int, city: str, day: int, is_delete: bool = False) -> str:
    return f"{line_id},1,Ann,,,,{city},,,{is_delete},2024-06-0{day}T06:00:00\n"


def test_streaming_load_builds_scd2_history_and_ignores_redelivered_file(spark, folder):
    input_dir = f"{folder}/inbox"
    output_dir = f"{folder}/customers"
    initial_csv = HEADER + line(1, "ignored", 1) + line(2, "", 1)
    multi_file_batch = {
        "2.csv": HEADER + line(3, '""', 2),
        "3.csv": HEADER + line(4, '""', 3),
    }
    for files in ({"1.csv": initial_csv}, multi_file_batch, {"again.csv": initial_csv}):
        write_files(input_dir, files)
        master.start_customer_loads(spark, input_dir, output_dir).awaitTermination()
        delete_last_commit(output_dir)
    table = master.get_customer_table(spark, output_dir)
    assert collect_sorted_rows(
        table.history.read(), "city", "start_time", "is_current"
    ) == [
        (None, at("2024-06-01 06:00"), False),
        ("", at("2024-06-02 06:00"), True),
    ]
    assert collect_sorted_rows(table.current.read(), "city", "update_timestamp") == [
        ("", at("2024-06-02 06:00"))
    ]


def test_change_feed_distinguishes_update_from_reinsert(spark):
    states = [
        (None, True),
        (None, False),
        ("A", False),
        ("A", False),
        ("B", True),
        ("A", False),
    ]
    feed_rows = [
        {
            "line_id": day,
            "customer_id": 1,
            "city": city,
            "is_delete": is_delete,
            "loaded_at": at(f"2024-06-0{day}"),
        }
        for day, (city, is_delete) in enumerate(states, start=1)
    ]
    tracking = master.CUSTOMER_TRACKING
    change_feed_df = tracking.change_feed(
        tracking.changes(
            tracking.final_lines(records(spark, master.FEED_SCHEMA, *feed_rows))
        )
    )
    assert collect_sorted_rows(
        change_feed_df.selectExpr(
            "day(loaded_at) AS day", "action", "is_update", "city"
        )
    ) == [
        (2, "INSERT", False, None),
        (3, "DELETE", True, None),
        (3, "INSERT", True, "A"),
        (5, "DELETE", False, "A"),
        (6, "INSERT", False, "A"),
    ]
    summary_rows = collect_sorted_rows(
        master.load_summary(records(spark, master.FEED_SCHEMA, *feed_rows))
    )
    assert [row[2:] for row in summary_rows] == [
        (0, 0, 0),
        (1, 0, 0),
        (0, 1, 0),
        (0, 0, 0),
        (0, 0, 1),
        (1, 0, 0),
    ]


def test_unknown_role_falls_back_to_public_masking(spark):
    customers_df = records(
        spark,
        CUSTOMER_SCHEMA,
        {"customer_id": 1, "first_name": "A", "address": "1 Mill Lane"},
    )
    for role in (PUBLIC, "analyst_full", ""):
        masked_df = release_customers(customers_df, role).drop("registration_date")
        assert collect_sorted_rows(masked_df) == [
            (1, "A*******", None, "********", "##-###-##")
        ]


def test_standardise_customers_maps_empty_string_to_empty_array_and_preserves_nulls(
    spark,
):
    customers_df = records(
        spark,
        CUSTOMER_SCHEMA,
        {
            "customer_id": 1,
            "first_name": " éVA-lou ANN ",
            "address": "7  Mill LANE mill",
            "zip_code": "1234567",
        },
        {"customer_id": 2, "address": "", "zip_code": "12"},
        {"customer_id": 3},
    )
    assert collect_sorted_rows(
        standardise_customers(customers_df).drop("city", "email", "phone")
    ) == [
        (1, "Éva-lou Ann", "123456", ["7", "mill", "lane"], 3, "7", "mill lane"),
        (2, None, "000012", [], 0, None, ""),
        (3, *[None] * 6),
    ]


def test_contact_directory_fills_defaults_and_labels_only_active_contacts(spark):
    today = dt.date(2025, 1, 1)
    common_fields_ddl = "state string, load_timestamp timestamp_ntz"
    customer = {
        "customer_id": 7,
        "first_name": " Ann ",
        "city": "Mill",
        "registration_date": dt.date(2020, 2, 29),
    }
    restaurant = {"restaurant_id": 7, "restaurant_name": "Pier", "is_active": False}
    restaurants_df = records(
        spark,
        f"restaurant_id bigint, restaurant_name string, is_active boolean, {common_fields_ddl}",
        restaurant,
    )
    directory_df = contacts.build_contact_directory(
        records(spark, f"{CUSTOMER_SCHEMA}, {common_fields_ddl}", customer),
        restaurants_df,
        today,
    )
    assert collect_sorted_rows(
        directory_df, "contact_id", "name", "is_active", "listed_on"
    ) == [
        ("C0000000007", "Ann", True, dt.date(2020, 2, 29)),
        ("R0000000007", "Pier", False, today),
    ]
    assert collect_sorted_rows(
        contacts.build_anniversary_labels(directory_df, today, width=3)
    ) == [("C0000000007", dt.date(2025, 2, 28), "+----+\n|Ann |\n|MILL|\n+----+")]
