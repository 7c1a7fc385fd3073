"""Tests for the loan jobs. All applicants, credit scores and addresses are synthetic."""

import datetime as dt
from pathlib import Path

import pytest

from tests.support import (
    Inbox,
    at,
    delete_last_commit,
    records,
    collect_sorted_rows,
    stop_before_writing,
    write_files,
)
from weirhouse.jobs.loans import fraud
from weirhouse.jobs.loans.credit import (
    BUREAU_SCHEMA,
    build_credit_profiles,
    read_bureau_files,
    with_point_in_time_score,
)
from weirhouse.jobs.loans.staging import (
    EVENT_SCHEMA,
    StagingArea,
    split_events,
    start_staging,
)
from weirhouse.jobs.loans.star import LoanStarSchema, load_loans
from weirhouse.jobs.loans.views import create_views
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.formats import CSV, JSON_LINES
from weirhouse.warehouse.stored import StoredTable


def make_loan_event(
    event_id: str,
    day: int = 24,
    customer: dict | None = None,
    application: dict | None = None,
    **device_fields,
) -> dict:
    return {
        "event_id": event_id,
        "ingestion_ts": at(f"2024-12-{day} 09:00"),
        "customer": {"customer_id": "CUST1", **(customer or {})},
        "application": {"application_id": "APP1", **(application or {})},
        "device": device_fields or None,
    }


def make_credit_report(
    line_id: int, score: int | None, reported: int = 1, loaded: int = 24
) -> dict:
    date_fields = {
        "report_date": dt.date(2024, 12, reported),
        "loaded_on": dt.date(2024, 12, loaded),
    }
    return {
        "line_id": line_id,
        "customer_id": "CUST_1",
        "credit_score": score,
        **date_fields,
    }


def test_credit_score_band_boundaries(spark):
    band_by_score = {
        None: "Risky",
        649: "Risky",
        650: "Good",
        749: "Good",
        750: "Excellent",
    }
    bureau_df = records(
        spark,
        BUREAU_SCHEMA,
        *(
            make_credit_report(n, score, reported=n)
            for n, score in enumerate(band_by_score, start=1)
        ),
    )
    assert (
        dict(
            collect_sorted_rows(
                build_credit_profiles(bureau_df), "credit_score", "credit_score_band"
            )
        )
        == band_by_score
    )


def test_fraud_reason_comes_from_first_matching_rule(spark):
    cases = {
        (599, 2_000_000, "WEB", "UNKNOWN"): (True, "Low Credit Score"),
        (600, 1_000_001, None, None): (True, "High Loan Amount"),
        (None, None, "WEB", "UNKNOWN"): (True, None),
        (600, 1_000_000, "web", "UNKNOWN"): (False, None),
        (None, None, None, None): (False, None),
    }
    applications_df = create_literal_table(
        spark,
        cases,
        "credit_score int, requested_amount int, channel string, device_type string",
    )
    assert {
        row[:4]: row[4:]
        for row in collect_sorted_rows(fraud.with_fraud_flags(applications_df))
    } == cases


@pytest.mark.parametrize("stopped_at", ["stg_customer", "stg_loan_application"])
def test_staging_writes_each_event_exactly_once_per_table_after_failure(
    spark, folder, stopped_at
):
    staging_area = StagingArea(spark, f"{folder}/staging")
    with stop_before_writing(stopped_at):
        staging_area.stage(
            records(spark, EVENT_SCHEMA, make_loan_event("E1"), make_loan_event("E1"))
        )
    for batch in (
        [make_loan_event("E2")],
        [make_loan_event("E1"), make_loan_event("E2"), make_loan_event("E3", day=10)],
    ):
        JSON_LINES.write(
            records(spark, EVENT_SCHEMA, *batch), f"{folder}/inbox", mode="append"
        )
        start_staging(spark, f"{folder}/inbox", f"{folder}/staging").awaitTermination()
    assert [collect_sorted_rows(df, "event_id") for df in staging_area.read()] == [
        [("E1",), ("E2",), ("E3",)]
    ] * 3


def test_batch_with_only_malformed_records_is_quarantined(spark, folder):
    for name in ("first.json", "second.json"):
        write_files(folder, {f"inbox/{name}": '{"event_id": "cut\n'})
        start_staging(spark, f"{folder}/inbox", f"{folder}/staging").awaitTermination()
    assert collect_sorted_rows(
        spark.read.json(f"{folder}/staging/errors/*"), "raw_file"
    ) == [("first.json",), ("second.json",)]
    assert StagingArea(spark, f"{folder}/staging").side_by_side().isEmpty()


def test_merge_customers_preserves_keys_and_insert_only_columns_and_ignores_replayed_batch(
    spark, folder
):
    first_batch = [
        make_loan_event("E9", 24, {"gender": "F", "city": "Old"}),
        make_loan_event("E10", 24, {"gender": "earlier as text"}),
    ]
    second_batch = [
        make_loan_event("E2", 25, {"gender": "M", "date_of_birth": "31/12/2000"}),
        make_loan_event("E3", 25, {"customer_id": "CUST0"}),
    ]
    incremental_star = LoanStarSchema(spark, f"{folder}/a")
    full_load_star = LoanStarSchema(spark, f"{folder}/b")
    for batch in (first_batch, second_batch, first_batch):
        incremental_star.merge_customers(
            split_events(records(spark, EVENT_SCHEMA, *batch)).customers
        )
    full_load_star.merge_customers(
        split_events(
            records(spark, EVENT_SCHEMA, *first_batch, *second_batch)
        ).customers
    )

    customers_df = incremental_star.customers.read()
    assert collect_sorted_rows(
        customers_df,
        "customer_key",
        "customer_id",
        "gender",
        "city",
        "age",
        "effective_from",
    ) == [
        (1, "CUST1", "F", None, 24, dt.date(2024, 12, 24)),
        (2, "CUST0", None, None, None, dt.date(2024, 12, 25)),
    ]
    assert collect_sorted_rows(
        customers_df.drop("customer_key")
    ) == collect_sorted_rows(full_load_star.customers.read().drop("customer_key"))


def test_load_loans_uses_latest_credit_report_and_is_idempotent(spark, folder):
    bureau_df = records(
        spark,
        BUREAU_SCHEMA,
        make_credit_report(1, 800),
        make_credit_report(2, 700, 2, loaded=25),
        make_credit_report(3, 500, 2),
    )
    CSV.write(bureau_df, f"{folder}/bureau", partition_by=["loaded_on"])
    events_df = records(
        spark,
        EVENT_SCHEMA,
        make_loan_event("E1"),
        make_loan_event("E1"),
        make_loan_event("E2", 25, {"customer_id": None}, device_id="D1"),
    )
    with stop_before_writing("fact_loan_application"):
        load_loans(events_df, f"{folder}/bureau", folder)
    assert [
        load_loans(events_df, f"{folder}/bureau", folder, since)
        for since in (None, dt.date(2024, 12, 25))
    ] == [2, 0]

    star = LoanStarSchema(spark, folder)
    assert collect_sorted_rows(
        star.resolved_fact(),
        "event_id",
        "customer_id",
        "device_id",
        "credit_score",
        "fraud_flag",
    ) == [
        ("E1", "CUST1", None, 500, True),
        ("E2", None, "D1", None, False),
    ]
    create_views(star)
    assert collect_sorted_rows(spark.sql("SELECT * FROM risky_application_count")) == [
        (1,)
    ]


def test_views_stay_bound_to_their_star_schema_and_date_dimension_has_no_duplicates(
    spark, folder
):
    staged_events = split_events(
        records(
            spark,
            EVENT_SCHEMA,
            {**make_loan_event("E1"), "event_ts": "2024-02-29 10:00:00"},
            make_loan_event("E2"),
        )
    )
    high_risk_star = LoanStarSchema(spark, f"{folder}/a")
    low_risk_star = LoanStarSchema(spark, f"{folder}/b")
    for star, score in (
        (high_risk_star, 500),
        (high_risk_star, 500),
        (low_risk_star, 800),
    ):
        star.load(
            staged_events, records(spark, BUREAU_SCHEMA, make_credit_report(1, score))
        )
    create_views(
        high_risk_star,
        "fraud_case_count",
        "risky_application_count",
        "applications_by_day",
    )
    create_views(
        low_risk_star,
        "applications_by_device",
        "applications_by_age_group",
        "active_loans_by_report",
    )

    assert collect_sorted_rows(spark.table("fraud_case_count")) == [(2, 2)]
    assert collect_sorted_rows(spark.table("risky_application_count")) == [(2,)]
    daily_df = spark.table("applications_by_day")
    assert daily_df.count() == 366 and collect_sorted_rows(
        daily_df.filter("application_count > 0")
    ) == [
        (20240229, dt.date(2024, 2, 29), 29, 2, "February", 1, 2024, "Thursday", 1, 1)
    ]


def test_staging_deduplication_reads_only_the_batch_date_partitions(spark, folder):
    staging_area = StagingArea(spark, folder)
    staging_area.stage(
        records(
            spark, EVENT_SCHEMA, make_loan_event("E1", 24), make_loan_event("E2", 25)
        )
    )
    for path in Path(folder).glob("*/*/ingested_on=2024-12-24/*.parquet"):
        path.write_text("deliberately corrupted")
    staging_area.stage(
        records(
            spark, EVENT_SCHEMA, make_loan_event("E2", 25), make_loan_event("E3", 25)
        )
    )
    assert collect_sorted_rows(
        staging_area.devices.read_partitions([dt.date(2024, 12, 25)]), "event_id"
    ) == [("E2",), ("E3",)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        staging_area.devices.read().collect()


def test_point_in_time_join_uses_score_as_of_application_date(spark):
    profiles_df = build_credit_profiles(
        records(
            spark,
            BUREAU_SCHEMA,
            make_credit_report(1, 500, reported=2),
            make_credit_report(2, 700, reported=4),
        )
    )
    applications = [("CUST1", dt.date(2024, 12, day)) for day in range(1, 6)]
    scored_df = with_point_in_time_score(
        create_literal_table(
            spark, applications, "customer_id string, applied_on date"
        ),
        profiles_df,
    )
    assert [
        score
        for _, score in collect_sorted_rows(scored_df, "applied_on", "credit_score")
    ] == [None, 500, 500, 700, 700]


def test_redelivered_or_replayed_events_do_not_create_duplicate_alerts(spark, folder):
    source = Inbox(spark, folder, EVENT_SCHEMA)
    output_dir = f"{folder}/alerts"
    bureau_df = records(spark, BUREAU_SCHEMA, make_credit_report(1, 500))
    batches = [
        [make_loan_event("E1"), make_loan_event("E1")],
        [
            make_loan_event("E1"),
            make_loan_event("E2"),
            make_loan_event("E3", customer={"customer_id": "CUST2"}),
        ],
    ]
    for batch in batches:
        source.deliver(*batch)
        fraud.start_alerts(source.stream, bureau_df, output_dir).awaitTermination()
        delete_last_commit(output_dir)
    assert collect_sorted_rows(StoredTable(spark, output_dir).read(), "event_id") == [
        ("E1",),
        ("E2",),
    ]


def test_fraud_rings_link_transitively_and_ignore_empty_identifiers_and_null_customers(
    spark,
):
    customer_identifiers = [
        *[("c", "D1", None), ("b", "D1", "192.0.2.1"), ("a", "", "192.0.2.1")],
        *[
            ("d", "", None),
            ("e", "192.0.2.1", ""),
            (None, "D1", "192.0.2.9"),
            ("f", None, "192.0.2.9"),
        ],
    ]
    events = [
        make_loan_event(
            "E",
            customer={"customer_id": customer_id},
            device_id=device_id,
            ip_address=ip,
        )
        for customer_id, device_id, ip in customer_identifiers
    ]
    expected = [(customer_id, "a", 3) for customer_id in "abc"] + [
        (customer_id, customer_id, 1) for customer_id in "def"
    ]
    assert (
        collect_sorted_rows(fraud.fraud_rings(records(spark, EVENT_SCHEMA, *events)))
        == expected
    )


def test_read_bureau_files_includes_hidden_csv_files(spark, folder):
    header = "line_id,customer_id,credit_score,total_accounts,active_loans,past_defaults,enquiries,bureau,report_date"
    paths = [
        "loaded_on=2024-12-01/a.csv",
        "loaded_on=2024-12-01/_b.csv",
        "loaded_on=2024-12-02/.c.csv",
    ]
    files = {
        path: f"{header}\n{line_id},CUST_1,700,1,1,0,0,X,2024-11-30\n"
        for line_id, path in enumerate(paths)
    }
    write_files(
        folder,
        {**files, "_README": "not a report", "loaded_on=2024-12-02/_SUCCESS": "done"},
    )
    first_date = dt.date(2024, 12, 1)
    second_date = dt.date(2024, 12, 2)
    assert collect_sorted_rows(
        read_bureau_files(spark, folder), "line_id", "loaded_on"
    ) == [(0, first_date), (1, first_date), (2, second_date)]
