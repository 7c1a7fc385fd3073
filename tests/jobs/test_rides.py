import datetime as dt
import os
import uuid
from unittest import mock

import pytest

from tests.support import (
    Inbox,
    at,
    delete_last_commit,
    records,
    collect_sorted_rows,
    write_files,
)
from weirhouse.jobs.rides import lakehouse, models, refine, star, upkeep
from weirhouse.jobs.rides.fare_model import score_later_trips
from weirhouse.jobs.rides.refine import TRIP_SCHEMA
from weirhouse.operators.quality import count_violations
from weirhouse.sources.formats import CSV, FileFormat

ROUTE = {
    "pickup_borough": "North",
    "pickup_location": "Mill",
    "dropoff_borough": "South",
    "dropoff_location": "Pier",
}


def make_trip(day: int | None = 1, **overrides) -> dict:
    pickup_time = day and at(f"2024-01-{day:02} 08:00")
    return {
        "trip_id": "t",
        "vendor_id": 1,
        "payment_type": "Cash",
        "pickup_datetime": pickup_time,
        **ROUTE,
        **overrides,
    }


def test_refining_processes_each_file_once_and_quarantines_malformed_lines(
    spark, folder
):
    raw_dir, refined_dir, errors_dir = (
        f"{folder}/{name}" for name in ("raw", "refined", "errors")
    )
    trips_df = records(
        spark,
        TRIP_SCHEMA,
        make_trip(rate_code=""),
        make_trip(rate_code=' "a",\nb '),
        make_trip(),
        make_trip(),
    )
    refine.land_trips(trips_df.filter("rate_code IS NULL"), raw_dir)
    refine.start_refining(spark, raw_dir, refined_dir, errors_dir).awaitTermination()
    delete_last_commit(refined_dir)
    refine.land_trips(trips_df.filter("rate_code IS NOT NULL"), raw_dir)
    # Synthetic malformed lines, in a file whose modification time is backdated by years.
    write_files(raw_dir, {"broken.json": '{"trip_id": "cut\n{"vendor_id": "seven"}\n'})
    os.utime(f"{raw_dir}/broken.json", (1e9, 1e9))
    for _ in range(2):
        refine.start_refining(
            spark, raw_dir, refined_dir, errors_dir
        ).awaitTermination()

    assert collect_sorted_rows(
        refine.read_refined_trips(spark, refined_dir)
    ) == collect_sorted_rows(trips_df)
    assert (
        collect_sorted_rows(spark.read.json(f"{errors_dir}/*"), "raw_file")
        == [("broken.json",)] * 2
    )


def test_star_schema_counts_every_trip_and_is_overwritten_on_rerun(spark, folder):
    trips = [
        make_trip(total_amount=10.0, fare_amount=8.0),
        make_trip(total_amount=10.0, fare_amount=8.0),
        make_trip(total_amount=5.0, fare_amount=2.0, pickup_borough="East"),
        make_trip(total_amount=-4.0, vendor_id=None, dropoff_borough=None),
        make_trip(day=None, vendor_id=2, payment_type=None, pickup_location=None),
    ]
    CSV.write(records(spark, TRIP_SCHEMA, *trips), f"{folder}/refined/run-1")
    CSV.write(
        records(spark, TRIP_SCHEMA, make_trip(vendor_id=9)), f"{folder}/refined/other"
    )
    row_counts = [
        star.load_star_from_files(spark, f"{folder}/refined", f"{folder}/star", pattern)
        for pattern in ("*", "run-*")
    ]
    assert (
        row_counts[1]
        == {"dim_vendor": 2, "dim_payment": 1, "dim_location": 2, "fact_trips": 4}
        != row_counts[0]
    )

    star_schema = star.RideStar.read(spark, f"{folder}/star")
    assert collect_sorted_rows(
        star_schema.resolved_fact(), "vendor_id", "pickup_borough", "total_trips"
    ) == [
        (None, None, 1),
        (1, "East", 1),
        (1, "North", 2),
        (2, None, 1),
    ]
    assert collect_sorted_rows(models.top_routes(star_schema)) == [
        ("Mill", "Pier", 25.0, 3, 1)
    ]
    assert collect_sorted_rows(models.daily_fare(star_schema)) == [
        (None, None),
        (dt.date(2024, 1, 1), 5.0),
    ]

    models.build_models(spark, f"{folder}/star", f"{folder}/models")
    failed_checks_df = models.check_models(
        spark, f"{folder}/star", f"{folder}/models"
    ).filter("NOT passed")
    assert collect_sorted_rows(failed_checks_df, "test_name", "failures") == [
        ("revenue_not_negative", 1),
        ("revenue_not_null", 1),
    ]


def test_vendor_keys_stay_valid_when_rerun_fails_between_dimension_and_fact_writes(
    spark, folder
):
    existing_trip = make_trip(vendor_id=2, total_amount=10.0)
    new_trip = make_trip(vendor_id=1, total_amount=1.0)
    vendor_keys = collect_sorted_rows(
        star.load_star(records(spark, TRIP_SCHEMA, existing_trip), folder).dim_vendor
    )
    original_write = FileFormat.write

    def fail_on_fact_write(file_format: FileFormat, df, target: str, **options) -> None:
        if target.endswith("fact_trips"):
            raise OSError("stopped by the test")
        original_write(file_format, df, target, **options)

    with mock.patch.object(FileFormat, "write", fail_on_fact_write), pytest.raises(
        OSError, match="stopped"
    ):
        star.load_star(records(spark, TRIP_SCHEMA, existing_trip, new_trip), folder)
    assert collect_sorted_rows(
        models.revenue_by_vendor(star.RideStar.read(spark, folder))
    ) == [(2, 10.0, 1)]
    assert set(vendor_keys) < set(
        collect_sorted_rows(
            star.load_star(
                records(spark, TRIP_SCHEMA, existing_trip, new_trip), folder
            ).dim_vendor
        )
    )


def test_lakehouse_handles_empty_input_and_is_idempotent(spark, folder):
    database = f"test_{uuid.uuid4().hex}"
    layer_totals = []
    for batch in (
        [],
        [make_trip(total_amount=3.0), make_trip(vendor_id=None, total_amount=-1.0)],
        [],
    ):
        refine.land_trips(records(spark, TRIP_SCHEMA, *batch), f"{folder}/raw")
        checks_df = lakehouse.run_lakehouse(
            spark, f"{folder}/raw", f"{folder}/lake", database
        )
        layer_totals.append(
            {
                name: tuple(totals)
                for name, *totals in collect_sorted_rows(
                    lakehouse.reconcile_layers(spark, database)
                )
            }
        )
    assert (
        set(layer_totals[0].values()) == {(0, None)}
        and layer_totals[1] == layer_totals[2]
    )
    assert layer_totals[2]["refined_trips"] == layer_totals[2]["fact_trips"] == (2, 2.0)
    assert (
        layer_totals[2]["dim_vendor"],
        layer_totals[2]["ride_revenue_by_vendor"],
    ) == ((1, None), (1, 3.0))
    assert collect_sorted_rows(checks_df.filter("NOT passed"), "test_name") == [
        ("revenue_not_negative",)
    ]


def test_trip_validation_rules_at_boundary_values(spark):
    pickup_time = at("2024-01-01 08:00")
    valid_trip = make_trip(
        dropoff_datetime=pickup_time,
        event_time=at("2024-01-02 08:00"),
        trip_distance=0.1,
        total_amount=0.0,
    )
    invalid_values_by_rule = {
        "vendor_known": {"vendor_id": None},
        "places_known": {"dropoff_location": None},
        "ends_after_start": {"pickup_datetime": at("2024-01-01 08:00:01")},
        "distance_positive": {"trip_distance": 0.0},
        "amount_not_negative": {"total_amount": -0.01},
        "sent_within_a_day": {"event_time": at("2024-01-02 08:00:01")},
    }
    expected = {
        rule: count for count, rule in enumerate(invalid_values_by_rule, start=1)
    }
    invalid_trips = [
        valid_trip | invalid_values_by_rule[rule]
        for rule, count in expected.items()
        for _ in range(count)
    ]
    violations_df = count_violations(
        records(spark, TRIP_SCHEMA, valid_trip, *invalid_trips),
        refine.TRIP_VIOLATION_CONDITIONS,
    )
    assert dict(collect_sorted_rows(violations_df, "test_name", "failures")) == expected


def test_late_trips_update_only_their_partition_and_replay_does_not_double_count(
    spark, folder
):
    source = Inbox(spark, folder, TRIP_SCHEMA)
    output = f"{folder}/totals"
    table = upkeep.get_daily_revenue_table(spark, output)
    source.deliver(
        make_trip(1, total_amount=1.0), make_trip(2, total_amount=2.0), make_trip(None)
    )
    upkeep.start_daily_revenue(source.stream, output).awaitTermination()
    second_day_files = {
        path for path in table.read().inputFiles() if "2024-01-02" in path
    }
    source.deliver(make_trip(1, total_amount=4.0), make_trip(None))
    upkeep.start_daily_revenue(source.stream, output).awaitTermination()
    delete_last_commit(output)
    upkeep.start_daily_revenue(source.stream, output).awaitTermination()

    assert collect_sorted_rows(table.read()) == [
        (None, 1, 2, None),
        (dt.date(2024, 1, 1), 1, 2, 5.0),
        (dt.date(2024, 1, 2), 1, 1, 2.0),
    ]
    assert second_day_files and second_day_files < set(table.read().inputFiles())


def test_fare_model_trains_only_on_valid_trips_before_cutoff(spark):
    def make_trip_with_fare(day: int, miles: float, minutes: int, fare: float) -> dict:
        return make_trip(
            day,
            trip_distance=miles,
            dropoff_datetime=at(f"2024-01-{day:02} 08:{minutes:02}"),
            fare_amount=fare,
        )

    training_trips = [
        make_trip_with_fare(1, miles, minutes, 3 + 2 * miles + minutes / 2)
        for miles, minutes in [(1.0, 4), (2.0, 30), (6.0, 11)]
    ]
    invalid_trips = [
        make_trip_with_fare(1, 0.0, 5, 99.0),
        make_trip_with_fare(1, 1.0, 0, 99.0),
        make_trip_with_fare(1, 1.0, 5, -99.0),
        make_trip_with_fare(1, 1.0, 5, float("inf")),
    ]
    trips_df = records(
        spark,
        TRIP_SCHEMA,
        *training_trips,
        *invalid_trips,
        make_trip_with_fare(9, 10.0, 20, 500.0),
    )
    assert collect_sorted_rows(
        score_later_trips(trips_df, dt.date(2024, 1, 5)), "predicted_fare"
    ) == [(pytest.approx(33),)]
    assert collect_sorted_rows(
        score_later_trips(trips_df.filter("fare_amount = 500"), dt.date(2024, 1, 5)),
        "predicted_fare",
    ) == [(0,)]
