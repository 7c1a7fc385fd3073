import datetime as dt

from pyspark.sql.functions import lit, unix_micros

from tests.support import at, evaluate
from weirhouse.functions import dates

# Timestamps in the session time zone's DST gap and DST overlap, plus one before the Unix epoch.
EDGE_CASE_TIMESTAMPS = [
    at("2024-10-06 02:30:00.000001"),
    at("2024-04-07 02:30:00"),
    at("1969-12-31 23:59:59.999999"),
]


def test_instant_conversion_is_independent_of_session_time_zone(spark):
    expected_micros = [
        (ts - at("1970-01-01")) // dt.timedelta(microseconds=1)
        for ts in EDGE_CASE_TIMESTAMPS
    ]
    assert (
        evaluate(
            spark,
            unix_micros(dates.to_instant("x")),
            EDGE_CASE_TIMESTAMPS,
            "timestamp_ntz",
        )
        == expected_micros
    )
    assert (
        evaluate(
            spark,
            dates.from_instant(dates.to_instant("x")),
            EDGE_CASE_TIMESTAMPS,
            "timestamp_ntz",
        )
        == EDGE_CASE_TIMESTAMPS
    )


def test_completed_years_increment_on_anniversary(spark):
    birth_dates = [
        dt.date(2000, 2, 28),
        dt.date(2000, 2, 29),
        dt.date(2030, 6, 1),
        None,
    ]
    today = lit(dt.date(2025, 2, 28))
    assert evaluate(
        spark, dates.completed_years_between("x", today), birth_dates, "date"
    ) == [25, 24, -6, None]
    assert evaluate(
        spark, dates.calendar_years_between("x", today), birth_dates, "date"
    ) == [25, 25, -5, None]


def test_is_leap_year(spark):
    input_dates = [dt.date(year, 1, 1) for year in (1900, 2000, 2023, 2024)]
    assert evaluate(spark, dates.is_leap_year("x"), input_dates, "date") == [
        False,
        True,
        False,
        True,
    ]


def test_period_range_includes_full_end_period_but_time_of_day_range_ends_at_exact_time(
    spark,
):
    timestamps = [
        at(f"2024-01-15 {time_str}")
        for time_str in ("10:29:59.9", "10:30", "10:45", "10:45:30", "10:46")
    ]
    period_filter = dates.in_periods("x", "2024-01-15 10:30", "2024-01-15 10:45")
    time_of_day_filter = dates.in_time_of_day_range(
        "x", dt.time(10, 30), dt.time(10, 45)
    )
    overnight_filter = dates.in_time_of_day_range("x", dt.time(10, 46), dt.time(10, 30))
    assert evaluate(spark, period_filter, timestamps, "timestamp_ntz") == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert evaluate(spark, time_of_day_filter, timestamps, "timestamp_ntz") == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert evaluate(spark, overnight_filter, timestamps, "timestamp_ntz") == [
        True,
        True,
        False,
        False,
        True,
    ]


def test_interval_includes_start_and_excludes_end(spark):
    timestamps = [at("2024-01-15"), at("2024-01-16"), None]
    one_day_filter = dates.in_interval("x", dt.date(2024, 1, 15), dt.date(2024, 1, 16))
    assert evaluate(spark, one_day_filter, timestamps, "timestamp_ntz") == [
        True,
        False,
        False,
    ]
    assert evaluate(spark, dates.in_interval("x"), timestamps, "timestamp_ntz") == [
        True,
        True,
        False,
    ]
