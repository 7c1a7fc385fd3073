import datetime as dt
import random
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, stop_before_writing
from weirhouse.operators.history import END_OF_TIME, ChangeTrackingSpec
from weirhouse.plans.literals import create_literal_table
from weirhouse.warehouse.tracked import TrackedTable

TRACKING = ChangeTrackingSpec("id", ("city",))
SCHEMA = (
    "loaded_at timestamp_ntz, line_id bigint, id int, city string, is_delete boolean"
)


def day(day_of_month: int) -> dt.datetime:
    return dt.datetime(2024, 6, day_of_month, 6)


def make_random_feed() -> list[tuple]:
    rng = random.Random(4)
    return [
        (
            day(rng.randint(1, 6)),
            line_id,
            rng.choice([None, *range(12)]),
            rng.choice([None, "", "a", "A"]),
            rng.random() < 0.25,
        )
        for line_id in range(150)
    ]


def build_expected_history(feed: list[tuple]) -> list[tuple]:
    latest_changes = {
        (ts, key): (city, is_delete)
        for ts, _, key, city, is_delete in sorted(feed)
        if key is not None
    }
    current, closed = {}, []
    for (ts, key), (city, is_delete) in latest_changes.items():
        if key in current and (is_delete or current[key][0] != city):
            closed.append((key, *current.pop(key), ts, False))
        if not is_delete:
            current.setdefault(key, (city, ts))
    return closed + [
        (key, *version, END_OF_TIME, True) for key, version in current.items()
    ]


def assert_table_matches_feed(table: TrackedTable, feed: list[tuple]) -> None:
    expected = build_expected_history(feed)
    assert_same_rows(collect_sorted_rows(table.history.read()), expected)
    assert_same_rows(
        collect_sorted_rows(table.current.read()),
        [version[:3] for version in expected if version[-1]],
    )


@pytest.mark.parametrize(
    "deliveries", [["123456"], ["1", "23", "", "456"], ["156", "23", "1234"]], ids=str
)
def test_result_is_independent_of_batching_and_arrival_order(spark, folder, deliveries):
    feed = make_random_feed()
    table = TrackedTable(spark, folder, TRACKING)
    for days in deliveries:
        table.apply(
            create_literal_table(
                spark, [change for change in feed if str(change[0].day) in days], SCHEMA
            )
        )
    assert_table_matches_feed(table, feed)


def test_load_can_be_split_across_batches(spark, folder):
    feed = make_random_feed()
    table = TrackedTable(spark, folder, TRACKING)
    for batch in (feed[::2], feed[1::2]):
        table.apply(create_literal_table(spark, batch, SCHEMA))
    assert_table_matches_feed(table, feed)


@pytest.mark.parametrize("stopped_at", ["current", "history"])
@pytest.mark.parametrize("resumed_from", [3, 5], ids=["replayed", "not replayed"])
def test_next_batch_recovers_interrupted_batch(spark, folder, stopped_at, resumed_from):
    feed = make_random_feed()
    table = TrackedTable(spark, folder, TRACKING)
    changes_df = create_literal_table(spark, feed, SCHEMA)
    table.apply(changes_df.filter("day(loaded_at) <= 2"))
    with stop_before_writing(stopped_at):
        table.apply(changes_df.filter("day(loaded_at) IN (3, 4)"))
    table.apply(changes_df.filter(f"day(loaded_at) >= {resumed_from}"))
    assert_table_matches_feed(table, feed)


@pytest.mark.parametrize(
    ("loaded_on", "history_buckets"),
    [(9, 1), (2, 1), (3, 2)],
    ids=["next", "late", "in parts"],
)
def test_single_change_rewrites_only_affected_buckets_and_replay_is_noop(
    spark, folder, loaded_on, history_buckets
):
    feed = [
        (day(load_day), key, key, f"city {load_day}", False)
        for key in range(100)
        for load_day in (1, 3)
    ]
    table = TrackedTable(spark, folder, TRACKING)
    table.apply(create_literal_table(spark, feed, SCHEMA))
    current_files, history_files = (
        set(subtable.read().inputFiles()) for subtable in (table.current, table.history)
    )

    change = (day(loaded_on), 999, 7, "city 1" if loaded_on == 3 else "moved", False)
    table.apply(create_literal_table(spark, [change], SCHEMA))
    assert_table_matches_feed(table, [*feed, change])
    assert len(current_files) == 8 and len(
        current_files - set(table.current.read().inputFiles())
    ) == (loaded_on != 2)
    assert (
        len(history_files) == 16
        and len(history_files - set(table.history.read().inputFiles()))
        == history_buckets
    )

    paths_before_replay = set(Path(folder).rglob("*"))
    table.apply(create_literal_table(spark, [*feed, change], SCHEMA))
    assert set(Path(folder).rglob("*")) == paths_before_replay


def test_enabling_history_later_backfills_from_first_load(spark, folder):
    feed = make_random_feed()
    changes_df = create_literal_table(spark, feed, SCHEMA)
    TrackedTable(spark, folder, TRACKING, keep_history=False).apply(
        changes_df.filter("day(loaded_at) <= 4")
    )
    table = TrackedTable(spark, folder, TRACKING)
    table.apply(changes_df.filter("day(loaded_at) > 4"))
    assert_table_matches_feed(table, feed)


def test_restore_is_applied_as_new_change_and_preserves_history(spark, folder):
    table = TrackedTable(spark, folder, TRACKING)
    first_load = [(day(1), key, key, "old", False) for key in (1, 2, 3)]
    second_load = [
        (day(2), 4, 1, "new", False),
        (day(2), 5, 2, None, True),
        (day(2), 6, 4, "new", False),
    ]
    table.apply(create_literal_table(spark, first_load + second_load, SCHEMA))
    with pytest.raises(ValueError, match="would precede"):
        table.restore(day(1), loaded_at=day(1))
    table.restore(day(1), loaded_at=day(3))

    assert collect_sorted_rows(table.current.read()) == [
        (1, "old", day(3)),
        (2, "old", day(3)),
        (3, "old", day(1)),
    ]
    assert collect_sorted_rows(table.as_of(day(2))) == [
        (1, "new"),
        (3, "old"),
        (4, "new"),
    ]
    assert collect_sorted_rows(table.as_of(day(2), inclusive=False)) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
    ]
    assert collect_sorted_rows(table.as_of(day(1), inclusive=False)) == []


def test_detects_each_type_of_scd2_violation(spark):
    versions = [
        *[(1, "a", day(1), END_OF_TIME, True), (1, "b", day(2), END_OF_TIME, True)],
        *[(2, None, day(1), day(2), False), (2, None, day(2), END_OF_TIME, False)],
        *[(3, "a", day(1), day(1), False), (3, "a", day(5), END_OF_TIME, True)],
    ]
    schema = "id int, city string, start_time timestamp_ntz, end_time timestamp_ntz, is_current boolean"
    violations = TRACKING.faults(create_literal_table(spark, versions, schema))
    assert {name: collect_sorted_rows(df, "id") for name, df in violations.items()} == {
        "one_current_version": [(1,)],
        "no_overlap": [(1,)],
        "current_means_open": [(2,)],
        "no_version_without_change": [(2,)],
        "starts_before_end": [(3,)],
    }
