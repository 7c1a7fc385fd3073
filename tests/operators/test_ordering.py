import itertools
import random

import pytest
from pyspark.sql.functions import desc, lit

from tests.support import get_physical_plan, collect_sorted_rows, session_settings
from weirhouse.operators import ordering
from weirhouse.operators.dedup import keep_first_per_key, keep_last_per_key
from weirhouse.plans.literals import create_literal_table

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "key string, position int, value int"


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return rows with a hot key, a null key, low-frequency keys and a run of null values longer than one block."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "", "a", "é"]
    return [
        (
            rng.choice(keys),
            position,
            None if 100 < position < 350 or rng.random() < 0.5 else rng.randrange(9),
        )
        for position in rng.sample(range(400), 400)
    ]


def group_rows_by_key(series: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(series, key=lambda row: (repr(row[0]), row[1]))
    return [
        list(rows) for _, rows in itertools.groupby(sorted_rows, key=lambda row: row[0])
    ]


def test_row_numbers_are_consecutive_across_blocks(spark, series):
    numbered_df = ordering.with_row_number(
        create_literal_table(spark, series, SCHEMA), "n", [desc("position")], start=10
    )
    assert collect_sorted_rows(numbered_df, "n", "position") == list(
        enumerate(range(399, -1, -1), start=10)
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_group_row_numbers_restart_for_each_key(spark, series):
    numbered_df = ordering.with_group_row_number(
        create_literal_table(spark, series, SCHEMA), "n", ["key"], ["position"]
    )
    expected = [
        (row[1], row_number)
        for rows in group_rows_by_key(series)
        for row_number, row in enumerate(rows, start=1)
    ]
    assert collect_sorted_rows(numbered_df, "position", "n") == sorted(expected)


@pytest.mark.parametrize("rows_per_batch", ["3", "10000"])
def test_backfill_propagates_across_blocks_but_not_across_keys(
    spark, series, rows_per_batch
):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        filled_df = ordering.backfill(
            create_literal_table(spark, series, SCHEMA),
            "value",
            "filled",
            ["key"],
            ["position"],
        )
    expected = [
        (row[1], next((value for *_, value in rows[index:] if value is not None), None))
        for rows in group_rows_by_key(series)
        for index, row in enumerate(rows)
    ]
    assert collect_sorted_rows(filled_df, "position", "filled") == sorted(expected)


def test_backfill_sorts_nulls_first_and_preserves_other_columns(spark):
    df = create_literal_table(
        spark, [("a", None, None), ("a", 1, 7), ("a", 2, None)], SCHEMA
    )
    filled_df = ordering.backfill(
        df.withColumn("_block", lit("own")), "value", "filled", ["key"], ["position"]
    )
    assert collect_sorted_rows(filled_df) == [
        ("a", None, None, "own", 7),
        ("a", 1, 7, "own", 7),
        ("a", 2, None, "own", None),
    ]
    assert (
        ordering.backfill(
            df.limit(0), "value", "filled", ["key"], ["position"]
        ).collect()
        == []
    )


def test_duplicate_sort_keys_are_split_across_blocks(spark):
    duplicates_df = spark.range(0, 8_000, 1, 8).select(lit("same").alias("key"))
    blocks_df = ordering.sort_into_blocks(duplicates_df, ["key"])
    assert (
        max(
            size
            for _, size in blocks_df.groupBy(ordering.BLOCK_ID_COLUMN).count().collect()
        )
        <= 2_000
    )
    assert collect_sorted_rows(
        ordering.with_row_number(duplicates_df, "n", ["key"]), "n"
    ) == list(zip(range(1, 8_001)))


def test_with_row_number_handles_empty_input(spark):
    assert (
        ordering.with_row_number(
            create_literal_table(spark, [], SCHEMA), "n", ["key"]
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ({"start": 2, "stop": 8, "step": 3}, [2, 5]),
        ({"start": 2, "stop": 8, "step": 3, "include_stop": True}, [2, 5, 8]),
        ({"start": 10}, []),
    ],
)
def test_slice_rows_applies_bounds_and_step(spark, bounds, expected):
    assert collect_sorted_rows(
        ordering.slice_rows(spark.range(10), "n", ["id"], **bounds)
    ) == list(zip(expected, expected))


def test_slice_rows_requires_positive_step(spark):
    with pytest.raises(ValueError):
        ordering.slice_rows(spark.range(3), "n", ["id"], step=0)


def test_top_n_avoids_global_sort(spark):
    top_df = ordering.get_top_n(spark.range(1_000), "rank", [desc("id")], 2)
    assert collect_sorted_rows(top_df) == [(998, 2), (999, 1)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = create_literal_table(
        spark,
        [("a", None, 1), ("a", 1, 2), ("a", 2, None), ("a", 2, None), (None, 5, 5)],
        SCHEMA,
    )
    assert collect_sorted_rows(keep_first_per_key(df, ["key"], ["position"])) == [
        (None, 5, 5),
        ("a", None, 1),
    ]
    assert collect_sorted_rows(keep_last_per_key(df, ["key"], ["position"])) == [
        (None, 5, 5),
        ("a", 2, None),
    ]
