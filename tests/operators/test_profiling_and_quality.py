import random

import numpy as np
import pytest
from pyspark.sql.functions import upper

from tests.support import assert_same_rows, collect_sorted_rows
from weirhouse.operators import profiling, quality
from weirhouse.operators.routing import count_keys_per_bucket, route_hot_keys
from weirhouse.operators.sampling import estimate_row_count, sample_rows
from weirhouse.plans.literals import create_literal_table


def test_describe_is_exact_across_blocks(spark, many_tasks):
    rng = random.Random(2)
    columns = {
        "spread": [rng.uniform(-5, 5) for _ in range(202)],
        "lumpy": [rng.choice([0.0, 0.0, 0.0, 1.0, 7.5, None]) for _ in range(202)],
        "single": [4.0] + [None] * 201,
        "empty": [None] * 202,
    }
    df = create_literal_table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    expected = [("single", 1, 4.0, None, *[4.0] * 5), ("empty", 0, *[None] * 7)]
    for name in ("spread", "lumpy"):
        values = np.array([value for value in columns[name] if value is not None])
        expected.append(
            (
                name,
                len(values),
                values.mean(),
                values.std(ddof=1),
                *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
            )
        )
    assert_same_rows(
        collect_sorted_rows(profiling.describe(df, list(columns))), expected
    )


def test_profile_compares_numbers_by_value_and_strings_exactly(spark):
    df = create_literal_table(
        spark,
        [(0.0, "a", None), (-0.0, "A", None), (None, "", None)],
        "x double, s string, t string",
    )
    assert collect_sorted_rows(profiling.profile_columns(df)) == [
        ("s", "string", 3, 3, 3),
        ("t", "string", 3, 0, 0),
        ("x", "double", 3, 2, 1),
    ]
    assert {
        row[2:]
        for row in collect_sorted_rows(profiling.profile_columns(df.filter("false")))
    } == {(0, 0, 0)}


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([0.0, 1.0, 4.0, None, float("nan")], [1, 1, 0, 1]),
        ([2.0, 2.0], [2, 0, 0, 0]),
        ([], [0] * 4),
    ],
)
def test_histogram_includes_empty_bins(spark, values, counts):
    histogram_df = profiling.histogram(
        create_literal_table(spark, zip(values), "x double"), "x", 4
    )
    assert collect_sorted_rows(histogram_df, "bin_no", "value_count") == list(
        enumerate(counts)
    )


def test_numeric_means_ignore_nulls(spark):
    df = create_literal_table(
        spark,
        [("a", 1, 0.5), ("A", 2, None), (None, None, None)],
        "s string, n int, x double",
    )
    assert collect_sorted_rows(
        profiling.compute_numeric_means(df, {"key": upper("s")})
    ) == [(None, 1, None, None), ("A", 2, 1.5, 0.5)]


def test_value_frequencies_support_mixed_column_types(spark):
    df = create_literal_table(
        spark, [(7, ""), (7, "b"), (None, "b"), (3, "B")], "n int, s string"
    )
    expected = [
        ("n", "3", 1, 2),
        ("n", "7", 2, 1),
        ("s", "", 1, 2),
        ("s", "B", 1, 3),
        ("s", "b", 2, 1),
    ]
    assert collect_sorted_rows(profiling.value_frequencies(df, ["n", "s"])) == expected


def test_approx_quartiles_return_observed_values_for_small_groups(spark):
    rows = [(None, float(value)) for value in (-4, 1, 1, 9)] + [
        ("one", 2.5),
        ("one", None),
        ("none", None),
    ]
    quartiles_df = profiling.compute_approx_quartiles(
        create_literal_table(spark, rows, "key string, x double"), ["key"], "x"
    )
    assert collect_sorted_rows(quartiles_df) == [
        (None, 4, -4.0, 1.0, 1.0),
        ("one", 1, 2.5, 2.5, 2.5),
    ]


def test_composite_key_check_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [
        (1, None, "x"),
        (1, None, "x"),
        (1, 2, "x"),
        (1, 2, None),
        (1, 2, None),
        (3, 3, "x"),
    ]
    df = create_literal_table(spark, rows, "a int, b int, v string")
    assert collect_sorted_rows(quality.repeated_key_versions(df, ["a", "b"])) == [
        (1, None, 2, 1),
        (1, 2, 3, 2),
    ]


def test_orphan_check_ignores_null_keys_and_duplicate_parents(spark):
    child_df = create_literal_table(spark, zip([1, 2, 2, None]), "parent_id int")
    parent_df = create_literal_table(spark, zip([1, 1, None]), "id int")
    assert collect_sorted_rows(
        quality.orphan_keys(child_df, parent_df, {"parent_id": "id"})
    ) == [(2, 2)]


def test_run_checks_continues_after_failure_and_selects_by_name(spark):
    df = create_literal_table(spark, zip([1, None]), "id int")
    checks = {
        "filled": quality.find_rows_with_nulls(df, ["id"]),
        "unique": quality.repeated_keys(df, ["id"]),
    }
    assert collect_sorted_rows(quality.run_checks(checks)) == [
        ("filled", 1, False),
        ("unique", 0, True),
    ]
    assert collect_sorted_rows(quality.run_checks(checks, "unique")) == [
        ("unique", 0, True)
    ]
    with pytest.raises(ValueError, match="filled, unique"):
        quality.run_checks(checks, "misspelt")


def test_sample_has_exact_size_regardless_of_partitioning(spark, many_tasks):
    def collect_sample(num_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            sample_rows(
                spark.range(1_000).repartition(num_partitions), "id", 30, seed=seed
            )
        )

    sample = collect_sample(1, seed=1)
    assert len(set(sample)) == 30 and sample == collect_sample(
        5, seed=1
    ) != collect_sample(1, seed=2)
    assert sample_rows(spark.range(5), "id", 30, seed=1).count() == 5


def test_row_count_estimate_handles_empty_input_and_full_sample(spark):
    assert collect_sorted_rows(
        estimate_row_count(spark.range(0), fraction=0.1, seed=1)
    ) == [(0, 0, 0, 35)]
    assert collect_sorted_rows(
        estimate_row_count(spark.range(70), fraction=1.0, seed=1)
    ) == [(70, 70, 70, 70)]


def test_null_keys_are_distributed_across_buckets_and_not_treated_as_hot(spark):
    df = create_literal_table(
        spark, zip([None] * 100 + ["b", "b", "a", "a"]), "key string"
    ).coalesce(1)
    routed_df = route_hot_keys(df, "key", hot_keys=1, other_buckets=2)
    assert collect_sorted_rows(routed_df.groupBy("bucket", "key").count()) == [
        (0, "a", 2),
        (1, None, 50),
        (1, "b", 1),
        (2, None, 50),
        (2, "b", 1),
    ]
    assert collect_sorted_rows(count_keys_per_bucket(routed_df, "key")) == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]
