from collections import Counter
from decimal import Decimal

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, session_settings
from weirhouse.operators import combine, merge
from weirhouse.operators.shaping import conform_to_schema
from weirhouse.plans.literals import create_literal_table


@pytest.fixture
def table(spark):
    return lambda *rows: create_literal_table(
        spark, rows, "id int, a string, b string, version int"
    )


def test_upsert_overwrites_update_columns_even_with_nulls(table):
    target_df = table((1, "old", "old", 1), (2, "kept", "kept", 1))
    source_df = table((1, None, "new", 2), (3, None, None, None))
    assert collect_sorted_rows(
        merge.upsert(target_df, source_df, ["id"], update_columns=["a"])
    ) == [
        (1, None, "old", 1),
        (2, "kept", "kept", 1),
        (3, None, None, None),
    ]
    assert collect_sorted_rows(
        merge.upsert(target_df, source_df, ["id"], insert=False)
    ) == [(1, None, "new", 2), (2, "kept", "kept", 1)]


def test_upsert_ignores_older_versions(table):
    target_df = table((1, "x", "x", 5), (2, "x", "x", 5))
    source_df = table((1, "stale", "y", 4), (2, "resent", "y", 5))
    assert collect_sorted_rows(
        merge.upsert(target_df, source_df, ["id"], version="version")
    ) == [(1, "x", "x", 5), (2, "resent", "y", 5)]


def test_update_evaluates_assignments_against_original_row(table):
    updated_df = merge.update_where(
        table((1, "x", "y", 1), (2, None, "y", 1)), {"a": "b", "b": "a"}, "a = 'x'"
    )
    assert collect_sorted_rows(updated_df) == [(1, "y", "x", 1), (2, None, "y", 1)]


def test_delete_keeps_rows_where_condition_is_null(table):
    assert collect_sorted_rows(
        merge.delete_where(table((1, "x", "", 1), (2, None, "", 1)), "a = 'x'"), "id"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("assignments", "condition"),
    [({}, "true"), ({"a": " "}, "true"), ({"z": "1"}, "true"), ({"a": "b"}, "")],
)
def test_update_rejects_invalid_assignments_or_condition(table, assignments, condition):
    with pytest.raises(ValueError):
        merge.update_where(table(), assignments, condition)


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_settings):
        joined_df = combine.join_skewed(
            df, df.groupBy("key").count(), ["key"]
        ).selectExpr("count(*)", "max(value)")
        assert joined_df.collect()[0][0] == 200_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_left_join_distributes_null_keys_across_partitions(spark, many_tasks):
    left_df = spark.range(800).selectExpr("id", "if(id < 10, id, NULL) AS key")
    right_df = spark.range(6).selectExpr("nullif(id, 5) AS key", "'found' AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = combine.left_join_nullable_key(left_df, right_df, "key", "id")
        joined_rows = collect_sorted_rows(
            joined_df.selectExpr("id", "value", "spark_partition_id()")
        )
    assert [row[:2] for row in joined_rows] == [
        (n, "found" if n < 5 else None) for n in range(800)
    ]
    assert max(Counter(partition_id for *_, partition_id in joined_rows).values()) < 200


def test_full_join_skewed_matches_standard_full_join(spark):
    left_df = create_literal_table(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "id int, l string"
    )
    right_df = create_literal_table(
        spark, [(1, "x"), (1, "y"), (3, "z"), (3, "z"), (None, "w")], "id int, r string"
    )
    assert collect_sorted_rows(
        combine.full_join_skewed(left_df, right_df, ["id"])
    ) == collect_sorted_rows(left_df.join(right_df, "id", "full"))


def test_join_lookup_does_not_drop_or_duplicate_rows(spark):
    df = create_literal_table(spark, zip(["a", "a", "A", None]), "name string")
    lookup_df = create_literal_table(
        spark, [("a", 2), ("a", 1), (None, 9)], "name string, code int"
    )
    assert collect_sorted_rows(
        combine.join_lookup(df, lookup_df, "name", "code", 0)
    ) == [(None, 0), ("A", 0), ("a", 1), ("a", 1)]


def test_impute_mean_rounds_half_up_and_handles_all_null_column(spark):
    rates_df = create_literal_table(
        spark, zip([Decimal("0.01"), Decimal("0.02"), None]), "rate decimal(10,2)"
    )
    assert collect_sorted_rows(combine.impute_mean(rates_df, "rate")) == list(
        zip(map(Decimal, ["0.01", "0.02", "0.02"]))
    )
    assert collect_sorted_rows(
        combine.impute_mean(rates_df.filter("rate IS NULL"), "rate")
    ) == [(None,)]


def test_cross_join_axes_returns_all_combinations(spark):
    letters_df = create_literal_table(spark, zip("ab"), "letter string")
    grid_df = combine.cross_join_axes(letters_df, spark.range(3))
    assert collect_sorted_rows(grid_df) == [
        (letter, number) for letter in "ab" for number in range(3)
    ]
    assert "NestedLoop" not in get_physical_plan(
        grid_df
    ) and "Cartesian" not in get_physical_plan(grid_df)
    assert combine.cross_join_axes(spark.range(0), letters_df).count() == 0


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    df = spark.sql("SELECT 'extra' AS note, CAST(NULL AS boolean) AS active, '7' AS id")
    schema = "id int NOT NULL, active boolean, tier int, city string"
    defaults = {"active": "true", "tier": "1"}
    assert collect_sorted_rows(conform_to_schema(df, schema, defaults)) == [
        (7, None, 1, None)
    ]
    with pytest.raises(ValueError, match="id"):
        conform_to_schema(df.drop("id"), schema, defaults)
