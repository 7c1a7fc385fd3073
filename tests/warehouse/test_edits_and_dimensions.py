import datetime as dt
import functools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import get_physical_plan, collect_sorted_rows, session_settings
from weirhouse.plans.literals import create_literal_table
from weirhouse.warehouse import edits
from weirhouse.warehouse.audit import AuditLog
from weirhouse.warehouse.bucketed import NUM_BUCKETS_CONFIG_KEY, BucketedTable
from weirhouse.warehouse.dimensions import (
    build_date_dimension,
    extend_dimension,
    merge_dimension,
)
from weirhouse.warehouse.stored import StoredTable
from weirhouse.warehouse.summaries import refresh_summary

SALES = [(None, 1), (2023, 2), (2023, 9), (2024, None), (2025, 4)]


@pytest.fixture(params=["year", None], ids=["partitioned", "plain"])
def sales(request, spark, folder) -> StoredTable:
    table = StoredTable(spark, f"{folder}/sales", partition_by=request.param)
    table.replace(create_literal_table(spark, SALES, "year int, amount int"))
    return table


def test_updates_and_deletes_are_counted_and_audited(spark, folder, sales):
    assert (
        edits.audited_update(
            spark,
            folder,
            "sales",
            {"year": "2025", "amount": "amount * 10"},
            "amount = 2",
        )
        == 1
    )
    assert [
        edits.audited_delete(spark, folder, "sales", "amount < 10") for _ in range(2)
    ] == [3, 0]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        edits.audited_update(
            spark, folder, "sales", {"amount": "concat(amount, 'x')"}, "true"
        )

    assert collect_sorted_rows(sales.read()) == [(2024, None), (2025, 20)]
    log_df = AuditLog(spark, folder).read()
    assert collect_sorted_rows(
        log_df,
        "audit_id",
        "job_name",
        "records_updated",
        "records_deleted",
        "load_status",
    ) == [
        (1, "UPDATION_LOAD", 1, None, "SUCCESS"),
        (2, "DELETION_LOAD", None, 3, "SUCCESS"),
        (3, "DELETION_LOAD", None, 0, "SUCCESS"),
        (4, "UPDATION_LOAD", None, None, "FAILED"),
    ]


def test_rejects_blank_or_invalid_arguments(spark, folder, sales):
    for table_name, condition in (("", "true"), ("../sales", "true"), ("sales", "  ")):
        with pytest.raises(ValueError):
            edits.audited_delete(spark, folder, table_name, condition)
    with pytest.raises(ValueError):
        edits.audited_update(spark, folder, "sales", {}, "true")
    assert collect_sorted_rows(sales.read()) == SALES


def test_summary_refresh_reflects_cross_partition_updates_and_deletes(spark, folder):
    base_table = StoredTable(spark, f"{folder}/sales", partition_by="year")
    base_table.replace(create_literal_table(spark, SALES, "year int, amount int"))
    refresh = functools.partial(
        refresh_summary, base_table, f"{folder}/summary", [F.max("amount").alias("top")]
    )
    unchanged_files = {path for path in refresh().inputFiles() if "year=2024" in path}
    update_result = edits.update_rows(base_table, {"year": "2025"}, "amount = 9")
    assert update_result == (1, {2023, 2025})
    assert collect_sorted_rows(refresh(update_result.partitions)) == [
        (None, 1),
        (2023, 2),
        (2024, None),
        (2025, 9),
    ]
    summary_df = refresh(edits.delete_rows(base_table, "year IS NULL").partitions)
    assert collect_sorted_rows(summary_df) == [(2023, 2), (2024, None), (2025, 9)]
    assert unchanged_files and unchanged_files < set(summary_df.inputFiles())


def test_merge_rewrites_only_buckets_with_changed_rows(spark, folder):
    initial_df = spark.range(200).withColumn("name", lit("old"))
    with session_settings(spark, {NUM_BUCKETS_CONFIG_KEY: "5"}):
        merge_dimension(BucketedTable(spark, folder, "id"), initial_df, "key")
    table = BucketedTable(spark, folder, "id")
    files_before = set(table.read().inputFiles())
    batch_df = create_literal_table(
        spark,
        [(7, "new"), (8, "old"), (9, "old"), (-1, "added")],
        "id bigint, name string",
    )
    assert merge_dimension(table, batch_df, "key") == 4
    assert (
        len(files_before) == 5
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert table.read().count() == 201
    assert collect_sorted_rows(table.read().filter("name != 'old'")) == [
        (8, 7, "new"),
        (201, -1, "added"),
    ]


def test_surrogate_keys_continue_from_max_and_are_stable(spark, folder):
    table = StoredTable(spark, folder)
    batches = [[], ["m", "b"], ["z", "b", "", "a"], ["z"]]
    inserted = [
        extend_dimension(
            table,
            create_literal_table(spark, zip(batch), "name string"),
            "key",
            ["name"],
        )
        for batch in batches
    ]
    assert inserted == [0, 2, 3, 0]
    assert collect_sorted_rows(table.read()) == list(
        enumerate(["b", "m", "", "a", "z"], start=1)
    )


def test_date_dimension_uses_iso_weeks(spark):
    dates_df = build_date_dimension(spark, dt.date(2020, 1, 1), dt.date(2025, 12, 31))
    assert dates_df.count() == 2_192
    assert collect_sorted_rows(dates_df.filter("date_key = 20210101")) == [
        (20210101, dt.date(2021, 1, 1), 1, 1, 1, 2021, 53, "Friday", "January")
    ]


def test_find_new_rows_broadcasts_small_batch_to_avoid_shuffle(spark, folder):
    table = StoredTable(spark, folder)
    table.replace(spark.range(100_000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        new_rows_df = edits.find_new_rows(table, spark.range(99_999, 100_002), ["id"])
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(new_rows_df)
    assert collect_sorted_rows(new_rows_df) == [(100_000,), (100_001,)]
