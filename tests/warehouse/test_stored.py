import datetime as dt
from pathlib import Path
from unittest import mock

import pytest

from tests.support import collect_sorted_rows, stop_before_writing, write_files
from weirhouse.filesystem import FileSystem
from weirhouse.plans.literals import create_literal_table
from weirhouse.warehouse.edits import compact_table
from weirhouse.warehouse.pointer import VersionedPointer
from weirhouse.warehouse.stored import StoredTable

DAYS = [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_table_can_be_replaced_by_query_on_itself(spark, folder):
    table = StoredTable(spark, folder)
    assert not table.exists()
    assert table.append(spark.range(2)) == 2
    snapshot_df = table.read()
    assert table.replace(snapshot_df.selectExpr("id + 10 AS id")) == 2
    assert collect_sorted_rows(table.read()) == [(10,), (11,)] and collect_sorted_rows(
        snapshot_df
    ) == [(0,), (1,)]


def test_reader_sees_new_commits_from_another_writer(spark, folder):
    reader = StoredTable(spark, folder)
    writer = StoredTable(spark, folder)
    for num_appends in (1, 3, 6):
        for _ in range(num_appends):
            writer.append(spark.range(1))
        assert reader.read().count() == writer.read().count()


def test_empty_table_preserves_schema(spark, folder):
    table = StoredTable(spark, folder, partition_by="id")
    assert (
        table.replace(spark.range(5).filter("id > 9").selectExpr("id", "'x' AS s")) == 0
    )
    assert (
        table.exists()
        and table.read().columns == ["id", "s"]
        and table.read().count() == 0
    )


def test_append_is_idempotent_per_batch_id_even_after_compaction(spark, folder):
    table = StoredTable(spark, folder)
    assert [table.append(spark.range(1), batch_id) for batch_id in (0, 0, 1)] == [
        1,
        0,
        1,
    ]
    assert len(compact_table(spark, folder)) == 2
    assert table.append(spark.range(1), 1) == 0
    assert table.read().count() == 2 and len(table.folders) == 1


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(spark, f"{folder}/numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(9).selectExpr("1 div (id - 5) AS id"))
    with stop_before_writing("numbers"):
        table.append(spark.range(9))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, folder):
    table = StoredTable(spark, folder, partition_by="day")
    table.replace(create_literal_table(spark, zip(DAYS, "abc"), "day date, s string"))
    unchanged_files = {
        path for path in table.read().inputFiles() if "2024-01-02" in path
    }
    table.replace_partitions(
        table.read_partitions([None]).selectExpr("upper(s) AS s", "day"), DAYS[:2]
    )

    reopened = StoredTable(spark, folder)
    assert set(reopened.read_partitions(DAYS[2:]).inputFiles()) == unchanged_files
    assert collect_sorted_rows(reopened.read()) == [(None, "A"), (DAYS[2], "c")]
    assert unchanged_files and unchanged_files < set(reopened.read().inputFiles())
    assert [Path(path).name for path in reopened.folders] == [
        "day=2024-01-02",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_latest_version_lookup_uses_logarithmic_number_of_exists_calls(spark, folder):
    write_files(
        folder,
        {f"_published/{version}.json": str(version) for version in range(1, 1_001)},
    )
    with mock.patch.object(
        FileSystem, "exists", autospec=True, side_effect=FileSystem.exists
    ) as mock_exists:
        assert VersionedPointer(spark, folder).get() == 1_000
    assert mock_exists.call_count <= 21


def test_append_rejects_schema_mismatch(spark, folder):
    table = StoredTable(spark, folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
