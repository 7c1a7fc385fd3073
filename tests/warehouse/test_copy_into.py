import os

import pytest

from tests.support import collect_sorted_rows, stop_before_writing, write_files
from weirhouse.warehouse.copy_into import CopyTarget, StagedFormat


@pytest.fixture
def target(spark, folder) -> CopyTarget:
    return CopyTarget(
        spark, f"{folder}/target", StagedFormat("name string, amount int")
    )


def test_parses_valid_records_and_rejects_malformed_ones_with_file_path(folder, target):
    csv_text = (
        'any,header\n" a, b ",1\n\nNULL,null\nNull,""\nword,many\nshort\nlong,1,2\n'
    )
    write_files(
        folder, {"stage/orders.csv": csv_text, "stage/returns.csv": "h,h\nunchosen,1\n"}
    )
    assert target.copy_from(f"{folder}/stage", pattern="^orders") == 3
    assert collect_sorted_rows(target.rows.read(), "name", "amount") == [
        (None, None),
        (" a, b ", 1),
        ("Null", None),
    ]
    reasons = ["not 2 fields", "not 2 fields", "unreadable amount"]
    assert collect_sorted_rows(target.rejects.read(), "file_path", "reason") == [
        ("orders.csv", reason) for reason in reasons
    ]


def test_loads_each_file_once_regardless_of_modification_time(folder, target):
    stage_dir = f"{folder}/stage"
    write_files(stage_dir, {"a.csv": "h,h\na,1\na,1\n", "old/b.csv": "h,h\nb,2\n"})
    os.utime(f"{stage_dir}/old/b.csv", (1e9, 1e9))
    assert target.copy_from(stage_dir, files=[]) == 0
    assert [target.copy_from(stage_dir, files=["a.csv"]) for _ in range(2)] == [2, 0]
    assert target.copy_from(stage_dir) == 1


def test_loads_hidden_files_but_skips_temporary_and_marker_files(folder, target):
    file_names = ["_a.csv", ".b.csv", "_day=1/c.csv", "_late/-d.csv", "e.csv"]
    write_files(
        f"{folder}/stage",
        dict.fromkeys([*file_names, "_temporary/f.csv", "_SUCCESS"], "h,h\nx,1\n"),
    )
    assert [target.copy_from(f"{folder}/stage") for _ in range(2)] == [5, 0]
    assert collect_sorted_rows(target.rows.read(), "file_path") == sorted(
        zip(file_names)
    )


@pytest.mark.parametrize("stopped_at", ["rows", "rejects"])
def test_recovers_interrupted_load_before_next_load(folder, target, stopped_at):
    stage_dir = f"{folder}/stage"
    write_files(stage_dir, {"a.csv": "h,h\na,1\nbad\n"})
    with stop_before_writing(stopped_at):
        target.copy_from(stage_dir)
    write_files(stage_dir, {"b.csv": "h,h\nb,2\n"})
    target.copy_from(stage_dir)
    assert collect_sorted_rows(target.rows.read()) == [
        ("a.csv", "a", 1),
        ("b.csv", "b", 2),
    ]
    assert target.rejects.read().count() == 1
