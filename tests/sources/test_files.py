import gzip
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from tests.support import collect_sorted_rows, write_files
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.files import (
    list_files,
    move_files,
    read_whole_files,
    write_whole_files,
)

FILES = {
    "a+b 100%.txt": "one\ntwo\n",
    "deep/er/#x&y=1.json": "é",
    "top.csv": "x",
    "_a/b/c/d/e/.f": "hidden",
}


def test_round_trip_preserves_file_paths_and_contents(spark, folder):
    target_dir = f"{folder}/landing area+1"
    write_whole_files(
        create_literal_table(
            spark, FILES.items(), "file_path string, file_text string"
        ),
        target_dir,
    )
    assert collect_sorted_rows(
        read_whole_files(spark, target_dir), "file_path", "file_text"
    ) == sorted(FILES.items())


def test_gz_extension_enables_gzip_compression(spark, folder):
    write_whole_files(
        create_literal_table(
            spark, [("a.gz", "text")], "file_path string, file_text string"
        ),
        folder,
    )
    assert gzip.decompress(Path(folder, "a.gz").read_bytes()) == b"text"


def test_write_bounds_partition_size_with_low_parallelism(spark, folder):
    files_df = spark.range(400).selectExpr(
        "concat(id, '.gz') AS file_path", "repeat('x', 100000) AS file_text"
    )
    with (
        mock.patch.object(type(spark.sparkContext), "defaultParallelism", 1),
        mock.patch.object(
            type(files_df),
            "mapInArrow",
            autospec=True,
            side_effect=type(files_df).mapInArrow,
        ) as mock_map_in_arrow,
    ):
        write_whole_files(files_df, folder)
    partition_sizes_df = (
        mock_map_in_arrow.call_args.args[0]
        .groupBy(spark_partition_id())
        .agg(F.sum(octet_length("file_text")))
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 12_000_000
    assert [
        len(gzip.decompress(path.read_bytes())) for path in Path(folder).iterdir()
    ] == [100_000] * 400


def test_write_rejects_path_traversal(spark, folder):
    with pytest.raises(Exception, match="leads out of its folder"):
        write_whole_files(
            create_literal_table(
                spark, [("../a", "")], "file_path string, file_text string"
            ),
            f"{folder}/in",
        )


def test_list_files_includes_marker_and_empty_files(spark, folder):
    write_files(folder, {"top": "x", "a/b/_SUCCESS": "", "a/.hidden": "xy"})
    assert collect_sorted_rows(list_files(spark, folder), "file_path", "file_size") == [
        ("a/.hidden", 2),
        ("a/b/_SUCCESS", 0),
        ("top", 1),
    ]
    assert list_files(spark, f"{folder}/absent").count() == 0


def test_move_files_is_idempotent(spark, folder):
    write_files(folder, {"in/a": "1", "in/b": "2"})
    moves_df = create_literal_table(
        spark, [("a", "done/a")], "file_path string, target_path string"
    )
    for _ in range(2):
        move_files(moves_df, f"{folder}/in", f"{folder}/out")
    assert collect_sorted_rows(list_files(spark, folder), "file_path") == [
        ("in/b",),
        ("out/done/a",),
    ]
