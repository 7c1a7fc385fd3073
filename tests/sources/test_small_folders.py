from pathlib import Path

import pytest
from pyspark.sql.functions import least, lit

from tests.support import at, collect_sorted_rows
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.formats import PARQUET
from weirhouse.sources.small_folders import (
    read_small_partitions,
    write_small_partitions,
)

SCHEMA = "id int, seen timestamp_ntz, name string"


def test_partition_layout_and_values_match_native_parquet_source(spark, folder):
    names = [
        None,
        "007",
        "a/b",
        "..",
        "50%2F",
        "x=y: z+",
        "_a",
        "{[^]}#?*'\"\\",
        "two\nlines",
    ]
    expected = [
        (row_id, at("2024-03-01 10:00") if row_id else None, name)
        for row_id, name in enumerate(names)
    ]
    df = create_literal_table(spark, expected, SCHEMA)
    custom_path = f"{folder}/our table"
    native_path = f"{folder}/sparks"
    write_small_partitions(df, custom_path, ["name"])
    PARQUET.write(df, native_path, partition_by=["name"])
    assert {path.name for path in Path(custom_path).iterdir()} == {
        path.name for path in Path(native_path).glob("name=*")
    }
    assert collect_sorted_rows(PARQUET.read(spark, custom_path, SCHEMA)) == expected
    for table_path in (custom_path, native_path):
        assert (
            collect_sorted_rows(
                read_small_partitions(spark, table_path, [""], SCHEMA, ["name"])
            )
            == expected
        )
    with pytest.raises(FileExistsError):
        write_small_partitions(df, custom_path, ["name"])


def test_skewed_partition_is_written_to_multiple_files_and_read_in_full(spark, folder):
    df = spark.range(0, 60_000, numPartitions=4).withColumn(
        "kind", least("id", lit(450))
    )
    write_small_partitions(df, f"{folder}/table", ["kind"])
    assert len(list(Path(folder).glob("table/kind=450/*.parquet"))) > 1
    stored_df = read_small_partitions(
        spark, f"{folder}/table", [""], df.schema, ["kind"]
    )
    assert sorted(stored_df.collect()) == df.collect()
