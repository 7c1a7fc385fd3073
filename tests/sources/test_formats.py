import csv
import itertools
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import at, get_physical_plan, collect_sorted_rows, write_files
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.formats import (
    CSV,
    FORMATS,
    JSON_DOCUMENTS,
    export_quoted_csv,
    read_csv_fields,
)
from weirhouse.sources.layout import (
    CLUSTER_KEY,
    NULL_PARTITION_VALUE,
    encode_partition_value,
    decode_partition_value,
    write_chunks,
    write_clustered,
)

# All strings of up to three characters that commonly break CSV parsing, plus common null representations.
EDGE_CASE_TEXTS = [
    *(
        "".join(chars)
        for length in range(4)
        for chars in itertools.product('",\n\r \\#é', repeat=length)
    ),
    *(None, "NULL", "null", "\\N", "\t", "\U0001f336", "x" * 50_000),
]


@pytest.mark.parametrize("name", FORMATS)
def test_round_trip_preserves_all_values(spark, folder, name):
    values = itertools.cycle(
        [
            (at("2024-10-06 02:30:00.000001"), Decimal("-0.01"), 0.1 + 0.2),
            (None, None, None),
        ]
    )
    rows = [
        (text, *typed_values, text)
        for text, typed_values in zip(EDGE_CASE_TEXTS, values)
    ] + [(None,) * 5]
    df = create_literal_table(
        spark, rows, "a string, t timestamp_ntz, m decimal(10,2), x double, z string"
    )
    assert collect_sorted_rows(FORMATS[name].store(df, folder)) == collect_sorted_rows(
        df
    )


def test_read_csv_fields_preserves_externally_written_values(spark, folder):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    with open(f"{folder}/a.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("a", "z"), *zip(texts, texts)]
        )
        file.write('5" nail,it"s\n')
    fields_df = read_csv_fields(spark, folder, ["a", "z"], CSV).fillna("")
    assert collect_sorted_rows(fields_df, "a", "z") == sorted(
        [*zip(texts, texts), ('5" nail', 'it"s')]
    )


def test_write_overwrites_only_previous_spark_output(spark, folder):
    write_files(
        folder,
        {"mine/notes.txt": "keep", "failed/_temporary/0/x": "", "failed/part-0": ""},
    )
    for path in ("mine", "mine/notes.txt"):
        with pytest.raises(FileExistsError):
            CSV.write(spark.range(1), f"{folder}/{path}")
    assert Path(folder, "mine/notes.txt").read_text() == "keep"
    assert collect_sorted_rows(CSV.store(spark.range(1), f"{folder}/failed")) == [(0,)]


def test_strict_read_fails_on_malformed_record(spark, folder):
    write_files(folder, {"a.csv": "n,s\n1,x\nmany,y\n"})
    assert collect_sorted_rows(CSV.read(spark, folder, "n int, s string")) == [
        (None, "y"),
        (1, "x"),
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        CSV.read(spark, folder, "n int, s string", strict=True).collect()


def test_multiline_json_reads_top_level_object_or_array(spark, folder):
    write_files(
        folder,
        {
            "a.json": '{\n"n": 1\n}',
            "b.json": '[{"n": 2},\n{"n": 3}]',
            "c.tmp": '{"n": 4}',
        },
    )
    assert collect_sorted_rows(
        JSON_DOCUMENTS.read(spark, folder, None, pathGlobFilter="*.json")
    ) == [(1,), (2,), (3,)]


def test_export_quotes_every_field(spark, folder):
    df = create_literal_table(
        spark, [(1, 'say "hi"'), (None, None)], "n int, s string"
    ).coalesce(1)
    assert collect_sorted_rows(export_quoted_csv(df, folder)) == [
        (None, ""),
        (1, 'say "hi"'),
    ]
    assert (
        next(Path(folder).glob("*.csv")).read_text()
        == '"n","s"\n"1","say ""hi"""\n"",""\n'
    )


def test_clustered_files_overlap_only_at_range_boundaries_and_split_hot_key(
    spark, folder
):
    df = spark.range(0, 6_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 50, nullif(id % 100, 7)) AS day"
    )
    stored_df = write_clustered(df, folder, "day + 1", files=8)
    assert collect_sorted_rows(stored_df, "id", "day") == collect_sorted_rows(df)
    file_stats_df = spark.sql(
        "SELECT min(day), max(day), count(*) FROM {t} GROUP BY file",
        t=stored_df.selectExpr("*", "input_file_name() AS file"),
    )
    file_ranges = collect_sorted_rows(file_stats_df)
    assert (
        len(file_ranges) > 4 and max(row_count for *_, row_count in file_ranges) < 2_000
    )
    assert all(
        previous[1] <= current[0]
        for previous, current in itertools.pairwise(file_ranges)
    )
    assert f"EqualTo({CLUSTER_KEY},4)" in get_physical_plan(
        stored_df.filter(f"{CLUSTER_KEY} = 4")
    )


def test_encoded_partition_values_are_distinct_and_round_trip(spark, folder):
    df = create_literal_table(
        spark,
        zip(["a/b", " 007 ", "", "~", "~~", NULL_PARTITION_VALUE, None]),
        "name string",
    )
    encoded_df = df.select(
        encode_partition_value("name").alias("name"), col("name").alias("original")
    )
    stored_df = FORMATS["parquet"].store(encoded_df, folder, partition_by=["name"])
    assert len(list(Path(folder).glob("name=*"))) == df.count()
    assert collect_sorted_rows(
        stored_df.select(decode_partition_value("name"), "original")
    ) == collect_sorted_rows(df.select("name", "name"))


def test_chunks_are_consecutive_and_equal_sized_except_last(spark, many_tasks, folder):
    stored_df = write_chunks(
        spark.range(11).selectExpr("10 - id AS n", "'x' AS s"), folder, ["n"], 5
    )
    assert collect_sorted_rows(stored_df, "n", "row_no", "chunk_no") == [
        (n, n, n // 3 + 1) for n in range(11)
    ]
    headers = {
        tuple(next(csv.reader(path.read_text().splitlines())))
        for path in Path(folder).glob("chunk_no=*/*.csv")
    }
    assert headers == {("n", "s", "row_no")}
