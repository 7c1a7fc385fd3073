import gzip
import re
import uuid
from pathlib import Path
from unittest import mock

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, write_files
from weirhouse.jobs.loads.route_catalog import import_routes, get_top_destinations
from weirhouse.sources.catalog import create_database, drop_external_table
from weirhouse.sources.crawler import crawl


@pytest.fixture
def database(spark, folder) -> str:
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, f"{folder}/database")
    return name


def test_crawler_registers_tables_and_detects_changes(spark, folder, database):
    lake_path = f"{folder}/lake"
    spark.sql("SELECT 1 AS n, 'a/b c' AS region").write.partitionBy("region").parquet(
        f"{lake_path}/typed"
    )
    write_files(
        lake_path,
        {
            "Store Drops/north/a.csv": "item;n\nfig;1\n",
            "Store Drops/north/b.csv.part": "item;n\nunfinished;9\n",
            "Store Drops/south/a.csv.gz": gzip.compress(b"item;n\nyam;2\n"),
            "lines/a.json": '{"n": 1}\n{"n": 2}\n',
            "documents/a.json": '[\n  {"n": 1},\n  {"n": 2}\n]\n',
            "markers/_SUCCESS": "",
            "loose.csv": "n\n1\n",
        },
    )
    assert collect_sorted_rows(
        crawl(spark, lake_path, database),
        "table_name",
        "file_format",
        "columns",
        "row_count",
        "action",
    ) == [
        ("documents", "json documents", "n:bigint", 2, "created"),
        ("lines", "json lines", "n:bigint", 2, "created"),
        ("store_drops", "csv", "item:string, n:int", 2, "created"),
        ("typed", "parquet", "n:int", 1, "created"),
    ]
    assert collect_sorted_rows(spark.table(f"{database}.typed")) == [(1, "a/b c")]

    write_files(
        lake_path,
        {
            "lines/b.json": '{"n": 3, "note": "new"}\n',
            "Store Drops/west/a.csv": "item;n\noat;3\n",
        },
    )
    actions = dict(
        collect_sorted_rows(crawl(spark, lake_path, database), "table_name", "action")
    )
    assert actions["lines"] == "updated" and actions["store_drops"] == "refreshed"
    assert collect_sorted_rows(spark.table(f"{database}.store_drops")) == [
        ("fig", 1, "north"),
        ("oat", 3, "west"),
        ("yam", 2, "south"),
    ]


def test_crawler_maps_columns_by_file_header_and_counts_malformed_records(
    spark, folder, database
):
    # Synthetic malformed records: too few fields, too many fields and truncated JSON.
    files = {
        "day=1/large.csv": 'id,amount\n1,10\n2,\n\nshort\n3,30,long\n"4",40\n',
        "day=1/added.csv": "id,tax,amount\n7,1,70\n",
        "day=2/_reordered.csv": "AMOUNT;ID\n80.5;8\n",
        "day=2/empty.csv": "id,amount\n",
        "day=2/other.json": '{"id": 9, "id": 10}\n\n{"id": 11}\n{"id": "cut\n',
        "shallow.csv": "id\n12\n",
    }
    write_files(f"{folder}/lake/sales", files)
    assert collect_sorted_rows(
        crawl(spark, f"{folder}/lake", database),
        "table_name",
        "data_files",
        "row_count",
        "unreadable",
    ) == [
        ("sales", 4, 5, 2),
        ("sales_csv", 1, 1, 0),
        ("sales_json", 1, 2, 1),
    ]
    sales_df = spark.table(f"{database}.sales")
    assert collect_sorted_rows(sales_df, "id", "amount", "tax", "day") == [
        (1, 10, None, "1"),
        (2, None, None, "1"),
        (4, 40, None, "1"),
        (7, 70, 1, "1"),
        (8, 80.5, None, "2"),
    ]
    assert sales_df.count() == 5 and collect_sorted_rows(
        sales_df.filter("day = '2'"), "id"
    ) == [(8,)]
    assert collect_sorted_rows(spark.table(f"{database}.sales_json")) == [
        (10, "2"),
        (11, "2"),
    ]


def test_crawler_reads_all_records_of_large_csv_with_fewer_columns(
    spark, folder, database
):
    csv_body = "\r\n".join(
        f'"one, ""two""\nthree",{record_id}' + "\r\n" * (record_id % 2)
        for record_id in range(30_001)
    )
    write_files(
        f"{folder}/lake/notes",
        {"narrow.csv": f"note,id\r\n{csv_body}", "wide.csv": "note,id,extra\n"},
    )
    assert collect_sorted_rows(
        crawl(spark, f"{folder}/lake", database), "row_count", "unreadable"
    ) == [(30_001, 0)]
    assert sorted(row.id for row in spark.table(f"{database}.notes").collect()) == list(
        range(30_001)
    )


def test_csv_files_with_different_column_counts_share_one_scan(spark, folder, database):
    # Synthetic malformed records with too few or too many fields.
    files = {
        "one.csv": "a\n1\n1,\n",
        "two.csv": "b,a\n,2\nshort\n1,2,3\n1,2,3,4\n",
        "four.csv": 'a,b,c,d\n3,"x\ny",,\n4,,,5\n1,2\n1,2,3,4,\n',
    }
    write_files(f"{folder}/lake/sales", files)
    write_files(f"{folder}/lake/unnamed", {"a.csv": ",\n1,2\n3\n"})
    assert collect_sorted_rows(
        crawl(spark, f"{folder}/lake", database),
        "table_name",
        "columns",
        "row_count",
        "unreadable",
    ) == [
        ("sales", "a:int, b:string, c:string, d:int", 4, 6),
        ("unnamed", "", 1, 1),
    ]
    sales_df = spark.table(f"{database}.sales")
    assert len(re.findall(r"\(\d+\) Scan csv", get_physical_plan(sales_df))) == 1
    assert collect_sorted_rows(sales_df, "a", "b", "d") == [
        (1, None, None),
        (2, None, None),
        (3, "x\ny", None),
        (4, None, 5),
    ]


# Synthetic malformed records: truncated JSON and non-object values.
@pytest.mark.parametrize(
    ("files", "label", "passes"),
    [
        ({"a.json": ' \t{"n": 1}\t\r\n[{"n": 2}, {}]\n{"n": \n7\n'}, "json lines", 1),
        (
            {
                "a.json": '\n[\n{"n": 1},\n{"n": 2},\n7,\n{}\n]\r\n',
                "b.json": '{\n"n": {}',
            },
            "json documents",
            2,
        ),
    ],
)
def test_json_schema_inference_and_row_count_share_one_pass(
    spark, folder, database, files, label, passes
):
    write_files(f"{folder}/lake/events", files)
    dataframe_cls = type(spark.range(0))
    with mock.patch.object(
        dataframe_cls, "collect", autospec=True, side_effect=dataframe_cls.collect
    ) as mock_collect:
        report_df = crawl(spark, f"{folder}/lake", database)
    assert (
        sum(
            "Scan text" in get_physical_plan(call.args[0])
            for call in mock_collect.call_args_list
        )
        == passes
    )
    assert collect_sorted_rows(
        report_df, "file_format", "columns", "row_count", "unreadable"
    ) == [(label, "n:bigint", 3, 2)]
    assert spark.table(f"{database}.events").count() == 3


def test_crawled_table_supports_partition_pruning(spark, folder, database):
    write_files(
        folder,
        {f"lake/sales/day={day}/a.csv.gz": gzip.compress(b"id\n1\n") for day in (1, 2)},
    )
    crawl(spark, f"{folder}/lake", database)
    write_files(folder, {"lake/sales/day=2/a.csv.gz": "deliberately corrupted"})
    assert collect_sorted_rows(
        spark.table(f"{database}.sales").filter("day = '1'")
    ) == [(1, "1")]


def test_import_routes_aggregates_json_and_csv_and_preserves_source_files(
    spark, folder, database
):
    files = {
        "json/a.json": '{"origin": "A", "destination": "B", "trips": 2}\n{"destination": "", "trips": 3}\n',
        "text/a.csv": 'origin|destination|trips\nC|B|1\n|"x|y"|1\n',
    }
    write_files(folder, files)
    import_routes(spark, database, f"{folder}/json", f"{folder}/text")
    assert collect_sorted_rows(get_top_destinations(spark, database)) == [
        ("", 3, 1),
        ("B", 3, 2),
        ("x|y", 1, 3),
    ]
    assert {
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    } == {
        "routes",
        "destination_totals",
    }
    assert all(Path(folder, name).exists() for name in files)
    with pytest.raises(ValueError, match="not an external table"):
        drop_external_table(spark, f"{database}.routes")
