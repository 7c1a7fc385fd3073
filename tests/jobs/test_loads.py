import datetime as dt
import gzip
from pathlib import Path

import pytest

from tests.support import (
    at,
    records,
    collect_sorted_rows,
    session_settings,
    write_files,
)
from weirhouse.jobs.loads import (
    daily_events,
    listings,
    pageviews,
    readiness,
    shop_sample,
    staff,
)
from weirhouse.jobs.loads.conversion import convert
from weirhouse.operators.quality import DataCheckError
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.formats import CSV
from weirhouse.warehouse.stored import StoredTable


def test_drops_listings_with_wrong_field_count(spark, folder):
    empty_fields = "," * 15
    write_files(
        folder,
        {
            "in/a.csv": f'h\n900000000000000271," a ""b"",\nc",many{empty_fields}\n,,{empty_fields}\n1,short\n1,long,,{empty_fields}\n'
        },
    )
    write_files(folder, {"in/_b.csv": f"h\n5,hidden,{empty_fields}\n"})
    for _ in range(2):
        listings.reload_listings(spark, f"{folder}/in", f"{folder}/table")
    export_df = listings.export_listings(spark, f"{folder}/table", f"{folder}/export")
    assert collect_sorted_rows(export_df, "id", "name", "host_id", "license") == [
        (None, "", None, ""),
        (5, "hidden", None, ""),
        (900000000000000271, ' a "b",\nc', None, ""),
    ]


def test_pageviews_keep_last_valid_line_per_page_and_hour(spark, folder):
    dumps_dir = f"{folder}/dumps"
    table_path = f"{folder}/table"
    large_dump = "".join(f"en Fig {n} 0\n" for n in range(500, 0, -1))
    large_dump += "en Fig many 0\nen Fig 7\nEN Fig 8 0\nen Fig 9 0 \n"
    files = {
        "2024-05-06-05/a": "en Yam 1 0\n",
        "2024-05-06-05/b.gz": gzip.compress(b"en Yam 2 0\n"),
        "2024-05-06-05/c": large_dump,
    }
    write_files(dumps_dir, files)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert [
            pageviews.load_pageviews(spark, dumps_dir, table_path, ["Fig", "Yam"])
            for _ in range(2)
        ] == [2, 0]
    write_files(dumps_dir, {"2024-05-06-06/empty": ""})
    assert pageviews.load_pageviews(spark, dumps_dir, table_path, ["Fig"]) == 1
    assert collect_sorted_rows(StoredTable(spark, table_path).read()) == [
        (at("2024-05-06 05:00"), "Fig", 1),
        (at("2024-05-06 05:00"), "Yam", 2),
        (at("2024-05-06 06:00"), "Fig", 0),
    ]


def test_hidden_and_late_arriving_dumps_are_upserted(spark, folder):
    dumps_dir = f"{folder}/dumps"
    table_path = f"{folder}/table"
    for name, views in (("_first", 5), ("late", 6)):
        write_files(
            dumps_dir,
            {f"2024-05-06-05/{name}.gz": gzip.compress(f"en Fig {views} 0\n".encode())},
        )
        pageviews.load_pageviews(spark, dumps_dir, table_path, ["Fig"])
        assert collect_sorted_rows(StoredTable(spark, table_path).read(), "views") == [
            (views,)
        ]


def test_daily_events_rerun_overwrites_only_partitions_in_date_range(spark, folder):
    timestamps = ["2024-01-14 23:59:59", "2024-01-15", "2024-01-15", "2024-01-16"]
    events_df = create_literal_table(
        spark,
        [*((at(ts), 1) for ts in timestamps), (None, 1), (at(timestamps[0]), None)],
        "ts timestamp_ntz, user_id bigint",
    )
    daily_events.count_daily_events(events_df, folder)
    files_before_rerun = set(Path(folder).glob("event_date=2024-01-14/*"))
    daily_events.count_daily_events(
        events_df.filter("day(ts) = 15").distinct(), folder, start=dt.date(2024, 1, 15)
    )
    assert collect_sorted_rows(daily_events.read_daily_events(spark, folder)) == [
        (dt.date(2024, 1, 14), 1, 1),
        (dt.date(2024, 1, 15), 1, 1),
    ]
    assert files_before_rerun == set(Path(folder).glob("event_date=2024-01-14/*"))


def test_delivery_requires_data_files_and_success_marker(spark, folder):
    day = dt.date(2024, 5, 6)
    files_by_store = {
        "ready": ["data-0.csv", "_SUCCESS"],
        "unmarked": ["data-0.csv"],
        "unfinished": ["data-0.csv.part", "_SUCCESS"],
    }
    write_files(
        folder,
        {
            f"{store}/{day}/{name}": ""
            for store in files_by_store
            for name in files_by_store[store]
        },
    )
    assert collect_sorted_rows(
        readiness.delivery_status(spark, folder, day, day).drop("drop_date")
    ) == [
        ("ready", 1, True, True),
        ("unfinished", 0, True, False),
        ("unmarked", 1, False, False),
    ]
    readiness.require_deliveries(spark, folder, day, day, ["ready"])
    with pytest.raises(DataCheckError, match="silent"):
        readiness.require_deliveries(spark, folder, day, day, ["ready", "silent"])


def test_shop_sample_loads_exactly_the_line_items_of_sampled_orders(spark, folder):
    schemas = {
        "shelves": "shelf int",
        "baskets": "basket int, note string",
        "items": "basket int, shelf int",
    }
    rows_by_table = {
        "baskets": [{"basket": n} for n in range(20)],
        "items": [{"basket": n} for n in range(25) for _ in range(n % 3)],
    }
    for name, schema in schemas.items():
        CSV.write(
            records(spark, schema, *rows_by_table.get(name, [{"shelf": 1}])),
            f"{folder}/in/{name}",
        )
    join_keys = {"order_key": "baskets.basket", "line_key": "items.basket"}
    sampled_orders = collect_sorted_rows(
        shop_sample.load_shop_sample(
            spark, f"{folder}/in", f"{folder}/out", 8, schemas=schemas, **join_keys
        )
    )

    assert len(sampled_orders) == 8 and all(
        line_count == order_id % 3 for order_id, _, line_count in sampled_orders
    )
    assert spark.read.parquet(f"{folder}/out/items").count() == sum(
        line_count for *_, line_count in sampled_orders
    )
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/out/shelves")) == [(1,)]


def test_convert_infers_schema_only_when_enabled_and_supports_append(spark, folder):
    write_files(folder, {"in/a.csv": "n,s\n1,x\n"})
    args = (spark, f"{folder}/in", "csv", f"{folder}/out", "orc")
    with pytest.raises(ValueError, match="schema"):
        convert(*args)
    with pytest.raises(ValueError, match="must not lie in the target"):
        convert(spark, f"{folder}/in", "csv", f"{folder}/in/", "orc", infer_schema=True)
    assert convert(*args, infer_schema=True).dtypes == [("n", "int"), ("s", "string")]
    assert (
        collect_sorted_rows(convert(*args, "n int, s string", append=True))
        == [(1, "x")] * 2
    )
    assert collect_sorted_rows(convert(*args, "n int, s string")) == [(1, "x")]


def test_load_staff_preserves_raw_json_and_extracts_typed_fields_by_path(spark, folder):
    json_lines = [
        '{"id": 1, "job": {"salary": "12.5"}, "prev_company": [], "hobby": "x",'
        ' "spoken_languages": [{}, {"level": "B"}]}',
        '{"id": "2", "job": "none", "spoken_languages": [{"language": "A"}]}',
        '{"id": 3, "spoken_languages": []}',
        '{"id": 4, "spoken_languages": [{"lang',
        "[]",
    ]
    languages_df = staff.load_staff(
        create_literal_table(
            spark, [("a", "\n".join(json_lines))], "file_path string, file_text string"
        ),
        folder,
    )
    assert collect_sorted_rows(
        languages_df, "id", "salary", "language_no", "language", "level"
    ) == [
        (None, None, 0, "A", None),
        (1, 12.5, 0, None, None),
        (1, 12.5, 1, None, "B"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/raw").selectExpr("document:hobby::string")
    ) == [
        (None,),
        (None,),
        ("x",),
    ]
