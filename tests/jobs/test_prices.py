import datetime as dt
import json
import re
import statistics
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    Inbox,
    at,
    delete_last_commit,
    message,
    get_physical_plan,
    records,
    collect_sorted_rows,
    stop_before_writing,
)
from weirhouse.jobs.prices import bars, coins, queries, tick_metrics, ticks
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.formats import CSV, FileFormat
from weirhouse.sources.tables import stream_parquet
from weirhouse.streaming.topics import MESSAGE_SCHEMA
from weirhouse.warehouse.stored import StoredTable

FIRST = dt.date(2024, 3, 1)
SECOND = dt.date(2024, 3, 4)


def make_bar_message(offset: int, batch_date: dt.date, **fields) -> dict:
    return message(
        bars.TOPIC,
        offset,
        {"symbol": "A", "date": "2024-02-28", "batch_date": str(batch_date), **fields},
    )


def tick(time_of_day: str, price: float | None = 1.0, **overrides) -> dict:
    return {
        "symbol": "A",
        "price": price,
        "tick_time": f"2024-03-04 {time_of_day}",
        "landed_at": at("2024-03-04 15:10"),
        **overrides,
    }


@pytest.fixture
def tick_inbox(spark, folder) -> Inbox:
    return Inbox(spark, folder, f"{ticks.RAW_TICK_SCHEMA}, landed_at timestamp_ntz")


def test_price_job_keeps_latest_batch_across_replays_and_reruns(spark, folder):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    source.deliver(
        make_bar_message(1, FIRST, open=1.0, volume=5),
        make_bar_message(2, FIRST, date="2024-02-27", open=0.0, close=1.0),
        make_bar_message(3, FIRST, symbol=None),
    )
    bars.run_price_job(source.stream, folder)
    delete_last_commit(f"{folder}/landing")
    source.deliver(
        make_bar_message(4, SECOND, open=4.0, close=9.0),
        make_bar_message(5, SECOND, open=7.0, close=5.0),
    )
    first_run_files = set(Path(folder).glob(f"metrics/run_date={FIRST}/*/*"))
    bars.run_price_job(source.stream, folder)
    assert first_run_files and all(path.exists() for path in first_run_files)
    result_df = bars.run_price_job(source.stream, folder, [FIRST])

    assert collect_sorted_rows(
        result_df,
        "date",
        "daily_open",
        "daily_close",
        "daily_volume",
        "daily_change",
        "last_updated",
    ) == [
        (dt.date(2024, 2, 27), 0.0, 1.0, None, None, at("2024-03-01")),
        (dt.date(2024, 2, 28), 4.0, 5.0, None, 25.0, at("2024-03-04")),
    ]
    assert bars.read_landed_bars(spark, f"{folder}/landing").count() == 4
    assert collect_sorted_rows(
        StoredTable(spark, f"{folder}/rejects").read(), "msg_offset"
    ) == [(3,)]


def test_run_date_without_bars_is_logged_and_skipped(spark, folder, caplog):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    landing_dir = f"{folder}/landing"
    metrics_dir = f"{folder}/metrics"
    symbols = ["", "007", "A/B", "a"]
    source.deliver(
        *(
            make_bar_message(offset, FIRST, symbol=symbol)
            for offset, symbol in enumerate(symbols)
        )
    )
    bars.start_landing(
        source.stream, landing_dir, f"{folder}/rejects"
    ).awaitTermination()
    assert bars.store_daily_metrics(
        spark, landing_dir, metrics_dir, [FIRST, SECOND]
    ) == [FIRST]
    assert str(SECOND) in caplog.text
    assert collect_sorted_rows(
        bars.read_daily_metrics(spark, metrics_dir, [FIRST]), "symbol"
    ) == list(zip(symbols))
    with pytest.raises(FileNotFoundError, match=str(SECOND)):
        bars.read_daily_metrics(spark, metrics_dir, [SECOND])


def test_metrics_are_partitioned_by_symbol_in_one_write_and_support_partition_pruning(
    spark, folder
):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    source.deliver(
        make_bar_message(300, SECOND),
        *(
            make_bar_message(offset, FIRST, symbol=f"S{offset}")
            for offset in range(300)
        ),
    )
    with mock.patch.object(
        FileFormat, "write", autospec=True, side_effect=FileFormat.write
    ) as write_spy:
        bars.run_price_job(source.stream, folder)
    assert sum("/metrics" in call.args[2] for call in write_spy.call_args_list) == 1
    assert len(list(Path(folder).glob("metrics/run_date=*/symbol=*"))) == 301

    filtered_df = bars.read_daily_metrics(
        spark, f"{folder}/metrics", [FIRST, SECOND]
    ).filter("symbol = 'S7'")
    assert collect_sorted_rows(filtered_df, "msg_offset") == [(7,)] and re.search(
        "PartitionFilters: .*symbol.*S7", get_physical_plan(filtered_df)
    )


def test_load_avoids_driver_side_partition_listing_and_rerun_overwrites_its_run_date(
    spark, folder
):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    symbols = ["", "A/B", "a"]
    source.deliver(
        make_bar_message(9, SECOND),
        *(
            make_bar_message(offset, FIRST, symbol=symbol)
            for offset, symbol in enumerate(symbols)
        ),
    )
    with mock.patch.object(
        FileFormat, "read", autospec=True, side_effect=FileFormat.read
    ) as read_spy:
        result_df = bars.run_price_job(source.stream, folder)
    assert not any("/metrics" in str(call.args[2]) for call in read_spy.call_args_list)
    assert collect_sorted_rows(result_df, "symbol") == [("",), ("A",), ("A/B",), ("a",)]

    bars.store_daily_metrics(spark, f"{folder}/landing", f"{folder}/metrics", [FIRST])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/metrics"), "msg_offset"
    ) == [(0,), (1,), (2,), (9,)]
    assert [path.name for path in Path(folder).glob("metrics/_*/*/*")] == [
        f"run_date={FIRST}"
    ]


def test_stock_daily_metrics_returns_all_rows_without_driver_side_file_listing(
    spark, folder
):
    messages = (
        make_bar_message(offset, FIRST, symbol=f"S{offset % 2}", volume=offset)
        for offset in range(3)
    )
    records(spark, MESSAGE_SCHEMA, *messages).write.parquet(
        f"{folder}/topic_messages.parquet"
    )
    metrics_df = queries.stock_daily_metrics(spark, folder)
    assert metrics_df.inputFiles() == []
    assert collect_sorted_rows(
        metrics_df, "msg_offset", "run_date", "symbol", "daily_volume"
    ) == [
        (0, FIRST, "S0", 2),
        (1, FIRST, "S1", 1),
        (2, FIRST, "S0", 2),
    ]


def test_landing_file_count_does_not_grow_with_input_partitions(
    spark, folder, tick_inbox
):
    for tick_id in range(4):
        tick_inbox.deliver(tick("10:00:00", tick_id=tick_id))
    ticks.start_landing(tick_inbox.stream, f"{folder}/ticks").awaitTermination()
    assert len(list(Path(folder).glob("ticks/**/*.csv"))) == 1

    records(
        spark, MESSAGE_SCHEMA, *(make_bar_message(offset, FIRST) for offset in range(8))
    ).write.parquet(f"{folder}/messages")
    message_stream = stream_parquet(spark, f"{folder}/messages")
    bars.start_landing(
        message_stream, f"{folder}/bars", f"{folder}/rejects"
    ).awaitTermination()
    assert len(list(Path(folder).glob("bars/**/*.csv"))) == 1


def test_hourly_volume_includes_ticks_with_null_price(spark):
    trades = [
        ("10:00", None, 1),
        ("10:10", 3.0, 2),
        ("10:20", 2.0, None),
        ("10:30", None, 4),
        ("11:00", None, 8),
    ]
    rows = [
        (0, "A", at(f"2024-03-04 {time_of_day}"), *rest)
        for time_of_day, *rest in [*trades, ("13:00", 5.0, 16)]
    ]
    schema = "tick_id bigint, symbol string, tick_time timestamp_ntz, price double, volume bigint"
    assert [
        row[2:]
        for row in collect_sorted_rows(
            tick_metrics.hourly_bars(create_literal_table(spark, rows, schema))
        )
    ] == [
        (3.0, 3.0, 2.0, 2.0, 7, None),
        (None, None, None, None, 8, 2.0),
        (5.0, 5.0, 5.0, 5.0, 16, 2.0),
    ]


def test_sliding_windows_span_midnight(spark, folder, tick_inbox):
    tick_inbox.deliver(
        tick("23:58:00", 1.0), {**tick("", 3.0), "tick_time": "2024-03-05 00:02:00"}
    )
    tick_metrics.start_running_metrics(
        ticks.parse_ticks(tick_inbox.stream), f"{folder}/panes"
    ).awaitTermination()
    windows_df = tick_metrics.read_running_metrics(spark, f"{folder}/panes")
    assert [
        ma
        for *_, ma in collect_sorted_rows(
            windows_df, "window_size", "window_start", "ma"
        )
    ] == [1, 2, 2, 3, 1, *[2] * 5, 3]


def test_landed_files_respect_row_limit_and_are_processed_exactly_once(
    spark, folder, tick_inbox
):
    landing_dir = f"{folder}/landing"
    cleaned_dir = f"{folder}/cleaned"
    for first_id in (0, 7):
        tick_inbox.deliver(
            *(
                tick(
                    "25:00:00",
                    tick_id=first_id + n,
                    volume="1,200",
                    change_percent="1.5%",
                )
                for n in range(7)
            )
        )
        ticks.start_landing(
            tick_inbox.stream, landing_dir, rows_per_file=2
        ).awaitTermination()
        ticks.start_cleaning(spark, landing_dir, cleaned_dir).awaitTermination()
        delete_last_commit(cleaned_dir)
    landed_files = Path(landing_dir).glob("year=2024/month=03/day=04/hour=15/*.csv")
    assert max(len(path.read_text().splitlines()) for path in landed_files) == 3
    assert collect_sorted_rows(ticks.read_cleaned_ticks(spark, cleaned_dir)) == [
        (n, "A", 1.0, None, 1.5, None, None, at("2024-03-04 15:00")) for n in range(14)
    ]


def test_paired_windows_are_written_once_and_evicted_from_state(
    spark, folder, tick_inbox
):
    landing_dir = f"{folder}/landing"
    output = f"{folder}/metrics"
    batches = [
        [tick("10:00:00", 1.0, volume="2")],
        [tick("10:15:00", 3.0), tick("11:05:00", 8.0)],
        [tick("20:00:00")],
    ]
    for batch in batches:
        tick_inbox.deliver(*batch)
        ticks.start_landing(tick_inbox.stream, landing_dir).awaitTermination()
        query = tick_metrics.start_paired_metrics(spark, landing_dir, output)
        query.awaitTermination()
    metrics_df = tick_metrics.read_paired_metrics(spark, output)
    assert collect_sorted_rows(
        metrics_df, "window_start", "ma_15m", "ma_1h", "volume_sum_1h"
    ) == [
        (at("2024-03-04 09:50"), 1.0, 2.0, 2),
        (at("2024-03-04 10:00"), 1.0, 2.0, 2),
        (at("2024-03-04 10:10"), 3.0, 5.5, None),
        (at("2024-03-04 11:00"), 8.0, 8.0, None),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 6


def test_closed_window_ignores_late_ticks_after_restart(spark, folder, tick_inbox):
    output = f"{folder}/windows"
    batches = [
        [tick("10:01:00", 1.0), tick("10:10:00", None)],
        [tick("10:02:00", 3.0), tick("10:15:00", symbol="B")],
    ]
    for batch in batches:
        tick_inbox.deliver(*batch)
        tick_metrics.start_closed_averages(
            ticks.parse_ticks(tick_inbox.stream), output
        ).awaitTermination()
    assert collect_sorted_rows(
        tick_metrics.read_closed_averages(spark, output), "window_end", "ticks", "ma"
    ) == [
        (at("2024-03-04 10:05"), 1, 1.0),
        (at("2024-03-04 10:10"), 2, 2.0),
    ]


def test_running_metrics_merge_late_ticks_without_losing_precision(
    spark, folder, tick_inbox
):
    output = f"{folder}/panes"
    prices = [1e8 + 0.25, 1e8 + 0.5, 1e8 + 1.0, 1e8]
    constant_price_ticks = [
        tick(time_of_day, 0.1, symbol="B")
        for time_of_day in ("10:00:00", "10:01:00", "10:14:00")
    ]
    for time_of_day, batch_prices in (
        ("10:14:59", prices[:2]),
        ("10:00:00", prices[2:]),
    ):
        tick_inbox.deliver(
            tick(time_of_day, batch_prices[0]),
            tick("10:10:00", batch_prices[1]),
            tick("10:10:00", None),
            tick("soon"),
            *constant_price_ticks,
        )
        tick_metrics.start_running_metrics(
            ticks.parse_ticks(tick_inbox.stream), output
        ).awaitTermination()
        delete_last_commit(output)
    window_df = tick_metrics.read_running_metrics(spark, output).filter(
        "window_size = '15m' AND minute(window_start) = 0"
    )
    assert collect_sorted_rows(window_df, "symbol", "ticks", "ma", "volatility") == [
        (
            "A",
            6,
            pytest.approx(statistics.mean(prices), abs=1e-6),
            pytest.approx(statistics.stdev(prices)),
        ),
        ("B", 6, 0.1, 0.0),
    ]


def test_load_snapshots_ranks_only_valid_coins_and_is_idempotent(spark, folder):
    def make_coin(name: str | None, market_cap: float | None) -> dict:
        return {"id": "c", "symbol": "c", "name": name, "market_cap": market_cap}

    snapshot = json.dumps(
        [
            make_coin("unvalued", None),
            make_coin(None, 99),
            make_coin("z", 5),
            make_coin("a", 5),
            make_coin("big", 7.5),
        ]
    )
    text_by_path = {
        "a": snapshot,
        "b": '{"error": "busy"}',
        "c": json.dumps([make_coin(None, 1)]),
    }
    rows = [(path, at("2024-05-06"), text) for path, text in text_by_path.items()]
    files_df = create_literal_table(
        spark, rows, "file_path string, landed_at timestamp_ntz, file_text string"
    )
    with stop_before_writing("history"):
        coins.load_snapshots(files_df, folder, top=3)
    assert [coins.load_snapshots(files_df, folder, top=3) for _ in range(3)] == [
        3,
        0,
        0,
    ]
    assert collect_sorted_rows(
        coins.get_coin_history_table(spark, folder).read(), "rank_no", "name"
    ) == [(1, "big"), (2, "z"), (3, "a")]
    assert collect_sorted_rows(
        CSV.read(spark, f"{folder}/rejected", None), "file_path", "position"
    ) == [("a", 1), ("c", 0)]
