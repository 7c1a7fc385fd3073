"""Tests for the messaging jobs. All users, addresses and malformed messages are synthetic."""

import json
from pathlib import Path

from tests.support import (
    Inbox,
    at,
    message,
    records,
    collect_sorted_rows,
    session_settings,
    stop_before_writing,
)
from weirhouse.jobs.messaging import archive, bike_feeds, clicks, consumers, purchases
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.tables import BATCH_SIZE_CONFIG_KEY, stream_parquet
from weirhouse.streaming.receipts import receipts
from weirhouse.streaming.topics import MESSAGE_SCHEMA


def purchase(offset: int, **fields) -> dict:
    return message(
        purchases.TOPIC, offset, {"username": "", "currency": "EUR", **fields}
    )


def test_each_purchase_is_routed_to_exactly_one_output(spark, folder):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    output = f"{folder}/checked"
    source.deliver(
        purchase(1, amount=5, coupon={}),
        purchase(2, amount_pennies=500),
        purchase(3, amount="5"),
        purchase(4, username=7, currency=None),
        message(purchases.TOPIC, 5, None),
        message(
            purchases.TOPIC,
            6,
            '{"username": "u", "currency": "EUR", "amount": 30, "note": 1, "note": 2}',
        ),
    )
    with stop_before_writing("quarantine"):
        purchases.start_quarantine(source.stream, output).awaitTermination()
    purchases.start_quarantine(source.stream, output).awaitTermination()
    assert collect_sorted_rows(
        purchases.read_purchase_statuses(spark, output),
        "msg_offset",
        "status",
        "currency",
    ) == [
        (1, "accepted", "EUR"),
        (2, "missing_amount", None),
        (3, "missing_amount", None),
        (4, "missing_username", None),
        (5, "unreadable", None),
        (6, "accepted", "EUR"),
    ]
    assert collect_sorted_rows(purchases.recovered_purchases(spark, output)) == [
        (0, 2, "", "EUR", 5.0)
    ]


def test_high_value_stream_stays_active_and_threshold_is_exclusive(spark, folder):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    output = f"{folder}/derived"
    source.deliver(purchase(1, amount=20), purchase(2, amount=20.01))
    query = purchases.start_high_value(source.stream, output, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    source.deliver(
        purchase(3, amount=21, currency=None), purchase(4, amount_pennies=9_000)
    )
    purchases.start_high_value(source.stream, output).awaitTermination()
    assert collect_sorted_rows(purchases.read_high_value_purchases(spark, output)) == [
        (0, 2, None, "EUR", 20.01),
        (0, 3, None, None, 21.0),
    ]


def test_avro_archive_preserves_click_attribute_map(spark, folder):
    click = {
        "email": "a@mail.example",
        "timestamp": "now",
        "uri": "/a/b?c=/d",
        "number": 1,
    }
    payloads = [
        {**click, "attributes": {"Home": {"element": "a"}, "home": None}},
        click,
        {**click, "number": 1.5},
    ]
    messages_df = records(
        spark,
        MESSAGE_SCHEMA,
        *(message(clicks.TOPIC, *entry) for entry in enumerate(payloads)),
    )
    clicks.archive_clicks(messages_df, f"{folder}/archive", f"{folder}/rejects")
    assert collect_sorted_rows(
        clicks.read_click_attributes(spark, f"{folder}/archive"),
        "msg_offset",
        "label",
        "element",
        "page",
    ) == [
        (0, "Home", "a", "b"),
        (0, "home", None, "b"),
        (1, None, None, "b"),
    ]
    assert collect_sorted_rows(
        spark.read.json(f"{folder}/rejects"), "msg_offset", "reason"
    ) == [(2, "missing_number")]


def test_route_feeds_preserves_station_payloads(spark, folder):
    feed = '{"data": {"stations": [{"station_id": "s", "lat": 10.0, "note": null}, {"station_id": 5}, "odd"]}}'
    files = {
        "bike_feeds/status/a": feed,
        "bike_feeds/status/cut": feed[:-1],
        "bike_feeds/other/a": feed,
    }
    routed_df = bike_feeds.route_feeds(
        create_literal_table(
            spark, files.items(), "file_path string, file_text string"
        ),
        folder,
    )
    stations = collect_sorted_rows(routed_df, "station_no", "station_id", "msg_value")
    assert [
        (station_id, value.replace(" ", "")) for _, station_id, value in stations
    ] == [
        ("s", '{"station_id":"s","lat":10.0,"note":null}'),
        (None, '{"station_id":5}'),
        (None, '"odd"'),
    ]
    assert [path.name for path in Path(folder).glob("topic=*")] == [
        "topic=bikes_station_status"
    ]


def test_peek_returns_earliest_messages_for_topic(spark):
    messages_df = records(
        spark,
        MESSAGE_SCHEMA,
        message("u", 1, "a"),
        *(message("t", n, None) for n in (9, 3, 5)),
    )
    assert collect_sorted_rows(consumers.peek(messages_df, "t", 2), "msg_offset") == [
        (3,),
        (5,),
    ]


def test_restarted_replay_ignores_new_starting_offsets(spark, folder):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    output = f"{folder}/replay"
    source.deliver(
        message("t", 4, "a"),
        message("t", 6, None),
        message("t", 1, "c", partition_no=1),
        message("u", 9, "d"),
    )
    consumers.start_replay(source.stream, "t", {0: 5}, output).awaitTermination()
    source.deliver(message("t", 8, "e"))
    consumers.start_replay(source.stream, "t", {0: 100}, output).awaitTermination()
    replayed_rows = collect_sorted_rows(
        consumers.read_replayed_messages(spark, output),
        "partition_no",
        "msg_offset",
        "replay_no",
    )
    assert replayed_rows == [(0, 6, 1), (0, 8, 2), (1, 1, 1)]


def test_progress_tracker_does_not_double_count_after_failure(spark, folder):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    output = f"{folder}/progress"
    source.deliver(message("t", 4, None), message("t", 9, None))
    with stop_before_writing("receipts"):
        consumers.run_progress_tracker(source.stream, output)
    source.deliver(message("t", 2, None))
    consumers.run_progress_tracker(source.stream, output)
    source.deliver()
    consumers.run_progress_tracker(source.stream, output)
    assert collect_sorted_rows(consumers.get_offsets_table(spark, output).read()) == [
        ("t", 0, 3, 2, 10)
    ]
    assert collect_sorted_rows(
        receipts(spark, output).read(), "batch_no", "records_received"
    ) == [(0, 2), (1, 1), (2, 0)]


def test_batch_size_config_splits_backlog_into_micro_batches(spark, folder):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    output = f"{folder}/progress"
    for offset in range(3):
        source.deliver(message("t", offset, None))
    with session_settings(spark, {BATCH_SIZE_CONFIG_KEY: "1"}):
        consumers.run_progress_tracker(stream_parquet(spark, source.folder), output)
    assert collect_sorted_rows(consumers.get_offsets_table(spark, output).read()) == [
        ("t", 0, 3, 0, 3)
    ]
    assert (
        collect_sorted_rows(receipts(spark, output).read(), "records_received")
        == [(1,)] * 3
    )


def test_visitor_profile_keeps_latest_record_per_label(spark):
    def make_click(offset: int, email: str | None, **content_by_label: str) -> dict:
        attributes = {
            label: {"element": "a", "content": content}
            for label, content in content_by_label.items()
        }
        return message(clicks.TOPIC, offset, {"email": email, "attributes": attributes})

    messages = [
        make_click(2, "v", top="new"),
        make_click(1, "v", top="old", side="s"),
        make_click(3, None, top="anonymous"),
    ]
    profiles_df = clicks.build_visitor_profiles(
        records(spark, MESSAGE_SCHEMA, *messages)
    )
    assert collect_sorted_rows(profiles_df) == [
        ("v", "side", 1, "a", "s"),
        ("v", "top", 2, "a", "new"),
    ]


def test_station_availability_joins_latest_feed_of_each_type(spark):
    feeds = [
        ("information/a", 6, {"station_id": "1", "name": "Mill", "capacity": 9}),
        (
            "status/b",
            6,
            {"station_id": "1", "num_bikes_available": 1, "num_docks_available": 8},
        ),
        ("status/a", 7, {"station_id": "1", "num_bikes_available": 4}),
    ]
    rows = [
        (
            f"bike_feeds/{path}",
            at(f"2024-05-0{day}"),
            json.dumps({"data": {"stations": [station]}}),
        )
        for path, day, station in feeds
    ]
    files_df = create_literal_table(
        spark, rows, "file_path string, landed_at timestamp_ntz, file_text string"
    )
    assert collect_sorted_rows(bike_feeds.station_availability(files_df)) == [
        ("1", "Mill", 9, 4, None, at("2024-05-07"))
    ]


def test_archive_is_partitioned_by_hour_and_field_history_shows_type_changes(
    spark, folder
):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    source.deliver(
        message("t", 0, {"n": 1}),
        message("t", 3_599, {"n": 2.5}),
        message("t", 3_600, {"n": "3"}),
    )
    archive.start_archiving(source.stream, f"{folder}/archive").awaitTermination()
    archived_df = archive.read_archive(spark, f"{folder}/archive")
    assert collect_sorted_rows(archived_df, "msg_offset", "hour") == [
        (0, 0),
        (3_599, 0),
        (3_600, 1),
    ]
    assert collect_sorted_rows(archive.field_history(archived_df)) == [
        ("t", "n", "number", 2, at("2024-03-01 00:00"), at("2024-03-01 00:59:59")),
        ("t", "n", "string", 1, at("2024-03-01 01:00"), at("2024-03-01 01:00")),
    ]
