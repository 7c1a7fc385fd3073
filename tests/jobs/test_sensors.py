import base64
import json
from pathlib import Path

from tests.support import (
    Inbox,
    at,
    delete_last_commit,
    message,
    records,
    collect_sorted_rows,
    write_files,
)
from weirhouse.jobs.sensors import air_quality, logs, publishing
from weirhouse.streaming.receipts import receipts
from weirhouse.streaming.topics import MESSAGE_SCHEMA


def reading(offset: int, value: dict | str | None = None) -> dict:
    return message(
        air_quality.TOPIC,
        offset,
        {"value_of_AQI": "10", "unit": ""} if value is None else value,
    )


def make_log_message(offset: int, payload: str) -> dict:
    return message(logs.TOPIC, offset, base64.b64encode(payload.encode()).decode())


def test_readings_are_written_exactly_once_and_files_respect_row_limit(spark, folder):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    output = f"{folder}/readings"
    source.deliver(
        *map(reading, range(5)), reading(5, "[]"), reading(6, {"value_of_AQI": 10})
    )
    for _ in range(2):
        air_quality.start_enriching(
            source.stream, output, rows_per_file=2
        ).awaitTermination()
        delete_last_commit(output)
    enriched_rows = collect_sorted_rows(
        air_quality.read_enriched_readings(spark, output),
        "msg_offset",
        "unit",
        "value_in_fahrenheit",
    )
    assert enriched_rows == [(offset, "", 50.0) for offset in range(5)] + [
        (6, None, None)
    ]
    assert (
        max(len(path.read_text().splitlines()) for path in Path(output).glob("*.json"))
        == 2
    )


def test_minute_window_is_emitted_once_after_five_second_watermark(spark, folder):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    output = f"{folder}/counts"
    counts_after_each_batch = []
    for batch in (
        [reading(0), reading(64), reading(900, "<ping>")],
        [reading(59), reading(65)],
        [reading(66)],
    ):
        source.deliver(*batch)
        air_quality.start_minute_counts(source.stream, output).awaitTermination()
        counts_after_each_batch.append(
            collect_sorted_rows(air_quality.read_minute_counts(spark, output))
        )
    assert counts_after_each_batch == [
        [],
        [(at("2024-03-01 00:01"), 2)],
        [(at("2024-03-01 00:01"), 2)],
    ]


def test_log_decoder_wraps_plain_text_in_json_and_records_empty_run(spark, folder):
    source = Inbox(spark, folder, MESSAGE_SCHEMA)
    output = f"{folder}/log"
    source.deliver(
        make_log_message(1, "[1]"),
        make_log_message(2, '12 "retries"'),
        message(logs.TOPIC, 3, "not base64"),
        reading(4),
    )
    logs.run_log_decoder(source.stream, output)
    delete_last_commit(output)
    logs.run_log_decoder(source.stream, output)
    entries = collect_sorted_rows(
        logs.get_log_table(spark, output).read(), "msg_offset", "is_json", "message"
    )
    assert [(is_json, json.loads(text)) for _, is_json, text in entries] == [
        (True, [1]),
        (False, {"raw": '12 "retries"'}),
    ]
    assert collect_sorted_rows(
        receipts(spark, output).read(), "batch_no", "records_received"
    ) == [(None, 0), (0, 3)]


def test_counts_are_parsed_only_from_well_formed_json(spark):
    expected_by_payload = {
        '{"window_end":"a\\"b",\n"record_count":  7}': ('a"b', 7),
        '{"window_end": "a", "record_count": 7.5}': (None, None),
        '{"window_end": "a", "record_count": -7}': (None, None),
        '{"window_end": "", "record_count": 1}': (None, None),
        '{"record_count": 10, "window_end": "a"}': (None, None),
        'retry: {"window_end": "a", "record_count": 99}': (None, None),
    }
    entries_df = logs.decode_payloads(
        records(
            spark,
            MESSAGE_SCHEMA,
            *(make_log_message(*entry) for entry in enumerate(expected_by_payload)),
        )
    )
    recent_rows = collect_sorted_rows(
        logs.recent_counts(entries_df), "msg_offset", "window_end", "record_count"
    )
    assert [row[1:] for row in recent_rows] == list(expected_by_payload.values())
    assert collect_sorted_rows(logs.binned_counts(entries_df)) == [
        (at("2024-03-01"), 10, 1, 6.0)
    ]


def test_publish_measurements_maps_columns_by_name_and_preserves_order(spark, folder):
    # The records with missing fields, extra fields and an unclosed quote are synthetic test cases.
    files = {
        "in_b.csv": 'unit,extra,location_id\r\n" a,""b""\n",x,7,surplus\r\n\r\n"open,x,7\r\nppm,x,\r\n,x,7\r\nppm\r\n',
        "in_a.csv": "location_id,UNIT,provider\n7\n8,ppm,P",
        "in_c.csv": "location_id\n",
        "draft.csv": "location_id\n7\n",
    }
    write_files(f"{folder}/files", files)
    assert publishing.publish_measurements(
        spark, f"{folder}/files", "in_", f"{folder}/messages"
    ) == (3, 7, 4, 3)
    messages_df = publishing.read_measurement_messages(spark, f"{folder}/messages")
    assert collect_sorted_rows(
        messages_df,
        "msg_key",
        "sequence_no",
        "file_path",
        "record_no",
        "unit",
        "provider",
    ) == [
        ("7", 1, "in_a.csv", 1, "", None),
        ("7", 2, "in_b.csv", 1, ' a,"b"\n', ""),
        ("7", 3, "in_b.csv", 4, "", ""),
        ("8", 1, "in_a.csv", 2, "", "P"),
    ]
    assert {tuple(json.loads(row.msg_value)) for row in messages_df.collect()} == {
        tuple(air_quality.READING_FIELDS)
    }


def test_daily_levels_deduplicate_resent_measurements(spark):
    measurements = [
        ("01T10", "1"),
        ("01T10", "1"),
        ("01T23", "4"),
        ("01T12", "n/a"),
        ("02T00", "9"),
    ]
    messages = [
        reading(0, {"datetimeUtc": f"2024-03-{day_hour}:00:00Z", "value_of_AQI": value})
        for day_hour, value in measurements
    ]
    levels_df = air_quality.compute_daily_levels(
        air_quality.enrich_readings(records(spark, MESSAGE_SCHEMA, *messages))
    )
    assert [row[4:] for row in collect_sorted_rows(levels_df)] == [
        (2, 2.5, 4.0),
        (1, 9.0, 9.0),
    ]
