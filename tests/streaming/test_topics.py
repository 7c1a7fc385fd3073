import json
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.support import at, collect_sorted_rows
from weirhouse.functions.columns import as_struct_type
from weirhouse.sources.formats import PARQUET
from weirhouse.streaming.topics import (
    MESSAGE_SCHEMA,
    encode_messages,
    from_kafka_records,
    build_kafka_source_options,
    read_published,
    send_messages,
)


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.sql("""
        SELECT binary('é') AS key, binary(NULL) AS value, 't' AS topic, 2 AS partition, 7L AS offset,
            TIMESTAMP '2024-03-01 12:00:00Z' AS timestamp, 0 AS timestampType
        """)
    messages_df = from_kafka_records(records_df)
    assert (
        messages_df.schema.simpleString()
        == as_struct_type(MESSAGE_SCHEMA).simpleString()
    )
    assert collect_sorted_rows(messages_df) == [
        ("t", 2, 7, "é", None, at("2024-03-01 12:00"))
    ]


def test_encode_messages_partitions_by_key_and_preserves_headers(spark, folder):
    df = spark.range(60).selectExpr("id", "id % 20 AS account")
    PARQUET.write(
        encode_messages(
            df, "t", {"n": "id"}, key="account", partitions=3, headers=["id"]
        ),
        folder,
    )
    published_df = read_published(spark, folder, {"id": "int"})
    assert collect_sorted_rows(published_df, "id", "msg_value") == [
        (n, f'{{"n":{n}}}') for n in range(60)
    ]
    key_partition_pairs = set(collect_sorted_rows(published_df, "msg_key", "partition"))
    assert len(key_partition_pairs) == 20 and {
        partition for _, partition in key_partition_pairs
    } == {0, 1, 2}


def test_kafka_source_sets_starting_offsets_and_sink_sends_in_order(spark):
    assert build_kafka_source_options("kafka://a:1,b:2/x,y") == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "x,y",
        "startingOffsets": "earliest",
    }
    assert (
        build_kafka_source_options("kafka://a:1/x@98,,0")["startingOffsets"]
        == '{"x": {"0": 98, "1": -2, "2": 0}}'
    )

    messages_df = encode_messages(
        spark.range(12, 0, -1),
        "t",
        {"n": "id"},
        key=lit("k"),
        partitions=3,
        headers=["id"],
    )
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        send_messages(messages_df, "kafka://a:1", numbered_by="id")
    assert {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:1",
    }.items() <= mock_save.call_args.kwargs.items()
    sent_messages = mock_save.call_args.args[0]._df.collect()
    assert [json.loads(message.value)["n"] for message in sent_messages] == list(
        range(1, 13)
    )
