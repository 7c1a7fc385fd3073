import datetime as dt
import json
import random

import pytest
from pyspark.sql.functions import col, to_json

from tests.support import get_physical_plan, collect_sorted_rows, session_settings
from weirhouse.operators.json_decoding import (
    decode_array,
    decode_keyed_rows,
    decode_object,
    decode_variant,
)
from weirhouse.plans.literals import create_literal_table

# Synthetic, intentionally malformed JSON.
INVALID_JSON = [
    None,
    "",
    " ",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{}',
    "{}]",
    "{'a': 1}",
    "NaN",
    "1 2",
]


@pytest.fixture
def texts(spark):
    return lambda *values: create_literal_table(spark, zip(values), "text string")


def test_accepts_only_a_single_complete_json_value(texts):
    valid = [' {"a": 1}\n', "[]", '"text"', "12", "null"]
    decoded_df = decode_variant(texts(*valid, *INVALID_JSON), "text", "value")
    assert collect_sorted_rows(
        decoded_df.filter("value IS NOT NULL"), "text"
    ) == sorted(zip(valid))
    objects_df = decode_object(texts(*valid, *INVALID_JSON), "text", "a int")
    assert collect_sorted_rows(
        objects_df.filter("is_object OR a IS NOT NULL"), "a"
    ) == [(1,)]


def test_validation_matches_stdlib_parser_on_fuzzed_documents(texts):
    rng = random.Random(5)
    document = '{"a": [1, -2.5e3, "x\\n\\u00e9", null], "b": {"c": true, "d": "]"}}'

    def mutate_document() -> str:
        start = rng.randrange(len(document) + 1)
        end = start + rng.choice([0, 0, 1, 2, len(document)])
        return (
            document[:start]
            + rng.choice(["", *'{}[]",:0.e-\\ \t\x00'])
            + document[end:]
        )

    def is_valid(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    samples = {mutate_document() for _ in range(4_000)}
    accepted = collect_sorted_rows(
        decode_variant(texts(*samples), "text", "value").filter("value IS NOT NULL"),
        "text",
    )
    assert {text for (text,) in accepted} == set(filter(is_valid, samples))


def test_type_mismatch_nulls_only_the_affected_field(texts):
    documents_df = texts(
        '{"s": "7", "n": 7, "x": 7, "b": true, "d": "2024-02-29"}',
        '{"s": 7, "n": "7", "x": "7", "b": "true", "d": 20240229}',
        '{"s": {"k": 1}, "n": 7.5, "x": true, "b": 1, "d": "2023-02-29"}',
        '{"S": "other case", "n": 3000000000, "x": 1e-3, "b": null}',
    )
    decoded_df = decode_object(
        documents_df, "text", "s string, n int, x double, b boolean, d date"
    )
    assert [tuple(row) for row in decoded_df.select(*"snxbd").collect()] == [
        ("7", 7, 7.0, True, dt.date(2024, 2, 29)),
        (None,) * 5,
        (None,) * 5,
        (None, None, 0.001, None, None),
    ]


def test_decode_array_preserves_element_positions(texts):
    decoded_df = decode_array(
        texts('[{"n": 1}, 5, null, {"n": 4}]', '{"error": 1}'), "text", "n int", "items"
    )
    assert [row[0] for row in decoded_df.select("items.n").collect()] == [
        [1, None, None, 4],
        None,
    ]


def test_decode_keyed_rows_returns_one_row_per_key(texts):
    decoded_df = decode_keyed_rows(
        texts('{"r1": {"n": 1}, "r2": {"n": "x"}}', "[]"), "text", "n int", "label"
    )
    assert collect_sorted_rows(decoded_df, "label", "n") == [("r1", 1), ("r2", None)]


def test_filters_do_not_reparse_json(spark):
    source_df = spark.range(3).select(col("id").cast("string").alias("text"))
    decoded_df = decode_object(source_df, "text", "a int, b string")
    filtered_df = decoded_df.filter("a > 1 AND b IS NOT NULL")
    assert get_physical_plan(filtered_df).count("parseJson") == get_physical_plan(
        decoded_df.select("a")
    ).count("parseJson")
    assert get_physical_plan(filtered_df).count("regexp_extract_all") == 1


@pytest.mark.parametrize("session_allows_repeats", ["false", "true"])
def test_duplicate_keys_keep_last_value_regardless_of_session_config(
    spark, texts, session_allows_repeats
):
    valid = [
        '{"a": 1, "note": "x", "note": "y"}',
        r'{"a": {"a": 1, "a": [{"b": 1, "b": 2}]}, "s": "}\"a\":{", "\u0061" : {"b": ":", "": 0, "b": 3}}',
        '[{"a": 1, "a": 2, "a": 3}, {"a": 4}]',
    ]
    invalid = [
        '{"a": oops, "a": 1}',
        '{"a": 1 "a": 2}',
        '{"a": 1, "a": 2',
        '{"a": 1, "a": 2}}',
    ]
    with session_settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": session_allows_repeats}
    ):
        decoded_rows = collect_sorted_rows(
            decode_variant(texts(*valid, *invalid), "text", "value").select(
                "text", to_json("value")
            )
        )
    assert {text: json.loads(value) for text, value in decoded_rows if value} == {
        text: json.loads(text) for text in valid
    }
