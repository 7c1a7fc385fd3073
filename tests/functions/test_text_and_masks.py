import base64
import hashlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.support import evaluate, collect_sorted_rows
from weirhouse.functions import masking, text
from weirhouse.plans.literals import create_literal_table


def test_words_splits_on_spaces_only(spark):
    assert evaluate(spark, text.words("x"), [" a  b\tc ", "", None]) == [
        ["a", "b\tc"],
        [],
        None,
    ]


def test_url_last_segment_ignores_query_string(spark):
    urls = [
        "https://shop.example/a/b.html?next=/c",
        "https://shop.example/a/",
        "plain",
        "?/x",
    ]
    assert evaluate(spark, text.url_last_segment("x"), urls) == [
        "b.html",
        "",
        "plain",
        "",
    ]


def test_decode_base64_requires_padding_and_valid_utf8(spark):
    long_text = "é" * 100_000
    values = [
        base64.b64encode(long_text.encode()).decode(),
        "",
        "aGk=",
        "aGk",
        "aG k",
        "/w==",
        "=aGk",
        None,
    ]
    assert (
        evaluate(spark, text.decode_base64("x"), values)
        == [long_text, "", "hi"] + [None] * 5
    )


def test_email_mask_keeps_only_domain(spark):
    # Synthetic email addresses.
    emails = ["ann@mail.example", "a@b@mail.example", "@mail.example", "nobody", None]
    masked = evaluate(spark, masking.keep_domain("*")(col("x")), emails)
    assert masked == [
        "*@mail.example",
        "*@mail.example",
        "@mail.example",
        "nobody",
        None,
    ]


def test_masking_policies_are_set_and_unset_per_column(spark):
    df = create_literal_table(spark, [("é", None, "c")], "a string, b string, c string")
    policy = masking.MaskingPolicy(
        masking.constant_mask("#"), {"owner": masking.reveal, "tester": masking.sha256}
    )
    masked_columns = masking.MaskedColumns().set(policy, "a", "b")
    assert collect_sorted_rows(masked_columns.release(df, "owner")) == [
        ("é", None, "c")
    ]
    assert collect_sorted_rows(masked_columns.release(df, "tester")) == [
        (hashlib.sha256("é".encode()).hexdigest(), None, "c")
    ]
    assert collect_sorted_rows(masked_columns.release(df, "stranger")) == [
        ("#", "#", "c")
    ]
    assert collect_sorted_rows(masked_columns.unset("a").release(df, "stranger")) == [
        ("é", "#", "c")
    ]
    with pytest.raises(AnalysisException):
        masked_columns.set(policy, "misspelt").release(df, "stranger")
