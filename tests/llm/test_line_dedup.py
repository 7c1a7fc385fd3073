from pyspark.sql.functions import col, concat, lit

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, evaluate, collect_sorted_rows
from weirhouse.llm.expected_sql import TEXTS_WITHOUT_BOILERPLATE
from weirhouse.llm.line_dedup import drop_boilerplate_lines, extract_host
from weirhouse.llm.queries import texts_without_boilerplate
from weirhouse.plans.literals import create_literal_table


def run_line_dedup(spark, pages: list[tuple], min_pages: int = 2) -> list[tuple]:
    df = create_literal_table(
        spark,
        [(row_id, *page) for row_id, page in enumerate(pages)],
        "row int, host string, text string",
    )
    result = drop_boilerplate_lines(
        df, "host", max_share=0.5, min_pages=min_pages, count_into="dropped"
    )
    return [row[1:] for row in collect_sorted_rows(result, "row", "text", "dropped")]


def test_line_frequency_is_computed_per_site(spark, many_tasks):
    small_site = [
        ("small", "menu\na"),
        ("small", "b\n menu\r\nc\nmenu"),
        ("small", "menu"),
    ]
    large_site = [
        ("large", "menu\na"),
        ("large", "menu\nb"),
        ("large", "Menu"),
        ("large", "c"),
    ]
    assert run_line_dedup(spark, small_site + large_site) == [
        ("a", 1),
        ("b\nc", 2),
        ("", 1),
        *((text, 0) for _, text in large_site),
    ]


def test_duplicate_pages_and_repeats_within_a_page_are_not_boilerplate(spark):
    pages = [("site", "story\nend")] * 9 + [("site", "la\nla\nla")]
    assert run_line_dedup(spark, pages) == [(text, 0) for _, text in pages]


def test_keeps_lines_below_min_pages(spark):
    pages = [("site", "menu\na"), ("site", "menu\nb")]
    assert run_line_dedup(spark, pages, min_pages=3) == [("menu\na", 0), ("menu\nb", 0)]


def test_handles_nulls_blank_lines_and_long_texts(spark):
    body = "\n".join(map(str, range(50_000)))
    pages = [
        (None, "a\n\nmenu\n"),
        (None, f"{body}\n\nmenu"),
        (None, None),
        (None, None),
        (None, ""),
        ("", "menu"),
    ]
    assert run_line_dedup(spark, pages) == [
        ("a\n\n", 1),
        (f"{body}\n", 1),
        (None, 0),
        (None, 0),
        ("", 0),
        ("menu", 0),
    ]
    assert run_line_dedup(spark, []) == []


def test_groups_pages_by_url_host_and_preserves_columns(spark):
    urls = [
        "https://WWW.Example.com/a?b",
        "http://example.com:80/",
        "http://m.example.com",
        "no address",
        None,
    ]
    assert evaluate(spark, extract_host("x"), urls) == [
        "example.com",
        "example.com",
        "m.example.com",
        None,
        None,
    ]
    pages_df = create_literal_table(spark, zip(urls[:3]), "url string").withColumn(
        "text", concat("url", lit("\nmenu"))
    )
    result = drop_boilerplate_lines(
        with_conflicting_columns(pages_df), extract_host("url"), min_pages=2
    )
    assert collect_sorted_rows(result.filter(col("text").endswith("menu")), "url") == [
        ("http://m.example.com",)
    ]
    assert_conflicting_columns_preserved(result)


def test_sample_corpus_matches_sql(spark, data_dir, sql):
    assert_matches_sql(
        texts_without_boilerplate(spark, data_dir), sql.sql(TEXTS_WITHOUT_BOILERPLATE)
    )
