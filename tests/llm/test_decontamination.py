import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, inline, lit

from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, session_settings
from weirhouse.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    with_contamination,
)
from weirhouse.llm.phrase_index import PhraseIndex, tokenize
from weirhouse.llm.queries import benchmark_contamination, benchmark_near_matches
from weirhouse.plans.literals import create_literal_table


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force_contamination(
    texts: dict, items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids, contaminated) per document using an exhaustive sliding-window search."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + window])].add(item_id)
    rows = []
    for doc_id, text in texts.items():
        tokens = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
            )
        )
    return rows


def benchmark(spark, items):
    return create_literal_table(spark, items, "item_id bigint, text string")


def phrases(spark, *texts):
    return benchmark(spark, enumerate(texts)).select(
        col("item_id").alias("label"), tokenize("text").alias("words")
    )


def collect_contamination_report(df):
    return collect_sorted_rows(
        df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    item_words = random_text("item", 30).split()
    window = " ".join(item_words[5:18])
    items = [
        *[(10, " ".join(item_words))] * 2,
        (2, window),
        (3, "Élan ONE"),
        (4, None),
        (5, "?!"),
        (None, "nul"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        ", ".join(item_words).upper(),
        " ".join(item_words[:12]),
        f"{window} {random_text(1, 247)}",
        f"{window} {random_text(1, 248)}",
        f"{random_text(2, 40_000)} {window}",
        "Élan_one élan one",
    ]
    result = with_contamination(
        PhraseIndex.build(corpus(spark, texts)), benchmark(spark, items)
    )
    assert collect_contamination_report(result) == brute_force_contamination(
        dict(enumerate(texts)), items
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_repeated_and_overlapping_words_match_brute_force(spark, many_tasks):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(60)]
    items = [" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(6)]
    index = PhraseIndex.build(corpus(spark, texts))
    result = with_contamination(
        index, benchmark(spark, enumerate(items)), ContaminationRule(window=5)
    )
    assert collect_contamination_report(result) == brute_force_contamination(
        dict(enumerate(texts)), list(enumerate(items)), 5
    )


def test_sample_corpus_matches_brute_force(spark, data_dir, sql, sample_texts):
    result = benchmark_contamination(spark, data_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean>"
    )
    assert collect_sorted_rows(result) == [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for *id_and_counts, item_ids, contaminated in brute_force_contamination(
            sample_texts, sql.table("benchmark").fetchall()
        )
    ]


@pytest.mark.parametrize(
    ("rarest", "max_broadcast_bytes"), [(1, 10**6), (2, 0), (30, 10**6)]
)
def test_proximity_matches_are_independent_of_posting_list_read_strategy(
    spark, rarest, max_broadcast_bytes
):
    texts = [
        "x the rare old word",
        "the x rare old word",
        "the rare word old",
        "the rare x x old word",
        "the old word",
    ]
    index = PhraseIndex.build(corpus(spark, texts))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = index.with_matches(
            phrases(spark, "the rare old word", "absent word"),
            slop=1,
            rarest=rarest,
            max_broadcast_bytes=max_broadcast_bytes,
        )
        matches = collect_sorted_rows(matches_df.select("doc_id", inline("matches")))
    assert matches == [(0, 0, 1, 4, True), (1, 0, 1, 4, False), (2, 0, 0, 4, False)]


def test_sample_corpus_near_matches_equal_search_anchored_on_rarest_word(
    spark, data_dir, sql, sample_texts
):
    words_by_doc = {doc_id: words(text) for doc_id, text in sample_texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_words in words_by_doc.items():
        for position, word in enumerate(doc_words):
            postings[word].append((doc_id, position))
    expected = []
    for item_id, item_words in (
        (item_id, words(text)) for item_id, text in sql.table("benchmark").fetchall()
    ):
        for window in {
            tuple(item_words[start : start + 13])
            for start in range(max(len(item_words) - 12, bool(item_words)))
        }:
            anchor_offset = window.index(
                min(window, key=lambda word: len(postings[word]))
            )
            for doc_id, position in postings[window[anchor_offset]]:
                doc_words, start = words_by_doc[doc_id], position - anchor_offset
                if all(
                    word in doc_words[max(i - 2, 0) : max(i + 3, 0)]
                    for i, word in enumerate(window, start)
                ):
                    is_exact = (
                        start >= 0
                        and tuple(doc_words[start : start + len(window)]) == window
                    )
                    expected.append((doc_id, item_id, start, len(window), is_exact))
    assert collect_sorted_rows(benchmark_near_matches(spark, data_dir)) == sorted(
        expected
    )


def test_persisted_index_has_one_posting_per_word_and_can_be_reloaded(spark, folder):
    df = corpus(spark, ["a b a", "b", None])
    assert PhraseIndex.build(df, f"{folder}/index").postings.count() == 4
    matches_df = PhraseIndex(df, f"{folder}/index").with_matches(phrases(spark, "b a"))
    assert collect_sorted_rows(matches_df.select("doc_id", inline("matches"))) == [
        (0, 0, 1, 2, True)
    ]


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    leaked_text = random_text("leak", 20)
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
        (None, leaked_text),
        (None, None),
        (3, leaked_text),
        (3, leaked_text),
    ]
    index = PhraseIndex.build(
        with_conflicting_columns(documents(spark, rows)).withColumn("matches", lit(7))
    )
    clean_df = drop_contaminated(index, benchmark(spark, [(0, leaked_text)]))
    assert collect_sorted_rows(clean_df, "doc_id", "text", "matches") == [
        (None, None, 7),
        (1, "clean", 7),
        *[(2, "clean", 7)] * 2,
    ]
    assert_conflicting_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            PhraseIndex.build(corpus(spark, [])), benchmark(spark, [(0, "a")])
        ).collect()
        == []
    )
    empty_benchmark_result = with_contamination(
        PhraseIndex.build(corpus(spark, ["a"])), benchmark(spark, [])
    )
    assert collect_contamination_report(empty_benchmark_result) == [
        (0, 1, 0, [], False)
    ]
