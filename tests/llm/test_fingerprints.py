import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    corpus,
    documents,
    random_text,
    replace_words,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import evaluate, collect_sorted_rows
from weirhouse.llm.fingerprints import (
    cluster_by_fingerprint,
    minhash_fingerprint,
    estimate_jaccard,
)
from weirhouse.llm.queries import fingerprint_classes


def test_texts_with_same_words_have_same_fingerprint(spark):
    fingerprints = evaluate(
        spark, minhash_fingerprint("x"), [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\n"]
    )
    assert (
        fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) : -1]
    )
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[3] == fingerprints[-1]
    )
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    assert {len(fingerprint) for fingerprint in fingerprints} == {8 * 128}


def test_jaccard_estimate_is_unbiased(spark):
    original = random_text(0, 600)
    variants = [
        replace_words(original, num_changes, num_changes)
        for num_changes in range(0, 240, 4)
    ]
    estimates = evaluate(
        spark,
        estimate_jaccard(minhash_fingerprint("x"), minhash_fingerprint(lit(original))),
        variants,
    )
    exact = [
        len(shingles & shingle_set(original)) / len(shingles | shingle_set(original))
        for shingles in map(shingle_set, variants)
    ]
    assert estimates[0] == 1 and estimates == pytest.approx(exact, abs=0.16)
    assert sum(estimates) / len(variants) == pytest.approx(
        sum(exact) / len(variants), abs=0.03
    )


def test_long_texts_are_not_truncated(spark):
    prefix = random_text(0, 30_000)
    similarity = estimate_jaccard(
        minhash_fingerprint("x"),
        minhash_fingerprint(lit(f"{prefix} {random_text(1, 30_000)}")),
    )
    assert evaluate(
        spark, similarity, [f"{prefix} {random_text(2, 30_000)}"]
    ) == pytest.approx([1 / 3], abs=0.15)


def test_jaccard_estimate_is_null_for_null_or_different_length_fingerprints(spark):
    assert evaluate(
        spark, estimate_jaccard("x", lit("0" * 16)), [None, "0" * 8, "0" * 15 + "1"]
    ) == [None, None, 0.5]


def test_lsh_clusters_match_brute_force(spark, data_dir, sample_texts):
    assert collect_sorted_rows(
        fingerprint_classes(spark, data_dir)
    ) == brute_force_clusters(sample_texts)


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [(4, "a b"), (4, "a b"), (2, "A  b"), (None, "a b"), (5, None), (6, "")]
    clusters_df = cluster_by_fingerprint(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(clusters_df) == [
        (None, 1, None),
        (2, 1, 2),
        (4, 1, 2),
        (4, 1, 2),
        (5, 0, 5),
        (6, 0, 6),
    ]


def test_empty_table(spark):
    assert (
        corpus(spark, []).select(minhash_fingerprint("text")).collect()
        == cluster_by_fingerprint(corpus(spark, [])).collect()
        == []
    )
