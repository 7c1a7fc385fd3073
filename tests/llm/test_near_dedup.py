import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    brute_force_clusters,
    corpus,
    documents,
    random_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weirhouse.llm.exact_search import SimilarityRule
from weirhouse.llm.linking import cluster_similar_documents
from weirhouse.llm.near_dedup import (
    TensoredBands,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from weirhouse.llm.queries import near_duplicates


def make_edge_case_corpus() -> list[str | None]:
    chain_words = random_text("chain", 400).split()
    shared_passage = random_text("passage", 100)
    original = random_text(0, 150)
    long_text = random_text(1, 30_000)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Four Words In All",
        "four\twords in\nall",
        # A Jaccard similarity of 60/80 is exactly at the threshold; 59/79 is just below it.
        *(
            " ".join(random_text("at", 84).split()[span])
            for span in (slice(74), slice(10, 84))
        ),
        *(
            " ".join(random_text("below", 83).split()[span])
            for span in (slice(73), slice(10, 83))
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, -1, -12)),
        *(
            f"{shared_passage} {random_text(suffix_length, suffix_length)}"
            for suffix_length in range(10, 70)
        ),
        *(replace_words(original, seed, seed % 8) for seed in range(150)),
        long_text,
        f"{random_text(2, 2_000)} {long_text}",
        f"{long_text} {random_text(3, 15_000)}",
    ]


def test_clusters_match_brute_force(spark, many_tasks):
    texts = make_edge_case_corpus()
    expected = [
        (*row, row[0] == row[2]) for row in brute_force_clusters(dict(enumerate(texts)))
    ]
    assert (
        collect_sorted_rows(cluster_near_duplicates(corpus(spark, texts))) == expected
    )


def test_clusters_match_brute_force_when_all_documents_share_one_bucket(spark):
    texts = make_edge_case_corpus()
    clusters_df = cluster_similar_documents(
        corpus(spark, texts),
        SimilarityRule(),
        bands=20,
        rows=1,
        bucket_keys=lambda _: lit([0]),
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_texts):
    result = near_duplicates(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_sorted_rows(result.drop("kept")) == brute_force_clusters(
        sample_texts
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 80)
    other_text = random_text(2, 80)
    rows = [
        (7, text),
        (3, text),
        (3, text),
        (5, replace_words(text, 0, 1)),
        (9, other_text),
        (None, text),
        (1, None),
        (2, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (1, None),
        (2, None),
        (3, text),
        (9, other_text),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


def test_default_bands_have_low_false_negative_rate():
    assert TensoredBands().miss_chance(0.75) < 5e-6
    assert TensoredBands().miss_chance(0.1) > 0.999
    with pytest.raises(ValueError, match="two half keys"):
        TensoredBands(halves=1)
