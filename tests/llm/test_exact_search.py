import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    corpus,
    random_text,
    replace_words,
)
from tests.support import collect_sorted_rows
from weirhouse.llm.exact_search import (
    BLOCK_WEIGHT,
    SimilarityRule,
    find_cross_class_edges,
)
from weirhouse.operators.components import find_connected_components


def make_borderline_variants(count: int) -> list[str]:
    """Return variants of a base text, excluding the text itself. Only a few pairs meet the similarity threshold."""
    original = random_text("family", 300)
    return [replace_words(original, seed, 6) for seed in range(count)]


@pytest.mark.parametrize("block_weight", [20_000, BLOCK_WEIGHT])
def test_components_match_brute_force_for_any_block_weight(spark, block_weight):
    texts = [
        *make_borderline_variants(200),
        *EDGE_CASE_TEXTS,
        random_text(1, 9_000),
        f"{random_text(1, 9_000)} {random_text(2, 2_900)}",
    ]
    singletons_df = corpus(spark, texts).withColumn("class", col("doc_id"))
    edges_df = find_cross_class_edges(
        singletons_df, SimilarityRule(), block_weight=block_weight
    )
    expected = [
        (node, root)
        for node, _, root in brute_force_clusters(dict(enumerate(texts)))
        if node != root
    ]
    assert 10 < len(expected) < 190
    assert collect_sorted_rows(find_connected_components(edges_df)) == expected


def test_edge_count_is_linear_in_class_count(spark):
    original = random_text("copied", 300)
    near_duplicates_df = corpus(
        spark, [f"{original} {i}" for i in range(400)]
    ).withColumn("class", col("doc_id"))
    assert collect_sorted_rows(
        find_cross_class_edges(near_duplicates_df, SimilarityRule())
    ) == [(node, 0) for node in range(1, 400)]


def test_supports_string_class_ids_and_multi_document_classes(spark):
    original = random_text("named", 100)
    texts = [
        *(f"{original} {i}" for i in range(300)),
        f"{original} {random_text(1, 25)}",
        f"{random_text(2, 40)} {original}",
    ]
    class_id = (
        when(col("doc_id") < 300, "large")
        .when(col("doc_id") == 300, "near")
        .otherwise("far")
    )
    edges_df = find_cross_class_edges(
        corpus(spark, texts).withColumn("class", class_id), SimilarityRule()
    )
    assert collect_sorted_rows(edges_df.distinct()) == [("near", "large")]
