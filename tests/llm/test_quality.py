import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import evaluate, get_physical_plan, collect_sorted_rows
from weirhouse.llm import quality
from weirhouse.llm.boosting import BoostingParams, fit_forest
from weirhouse.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from weirhouse.llm.queries import quality_scores
from weirhouse.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.tables import read_table

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_junk_text(seed: int) -> str:
    """Generate low-quality text: a single repeated word, or uppercase words with exclamation marks."""
    return (
        f"{random_text(seed, 1)} " * 60
        if seed % 4
        else random_text(seed, 60).upper().replace(" ", "!! ")
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        random_text(seed, 60) if seed % 2 else make_junk_text(seed)
        for seed in range(120)
    ]
    return fit_quality_model(
        corpus(spark, texts),
        create_literal_table(spark, [(n, n % 2) for n in range(120)], LABEL_SCHEMA),
    )


def test_forest_learns_feature_interaction_and_matches_scalar_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = (rows[:, 0] ** 2 + rows[:, 1] ** 2 < 1.4).astype(float)
    forest = fit_forest(rows[:2000], labels[:2000], BoostingParams(feature_share=1))
    assert ((forest.chances(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.96

    def predict_row(row: np.ndarray) -> float:
        log_odds = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        return 1 / (1 + np.exp(-log_odds))

    assert forest.chances(rows[:50]) == pytest.approx(
        [predict_row(row) for row in rows[:50]]
    )


def test_statistics_for_known_and_empty_text():
    rows = compute_text_statistics(pa.array(["Go go | 42!\nend.", ""]))
    known_stats, empty_stats = (
        dict(zip(STATISTIC_NAMES, row, strict=True)) for row in rows
    )
    expected = {
        "bytes": 16,
        "words": 5,
        "bytes_per_word": 2.4,
        "words_per_line": 2.5,
        "echoed_word_share": 0.2,
    }
    expected |= {
        "distinct_word_share": 0.8,
        "digit_share": 2 / 16,
        "symbol_share": 1 / 16,
        "upper_case_share": 1 / 16,
    }
    assert {name: known_stats[name] for name in expected} == pytest.approx(expected)
    assert set(empty_stats.values()) == {0}


def test_held_out_accuracy_on_sample_corpus(spark, data_dir, sql, sample_texts):
    result = quality_scores(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = collect_sorted_rows(result)
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sample_texts
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    labels = dict(
        sql.sql(
            "SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL"
        ).fetchall()
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_held_out_labels_do_not_affect_scores(spark, data_dir, folder):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{folder}/labels.parquet")
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert collect_sorted_rows(quality_scores(spark, folder)) == collect_sorted_rows(
        quality_scores(spark, data_dir)
    )


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    scores = evaluate(
        spark,
        quality_score(model, "x"),
        [*EDGE_CASE_TEXTS, f"{random_text(0, 2_000)} {'spam ' * 90_000}"],
    )
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] < 0.3
    )


def test_filter_preserves_high_quality_rows_without_shuffle(spark, model):
    good_text = random_text("new", 70)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, make_junk_text(1000)),
        (3, make_junk_text(1002)),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,), (1,), (1,)]
    assert_conflicting_columns_preserved(filtered_df)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert drop_low_quality(corpus(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    documents_df = with_conflicting_columns(
        documents(
            spark, [(0, "a"), (0, "b"), (1, None), (2, "c"), (3, "d"), (None, "e")]
        )
    )
    labels_df = create_literal_table(
        spark,
        [(0, 1), (0, 0), (1, 1), (2, None), (3, 1), (None, 1), (9, 1)],
        LABEL_SCHEMA,
    )
    with mock.patch.object(quality, "fit_forest") as mock_fit:
        fit_quality_model(documents_df, labels_df)
        assert mock_fit.call_args.args[1].tolist() == [0, 1, 1]
        fit_quality_model(documents_df, labels_df, max_examples=2)
        assert mock_fit.call_args.args[0].shape == (2, len(STATISTIC_NAMES))


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality_model(
        corpus(spark, []), create_literal_table(spark, [], LABEL_SCHEMA)
    )
    assert evaluate(spark, quality_score(model, "x"), ["text", None]) == [0.5, 0.5]
