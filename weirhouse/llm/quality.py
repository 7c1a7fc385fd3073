"""A document quality classifier: boosted trees over text statistics, trained on labelled documents.

Only training uses a sample. Scoring reads every text in full, in one pass without a shuffle, and a score depends only
on the text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from weirhouse.functions.columns import ColumnOrName
from weirhouse.llm.arrays import apply_text_udf, matrix_to_list_array
from weirhouse.llm.boosting import BoostingParams, TreeEnsemble, fit_forest
from weirhouse.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from weirhouse.operators.sampling import sample_rows
from weirhouse.plans.workspace import materialise, temporary_steps

LEAST_SCORE = 0.3
MAX_EXAMPLES = 50_000


def is_held_out(doc_id: str = "doc_id", *, folds: int = 5) -> Column:
    """Return whether a document is in the fold held out for evaluation; false if its id is null."""
    return (crc32(col(doc_id).cast("string")) % folds).eqNullSafe(0)


@temporary_steps()
def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> TreeEnsemble:
    """Train a model to predict ``label`` (0 or 1) on at most ``max_examples`` labelled documents, sampled by id hash.

    The limit bounds the data that is broadcast and collected to the driver. Labels that are null, have a null id or
    have no matching document are ignored. A duplicated id counts as one example, with its minimum label. With no
    examples, every score is 0.5.
    """
    labels_by_id = labels.filter(col(label).isNotNull()).groupBy(
        col(doc_id).alias("id")
    )
    texts_df = documents.select(col(doc_id).alias("id"), col(text).alias("text"))
    labelled = labels_by_id.agg(F.min(col(label).cast("double")).alias("label")).join(
        texts_df, "id", "left_semi"
    )
    sample = sample_rows(
        materialise(labelled, "labels"), "id", max_examples, seed=boosting.seed
    )
    statistics = apply_text_udf(
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "array<float>",
        "text",
    )
    features_df = texts_df.join(broadcast(sample), "id").select(
        "id", "label", statistics.alias("statistics")
    )
    examples = (
        features_df.groupBy("id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("id")
    )
    feature_matrix = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    return fit_forest(feature_matrix, examples["label"].to_numpy(), boosting)


def quality_score(model: TreeEnsemble, text: ColumnOrName = "text") -> Column:
    """Return the predicted probability of label 1. Null is scored as the empty text; equal texts get equal scores."""
    return apply_text_udf(
        lambda texts: pa.array(model.chances(compute_text_statistics(texts))),
        "double",
        text,
    )


def drop_low_quality(
    documents: DataFrame,
    model: TreeEnsemble,
    *,
    least_score: float = LEAST_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``least_score``, unchanged and including duplicates."""
    return documents.filter(quality_score(model, text) >= least_score)
