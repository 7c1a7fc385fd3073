"""Near-duplicate removal using MinHash LSH with tensored banding.

Standard banding computes separate MinHash values for each hash table. Here a document gets one small set of half keys,
and every pair of them forms the key of a table (Andoni and Indyk, "Efficient Algorithms for Substring Near Neighbor
Problem", 2006). The number of MinHash values to compute then grows with the square root of the number of tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    flatten,
    row_number,
    transform,
    xxhash64,
)

from weirhouse.functions.columns import unique_column_name
from weirhouse.llm.exact_search import SimilarityRule
from weirhouse.llm.linking import cluster_similar_documents


@dataclass(frozen=True)
class TensoredBands:
    """``halves`` half keys of ``rows`` MinHash values each. The defaults give 378 tables from 84 values, not 2,268."""

    halves: int = 28
    rows: int = 3

    def __post_init__(self) -> None:
        if self.halves < 2 or self.rows < 1:
            raise ValueError(
                "Tensored banding needs at least two half keys of at least one row."
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity share no bucket: by default 5e-6 at 0.75."""
        match_prob = similarity**self.rows
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    rule: SimilarityRule = SimilarityRule(),
    banding: TensoredBands = TensoredBands(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row; other columns are ignored.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. ``component_id`` is the
    smallest id in the document's connected component of verified edges, and the document with that id is ``kept``.

    A null text or one without words has no shingles and is never linked. A row with a null id is never linked either;
    it is kept and has a null component. Duplicate rows each get the same result; different texts under one id may merge
    their clusters. Empty input returns no rows.
    """
    renamed = documents.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    clusters = cluster_similar_documents(
        renamed,
        rule,
        bands=banding.halves,
        rows=banding.rows,
        bucket_keys=_combine_half_keys,
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame,
    *,
    rule: SimilarityRule = SimilarityRule(),
    banding: TensoredBands = TensoredBands(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(
        documents, rule=rule, banding=banding, doc_id=doc_id, text=text
    )
    kept_ids = clusters.filter("kept").select(col("doc_id").alias(doc_id)).distinct()
    row_number_col = unique_column_name(documents, "place")
    # Spark applies the row number limit in each task before the shuffle, so a heavily duplicated id causes no skew.
    deduplicated = (
        documents.filter(col(doc_id).isNotNull())
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(doc_id).orderBy(asc_nulls_last(text))),
        )
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return documents.filter(col(doc_id).isNull()).unionByName(
        deduplicated.join(kept_ids, doc_id, "left_semi")
    )


def _combine_half_keys(halves: Column) -> Column:
    """Return a bucket key for every pair of a document's half keys."""
    return flatten(
        transform(
            halves,
            lambda half, i: transform(
                F.slice(halves, 1, i), lambda x: xxhash64(x, half)
            ),
        )
    )
