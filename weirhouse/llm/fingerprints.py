"""MinHash fingerprints for estimating similarity without the original texts, and near-duplicate clustering with LSH.

A fingerprint holds the minimum hash of a text's word shingles under each of many permutations. The probability that
two fingerprints match at a given position equals the Jaccard similarity of their shingle sets (Broder, "On the
Resemblance and Containment of Documents", 1997).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from weirhouse.functions.columns import ColumnOrName
from weirhouse.llm.arrays import apply_text_udf
from weirhouse.llm.exact_search import SimilarityRule
from weirhouse.llm.linking import cluster_similar_documents
from weirhouse.llm.shingles import compute_minhashes, hash_shingles, split_words

NUM_PERMUTATIONS = 128


def minhash_fingerprint(
    text: ColumnOrName, *, width: int = 5, permutations: int = NUM_PERMUTATIONS
) -> Column:
    """Return the MinHash fingerprint of the full text's ``width``-word shingles, as eight hex digits per permutation.

    The fingerprint depends only on the words, with ASCII letters lowercased, so it is deterministic across runs. A
    text with fewer than ``width`` words forms a single shingle. Null, empty and wordless texts share one fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        signatures = compute_minhashes(
            hash_shingles(split_words(texts).hashes, width), permutations
        )
        return pa.array(
            [row.tobytes().hex() for row in signatures.astype(">u4")], pa.string()
        )

    return apply_text_udf(compute_fingerprints, "string", text)


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of positions where two fingerprints match, or null if either is null or the lengths differ."""

    def compute_similarity(first: str, second: str) -> float | None:
        if not first or len(first) != len(second):
            return None
        matches = np.frombuffer(first.encode(), np.uint64) == np.frombuffer(
            second.encode(), np.uint64
        )
        return np.count_nonzero(matches) / len(matches)

    def compute_similarities(left_chunk: pa.Array, right_chunk: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_similarity, left_chunk.to_pylist(), right_chunk.to_pylist()),
            pa.float64(),
        )

    return apply_text_udf(compute_similarities, "double", left, right)


def cluster_by_fingerprint(
    documents: DataFrame,
    *,
    rule: SimilarityRule = SimilarityRule(),
    permutations: int = NUM_PERMUTATIONS,
    rows_per_band: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the cluster) for each row.

    Documents whose fingerprints match on an entire LSH band are candidates, and their Jaccard similarity is verified
    on the full shingle sets. With the defaults, the false negative rate is 5 per million pairs at a similarity of 0.75,
    and lower above it.

    Null and wordless texts remain singletons, rows with a null id get a null component, and duplicate rows get
    identical results. Other columns are ignored, and an empty input returns no rows.
    """
    if rows_per_band < 1 or permutations % rows_per_band:
        raise ValueError("The permutations must divide into whole bands.")
    input_df = documents.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    num_bands = permutations // rows_per_band
    return cluster_similar_documents(
        input_df,
        rule,
        bands=num_bands,
        rows=rows_per_band,
        bucket_keys=lambda hashes: hashes,
    )
