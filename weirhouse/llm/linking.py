"""Cluster similar documents using MinHash LSH buckets, verifying candidate pairs on their full shingle sets.

A bucket is never expanded into all of its pairs or collected in one task:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket's members are compared only with its centre, the most representative member. The verified edges form the
   clusters, which resolves a group of near duplicates of any size in linear work.
3. A bucket whose other members end up in different clusters, as when they only share a passage, may still contain an
   undetected edge. Its members go through ``exact_search``, which only compares across clusters.

Two similar documents that share any bucket therefore always end up in the same cluster.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    least,
    log2,
    max_by,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from weirhouse.llm.arrays import apply_text_udf, matrix_to_list_array
from weirhouse.llm.exact_search import SimilarityRule, find_cross_class_edges
from weirhouse.llm.shingles import (
    hash_bands,
    compute_minhashes,
    mix64,
    build_shingle_sets,
)
from weirhouse.llm.tables import join_lookup, materialize_result
from weirhouse.operators.combine import join_skewed
from weirhouse.operators.components import find_connected_components
from weirhouse.plans.workspace import materialise

# Two independent 64-bit sums over a set's shingles, which together fingerprint the set.
_SET_HASH_COLUMNS = ["set_sum", "set_check"]

# Number of low bits of a member's rank used to break ties between equally central members.
_TIEBREAK_BITS = 40


def cluster_similar_documents(
    documents: DataFrame,
    rule: SimilarityRule,
    *,
    bands: int,
    rows: int,
    bucket_keys: Callable[[Column], Column]
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the document's cluster. A signature has ``bands`` bands of ``rows`` MinHash
    values. ``bucket_keys`` maps a document's sorted band hashes to its bucket keys; it receives only the hashes shared
    with another document, since the rest cannot produce an edge.
    """

    def assign_clusters() -> DataFrame:
        sketches = materialise(
            _compute_sketches(documents, rule.width, bands, rows), "sketches"
        )
        linkable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        unique_docs = linkable.groupBy(*_SET_HASH_COLUMNS).agg(
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("size"),
            first("bands").alias("bands"),
        )
        roots = _link_bucket_members(
            _get_bucket_members(unique_docs, bucket_keys, rule), documents, rule
        )
        clusters = _with_class(unique_docs, roots).select(*_SET_HASH_COLUMNS, "class")
        component_id = when(
            col("doc_id").isNotNull(), coalesce("class", "doc_id")
        ).alias("component_id")
        return join_skewed(sketches, clusters, _SET_HASH_COLUMNS, "left").select(
            "doc_id", "n_shingles", component_id
        )

    return materialize_result(assign_clusters, "classes")


def _compute_sketches(
    documents: DataFrame, width: int, bands: int, rows: int
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, width)
        set_hashes = [
            shingle_sets.sums(values).view(np.int64)
            for values in (shingle_sets.values, mix64(shingle_sets.values))
        ]
        band_hashes = hash_bands(
            compute_minhashes(shingle_sets, bands * rows), rows
        ).view(np.int64)
        return pa.StructArray.from_arrays(
            [shingle_sets.lengths, *set_hashes, matrix_to_list_array(band_hashes)],
            ["n_shingles", *_SET_HASH_COLUMNS, "bands"],
        )

    schema = "struct<n_shingles: bigint, set_sum: bigint, set_check: bigint, bands: array<bigint>>"
    return documents.select(
        "doc_id", apply_text_udf(sketch_batch, schema, "text").alias("sketch")
    ).select("doc_id", "sketch.*")


def _get_bucket_members(
    unique_docs: DataFrame,
    bucket_keys: Callable[[Column], Column],
    rule: SimilarityRule,
) -> DataFrame:
    """Return each ``bucket``'s members other than its ``centre``, and whether their set sizes allow an edge to it."""
    bands = unique_docs.select("doc_id", "size", explode("bands").alias("band"))
    shared_bands = bands.groupBy("band").count().filter(col("count") > 1)
    # A document that shares its bands with many others is near the centre of its cluster.
    centrality = F.sum(floor(16 * log2("count")))
    tiebreaker = shiftrightunsigned(xxhash64("doc_id", "size"), 64 - _TIEBREAK_BITS)
    ranked = (
        join_skewed(bands, shared_bands, ["band"])
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_set("band")).alias("bands"),
            (shiftleft(centrality, _TIEBREAK_BITS) + tiebreaker).alias("rank"),
        )
    )
    keyed = (
        materialise(ranked, "bands")
        .withColumn("key", explode(bucket_keys(col("bands"))))
        .drop("bands")
    )
    # Identify a bucket by a hash of its members, so that identical buckets from different hash tables are deduplicated.
    buckets = keyed.groupBy("key").agg(
        count("*").alias("members"),
        bit_xor(xxhash64("doc_id", "size")).alias("bucket"),
        max_by("doc_id", "rank").alias("centre"),
        max_by("size", "rank").alias("centre_size"),
    )
    members = join_skewed(
        keyed.drop("rank"), buckets.filter(col("members") > 1), ["key"]
    )
    may_link = rule.is_met(
        least("size", "centre_size"), col("size"), col("centre_size")
    ).alias("may_link")
    non_centre_members = members.filter(col("doc_id") != col("centre")).select(
        "bucket", "doc_id", "centre", may_link
    )
    return materialise(non_centre_members.distinct(), "members")


def _link_bucket_members(
    members: DataFrame, documents: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Map each linked document to its cluster's root (the smallest id), omitting the roots themselves."""
    candidate_ids = members.select(
        explode(array("doc_id", "centre")).alias("doc_id")
    ).distinct()
    texts = materialise(
        join_skewed(documents, candidate_ids, ["doc_id"], "left_semi").distinct(),
        "texts",
    )
    centre_pairs = (
        members.filter("may_link")
        .select("doc_id", col("centre").alias("other_id"))
        .distinct()
    )
    roots = find_connected_components(
        _verify_candidate_pairs(centre_pairs, texts, rule)
    )

    clustered = _with_class(members.select("bucket", "doc_id"), roots)
    mixed_buckets = (
        clustered.groupBy("bucket")
        .agg((F.min("class") != F.max("class")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = (
        join_skewed(clustered, mixed_buckets, ["bucket"], "left_semi")
        .select("doc_id", "class")
        .distinct()
    )
    extra_edges = materialise(
        find_cross_class_edges(texts.join(unresolved, "doc_id"), rule), "links"
    )
    return (
        roots
        if extra_edges.isEmpty()
        else find_connected_components(roots.union(extra_edges))
    )


def _with_class(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return join_lookup(rows, col("doc_id"), roots, "class").withColumn(
        "class", coalesce("class", "doc_id")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the ``doc_id`` and ``other_id`` pairs whose full shingle sets satisfy the similarity rule."""
    width = rule.width

    def compute_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = build_shingle_sets(left, width), build_shingle_sets(right, width)
        intersection_sizes = [
            len(np.intersect1d(a, b, assume_unique=True))
            for a, b in zip(left, right, strict=True)
        ]
        return matrix_to_list_array(
            np.column_stack([intersection_sizes, left.lengths, right.lengths]).astype(
                np.int64
            )
        )

    with_texts = join_skewed(
        join_skewed(pairs, texts, ["doc_id"]),
        texts.toDF("other_id", "other_text"),
        ["other_id"],
    )
    with_sizes = with_texts.withColumn(
        "sizes", apply_text_udf(compute_overlap, "array<bigint>", "text", "other_text")
    )
    return with_sizes.filter(rule.is_met(*(col("sizes")[i] for i in range(3)))).select(
        "doc_id", "other_id"
    )
