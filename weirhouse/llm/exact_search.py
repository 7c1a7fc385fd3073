"""An exact similarity join that finds edges between document classes without materialising candidate pairs.

The prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
prune most documents. They cannot prune a group of texts that all fall just below the threshold, which would produce
far too many pairs to shuffle. Documents are therefore indexed in blocks of bounded weight, and each document probes
only the blocks whose summary statistics allow a match. A task compares a bounded batch of probes with one block,
computes all intersection sizes by matrix multiplication, and returns at most one edge per class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weirhouse.llm.arrays import Ragged, apply_text_udf
from weirhouse.llm.shingles import build_shingle_sets
from weirhouse.operators.combine import join_skewed
from weirhouse.operators.components import find_local_components
from weirhouse.plans.workspace import materialise

# Target weight of a block or batch. A document's weight is its shingle count plus a fixed overhead, which bounds the
# number of documents.
BLOCK_WEIGHT = 2**20
_DOCUMENT_WEIGHT = 2**10

_SHINGLES_PER_MATMUL = 2**11

# The join key includes the size because the same id may appear with different texts.
_DOCUMENT_COLUMNS = ["doc_id", "size"]


@dataclass(frozen=True)
class SimilarityRule:
    """Texts are similar if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` percent."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must be from 1 to 100."
            )

    def is_met(
        self,
        overlap: Column | np.ndarray,
        left_size: Column | np.ndarray,
        right_size: Column | np.ndarray,
    ) -> Column | np.ndarray:
        """Return whether two sets of the given sizes with ``overlap`` common shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def find_cross_class_edges(
    documents: DataFrame, rule: SimilarityRule, *, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return ``node`` to ``root`` edges that connect exactly the classes linked transitively by similar documents.

    ``documents`` must have the columns ``doc_id``, ``class`` and ``text``. ``block_weight`` bounds memory usage per
    task and does not affect which classes are connected.
    """
    shingle_sets = _sets(documents, rule.width)
    prefix_entries = _build_prefix_entries(shingle_sets, rule)
    members = _assign_index_blocks(prefix_entries, block_weight)
    batches = _build_comparison_batches(
        members, _find_block_probes(prefix_entries, members), block_weight
    )
    schema = documents.select(
        col("class").alias("node"), col("class").alias("root")
    ).schema
    by_batch = join_skewed(batches, shingle_sets, _DOCUMENT_COLUMNS).groupBy(
        "block", "batch"
    )
    return by_batch.applyInArrow(lambda batch: _find_batch_edges(batch, rule), schema)


def _sets(documents: DataFrame, width: int) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, width)
        return Ragged(
            shingle_sets.values.view(np.int64), shingle_sets.offsets
        ).to_arrow()

    sets_df = documents.select(
        "doc_id",
        "class",
        apply_text_udf(compute_shingles, "array<bigint>", "text").alias("set"),
    )
    return materialise(sets_df.withColumn("size", size("set").cast("bigint")), "sets")


def _build_prefix_entries(shingle_sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Apply the prefix filter to each set's cross-class shingles, keeping those that can be first in an overlap.

    With all sets in one global order, rarest first, the overlap of two sets is at most the number of shingles each has
    ``remaining`` from their first common shingle on. This gives each shingle of a document a ``reach``: the maximum
    size of a similar set for which it can be the first common shingle.
    """
    exploded = shingle_sets.withColumn("shingle", explode("set")).drop("set")
    cross_class_shingles = (
        exploded.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            (F.min("class") != F.max("class")).alias("is_bridge"),
        )
        .filter("is_bridge")
    )
    ordered = (
        join_skewed(exploded, cross_class_shingles, ["shingle"])
        .groupBy(*_DOCUMENT_COLUMNS, "class")
        .agg(
            sort_array(collect_list(struct("holders", "shingle")), asc=False)[
                "shingle"
            ].alias("commonest_first")
        )
    )
    ranked = ordered.select(
        *_DOCUMENT_COLUMNS,
        "class",
        posexplode("commonest_first").alias("commoner", "shingle")
    )
    remaining = col("commoner").cast("bigint") + 1
    max_match_size = call_function(
        "div", remaining * (100 + rule.percent), lit(rule.percent)
    ) - col("size")
    prefix_entries = ranked.filter(
        100 * remaining >= rule.percent * col("size")
    ).withColumn("reach", max_match_size)
    return materialise(prefix_entries.drop("commoner"), "prefixes")


def _is_in_index_prefix() -> Column:
    """Return whether an entry can be the first common shingle with a set at least as large as its own."""
    return col("size") <= col("reach")


def _num_partitions_needed(target_weight: int) -> Column:
    """Return the number of partitions of ``target_weight`` needed to hold a group's documents."""
    return ceil(F.sum(col("size") + _DOCUMENT_WEIGHT) / target_weight).alias("parts")


def _hash_partition_id() -> Column:
    return pmod(xxhash64(*_DOCUMENT_COLUMNS), "parts")


def _assign_index_blocks(prefix_entries: DataFrame, block_weight: int) -> DataFrame:
    """Assign a ``block`` to each document that can be the smaller side of a similar pair.

    Documents with the same most frequent index prefix entry are likely to get the same probes, so they are grouped
    together. A class that would fill over an eighth of a block gets its own blocks. Otherwise, the whole class would
    be compared with its own members in every block they share with another class.
    """
    anchor = min_by("shingle", when(_is_in_index_prefix(), col("reach"))).alias(
        "anchor"
    )
    anchors = materialise(
        prefix_entries.groupBy(*_DOCUMENT_COLUMNS, "class").agg(anchor), "anchors"
    )
    class_partitions = anchors.groupBy("class").agg(
        _num_partitions_needed(max(block_weight // 8, 1))
    )
    blocking_key = xxhash64("anchor", when(col("parts") > 1, col("class"))).alias(
        "pool"
    )
    keyed = join_skewed(
        anchors.dropna(subset="anchor"), class_partitions, ["class"]
    ).select(*_DOCUMENT_COLUMNS, blocking_key)
    partitioned = join_skewed(
        keyed, keyed.groupBy("pool").agg(_num_partitions_needed(block_weight)), ["pool"]
    )
    return materialise(
        partitioned.select(
            *_DOCUMENT_COLUMNS, xxhash64("pool", _hash_partition_id()).alias("block")
        ),
        "blocks",
    )


def _find_block_probes(prefix_entries: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each document with every ``block`` that may hold a similar document of another class and no larger size."""
    block_stats = (
        join_skewed(
            prefix_entries.filter(_is_in_index_prefix()), members, _DOCUMENT_COLUMNS
        )
        .groupBy("shingle", "block")
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("greatest_reach"),
            when(F.min("class") == F.max("class"), F.min("class")).alias("only_class"),
        )
    )
    in_size_bounds = (col("least_size") <= least("size", "reach")) & (
        col("size") <= col("greatest_reach")
    )
    has_other_class = ~col("class").eqNullSafe(col("only_class"))
    candidates = join_skewed(prefix_entries, block_stats, ["shingle"]).filter(
        in_size_bounds & has_other_class
    )
    return materialise(
        candidates.select(*_DOCUMENT_COLUMNS, "block").distinct(), "visitors"
    )


def _build_comparison_batches(
    members: DataFrame, probes: DataFrame, batch_weight: int
) -> DataFrame:
    """Hash-partition each block's probes into batches and replicate the block's members to every ``batch``."""
    batch_counts = probes.groupBy("block").agg(_num_partitions_needed(batch_weight))
    probe_side = join_skewed(probes, batch_counts, ["block"]).withColumn(
        "batch", _hash_partition_id()
    )
    all_batch_ids = explode(sequence(lit(0), col("parts") - 1))
    index_side = join_skewed(members, batch_counts, ["block"]).withColumn(
        "batch", all_batch_ids
    )
    combined = probe_side.withColumn("visits", lit(True)).unionByName(
        index_side.withColumn("visits", lit(False))
    )
    return materialise(combined.drop("parts"), "meetings")


def _find_batch_edges(batch: pa.Table, rule: SimilarityRule) -> pa.Table:
    """Return a minimal set of edges connecting the classes of a batch's probes to those of similar block members."""
    shingle_sets = Ragged.from_arrow(batch["set"].combine_chunks())
    is_probe = batch["visits"].to_numpy()
    probe_rows = np.flatnonzero(is_probe)
    member_rows = np.flatnonzero(~is_probe)
    probes = shingle_sets.take(probe_rows)
    members = shingle_sets.take(member_rows)
    probe_idx, member_idx = np.nonzero(
        rule.is_met(
            _count_intersections(probes, members),
            probes.lengths[:, None],
            members.lengths,
        )
    )
    classes = batch["class"]
    return find_local_components(
        pa.table(
            {
                "node": classes.take(probe_rows[probe_idx]),
                "root": classes.take(member_rows[member_idx]),
            }
        )
    )


def _count_intersections(left_sets: Ragged, right_sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between ``left_sets`` and ``right_sets``."""
    common = np.intersect1d(left_sets.values, right_sets.values)
    counts = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for left, right in zip(
        _iter_incidence_matrices(left_sets, common),
        _iter_incidence_matrices(right_sets, common),
        strict=True,
    ):
        counts += (left @ right.T).astype(np.int64)
    return counts


def _iter_incidence_matrices(
    shingle_sets: Ragged, shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a binary set-by-shingle incidence matrix for each chunk of ``shingles``, which must be sorted ascending."""
    positions = np.flatnonzero(np.isin(shingle_sets.values, shingles))
    positions = positions[np.argsort(shingle_sets.values[positions])]
    rows = shingle_sets.owners[positions]
    columns = np.searchsorted(shingles, shingle_sets.values[positions])
    for start in range(0, len(shingles), _SHINGLES_PER_MATMUL):
        stop = min(start + _SHINGLES_PER_MATMUL, len(shingles))
        chunk = slice(*np.searchsorted(columns, [start, stop]))
        matrix = np.zeros((len(shingle_sets), stop - start), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        yield matrix
