"""Distributed connected components for graphs that are too large for one machine.

Edges are rewritten until every node points directly to the smallest node of its component, using the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). These
steps never increase the edge count, and the number of iterations is logarithmic in the path length. Between
iterations each task also contracts the subgraph in its own partition, which eliminates most of those iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from weirhouse.operators.combine import join_skewed
from weirhouse.plans.workspace import materialise

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_connected_components(
    input_df: DataFrame, *, edges_in_memory: int = 1_000_000
) -> DataFrame:
    """Return ``node`` and ``root`` for every connected non-root node. A root is its component's smallest node.

    ``input_df`` is an edge list with two columns of the same type. ``edges_in_memory`` limits how many edges a task
    contracts at a time and does not affect the result.
    """
    src_col, dst_col = input_df.columns
    edges_df = input_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        edges_df = materialise(
            _contract_within_partitions(edges_df, edges_in_memory), "links"
        )
        if _has_converged(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def find_local_components(edges: pa.Table) -> pa.Table:
    """Map each non-root node of an in-memory ``node``/``root`` edge table to the smallest node of its component."""
    labels = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[column], labels).to_numpy() for column in ("node", "root")
    )
    nodes = np.arange(len(labels))
    root = nodes.copy()
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != nodes
    return pa.table(
        [labels.take(nodes[is_non_root]), labels.take(root[is_non_root])],
        schema=edges.schema,
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = join_skewed(edges_df, min_neighbour_df, ["root"], "left")
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    neighbours_df = join_skewed(edges_df, min_neighbour_df, ["node"]).filter(
        col("root") != col("smallest")
    )
    return (
        min_neighbour_df.union(neighbours_df.select("root", "smallest"))
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every value in the ``node`` column appears in exactly one edge."""
    endpoints_df = edges_df.unpivot([], ["node", "root"], "side", "end")
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("uses"), bool_or(col("side") == "node").alias("points")
    )
    return degrees_df.filter(col("points") & (col("uses") > 1)).isEmpty()


def _contract_within_partitions(edges_df: DataFrame, edges_in_memory: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rechunk_batches(batches, edges_in_memory):
            yield from find_local_components(chunk).to_batches()

    # Rebalancing co-locates neighbours while still splitting a high-degree node's edges across tasks.
    return edges_df.hint("rebalance", "root").mapInArrow(
        contract_partition, edges_df.schema
    )


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and buffer.num_rows:
        yield buffer
