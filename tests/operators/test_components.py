import itertools
import random

import pytest

from tests.support import collect_sorted_rows
from weirhouse.operators.components import find_connected_components
from weirhouse.plans.literals import create_literal_table


def brute_force_components(edges: list[tuple]) -> list[tuple]:
    components = []
    for edge in (set(edge) for edge in edges if None not in edge):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )


@pytest.mark.parametrize("edges_in_memory", [1, 1_000])
def test_chain_star_and_random_graphs_match_brute_force_across_partitions(
    spark, many_tasks, edges_in_memory
):
    rng = random.Random(3)
    chain_edges = list(itertools.pairwise(rng.sample(range(120), 120)))
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)
    ]
    edges = (
        chain_edges + star_edges + star_edges + random_edges + [(500, 500), (None, 501)]
    )
    components_df = find_connected_components(
        create_literal_table(spark, edges, "a int, b int"),
        edges_in_memory=edges_in_memory,
    )
    assert collect_sorted_rows(components_df) == brute_force_components(edges)


def test_string_nodes_compare_by_code_point(spark):
    edges = [("\U0001f600", "Ａ"), ("a", "B"), ("", "z")]
    assert collect_sorted_rows(
        find_connected_components(
            create_literal_table(spark, edges, "a string, b string")
        )
    ) == brute_force_components(edges)


def test_no_edges(spark):
    assert (
        find_connected_components(
            create_literal_table(spark, [], "a string, b string")
        ).count()
        == 0
    )
