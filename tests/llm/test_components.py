"""Tests for connected components against a union-find reference implementation."""

import random
from itertools import pairwise

import pytest

from farelens.llm.components import connected_components
from tests.llm import brute_force


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_matches_union_find_on_chain_star_and_random_edges(frame, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 0), 300)
    edges = [*pairwise(chain), *((2**62, leaf) for leaf in range(200))]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_300, 1_500)) for _ in range(150)
    ]
    degenerate = [(5_000, 5_000), (None, 5_001), (None, None), *edges[:20]]

    actual = connected_components(
        frame(edges + degenerate, "a long, b long"), links_per_task
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(
        brute_force.smallest_reachable(nodes, edges).items()
    )


def test_empty_input(frame):
    assert connected_components(frame([], "a long, b long")).collect() == []


def test_each_node_has_one_root_regardless_of_partition_count(spark, monkeypatch):
    edges_df = spark.range(60).selectExpr("id", "id + 1 AS next")
    original_repartition = type(edges_df).repartition

    def repartition_with_minimum(df, num_partitions, *keys):
        return original_repartition(
            df, max(num_partitions, 7) if keys else num_partitions, *keys
        )

    monkeypatch.setattr(type(edges_df), "repartition", repartition_with_minimum)
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(61)
    ]
