"""Test dual-tree top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelens.llm.cells import assign_cells
from farelens.llm.cover_tree import MISSING_SCORE, DualTreeSearch, Node
from farelens.llm.top_k import quantise, top_k_search
from tests.llm import brute_force

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def generate_clustered_vectors(rng, count, scale=1):
    centres = np.random.default_rng(0).integers(-1_000, 1_000, (20, 4))
    return (
        centres[rng.integers(20, size=count)] + rng.integers(-9, 9, (count, 4))
    ) * scale


@pytest.mark.parametrize("scale", [1, 1_000_003])
def test_pruning_skips_most_pairs_and_preserves_results(scale):
    vectors = generate_clustered_vectors(np.random.default_rng(1), 3_000, scale)
    ids = np.random.default_rng(2).permutation(3_000)
    search = DualTreeSearch(ids[:200], vectors[:200], ids, vectors, 5, leaf_points=16)
    for query_idx, scores in enumerate(vectors[:200] @ vectors.T):
        top_indices = [
            idx for idx in np.lexsort((ids, -scores))[:6] if idx != query_idx
        ][:5]
        assert search.ids[query_idx].tolist() == ids[top_indices].tolist()
        assert search.scores[query_idx].tolist() == scores[top_indices].tolist()
    assert search.products < 0.15 * 200 * 3_000


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(3).normal(size=(500, 3))
    stack = [Node(points, np.arange(500), leaf_points=4)]
    while stack:
        node = stack.pop()
        centres = np.array([child.centre for child in node.children])
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        assert (centres[0] == node.centre).all()
        assert sorted(np.concatenate([c.members for c in node.children])) == sorted(
            node.members
        )
        assert distances[distances > 0].min() >= max(
            child.radius for child in node.children
        )
        stack += [child for child in node.children if not child.is_leaf]


def test_matches_brute_force_with_many_blocks_and_ties(corpus):
    vectors = (
        np.random.default_rng(4).integers(-2, 3, (600, 4)).tolist()
        + [[2, 2, 1, 0]] * 400
    )
    vectors_by_id = dict(enumerate(vectors))
    vectors_df = corpus(vectors_by_id.items(), VECTORS_SCHEMA)
    actual = top_k_search(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, 5, block_components=1_500
    ).collect()
    assert sorted(actual) == brute_force.top_k(
        {n: vectors_by_id[n] for n in range(0, 1_000, 3)}, vectors_by_id, 5
    )


def test_score_threshold_keeps_ties_and_excludes_lower_scores():
    vectors = np.arange(1, 7)[:, None]
    search = DualTreeSearch(
        np.array([9]), np.array([[1]]), vectors[:, 0], vectors, 3, floors=[5]
    )
    assert search.scores.tolist() == [[6, 5, MISSING_SCORE]]


def test_clustered_queries_probe_few_cells_with_exact_results(corpus):
    vectors_by_id = dict(
        enumerate(generate_clustered_vectors(np.random.default_rng(5), 2_000).tolist())
    )
    queries = {n: vectors_by_id[n] for n in range(0, 2_000, 20)}
    vectors_df = corpus(vectors_by_id.items(), VECTORS_SCHEMA)
    expected = brute_force.top_k(queries, vectors_by_id, 5)
    actual_df = top_k_search(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, block_components=400
    )
    assert sorted(actual_df.collect()) == expected

    _, cells = assign_cells(
        vectors_df.selectExpr("vec_id AS id", "vector"), 2_000, width=4, block_rows=80
    )
    query_vectors = pa.array(list(queries.values()))
    score_thresholds = pa.array([score for _, rank, _, score in expected if rank == 5])
    probed_cells = pa.concat_arrays(
        [cells.opening(query_vectors), cells.remaining(query_vectors, score_thresholds)]
    ).flatten()
    assert cells.sizes.sum() == 2_000
    assert cells.sizes[probed_cells.to_numpy()].sum() < 0.1 * len(queries) * 2_000


def test_handles_invalid_rows_and_fewer_than_k_candidates(corpus):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, 0, 5]}
    edge_cases = [
        (1, [1, 2]),
        (2, [4]),
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
        (None, [9, 9]),
    ]
    vectors_df = corpus([*valid_vectors.items(), *edge_cases], VECTORS_SCHEMA)
    assert sorted(
        top_k_search(vectors_df, vectors_df, 5).collect()
    ) == brute_force.top_k(valid_vectors, valid_vectors, 5)


def test_quantise_rounds_down_and_nulls_values_not_representable_as_long(frame):
    vector_df = frame(
        [([0.5, -0.001, None, math.nan, math.inf, 3e38],)], "v array<float>"
    )
    assert vector_df.select(quantise(F.col("v"))).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_tables(corpus):
    vectors_df = corpus([(1, [1])], VECTORS_SCHEMA)
    empty_df = corpus([], VECTORS_SCHEMA)
    assert (
        top_k_search(vectors_df, empty_df, 5).collect()
        == top_k_search(empty_df, vectors_df, 5).collect()
        == []
    )
