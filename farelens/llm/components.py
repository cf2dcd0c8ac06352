"""Distributed connected components. The graph does not need to fit on a single machine.

Two steps alternate until the edges form stars. Each task contracts its partition of the edges to
local stars; then every edge is redirected to the smallest neighbour of its lower endpoint. These
are the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), with small-star extended from one node's edges to a whole partition.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.lookups import salted_join
from farelens.llm.shipping import ship_library
from farelens.runtime import checkpoint

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for each non-isolated node; ``root`` is its component's smallest node.

    ``edges`` has two long columns. Edge direction and duplicates do not matter. Self-loops and
    edges with a null endpoint are ignored.
    """
    ship_library(edges.sparkSession)
    endpoints = [edges[name] for name in edges.columns]
    directed_df = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    pending_df = checkpoint(directed_df).filter("node != root")
    num_partitions = max(1, math.ceil(pending_df.count() / edges_per_task))
    while True:
        # One contraction is only guaranteed to converge if all edges are in a single partition.
        partitioned_df = (
            pending_df.repartition(num_partitions, "node")
            if num_partitions > 1
            else pending_df.repartition(1)
        )
        stars = checkpoint(
            partitioned_df.mapInArrow(_contract_to_stars, "node long, root long")
        )
        if num_partitions == 1 or _has_converged(stars):
            return stars.union(stars.select("root", "root").distinct())
        pending_df = _propagate_min_root(stars)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one star per local connected component."""
    edge_chunks = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_chunks:
        return
    nodes, node_indices = np.unique(
        np.concatenate(edge_chunks, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    is_leaf = parent != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def _has_converged(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root is also a leaf."""
    roles_df = stars.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, as_leaf, as_root)"
    )
    role_counts_df = roles_df.groupBy("node").agg(
        (F.sum("as_leaf") + F.max("as_root")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").isEmpty()


def _propagate_min_root(stars: DataFrame) -> DataFrame:
    min_roots_df = stars.groupBy("node").agg(F.min("root").alias("lower"))
    joined_df = salted_join(
        stars, min_roots_df.withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined_df.select("node", F.coalesce("lower", "root").alias("root"))
