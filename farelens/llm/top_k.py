"""Exact top-k search by integer inner product.

The top level of the data's cover tree is a set of cells, which are pruned before the shuffle: each
query searches its most promising cells first, then only those whose covering radius allows them to
reach its current k-th score. Within a cell, queries and data are cogrouped in bounded-size blocks.
Each task builds a cover tree for both sides and runs a dual-tree traversal, skipping node pairs that
cannot beat the worst k-th score of a query group. Spark then merges the partial top-k results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from farelens.llm.cells import CellIndex, as_matrix, assign_cells, make_vector_udf
from farelens.llm.columns import column, constant_array
from farelens.llm.cover_tree import MISSING_SCORE, NO_LOWER_BOUND, DualTreeSearch
from farelens.llm.shipping import ship_library
from farelens.runtime import checkpoint

BLOCK_COMPONENTS = 1 << 19

_MAX_SQUARED_NORM = 2.0**62
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(vector: Column, scale: float = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or null if null, non-finite or out of long range."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_k_search(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id, rank, vec_id, score``.

    Vectors are integer arrays. Ties go to the smaller id, and rows with the query's own id are
    excluded. Shorter vectors, including empty ones, are zero-padded. A row is ignored if its id,
    vector or any component is null, or if its norm is at least 2 ** 31, where scores could
    overflow. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    An empty input produces no rows. ``block_components`` limits the number of vector components
    per block and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ship_library(data.sparkSession)
    query_vectors, data_vectors = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, data)
    )
    stats = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (query_vectors, data_vectors)
    ]
    num_dims = max(1, *(max_length or 0 for _, max_length in stats))
    block_rows = max(1, block_components // max(k, num_dims))
    indexed_data, cells = assign_cells(data_vectors, stats[1][0], num_dims, block_rows)
    initial_cells_udf, remaining_cells_udf = (
        make_vector_udf(select_cells, "array<int>", block_rows)
        for select_cells in (cells.opening, cells.remaining)
    )

    first_pass_queries = query_vectors.withColumns(
        {"floor": F.lit(NO_LOWER_BOUND), "cells": initial_cells_udf("vector")}
    )
    first_pass_matches = checkpoint(
        _select_top_k(
            _search_cells(first_pass_queries, indexed_data, cells, k, block_rows), k
        )
    )
    lower_bounds = first_pass_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    second_pass_queries = (
        query_vectors.join(lower_bounds, "id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(NO_LOWER_BOUND)))
        .withColumn("cells", remaining_cells_udf("vector", "floor"))
    )
    second_pass_matches = _search_cells(
        second_pass_queries, indexed_data, cells, k, block_rows
    )
    return _select_top_k(
        first_pass_matches.drop("rank").unionByName(second_pass_matches), k
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = vectors.filter(
        F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return checkpoint(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _search_cells(
    queries: DataFrame, data: DataFrame, cells: CellIndex, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top matches scoring at least ``floor`` from every block of its ``cells``.

    Both sides of a cell are hashed into blocks by id, so many identical vectors do not cause skew.
    """
    query_cells = (
        checkpoint(queries).withColumn("cell", F.explode("cells")).drop("cells")
    )
    query_counts = np.zeros_like(cells.sizes)
    for cell, count in query_cells.groupBy("cell").count().collect():
        query_counts[cell] = count
    block_counts = {
        name: constant_array((-(-row_counts // block_rows)).tolist(), "int")[
            F.col("cell")
        ]
        for name, row_counts in (
            ("query_block", query_counts),
            ("data_block", cells.sizes),
        )
    }

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        return (
            df.filter(block_counts[other_block_col] > 0)
            .withColumn(block_col, F.pmod(F.hash("id"), block_counts[block_col]))
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), block_counts[other_block_col] - 1)),
            )
            .groupBy("cell", *block_counts)
        )

    return (
        group_by_block_pair(query_cells, "query_block", "data_block")
        .cogroup(group_by_block_pair(data, "data_block", "query_block"))
        .applyInArrow(
            lambda left, right: _search_blocks(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _search_blocks(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not data.num_rows:
        return _MATCH_SCHEMA.empty_table()
    vectors = pa.chunked_array(
        queries["vector"].chunks + data["vector"].chunks
    ).combine_chunks()
    matrix = as_matrix(vectors, vectors.value_lengths().to_numpy().max())
    query_matrix, data_matrix = np.split(matrix, [queries.num_rows])

    query_ids = queries["id"].to_numpy()
    lower_bounds = queries["floor"].to_numpy()
    search = DualTreeSearch(
        query_ids,
        query_matrix,
        data["id"].to_numpy(),
        data_matrix,
        k,
        floors=lower_bounds,
    )
    rows, ranks = np.nonzero(search.scores != MISSING_SCORE)
    return pa.table(
        [query_ids[rows], search.ids[rows, ranks], search.scores[rows, ranks]],
        _MATCH_SCHEMA,
    )
