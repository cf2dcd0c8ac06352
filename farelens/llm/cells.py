"""Partition a table into cells, each with a centre and radius, as the top level of a cover tree.

The centres come from a bounded sample, but the radii cover every row. Sampling therefore affects
only pruning efficiency, never the search results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.batches import build_list_array
from farelens.llm.cover_tree import distances, inner_product_upper_bounds
from farelens.runtime import checkpoint

MAX_CELLS = 1_024
SAMPLE_COMPONENTS = 1 << 19


@dataclass(frozen=True)
class CellIndex:
    """The centre, radius (distance to the farthest row) and row count of each cell."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def opening(self, vectors: pa.Array) -> pa.Array:
        """Return each query's initial cells: those with the best centre score or upper bound."""
        return _mask_to_index_lists(self._prospects(vectors)[0])

    def remaining(self, vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        """Return each query's remaining cells whose upper bound is at least its minimum score."""
        initial_mask, bounds = self._prospects(vectors)
        return _mask_to_index_lists(
            ~initial_mask & (bounds >= min_scores.to_numpy()[:, None])
        )

    def _prospects(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        points = as_matrix(vectors, self.centres.shape[1]).astype(float)
        products = points @ self.centres.T
        bounds = inner_product_upper_bounds(points, self.centres, self.radii)
        initial_mask = np.zeros(bounds.shape, bool)
        for scores in (products, bounds):
            scores[:, self.sizes == 0] = -np.inf
            initial_mask[np.arange(len(points)), scores.argmax(axis=1)] = True
        return initial_mask, bounds


def assign_cells(
    df: DataFrame, row_count: int, width: int, block_rows: int
) -> tuple[DataFrame, CellIndex]:
    """Assign each of the ``row_count`` ``id, vector`` rows to the ``cell`` with the nearest centre.

    Rows are sampled by id hash, up to ``SAMPLE_COMPONENTS`` vector components in total. There is
    one centre per ``block_rows`` rows, up to ``MAX_CELLS``; beyond that, cells hold more blocks.
    """
    id_hash = F.pmod(F.xxhash64("id"), F.lit(max(row_count, 1)))
    sample_size = SAMPLE_COMPONENTS // width
    sample = (
        df.filter(id_hash < sample_size)
        .orderBy(id_hash, "id")
        .limit(sample_size)
        .toArrow()
    )
    points = as_matrix(sample["vector"].combine_chunks(), width).astype(float)
    centres = _farthest_point_centres(
        points, min(MAX_CELLS, 1 + row_count // block_rows)
    )

    nearest_centre_udf = make_vector_udf(
        partial(_find_nearest_centres, centres), "cell int, distance double", block_rows
    )
    assigned_df = checkpoint(
        df.withColumn("at", nearest_centre_udf("vector")).select("id", "vector", "at.*")
    )
    radii = np.zeros(len(centres))
    sizes = np.zeros(len(centres), np.int64)
    for cell, radius, size in (
        assigned_df.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
    ):
        radii[cell], sizes[cell] = radius, size
    return assigned_df.drop("distance"), CellIndex(centres, radii, sizes)


def make_vector_udf(
    func: Callable[..., pa.Array], result_type: str, block_rows: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs ``func`` on chunks small enough to compare with all centres."""
    chunk_rows = min(block_rows, MAX_CELLS)

    def process_chunks(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), chunk_rows)
        return pa.concat_arrays(
            [func(*(c.slice(start, chunk_rows) for c in columns)) for start in starts]
        )

    return F.arrow_udf(process_chunks, result_type)


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one zero-padded row per vector."""
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _farthest_point_centres(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Select centres by farthest-point sampling, starting from the origin."""
    centres = [np.zeros(points.shape[1])]
    min_distances = distances(points, centres[0])
    while len(centres) < max_centres and min_distances.any():
        centres.append(points[min_distances.argmax()])
        min_distances = np.minimum(min_distances, distances(points, centres[-1]))
    return np.array(centres)


def _find_nearest_centres(centres: np.ndarray, vectors: pa.Array) -> pa.Array:
    points = as_matrix(vectors, centres.shape[1]).astype(float)
    cells = (2 * points @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
    assignments = {
        "cell": cells.astype(np.int32),
        "distance": distances(points, centres[cells]),
    }
    return pa.record_batch(assignments).to_struct_array()


def _mask_to_index_lists(mask: np.ndarray) -> pa.Array:
    return build_list_array(pa.array(np.nonzero(mask)[1], pa.int32()), mask.sum(axis=1))
