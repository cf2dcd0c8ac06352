"""K-means clustering of pickup locations.

Pickups are concentrated in a few hotspots, so a single k-means run often converges to a poor local
optimum, and each restart over all trips would cost dozens of scans. The restarts therefore run on
a fixed-size grid of weighted cells, and only the best result is refined on the full dataset.
"""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farelens.functions.hashing import SEED
from farelens.runtime import create_local_dataframe

# Inclusive longitude and latitude bounds of the service area; points outside it are invalid.
SERVICE_AREA = ((-75.0, -73.0), (40.0, 42.0))

GRID_LINES = 64
RESTARTS = 12
MAX_PASSES = 200

# Convergence thresholds for refinement: centroid shift in degrees and relative cost reduction.
MAX_SHIFT = 0.0005
MAX_SAVING = 0.002

_SCHEMA = """cluster_no int, longitude double, latitude double, n bigint, positives bigint,
             cost double"""

Point = tuple[float, float]


def cluster_pickups(examples: DataFrame, k: int = 10, seed: int = SEED) -> DataFrame:
    """Return centroids, west to east, with trip and high-fare counts and summed squared distance.

    Fewer than ``k`` centroids are returned only if there are fewer than ``k`` distinct points.
    """
    lon_bounds, lat_bounds = SERVICE_AREA
    points_df = (
        examples.selectExpr("pickup_longitude AS x", "pickup_latitude AS y", "label")
        .filter(F.col("x").between(*lon_bounds) & F.col("y").between(*lat_bounds))
        .persist()
    )
    try:
        cells = _aggregate_grid_cells(points_df)
        clusters = (
            _refine_centroids(points_df, _init_centroids(cells, k, seed), k)
            if cells
            else []
        )
    finally:
        points_df.unpersist()
    return create_local_dataframe(examples.sparkSession, clusters, _SCHEMA)


def _aggregate_grid_cells(points_df: DataFrame) -> list[Row]:
    """Bucket the points into a grid and return each cell's mean position and count.

    One set of grid lines spans the full range and another the 5th to 95th percentiles, so that a
    few outliers cannot force all other points into a single cell.
    """
    bounds = points_df.selectExpr(
        "array(array(min(x), max(x)), percentile_approx(x, array(0.05D, 0.95D), 100)) AS x",
        "array(array(min(y), max(y)), percentile_approx(y, array(0.05D, 0.95D), 100)) AS y",
    ).first()
    if None in bounds.x:
        return []
    bucket_cols = [
        F.width_bucket(axis, F.lit(low), F.lit(high), GRID_LINES)
        for axis in "xy"
        for low, high in bounds[axis]
    ]
    grid_df = points_df.groupBy(*bucket_cols).agg(
        F.expr("struct(avg(x), avg(y), count(*)) AS cell")
    )
    return grid_df.select("cell.*").collect()


def _init_centroids(cells: list[Row], k: int, seed: int) -> list[Point]:
    """Return the lowest-cost centroids from several weighted k-means++ runs over the grid."""
    grid = np.array(sorted(cells), dtype=float)
    points = grid[:, 0] + 1j * grid[:, 1]
    weights = grid[:, 2]
    rng = np.random.default_rng(seed)

    def run_kmeans() -> tuple[float, list[Point]]:
        centroids, seeding_weights = np.empty(0, complex), weights
        while len(centroids) < k and seeding_weights.any():
            centroids = np.append(
                centroids, rng.choice(points, p=seeding_weights / seeding_weights.sum())
            )
            seeding_weights = (
                weights * abs(points[:, None] - centroids).min(axis=1) ** 2
            )
        # Initialisation does not need to converge; only the refinement on all trips does.
        for _ in range(MAX_PASSES):
            distances = abs(points[:, None] - centroids)
            membership = (
                distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
            ) * weights
            membership = membership[membership.any(axis=1)]
            prev_centroids, centroids = centroids, membership @ points / membership.sum(
                axis=1
            )
            if np.array_equal(prev_centroids, centroids):
                break
        return weights @ distances.min(axis=1) ** 2, [
            (c.real, c.imag) for c in centroids.tolist()
        ]

    return min(run_kmeans() for _ in range(RESTARTS))[1]


def _refine_centroids(
    points_df: DataFrame, centroids: list[Point], k: int
) -> list[dict]:
    """Run Lloyd's algorithm on all points, reseeding a missing centroid at the furthest point."""
    for _ in range(MAX_PASSES):
        prev_centroids = sorted(set(centroids))
        stats = _summarise_clusters(points_df, prev_centroids)
        centroids = [(row.x, row.y) for row in stats]

        shifts = np.hypot(
            *(np.array(centroids) - [prev_centroids[row.cluster_no] for row in stats]).T
        )
        cost_reduction = shifts**2 @ [row.n for row in stats]
        converged = shifts.max() < 1e-9 or (
            shifts.max() <= MAX_SHIFT
            and cost_reduction <= MAX_SAVING * sum(row.cost for row in stats)
        )
        if len(stats) < k and any(row.is_spread for row in stats):
            centroids.append(_find_furthest_point(points_df, prev_centroids, stats))
        elif converged and len(stats) == len(prev_centroids):
            break
    else:
        raise RuntimeError(
            f"The cluster centres have not settled in {MAX_PASSES} passes."
        )
    return [
        row.asDict()
        | dict(zip(("longitude", "latitude"), prev_centroids[row.cluster_no]))
        for row in stats
    ]


def _summarise_clusters(points_df: DataFrame, centroids: list[Point]) -> list[Row]:
    """Return one summary row per non-empty cluster."""
    by_cluster = _with_nearest_centroid(points_df, centroids).groupBy("cluster_no")
    stats_df = by_cluster.agg(
        F.expr("count(*) AS n"),
        F.expr("sum(label) AS positives"),
        F.expr("sum(distance) AS cost"),
        F.expr("avg(x) AS x"),
        F.expr("avg(y) AS y"),
        F.expr("min(x) < max(x) OR min(y) < max(y) AS is_spread"),
    )
    return sorted(stats_df.collect())


def _find_furthest_point(
    points_df: DataFrame, centroids: list[Point], stats: list[Row]
) -> Point:
    """Find the point furthest from its centroid, among clusters with multiple distinct points."""
    is_splittable = F.col("cluster_no").isin(
        [row.cluster_no for row in stats if row.is_spread]
    )
    candidates_df = _with_nearest_centroid(points_df, centroids).filter(is_splittable)
    return tuple(
        candidates_df.orderBy(F.desc("distance"), "x", "y").select("x", "y").first()
    )


def _with_nearest_centroid(points_df: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the nearest centroid's ``cluster_no`` (lowest on a tie) and its squared ``distance``."""
    distances_sql = ", ".join(
        f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)" for x, y in centroids
    )
    return points_df.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_no",
    )
