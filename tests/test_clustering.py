import numpy as np
import pytest

from farelens.learning import clustering
from farelens.learning.clustering import cluster_pickups
from farelens.plans import profiling
from tests import brute_force, made_up


def assert_good_clustering(rows, points, labels):
    centroids = np.array([row[1:3] for row in rows])
    assert [row.cluster_no for row in rows] == list(range(10))
    assert centroids.tolist() == sorted(centroids.tolist())

    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for row in rows:
        members = distances.argmin(axis=1) == row.cluster_no
        assert (row.n, row.positives) == (
            members.sum(),
            labels[members].sum(),
        ) and row.n > 0
        assert row.cost == pytest.approx(distances[members, row.cluster_no].sum())
        assert np.hypot(*(points[members].mean(axis=0) - row[1:3])) < 0.001
    assert sum(row.cost for row in rows) <= 1.2 * brute_force.kmeans_cost(points, 10)


def cluster_points(table, points):
    trips = [
        made_up.make_trip(trip_id=0, pickup_longitude=x, pickup_latitude=y)
        for x, y in points
    ]
    return cluster_pickups(
        table("trips", trips).selectExpr("*", "1 AS label")
    ).collect()


def test_service_area_pickups_form_ten_clusters(spark, odd_warehouse, valid_trips):
    in_area = valid_trips.query(
        "-75 <= pickup_longitude <= -73 and 40 <= pickup_latitude <= 42"
    )
    points = in_area[["pickup_longitude", "pickup_latitude"]].to_numpy()
    rows = profiling.pickup_clusters(spark, odd_warehouse).collect()
    assert_good_clustering(rows, points, in_area.label.to_numpy())


def test_splits_dense_region_smaller_than_one_grid_cell(table):
    dense_points = np.random.default_rng(1).normal((-73.993, 40.757), 0.0005, (200, 2))
    points = np.vstack([dense_points, [(-75.0, 40.0), (-73.0, 42.0)]])
    assert_good_clustering(
        cluster_points(table, points.tolist()), points, np.ones(len(points))
    )


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_cluster_count_is_capped_by_distinct_positions(table, distinct):
    positions = [(-74.1 + index / 10, 40.7) for index in range(distinct)]
    rows = cluster_points(table, positions * 7)
    assert [row[1:4] for row in rows] == [
        pytest.approx((*position, 7)) for position in positions
    ]


def test_raises_when_centroids_do_not_converge(spark, odd_warehouse, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        profiling.pickup_clusters(spark, odd_warehouse)
