"""Test sliced metrics against a brute-force reference and check their shuffle behaviour."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farelens.operators import slices
from farelens.operators.auc import evaluate
from tests import brute_force
from tests.compare import assert_same_rows
from tests.harness import capture_shuffles

SCORED_SCHEMA = (
    "model string, trip_id bigint, label int, margin double, prediction double"
)
TRIPS_SCHEMA = "trip_id bigint, medallion string, pickup_datetime string"

# Synthetic data, including the malformed values: pickups mapped to (hour, weekday), and medallions.
PICKUPS = {
    "2013-03-10 00:00:00": (0, 1),
    "2013-03-10 02:30:00": (2, 1),
    " 2013-03-11 02:00:00 ": (2, 2),
    "2013-03-11 23:10:00": (23, 2),
    "1969-12-27 23:59:59": (23, 7),
    "2013-02-30 08:00:00": (-1, -1),
    "": (-1, -1),
    None: (-1, -1),
}
MEDALLIONS = ["taxi", "TAXI", "taxi ", "täxi", "", None]


@pytest.fixture(scope="module")
def odd_rows():
    """Return predictions, invalid rows and trips, with ties and duplicate, null and unmatched IDs."""
    rng = random.Random(4)
    trip_ids = [None, *range(150), *range(10)]
    trips = [
        (trip_id, rng.choice(MEDALLIONS), rng.choice([*PICKUPS]))
        for trip_id in trip_ids
    ]
    trips.append((-1, "never scored", "2013-03-12 12:00:00"))
    log_rows = []
    for trip_id in [None, *range(160)]:
        label = rng.randrange(2)
        margin = rng.gauss(label, 1)
        margins = {
            "fine": margin,
            "coarse": round(margin, 0),
            "constant": 0.0,
            None: round(margin, 1),
        }
        log_rows += [
            (model, trip_id, label, value, float(value > 0))
            for model, value in margins.items()
        ]
    invalid_outcomes = [
        (None, 1.0, 1.0),
        (1, None, 1.0),
        (0, math.nan, 0.0),
        (1, 1.0, None),
        (2, 1.0, 1.0),
    ]
    return (
        log_rows + log_rows[::5],
        [("fine", 3, *row) for row in invalid_outcomes],
        trips,
    )


def compute_metrics_by_key(log_rows, trips, get_keys):
    """Yield the expected ``evaluate`` row for each model and key in ``get_keys(medallion, pickup)``."""
    groups = defaultdict(list)
    for model, trip_id, *outcome in log_rows:
        matches = [
            trip[1:] for trip in trips if trip_id is not None and trip[0] == trip_id
        ]
        for fields in matches or [(None, None)]:
            for key in get_keys(*fields):
                groups[model, *key].append(outcome)
    for key, outcomes in groups.items():
        labels, margins, predictions = zip(*outcomes)
        pairs = list(zip(labels, predictions))
        tn, fp, fn, tp = (
            pairs.count((label, prediction))
            for label in (0, 1)
            for prediction in (0, 1)
        )
        auc = brute_force.auc(labels, margins) if len(set(labels)) == 2 else None
        yield *key, len(pairs), 0, fn + tp, tn + fp, tn, fp, fn, tp, auc, (
            tn + tp
        ) / len(pairs)


@pytest.fixture
def plain_tables(spark):
    """Return predictions and trips for 1,000 trips across five taxis, with distinct margins."""
    log_rows = [("m", n, n % 2, math.sin(n), 1.0) for n in range(1000)]
    start = datetime(2013, 1, 1)
    trips = [
        (n, f"taxi-{n % 5}", str(start + timedelta(minutes=7 * n))) for n in range(1000)
    ]
    return spark.createDataFrame(log_rows, SCORED_SCHEMA), spark.createDataFrame(
        trips, TRIPS_SCHEMA
    )


def test_metrics_by_pickup_time_handles_edge_cases(spark, odd_rows, many_chunks):
    log_rows, invalid_rows, trips = odd_rows
    dfs = spark.createDataFrame(
        log_rows + invalid_rows, SCORED_SCHEMA
    ), spark.createDataFrame(trips, TRIPS_SCHEMA)
    expected = compute_metrics_by_key(
        log_rows, trips, lambda _, pickup: zip(("hour", "dayofweek"), PICKUPS[pickup])
    )
    assert_same_rows(slices.metrics_by_pickup_time(*dfs).collect(), expected)


@pytest.mark.parametrize(
    "digest", [F.xxhash64, F.length], ids=["own hashes", "shared hashes"]
)
def test_metrics_by_taxi_handles_edge_cases(
    spark, odd_rows, many_chunks, monkeypatch, digest
):
    monkeypatch.setattr(F, "xxhash64", digest)
    log_rows, invalid_rows, trips = odd_rows
    dfs = spark.createDataFrame(
        log_rows + invalid_rows, SCORED_SCHEMA
    ), spark.createDataFrame(trips, TRIPS_SCHEMA)
    metrics_df = slices.metrics_by_taxi(*dfs)
    assert metrics_df.columns[:3] == ["model", "medallion", "n"]
    assert_same_rows(
        metrics_df.collect(),
        compute_metrics_by_key(log_rows, trips, lambda medallion, _: [[medallion]]),
    )


@pytest.mark.parametrize(
    "metrics", [slices.metrics_by_pickup_time, slices.metrics_by_taxi]
)
def test_empty_tables(spark, plain_tables, metrics):
    scored_df, trips_df = plain_tables
    assert metrics(spark.createDataFrame([], SCORED_SCHEMA), trips_df).collect() == []
    assert {
        row.n
        for row in metrics(scored_df, spark.createDataFrame([], TRIPS_SCHEMA)).collect()
    } == {1000}


@pytest.mark.parametrize("chunk_rows", [1, 25, 1000])
def test_slices_equal_separate_evaluations(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr("farelens.operators.running.CHUNK_ROWS", chunk_rows)
    scored_df = spark.range(300).selectExpr(
        "pmod(hash(id), 2) AS label",
        "double(nullif(id % 17, 5)) AS margin",
        "double(id % 7 = 0) AS prediction",
        "1000000000000 + id AS weight",
        "nullif(id % 3, 0) AS x",
        "id % 2 AS y",
    )
    by_x, by_y = (
        evaluate(scored_df, [column]).select(F.lit(column), "*").collect()
        for column in "xy"
    )
    assert_same_rows(
        evaluate(scored_df, by=(), slice_by=["x", "y"]).collect(), by_x + by_y
    )


def test_hour_and_weekday_slices_share_shuffles(plain_tables):
    shuffles = capture_shuffles(lambda: slices.metrics_by_pickup_time(*plain_tables))
    assert max(shuffle.rows for shuffle in shuffles) == 1000
    assert not any("timestamp_ntz" in shuffle.columns.values() for shuffle in shuffles)


def test_medallions_are_shuffled_per_taxi_and_not_per_trip(plain_tables):
    scored_df, trips_df = plain_tables
    shuffles = capture_shuffles(
        lambda: slices.metrics_by_taxi(scored_df, trips_df.coalesce(2))
    )
    assert (
        max(shuffle.rows for shuffle in shuffles if "medallion" in shuffle.columns)
        <= 2 * 5
    )
