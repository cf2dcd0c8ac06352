"""Tests for fare estimates, revenue forecasts, traffic features and model promotion."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from farelens.jobs import promotion
from farelens.learning.fares import fit_fare_model
from farelens.operators.features import build_examples, extract_scorable_features
from farelens.operators.revenue import forecast_revenue
from farelens.operators.traffic import with_traffic_features
from farelens.plans import scoring, training
from farelens.sources.batch_table import BatchTable
from farelens.sources.tables import read_table
from tests import brute_force, made_up
from tests.compare import assert_same_rows
from tests.made_up import make_message, make_trip


def assign_trip_ids(trips):
    return [trip | {"trip_id": trip_id} for trip_id, trip in enumerate(trips)]


def test_fare_mae_is_comparable_to_linear_distance_baseline(
    spark, odd_warehouse, train, held_out
):
    test = held_out.merge(training.fare_estimates(spark, odd_warehouse).toPandas())
    baseline = np.polyval(
        np.polyfit(train.trip_distance, train.fare_amount, 1), test.trip_distance
    )
    assert len(test) == len(held_out) and test.estimate.min() >= 0
    model_mae, baseline_mae = (
        abs(estimate - test.fare_amount).mean()
        for estimate in (test.estimate, baseline)
    )
    assert model_mae <= 1.02 * baseline_mae


@pytest.mark.parametrize("per_mile", [0.0, 2.5])
def test_fare_model_predicts_fares_for_unpaid_trips(table, per_mile):
    paid = [
        make_trip(trip_distance=miles, fare_amount=3 + per_mile * miles)
        for miles in range(1, 9)
    ]
    model = fit_fare_model(build_examples(table("trips", paid), ["fare_amount"]))
    unpaid = extract_scorable_features(
        table("trips", [make_trip(trip_distance=10.0, fare_amount=None)])
    )
    assert model.transform(unpaid).first().estimate == pytest.approx(
        3 + 10 * per_mile, abs=0.01
    )


def test_empty_input_produces_no_estimates_forecasts_or_promotion(
    spark, empty_warehouse
):
    assert training.fare_estimates(spark, empty_warehouse).collect() == []
    assert training.revenue_forecast(spark, empty_warehouse).collect() == []
    rows = scoring.model_promotion(spark, empty_warehouse).collect()
    assert {(row.fresh, *row[-5:]) for row in rows} == {
        (False, None, 0, None, None, False)
    }


def test_revenue_forecast_captures_weekly_seasonality_without_leakage(table):
    start = date(2013, 3, 25)

    def make_trip_on_day(taxi, day_offset, fare):
        pickup = f"{start + timedelta(day_offset)} 23:59:59"
        return make_trip(medallion=taxi, pickup_datetime=pickup, fare_amount=fare)

    past = [
        make_trip_on_day(taxi, n, 10.0 + n % 7)
        for taxi in ("a", "a", None)
        for n in range(-70, 0)
    ]
    future = [
        make_trip_on_day("a", 1, 99.0),
        make_trip_on_day("new", 0, 5.0),
        make_trip_on_day("a", 7, 99.0),
        make_trip_on_day("a", 2, 0.0),
    ]
    expected = [
        (
            taxi,
            start + timedelta(n),
            70 * k,
            13.0 * k,
            99.0 * (k == 2 and n == 1),
            (10.0 + n) * k,
        )
        for taxi, k in (("a", 2), (None, 1))
        for n in range(7)
    ]
    assert_same_rows(
        forecast_revenue(table("trips", past + future), start).collect(), expected
    )


def test_revenue_forecast_is_comparable_to_baseline_under_steady_demand(table):
    rng = random.Random(5)
    trips = [made_up.random_trip(rng, datetime(2013, 1, 1), 90) for _ in range(9_000)]
    rows = forecast_revenue(table("trips", trips), date(2013, 3, 25)).toPandas()
    forecast_error, baseline_error = (
        np.linalg.norm(rows[name] - rows.actual) for name in ("forecast", "baseline")
    )
    assert forecast_error <= 1.15 * baseline_error


def test_traffic_counts_trips_ending_one_second_to_one_hour_before_pickup(table):
    def make_trip_at(time, **overrides):
        return (
            make_trip(pickup_datetime=f"2013-03-10 {time}", trip_time_in_secs=0)
            | overrides
        )

    same_zone_dropoff = {"dropoff_longitude": -73.98, "dropoff_latitude": 40.75}
    trips = [
        make_trip_at(
            "01:50:00", trip_time_in_secs=600, trip_distance=2.0, **same_zone_dropoff
        ),
        make_trip_at(
            "02:00:00", trip_time_in_secs=1_200, trip_distance=8.0, dropoff_latitude=0.0
        ),
        make_trip_at("02:00:01"),
        make_trip_at("03:00:00"),
        make_trip_at("03:00:01"),
        make_trip_at("03:00:00", pickup_latitude=None),
    ]
    rows = sorted(
        with_traffic_features(
            table("trips", assign_trip_ids(trips)), ["trip_id"]
        ).collect()
    )
    assert [row[-4:] for row in rows] == [
        (0, None, 0, None),
        (0, None, 0, None),
        (1, 12, 1, 12),
        (2, 20, 1, 12),
        (1, 24, 0, None),
        (2, 20, None, None),
    ]


def test_promotion_retrains_on_corrected_trips_and_evaluates_on_new_trips(
    spark, odd_warehouse, odd_tables, tmp_path
):
    sorted_feed = sorted(
        odd_tables["trip_feed"], key=lambda row: (row["revision"], row["message_id"])
    )
    latest_by_trip_id = {
        row["trip_id"]: row for row in [*odd_tables["trips"], *sorted_feed]
    }
    valid = brute_force.valid(latest_by_trip_id.values())
    in_initial_load = valid.trip_id.isin(
        [row["trip_id"] for row in odd_tables["trips"]]
    )
    train = valid[in_initial_load]
    test = valid[~in_initial_load]

    inputs = (
        read_table(spark, odd_warehouse, n)
        for n in ("trips", "trip_feed", "linear_models")
    )
    rows = promotion.promote_best_model(*inputs, str(tmp_path)).collect()
    for row in rows:
        margins = brute_force.compute_margins(test, np.array(row[2:7]))
        assert (row.train_rows, row.test_rows) == (
            len(train) if row.fresh else None,
            len(test),
        )
        assert row.auc == pytest.approx(brute_force.auc(test.label, margins), abs=1e-4)
        assert row.accuracy == pytest.approx(((margins > 0) == test.label).mean())
    (retrained_coefficients,) = (np.array(row[2:7]) for row in rows if row.fresh)
    min_loss = brute_force.log_loss(train, brute_force.fit_logistic_coefficients(train))
    assert brute_force.log_loss(train, retrained_coefficients) < min_loss + 1e-4

    best = min(rows, key=lambda row: (-row.auc, row.fresh, row.model))
    (published,) = (
        promotion.load_published_model(spark, str(tmp_path)).drop("kind").collect()
    )
    assert [row for row in rows if row.promoted] == [best] and published == (
        best[0],
        *best[2:7],
    )


def test_skipped_or_failed_promotion_preserves_published_model(
    spark, table, tmp_path, crash
):
    fares = [{"trip_distance": 1.0}, {"trip_distance": 20.0, "fare_amount": 60.0}]
    trips = table("trips", assign_trip_ids(make_trip(**fields) for fields in fares))
    feed = [
        make_message(n, 10 + n, "2013-04-01", **fields)
        for n, fields in enumerate(fares)
    ]
    coefficients = dict.fromkeys(brute_force.COEFFICIENT_COLUMNS, 1.0)

    def promote(name, messages):
        stored = table(
            "linear_models", [{"model": name, "kind": "svm", **coefficients}]
        )
        return promotion.promote_best_model(
            trips, table("trip_feed", messages), stored, str(tmp_path)
        )

    tied = promote("retrained", feed).select("fresh", "auc", "promoted").collect()
    assert sorted(tied) == [(False, 1, True), (True, 1, False)]
    assert promote("untested", feed[:1]).where("promoted").isEmpty()
    crash(BatchTable, "_write")
    with pytest.raises(RuntimeError, match="killed"):
        promote("stopped", feed)
    assert promotion.load_published_model(spark, str(tmp_path)).first()[:2] == (
        "retrained",
        "svm",
    )
