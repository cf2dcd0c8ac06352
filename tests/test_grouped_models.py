"""Tests for per-group logistic regression, with both single-task and distributed fitting."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from farelens.learning import grouped
from farelens.operators.predictions import flatten_scores
from farelens.plans import training as queries
from tests import brute_force, made_up
from tests.brute_force import COEFFICIENT_COLUMNS


@pytest.fixture(params=["inside tasks", "across tasks"], autouse=True)
def placement(request, monkeypatch):
    if request.param == "across tasks":
        monkeypatch.setattr(grouped, "MAX_ROWS_IN_TASK", 30)
        monkeypatch.setattr(grouped, "LARGE_GROUPS_AT_ONCE", 8)


def assert_optimal_or_null(model_row, examples):
    coefficients = [model_row[name] for name in COEFFICIENT_COLUMNS]
    if min(examples.label.sum(), (1 - examples.label).sum()) < 10:
        assert coefficients == [None] * 5
        return None
    min_loss = brute_force.log_loss(
        examples, brute_force.fit_logistic_coefficients(examples)
    )
    assert brute_force.log_loss(examples, coefficients) == pytest.approx(
        min_loss, abs=1e-6
    )
    return coefficients


def test_fits_optimal_model_per_zone(spark, odd_warehouse, valid_trips):
    located = valid_trips.query(
        "0 < abs(pickup_longitude) <= 180 & 0 < abs(pickup_latitude) <= 90"
    )
    zone_keys = [
        np.floor(20 * located[name]) for name in ("pickup_longitude", "pickup_latitude")
    ]
    trips_by_zone = dict(list(located.groupby(zone_keys)))

    result = queries.zone_models(spark, odd_warehouse).collect()
    assert sorted(row[:2] for row in result) == sorted(trips_by_zone)
    assert {row.log_loss is None for row in result} == {True, False}
    for row in result:
        trips = trips_by_zone[row[:2]]
        assert (row.n, row.positives) == (len(trips), trips.label.sum())
        coefficients = assert_optimal_or_null(row, trips)
        assert row.log_loss == (
            coefficients and pytest.approx(brute_force.log_loss(trips, coefficients))
        )


def test_weekly_backtest_trains_on_previous_28_days(spark, odd_warehouse, valid_trips):
    days = valid_trips.pickup_date
    result = queries.rolling_retrain_backtest(spark, odd_warehouse).collect()
    mondays = {day - timedelta(day.weekday()) for day in days}
    assert sorted(row.week_start for row in result) == sorted(mondays)
    assert {row.accuracy is None for row in result} == {True, False}
    for row in result:
        offset = days.map(date.toordinal) - row.week_start.toordinal()
        train = valid_trips[offset.between(-28, -1)]
        test = valid_trips[offset.between(0, 6)]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        coefficients = assert_optimal_or_null(row, train)
        expected = (
            coefficients
            and (
                (brute_force.compute_margins(test, coefficients) > 0) == test.label
            ).mean()
        )
        assert row.accuracy == pytest.approx(expected)


def test_platt_scaling_handles_edge_case_margins(table):
    rng = np.random.default_rng(3)
    labels = (rng.random(300) < 0.3).astype(int)
    base_margins = rng.normal(2.0 * labels, 1)
    margins = {
        "plain": base_margins,
        "upside down": -base_margins,
        "narrow band": 1000 + base_margins * 1e-4,
        "huge": base_margins * 1e200,
        "one wild value": np.where(
            np.arange(300) == labels.argmax(), 1e12, base_margins
        ),
        "tied": base_margins.round(),
        "separable": base_margins + 50 * labels,
        "constant": 0 * base_margins,
    }
    log = [
        made_up.prediction(model, trip_id, int(label), float(margin))
        for model, values in margins.items()
        for trip_id, (label, margin) in enumerate(zip(labels, values))
    ]
    log += log[:1] * 500 + [made_up.prediction("plain", -1, 1, math.nan)]
    log.append(made_up.prediction("one label", 0, 1, 2.0))

    fitted = grouped.fit_platt_scaling(flatten_scores(table("prediction_log", log)))
    result = {row.model: row for row in fitted.collect()}
    assert result.pop("one label")[1:] == (1, 1, None, None, None)

    def compute_min_loss(values):
        examples = pd.DataFrame({"label": labels, "x": values})
        return brute_force.log_loss(
            examples, brute_force.fit_logistic_coefficients(examples, ["x"]), ["x"]
        )

    # Well-conditioned margins with the same minimum loss, which the reference solver can fit.
    stable_margins = {"narrow band": base_margins, "huge": base_margins}
    stable_margins["one wild value"] = margins["one wild value"].clip(max=99)
    for model, values in margins.items():
        row, examples = result[model], pd.DataFrame({"label": labels, "x": values})
        assert (row.n, row.positives) == (300, labels.sum())
        loss = brute_force.log_loss(examples, [row.intercept, row.slope], ["x"])
        assert row.log_loss == pytest.approx(loss, abs=1e-8), model
        assert loss == pytest.approx(
            compute_min_loss(stable_margins.get(model, values)), abs=1e-6
        ), model
