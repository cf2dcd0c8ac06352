"""Test exact metrics against known values and MLlib, and approximate ones against brute force."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector

from farelens.operators import auc, confusion, curves, significance
from farelens.operators.features import deduplicate_with_weights
from farelens.operators.predictions import flatten_scores, worst_errors
from farelens.plans import evaluation
from tests import brute_force, made_up
from tests.compare import assert_same_rows

LABELS = [1, 1, 1, 1, 0, 0, 0, 1, 0]
SCORES = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.2, 0.1]


def make_prediction_log(labels, margins_by_model):
    return [
        made_up.prediction(model, trip_id, int(label), float(margin))
        for model, margins in margins_by_model.items()
        for trip_id, (label, margin) in enumerate(zip(labels, margins))
    ]


@pytest.fixture
def small(table):
    return flatten_scores(
        table("prediction_log", make_prediction_log(LABELS, {"m": SCORES}))
    )


@pytest.fixture(scope="module")
def awkward():
    """Return labels and margin distributions that fixed bins would approximate poorly."""
    rng = np.random.default_rng(5)
    labels = (rng.random(6000) < 0.3).astype(int)
    base_margins = rng.normal(labels, 1)
    return labels, {
        "plain": base_margins,
        "narrow band": 1000 + base_margins * 1e-9,
        "heavy tails": np.sinh(40 * base_margins),
        "one large tie": np.where(abs(base_margins) < 0.6, 0.0, base_margins),
    }


@pytest.fixture
def awkward_scores(table, awkward):
    edge_cases = [
        made_up.prediction("plain", -1, 1, math.nan),
        made_up.prediction("plain", -2, None, 1.0),
    ]
    edge_cases.append(made_up.prediction("one label", 0, 1, 2.0))
    return flatten_scores(
        table("prediction_log", make_prediction_log(*awkward) + edge_cases)
    )


def test_roc_curve_and_auc_match_known_values(small, many_chunks):
    assert auc.roc_auc(small).collect() == [("m", 5, 4, 0.825)]
    corners = [(None, 0, 0), (0.9, 0, 1), (0.7, 0, 3), (0.6, 1, 4)]
    corners += [(0.3, 3, 4), (0.2, 3, 5), (0.1, 4, 5)]
    columns = ["threshold", "fp", "tp"]
    assert_same_rows(curves.roc_curve(small).select(columns).collect(), corners)
    all_points = (
        curves.roc_curve(small, by=(), drop_redundant=False).select(columns).collect()
    )
    assert_same_rows(all_points, [*corners, (0.8, 0, 2), (0.4, 2, 4)])


def test_auc_accepts_ml_vectors_and_matches_mllib(table, awkward, many_chunks):
    labels, margins = awkward
    log = table(
        "prediction_log", make_prediction_log(labels, {"m": margins["one large tie"]})
    )
    vectors = log.select(
        "label", array_to_vector("raw_prediction").alias("rawPrediction")
    )
    actual = (
        auc.roc_auc(flatten_scores(vectors, raw="rawPrediction"), by=()).first().auc
    )
    expected = BinaryClassificationEvaluator(numBins=0).evaluate(vectors)
    assert actual == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    "metric", [auc.evaluate, curves.roc_curve, confusion.precision_recall_f1]
)
def test_weighted_rows_are_equivalent_to_duplicates(small, metric):
    repeated = small.union(small).union(small.where("label = 0")).drop("trip_id")
    assert_same_rows(
        metric(deduplicate_with_weights(repeated)).collect(), metric(repeated).collect()
    )


def test_pair_counts_do_not_overflow_on_trillions_of_trips(small):
    (row,) = auc.roc_auc(small.selectExpr("*", "1000000000000L AS weight")).collect()
    assert row == ("m", 5 * 10**12, 4 * 10**12, pytest.approx(0.825))


def test_worst_errors_applies_limit_and_breaks_ties_by_trip_id(table):
    scored = flatten_scores(
        table("prediction_log", make_prediction_log([0] * 5, {"m": [1, 3, 2, 3, -9]}))
    )
    trips = table("trips", [made_up.make_trip(trip_id=3)])
    rows = worst_errors(scored, trips, ["fare_amount"], limit=3).collect()
    assert sorted(row[2:] for row in rows) == [
        (1, 1, 3, None),
        (2, 3, 3, 10),
        (3, 2, 2, None),
    ]


def test_binned_auc_approximates_exact_auc_for_edge_case_margins(
    awkward_scores, awkward
):
    labels, margins = awkward
    result = {
        row.model: row[1:]
        for row in auc.binned_auc(awkward_scores.repartition(3)).collect()
    }
    assert result.pop("one label") == (1, 0, None)
    for model, values in margins.items():
        expected_auc = pytest.approx(brute_force.auc(labels, values), abs=0.0014)
        assert result[model] == (labels.sum(), (1 - labels).sum(), expected_auc)


def test_downsampled_roc_is_bounded_subset_approximating_full_curve(
    awkward_scores, awkward
):
    labels, margins = awkward
    downsampled = (
        curves.downsample_roc_curve(awkward_scores).toPandas().sort_values("point_no")
    )
    assert set(downsampled.model) == set(margins)
    for model, points in downsampled.groupby("model"):

        def compute_rates(thresholds, values=margins[model]):
            predictions = values >= np.asarray(thresholds)[:, None]
            return np.column_stack(
                [predictions[:, labels == label].mean(axis=1) for label in (0, 1)]
            )

        rates = points[["fpr", "tpr"]].to_numpy()
        assert list(points.point_no) == list(range(len(points))) and len(points) <= 1001
        assert rates[[0, -1]].tolist() == [[0, 0], [1, 1]] and math.isnan(
            points.threshold.iloc[0]
        )
        assert (np.diff(points.threshold[1:]) < 0).all()
        assert np.allclose(rates[1:], compute_rates(points.threshold[1:]))
        assert (
            abs(compute_rates(margins[model])[:, None] - rates)
            .max(axis=2)
            .min(axis=1)
            .max()
            <= 0.002
        )


def test_bootstrap_interval_matches_row_resampling(table, awkward):
    labels = awkward[0][:2500]
    margins = {name: values[:2500] for name, values in awkward[1].items()}
    log = (
        make_prediction_log(labels, margins)
        + make_prediction_log([1, 0], {"two rows": [1, 0]})
        + make_prediction_log([1], {"one": [1]})
    )
    scored = flatten_scores(table("prediction_log", log + log[:1] * 2000))
    rows = sorted(significance.auc_bootstrap_interval(scored).collect())
    assert rows == sorted(
        significance.auc_bootstrap_interval(scored.repartition(5)).collect()
    )

    result = {row.model: row[1:] for row in rows}
    assert result.pop("two rows") == (2, 1, 1, 1) and set(result) == set(margins)
    draws = np.random.default_rng(0).integers(len(labels), size=(2000, len(labels)))
    weights = np.array(
        [np.bincount(draw, minlength=len(labels)) for draw in draws], dtype=float
    )
    pos_weights = weights[:, labels == 1]
    neg_weights = weights[:, labels == 0]
    for model, values in margins.items():
        concordance = (
            np.sign(values[labels == 1][:, None] - values[labels == 0]) + 1
        ) / 2
        aucs = (
            ((pos_weights @ concordance) * neg_weights).sum(axis=1)
            / pos_weights.sum(axis=1)
            / neg_weights.sum(axis=1)
        )
        assert result[model][:2] == (len(labels), pytest.approx(concordance.mean()))
        assert 0.01 < (aucs < result[model][2]).mean() < 0.05
        assert 0.95 < (aucs < result[model][3]).mean() < 0.99


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_auc_binned,
        evaluation.roc_curve_thinned,
        evaluation.auc_bootstrap_interval,
        evaluation.margin_calibration,
    ],
)
def test_empty_prediction_log_returns_no_rows(spark, empty_warehouse, query):
    assert query(spark, empty_warehouse).collect() == []
