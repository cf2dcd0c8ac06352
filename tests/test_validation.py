"""Test cross-validation, learning curves and hyperparameter tuning."""

import json

import numpy as np
import pytest

from farelens.learning import tuning
from farelens.learning.classifiers import BOOSTED_TREES, LOGISTIC, SVM
from farelens.learning.training import predict
from farelens.operators.splits import TEST, side, train_validation_test_split
from farelens.plans import training as queries
from farelens.plans.inputs import load_trip_examples
from tests import brute_force
from tests.harness import run_actions_concurrently

MODELS = (LOGISTIC, SVM, BOOSTED_TREES)


@pytest.fixture(scope="module")
def examples(spark, odd_warehouse):
    return load_trip_examples(spark, odd_warehouse, train_validation_test_split())


@pytest.fixture(scope="module")
def searches(spark, odd_warehouse, examples):
    return run_actions_concurrently(
        {
            "folds": lambda: queries.cross_validation(spark, odd_warehouse).collect(),
            "sizes": lambda: queries.learning_curve(spark, odd_warehouse).collect(),
            "adaptive": lambda: queries.bayesian_tuning(spark, odd_warehouse).collect(),
            "grid": lambda: tuning.grid_search(examples),
        }
    )


def expected_logistic_auc(train, test):
    margins = brute_force.compute_margins(
        test, brute_force.fit_logistic_coefficients(train)
    )
    return pytest.approx(brute_force.auc(test.label, margins), abs=5e-4)


def test_cross_validation_evaluates_each_fold_once(searches, valid_trips):
    rows = searches["folds"].result()
    assert [row[:2] for row in rows] == [
        (model, fold) for model in MODELS for fold in range(5)
    ]
    for row in rows:
        in_fold = valid_trips.bucket % 5 == row.fold
        test = valid_trips[in_fold]
        train = valid_trips[~in_fold]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        brute_force.assert_good_classifier(test, row.auc, row.accuracy, slack=0.08)
        assert row.model != LOGISTIC or row.auc == expected_logistic_auc(train, test)


def test_learning_curve_trains_on_nested_subsets(searches, train, held_out):
    rows = searches["sizes"].result()
    assert [row[:2] for row in rows] == [
        (model, pct) for model in MODELS for pct in (10, 30, 100)
    ]
    for row in rows:
        train_subset = train[train.bucket < 80 * row.train_pct]
        assert (row.train_rows, row.test_rows) == (len(train_subset), len(held_out))
        assert row.training_time > 0
        assert row.model != LOGISTIC or row.auc == expected_logistic_auc(
            train_subset, held_out
        )
        if row.train_pct == 100:
            brute_force.assert_good_classifier(held_out, row.auc, row.accuracy)


def test_grid_search_tests_and_returns_only_best_model(
    searches, examples, train, held_out
):
    result = searches["grid"].result()
    trials = result.trials.collect()
    assert [row[:2] for row in trials] == [
        (depth, num_trees) for depth in (3, 5, 7) for num_trees in (10, 20)
    ]
    split_sizes = (train.bucket < 6400).sum(), (train.bucket >= 6400).sum()
    assert {row[2:4] for row in trials} == {split_sizes}

    best_trial = max(trials, key=lambda row: row.validation_auc)
    assert (
        [row for row in trials if row.chosen]
        == [row for row in trials if row.test_auc]
        == [best_trial]
    )
    model = result.chosen[BOOSTED_TREES]
    assert (model.stages[-1].getMaxDepth(), model.stages[-1].getNumTrees) == best_trial[
        :2
    ]
    scored = predict(model, side(examples, TEST)).toPandas()
    assert best_trial.test_auc == pytest.approx(
        brute_force.auc(scored.label, scored.margin)
    )
    assert (
        best_trial.test_auc
        >= brute_force.auc(held_out.label, held_out.trip_distance) - 0.08
    )


def test_bayesian_tuning_selects_best_trial_per_classifier(searches, held_out):
    rows = searches["adaptive"].result()
    for model in MODELS:
        trials = [row for row in rows if row.model == model]
        assert [row.adaptive for row in trials] == [False] * 3 + [True] * 3
        assert len({row.settings for row in trials}) == len(trials)
        for hyperparameter in tuning.SEARCH_SPACES[model].settings:
            values = [json.loads(row.settings)[hyperparameter.name] for row in trials]
            assert (
                hyperparameter.low <= min(values) < max(values) <= hyperparameter.high
            )

        best_trial = max(trials, key=lambda row: row.validation_auc)
        assert [row for row in trials if row.chosen or row.test_auc] == [best_trial]
        assert (
            best_trial.test_auc
            >= brute_force.auc(held_out.label, held_out.trip_distance) - 0.08
        )


@pytest.mark.parametrize("peak", [(0.2, 0.7), (0.85, 0.3)])
def test_expected_improvement_search_converges_to_optimum(peak):
    rng = np.random.default_rng(0)
    points = rng.random((3, 2))
    for _ in range(12):
        scores = -((points - peak) ** 2).sum(axis=1)
        points = np.vstack(
            [points, tuning.maximise_expected_improvement(points, scores, rng)]
        )
    assert np.hypot(*(points - peak).T).min() < 0.04
