"""Test individual model fits against brute-force optima and held-out trips."""

import itertools
import time
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)

from farelens.cli import QUERIES
from farelens.learning import classifiers, experiments, newton, training
from farelens.operators.features import assemble_feature_vector, build_examples
from farelens.operators.stored_models import predict_linear
from farelens.plans import training as queries
from farelens.plans.inputs import load_examples_with_split
from tests import brute_force, made_up
from tests.brute_force import FEATURES, COEFFICIENT_COLUMNS
from tests.harness import run_actions_concurrently


def get_ordered_coefficients(coefficients_df):
    by_term = dict(coefficients_df.collect())
    return [by_term[term] for term in ("intercept", *FEATURES)]


@pytest.fixture(scope="module")
def lowest_log_loss(train):
    return brute_force.log_loss(train, brute_force.fit_logistic_coefficients(train))


def test_logistic_regression_minimises_log_loss(
    spark, odd_warehouse, train, lowest_log_loss
):
    coefficients = get_ordered_coefficients(
        queries.logistic_regression(spark, odd_warehouse)
    )
    assert brute_force.log_loss(train, coefficients) == pytest.approx(
        lowest_log_loss, abs=1e-6
    )


def test_linear_svm_minimises_hinge_loss(spark, odd_warehouse, train):
    coefficients = get_ordered_coefficients(queries.linear_svm(spark, odd_warehouse))
    min_loss = brute_force.hinge_loss(train, brute_force.fit_svm_coefficients(train))
    assert brute_force.hinge_loss(train, coefficients) == pytest.approx(
        min_loss, abs=5e-4
    )


def test_refitted_models_are_compatible_with_stored_model_scoring(
    spark, odd_warehouse, valid_trips
):
    models_df = queries.refitted_linear_models(spark, odd_warehouse)
    scored = predict_linear(
        load_examples_with_split(spark, odd_warehouse), models_df
    ).toPandas()
    logistic, svm = (
        scored[scored.model == row.model] for row in models_df.sort("kind").collect()
    )
    for predictions in (logistic, svm):
        brute_force.assert_good_predictions(predictions, "margin")
    assert logistic.probability.mean() == pytest.approx(
        valid_trips.label.mean(), abs=1e-5
    )
    assert svm.probability.isna().all()


def test_loss_decreases_from_intercept_only_to_optimum(
    spark, odd_warehouse, train, lowest_log_loss
):
    iterations, losses = zip(
        *sorted(queries.logistic_convergence(spark, odd_warehouse).collect())
    )
    intercept_only = [np.log(train.label.mean() / (1 - train.label.mean())), 0, 0, 0, 0]
    assert iterations == tuple(range(len(iterations))) and iterations[-1] <= 100
    assert list(losses) == sorted(losses, reverse=True)
    assert losses[0] == pytest.approx(brute_force.log_loss(train, intercept_only))
    assert losses[-1] == pytest.approx(lowest_log_loss, abs=1e-6)


def test_weighted_deduplication_preserves_fitted_model(table, odd_tables):
    trips = odd_tables["trips"]
    examples_df = build_examples(table("trips", trips[:400] * 3 + trips[70:71] * 600))
    training_set = training.TrainingSet.of(examples_df)
    assert (
        training_set.rows.count() < training_set.size / 3
        and training_set.size == examples_df.count()
    )

    actual = training.fit(classifiers.logistic_regression(), training_set).classifier
    expected = LogisticRegression().fit(assemble_feature_vector(examples_df))
    assert actual.summary.objectiveHistory[-1] == pytest.approx(
        expected.summary.objectiveHistory[-1]
    )
    assert actual.coefficients[0] == pytest.approx(expected.coefficients[0], rel=1e-4)


def test_unweighted_estimator_trains_on_all_trips(table, monkeypatch):
    monkeypatch.setattr(training, "TRIPS_PER_PIECE", 7)
    trips = [made_up.make_trip(trip_id=0)] * 100 + [
        made_up.make_trip(trip_id=1, fare_amount=40.0)
    ] * 21
    training_set = training.TrainingSet.of(build_examples(table("trips", trips)))
    fitted = training.fit(NaiveBayes(smoothing=0), training_set)
    assert np.exp(fitted.classifier.pi.toArray()) == pytest.approx(
        [100 / 121, 21 / 121]
    )


@pytest.mark.parametrize(
    "name, score",
    [
        ("predict", "score"),
        ("neural_net_classifier", "probability"),
        ("gradient_boosted_trees", "probability"),
    ],
)
def test_predictions_cover_test_set_and_pass_quality_checks(
    spark, odd_warehouse, held_out, name, score
):
    result = QUERIES[name](spark, odd_warehouse).toPandas()
    scored = held_out.merge(result, on=["trip_id", "label"])
    assert len(scored) == len(result) == len(held_out)
    assert (scored.prediction == (scored[score] > 0.5)).all()
    assert (scored.groupby(FEATURES)[score].nunique() == 1).all()
    if "margin" in scored:
        assert np.allclose(scored.probability, 1 / (1 + np.exp(-2 * scored.margin)))
    brute_force.assert_good_predictions(scored, score)


def test_trees_use_continuous_splits_independent_of_partitioning(spark, odd_warehouse):
    def fit_and_describe_trees(df):
        estimator = classifiers.boosted_trees(maxIter=3)
        return training.fit(
            estimator, training.TrainingSet.of(df)
        ).classifier.toDebugString

    df = load_examples_with_split(spark, odd_warehouse)
    first, second = (
        fit_and_describe_trees(input_df).partition("\n")[2]
        for input_df in (df, df.repartition(5))
    )
    assert "feature 0 <=" in first and " in {" not in first
    assert first == second


def test_trees_detect_rare_feature_when_rows_exceed_mllib_sample_size(spark):
    grid = itertools.product(
        np.arange(1.0, 33.0), (0, 1), range(24), range(1, 8), (0, 1)
    )
    examples = pd.DataFrame(grid, columns=[*FEATURES, "label"])
    # 1% of trips have a passenger count of zero, and nearly all of those have a high fare.
    is_majority_label = examples.label == (
        (examples.passenger_count == 0) | (examples.trip_distance > 30)
    )
    examples["weight"] = np.where(is_majority_label, 50, 1) * np.where(
        examples.passenger_count == 0, 1, 99
    )
    training_set = training.TrainingSet.of(spark.createDataFrame(examples))

    def compute_importance(seed):
        estimator = classifiers.boosted_trees(maxIter=1, maxDepth=2, seed=seed)
        return training.fit(estimator, training_set).classifier.featureImportances[1]

    futures = run_actions_concurrently(
        {seed: partial(compute_importance, seed) for seed in (42, 1, 2, 3, 4, 5)}
    )
    assert (
        len(examples) > 10_000
        and min(future.result() for future in futures.values()) > 0.05
    )


def test_classifiers_use_mllib_default_stopping_criteria(spark):
    assert (
        classifiers.linear_svm().getTol()
        == classifiers.logistic_regression().getTol()
        == 1e-6
    )
    assert classifiers.build_neural_network().getStages()[-1].getMaxIter() == 100


def test_fit_raises_when_not_converged(monkeypatch):
    fit_args = np.array([[0.0], [1.0], [2.0]]), np.array([1, 5, 9]), np.array([9, 4, 1])
    newton.fit_in_memory(*fit_args)
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        newton.fit_in_memory(*fit_args)


@pytest.mark.parametrize(
    "name",
    [
        "model_comparison",
        "trained_confusion_matrices",
        "learning_curve",
        "bayesian_tuning",
    ],
)
def test_timed_fits_never_overlap(spark, odd_warehouse, monkeypatch, name):
    intervals = []

    def slow_fit_stub(estimator, examples):
        start_time = time.perf_counter()
        time.sleep(0.1)
        constant_model = training.fit(
            estimator, training.TrainingSet(examples.rows, 0, 1)
        )
        intervals.append((start_time, time.perf_counter()))
        return constant_model

    monkeypatch.setattr(experiments, "fit", slow_fit_stub)
    QUERIES[name](spark, odd_warehouse)
    assert len(intervals) >= 3
    assert all(
        first[1] <= second[0] for first, second in itertools.pairwise(sorted(intervals))
    )


def test_trip_distance_has_highest_feature_importance(spark, odd_warehouse):
    importances = dict(queries.tree_feature_importance(spark, odd_warehouse).collect())
    assert list(importances) == FEATURES and min(importances.values()) >= 0
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["trip_distance"] > 0.5
    )


def test_train_and_evaluate_reports_run_metrics(spark, odd_warehouse, train, held_out):
    (run,) = queries.train_and_evaluate(spark, odd_warehouse).collect()
    assert run[1:4] == (len(train), len(held_out), held_out.label.sum())
    assert run.training_time > 0
    brute_force.assert_good_classifier(held_out, run.auc, run.accuracy)


@pytest.mark.parametrize(
    "make",
    [
        lambda: classifiers.linear_svm(maxIter=15),
        lambda: RandomForestClassifier(
            numTrees=5, seed=1, featuresCol="x", predictionCol="y"
        ),
    ],
    ids=["without probabilities", "without margins"],
)
def test_any_classifier_can_be_evaluated(spark, odd_warehouse, held_out, make):
    run = experiments.train_and_evaluate(
        "any", make(), load_examples_with_split(spark, odd_warehouse)
    )
    scored = run.predictions.toPandas()
    assert sorted(scored.trip_id) == sorted(held_out.trip_id)
    assert run.auc == pytest.approx(brute_force.auc(scored.label, scored.score))
    assert run.accuracy == pytest.approx((scored.label == scored.prediction).mean())
    brute_force.assert_good_classifier(held_out, run.auc, run.accuracy)


def test_class_weighted_logistic_minimises_balanced_loss(
    spark, odd_warehouse, train, held_out
):
    def compute_balanced_loss(coefficients):
        return np.mean(
            [
                brute_force.log_loss(group, coefficients)
                for _, group in train.groupby("label")
            ]
        )

    (row,) = queries.class_weighted_logistic(spark, odd_warehouse).collect()
    weights = 1 / train.groupby("label").label.transform("size").to_numpy()
    optimum = brute_force.fit_logistic_coefficients(train, weights=weights)
    assert compute_balanced_loss(row[:5]) == pytest.approx(
        compute_balanced_loss(optimum), abs=1e-6
    )

    confusion_counts = np.bincount(
        2 * held_out.label + (brute_force.compute_margins(held_out, row[:5]) > 0)
    )
    assert row[5:] == (len(held_out), *confusion_counts)


def test_ablation_refits_without_each_feature(spark, odd_warehouse, train, held_out):
    rows = {
        row.left_out: row
        for row in queries.feature_ablation(spark, odd_warehouse).collect()
    }
    assert set(rows) == {"none", *FEATURES}
    for left_out, row in rows.items():
        coefficients, features = [row[name] for name in COEFFICIENT_COLUMNS], [
            name for name in FEATURES if name != left_out
        ]
        assert [
            name for name, weight in zip(FEATURES, coefficients[1:]) if weight != 0
        ] == features
        assert row.train_loss == pytest.approx(
            brute_force.log_loss(train, coefficients)
        )
        assert row.test_loss == pytest.approx(
            brute_force.log_loss(held_out, coefficients)
        )
        min_loss = brute_force.log_loss(
            train, brute_force.fit_logistic_coefficients(train, features), features
        )
        assert row.train_loss == pytest.approx(min_loss, abs=1e-6)


# Expected row counts per query: (no trips, 20 normal-fare trips of which 4 are in the test set).
ROWS_WITHOUT_BOTH_LABELS = {
    "model_comparison": (3, 3),
    "train_and_evaluate": (1, 1),
    "logistic_regression": (0, 0),
    "linear_svm": (0, 0),
    "refitted_linear_models": (0, 0),
    "logistic_convergence": (0, 0),
    "tree_feature_importance": (4, 4),
    "gradient_boosted_trees": (0, 4),
    "neural_net_classifier": (0, 4),
    "class_weighted_logistic": (0, 0),
    "feature_ablation": (0, 0),
    "cross_validation": (15, 15),
    "learning_curve": (9, 9),
    "grid_search": (6, 6),
    "rolling_retrain_backtest": (0, 1),
    "zone_models": (0, 1),
    "model_save_and_serve": (3, 3),
}


@pytest.fixture(scope="module")
def without_both_labels(spark, tmp_path_factory):
    def create_warehouse(trip_ids):
        line = {"file_name": "a.csv", "line": made_up.to_csv_line(made_up.make_trip())}
        tables = {
            "trips": [made_up.make_trip(trip_id=trip_id) for trip_id in trip_ids],
            "trip_lines": [line | {"line_id": trip_id} for trip_id in trip_ids],
            "trip_feed": [made_up.make_message(1, 1, "2013-04-01")],
        }
        return made_up.write_warehouse(tmp_path_factory.mktemp("one-label"), tables)

    train_ids = [
        trip_id
        for trip_id in range(99)
        if brute_force.hash_key(trip_id) % 10_000 < 8000
    ]
    warehouses = [
        create_warehouse([]),
        create_warehouse(train_ids[:16] + sorted(set(range(99)) - set(train_ids))[:4]),
    ]

    def run_query(name):
        return [QUERIES[name](spark, folder).collect() for folder in warehouses]

    return run_actions_concurrently(
        {name: partial(run_query, name) for name in ROWS_WITHOUT_BOTH_LABELS}
    )


@pytest.mark.parametrize("name", ROWS_WITHOUT_BOTH_LABELS)
def test_training_handles_empty_and_single_class_data(without_both_labels, name):
    for rows, expected_count in zip(
        without_both_labels[name].result(), ROWS_WITHOUT_BOTH_LABELS[name]
    ):
        assert len(rows) == expected_count
        assert all(
            np.isfinite(value)
            for row in rows
            for value in row
            if isinstance(value, float)
        )
