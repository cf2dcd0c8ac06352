"""Hyperparameter tuning on a validation set. Only the selected model is evaluated on the test set.

Both searches expect examples with the ``split`` column from ``train_validation_test_split``.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame

from farelens.functions.hashing import SEED
from farelens.learning import classifiers
from farelens.learning.experiments import (
    TrialResult,
    Trial,
    aggregate_examples,
    run_trials,
)
from farelens.learning.training import TrainingSet, predict
from farelens.operators.auc import roc_auc
from farelens.operators.splits import TEST, TRAIN, VALIDATION, side
from farelens.runtime import CONCURRENT_ACTIONS, create_local_dataframe


class Hyperparameter(NamedTuple):
    """An estimator parameter and its search range. Integer bounds produce integer values."""

    name: str
    low: float
    high: float
    log_scale: bool = False

    def at(self, fraction: float) -> float:
        """Interpolate between ``low`` and ``high`` at the given fraction."""
        if self.log_scale:
            value = self.low * (self.high / self.low) ** fraction
        else:
            value = self.low + (self.high - self.low) * fraction
        return round(value) if isinstance(self.low, int) else float(f"{value:.3g}")


class SearchSpace(NamedTuple):
    """An estimator factory and the hyperparameters to tune, passed to it as keyword arguments."""

    make: Callable[..., Estimator]
    settings: Sequence[Hyperparameter]

    def at(self, point: np.ndarray) -> dict[str, float]:
        """Map a point in the unit hypercube to hyperparameter values."""
        return {
            param.name: param.at(fraction)
            for param, fraction in zip(self.settings, point)
        }


class TuningResult(NamedTuple):
    """A DataFrame of all trials, and the best model for each classifier name."""

    trials: DataFrame
    chosen: dict[str, PipelineModel]


SEARCH_SPACES = {
    classifiers.LOGISTIC: SearchSpace(
        classifiers.logistic_regression,
        [
            Hyperparameter("regParam", 1e-5, 0.1, log_scale=True),
            Hyperparameter("elasticNetParam", 0.0, 1.0),
        ],
    ),
    classifiers.SVM: SearchSpace(
        classifiers.linear_svm, [Hyperparameter("regParam", 1e-5, 0.1, log_scale=True)]
    ),
    classifiers.BOOSTED_TREES: SearchSpace(
        classifiers.boosted_trees,
        [
            Hyperparameter("maxDepth", 2, 6),
            Hyperparameter("maxIter", 5, 20),
            Hyperparameter("stepSize", 0.03, 0.5, log_scale=True),
        ],
    ),
}


def grid_search(
    examples: DataFrame,
    depths: Sequence[int] = (3, 5, 7),
    tree_counts: Sequence[int] = (10, 20),
) -> TuningResult:
    """Grid-search boosted tree depth and count. Ties go to lower depth, then fewer trees."""
    aggregated_df = aggregate_examples(examples, "split")
    training = TrainingSet.of(side(aggregated_df, TRAIN))
    validation = side(aggregated_df, VALIDATION)
    name = classifiers.BOOSTED_TREES
    param_grid = list(product(sorted(depths), sorted(tree_counts)))
    estimators = [
        classifiers.boosted_trees(maxDepth=depth, maxIter=n) for depth, n in param_grid
    ]
    trials = [Trial(name, estimator, training, validation) for estimator in estimators]
    results = run_trials(trials, CONCURRENT_ACTIONS)

    best_model, records = _select_and_test_best(results, side(aggregated_df, TEST))
    for record, (depth, n) in zip(records, param_grid):
        record.update(max_depth=depth, n_trees=n)
    schema = """max_depth int, n_trees int, train_rows bigint, validation_rows bigint,
                validation_auc double, chosen boolean, test_auc double"""
    return TuningResult(
        create_local_dataframe(examples.sparkSession, records, schema),
        {name: best_model},
    )


def bayesian_search(
    examples: DataFrame,
    spaces: Mapping[str, SearchSpace] = SEARCH_SPACES,
    initial_trials: int = 3,
    adaptive_trials: int = 3,
    seed: int = SEED,
) -> TuningResult:
    """Tune each classifier by Bayesian optimisation of its validation AUC.

    The initial trials use Latin hypercube sampling. Each adaptive trial maximises expected
    improvement under a Gaussian process fitted to all earlier results. Trials are timed, so they
    run sequentially.
    """
    spark = examples.sparkSession
    aggregated_df = aggregate_examples(examples, "split")
    training = TrainingSet.of(side(aggregated_df, TRAIN))
    validation = side(aggregated_df, VALIDATION)

    def tune(name: str, space: SearchSpace) -> tuple[list[dict], PipelineModel]:
        def build_trial(point: np.ndarray) -> Trial:
            return Trial(name, space.make(**space.at(point)), training, validation)

        rng = np.random.default_rng(seed)
        points = list(_latin_hypercube(initial_trials, len(space.settings), rng))
        results = run_trials([build_trial(point) for point in points])
        for _ in range(adaptive_trials):
            aucs = [0.5 if result.auc is None else result.auc for result in results]
            points.append(
                maximise_expected_improvement(np.array(points), np.array(aucs), rng)
            )
            results += run_trials([build_trial(points[-1])])

        best_model, records = _select_and_test_best(results, side(aggregated_df, TEST))
        for trial_no, (record, point) in enumerate(zip(records, points)):
            params_json = json.dumps(space.at(point))
            record.update(
                trial_no=trial_no,
                adaptive=trial_no >= initial_trials,
                settings=params_json,
            )
        return records, best_model

    histories, models = zip(*(tune(name, space) for name, space in spaces.items()))
    schema = """model string, trial_no int, adaptive boolean, settings string,
                validation_auc double, training_time double, chosen boolean, test_auc double"""
    trials_df = create_local_dataframe(
        spark, (record for history in histories for record in history), schema
    )
    return TuningResult(trials_df, dict(zip(spaces, models)))


def maximise_expected_improvement(
    points: np.ndarray, scores: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the unit hypercube and return the point with the highest expected improvement."""
    z_scores = (scores - scores.mean()) / (scores.std() or 1.0)

    def rbf_kernel(query_points: np.ndarray, length_scale: float) -> np.ndarray:
        return np.exp(
            -((query_points[:, None] - points) ** 2).sum(axis=2) / (2 * length_scale**2)
        )

    def covariance(length_scale: float) -> np.ndarray:
        return rbf_kernel(points, length_scale) + 1e-6 * np.eye(len(points))

    def negative_log_likelihood(length_scale: float) -> float:
        cov = covariance(length_scale)
        return z_scores @ np.linalg.solve(cov, z_scores) + np.linalg.slogdet(cov)[1]

    # Select the kernel length scale that maximises the marginal likelihood of the observed scores.
    length_scale = min((0.15, 0.3, 0.5, 0.8), key=negative_log_likelihood)
    candidates = rng.random((1024, points.shape[1]))
    cross_cov = rbf_kernel(candidates, length_scale)
    weights = np.linalg.solve(covariance(length_scale), cross_cov.T)

    improvement = z_scores @ weights - z_scores.max()
    posterior_std = np.sqrt(np.maximum(1 - (cross_cov.T * weights).sum(axis=0), 1e-12))
    normal = NormalDist()
    ei = [
        mu * normal.cdf(mu / std) + std * normal.pdf(mu / std)
        for mu, std in zip(improvement, posterior_std)
    ]
    return candidates[np.argmax(ei)]


def _latin_hypercube(
    num_samples: int, dimensions: int, rng: np.random.Generator
) -> np.ndarray:
    return np.column_stack(
        [(rng.permutation(num_samples) + 0.5) / num_samples for _ in range(dimensions)]
    )


def _select_and_test_best(
    results: Sequence[TrialResult], test_df: DataFrame
) -> tuple[PipelineModel, list[dict]]:
    """Test only the first model with the best validation AUC; return it and a record per trial."""
    best = max(
        results, key=lambda result: -math.inf if result.auc is None else result.auc
    )
    test_auc = roc_auc(predict(best.fitted, test_df), by=()).first().auc
    return best.fitted, [
        {
            "model": result.name,
            "train_rows": result.train_rows,
            "validation_rows": result.test_rows,
            "validation_auc": result.auc,
            "training_time": result.training_time,
            "chosen": result is best,
            "test_auc": test_auc if result is best else None,
        }
        for result in results
    ]
