"""Classifier training and evaluation on held-out trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farelens.functions.trips import FEATURES
from farelens.learning.training import TrainingSet, fit, predict
from farelens.operators.auc import evaluate
from farelens.operators.features import WEIGHT_COL, deduplicate_with_weights, row_weight
from farelens.operators.splits import (
    TEST,
    TRAIN,
    TRAIN_SHARE,
    TRIP_KEY,
    share_to_buckets,
    fold_number,
    side,
    split_bucket,
)
from farelens.runtime import (
    CONCURRENT_ACTIONS,
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    union_all,
)

_RUN_SCHEMA = """model string, model_order int, train_rows bigint, test_rows bigint,
                 positives bigint, negatives bigint, tn bigint, fp bigint, fn bigint, tp bigint,
                 auc double, accuracy double, training_time double"""


class Trial(NamedTuple):
    """A named estimator with its training set and held-out evaluation examples."""

    name: str
    estimator: Estimator
    training: TrainingSet
    held_out: DataFrame


@dataclass(frozen=True)
class TrialResult:
    """A fitted model with its predictions on held-out examples and their metrics."""

    name: str
    fitted: PipelineModel
    predictions: DataFrame
    training_time: float | None
    train_rows: int
    test_rows: int = 0
    positives: int = 0
    negatives: int = 0
    tn: int = 0
    fp: int = 0
    fn: int = 0
    tp: int = 0
    auc: float | None = None
    accuracy: float | None = None


def aggregate_examples(examples: DataFrame, *keep: str) -> DataFrame:
    """Deduplicate ``examples`` into checkpointed, weighted rows in a single scan.

    The ``keep`` columns are retained alongside the features and label.
    """
    weight = row_weight(examples).alias(WEIGHT_COL)
    return checkpoint(
        deduplicate_with_weights(examples.select(*keep, *FEATURES, "label", weight))
    )


def fit_trials(trials: Sequence[Trial], parallelism: int = 1) -> list[TrialResult]:
    """Fit the trials, sequentially by default. Use ``evaluate_runs`` to populate the metrics.

    Higher ``parallelism`` finishes sooner, but concurrent fits compete for resources, so their
    training time is not recorded.
    """

    def fit_trial(trial: Trial) -> TrialResult:
        model, seconds = fit(trial.estimator, trial.training)
        training_time = seconds if parallelism == 1 else None
        return TrialResult(
            trial.name,
            model,
            predict(model, trial.held_out),
            training_time,
            trial.training.size,
        )

    spark = trials[0].held_out.sparkSession
    return run_concurrently(
        spark, [partial(fit_trial, trial) for trial in trials], parallelism
    )


def evaluate_runs(runs: Sequence[TrialResult]) -> list[TrialResult]:
    """Return the runs with their evaluation metrics, all computed in a single query."""
    scored_df = union_all(
        run.predictions.withColumn("index", F.lit(index))
        for index, run in enumerate(runs)
    )
    metrics_df = (
        evaluate(scored_df, ["index"])
        .drop("skipped")
        .withColumnRenamed("n", "test_rows")
    )
    metrics = {
        record.pop("index"): record for record in map(Row.asDict, metrics_df.collect())
    }
    return [replace(run, **metrics.get(index, {})) for index, run in enumerate(runs)]


def run_trials(trials: Sequence[Trial], parallelism: int = 1) -> list[TrialResult]:
    """Fit and evaluate the trials."""
    return evaluate_runs(fit_trials(trials, parallelism))


def build_split_trials(
    classifiers: Mapping[str, Estimator], weighted_df: DataFrame
) -> list[Trial]:
    """Build one trial per classifier, sharing the rows of ``aggregate_examples(df, "split")``."""
    train_set = TrainingSet.of(side(weighted_df, TRAIN))
    test_df = side(weighted_df, TEST)
    return [
        Trial(name, estimator, train_set, test_df)
        for name, estimator in classifiers.items()
    ]


def train_and_evaluate(
    name: str, estimator: Estimator, examples: DataFrame
) -> TrialResult:
    """Fit and time any binary classifier on the 'train' split and evaluate it on the 'test' split.

    The returned predictions have one row per test example and retain all input columns.
    """
    (run,) = run_trials(
        build_split_trials({name: estimator}, aggregate_examples(examples, "split"))
    )
    return replace(run, predictions=predict(run.fitted, side(examples, TEST)))


def summarise_runs(
    runs: Sequence[TrialResult], **extra_cols: Sequence[int]
) -> DataFrame:
    """Return one row per run with its name as ``model``, metrics and ``extra_cols`` values."""
    records = (
        vars(run)
        | {"model": run.name, "model_order": index}
        | {column: values[index] for column, values in extra_cols.items()}
        for index, run in enumerate(runs)
    )
    schema = ", ".join([_RUN_SCHEMA, *(f"{column} int" for column in extra_cols)])
    return create_local_dataframe(runs[0].predictions.sparkSession, records, schema)


def cross_validate(
    classifiers: Mapping[str, Estimator],
    examples: DataFrame,
    folds: int = 5,
    key: Sequence[str] = TRIP_KEY,
) -> DataFrame:
    """Return k-fold cross-validation metrics per classifier and ``fold``. Fits are not timed."""
    folds_df = aggregate_examples(examples.select("*", fold_number(folds, key)), "fold")
    train_sets = _build_training_sets(
        folds_df, {fold: f"fold != {fold}" for fold in range(folds)}
    )
    grid = list(product(classifiers, train_sets))
    trials = [
        Trial(
            name, classifiers[name], train_sets[fold], folds_df.filter(f"fold = {fold}")
        )
        for name, fold in grid
    ]
    return summarise_runs(
        run_trials(trials, CONCURRENT_ACTIONS), fold=[fold for _, fold in grid]
    )


def learning_curve(
    classifiers: Mapping[str, Estimator],
    examples: DataFrame,
    percentages: Sequence[int] = (10, 30, 100),
    key: Sequence[str] = TRIP_KEY,
) -> DataFrame:
    """Return metrics per classifier and ``train_pct``, using nested subsets of the training split.

    All runs are evaluated on the standard test split. AUC, accuracy and training time are null
    for a subset that is missing either class.
    """
    bucketed_df = examples.withColumn(
        "percentile", split_bucket(key) * 100 / share_to_buckets(TRAIN_SHARE)
    )
    # The smallest training subset that contains each example; null for the test set.
    subset_pct = F.coalesce(
        *(F.when(bucketed_df.percentile < p, p) for p in sorted({*percentages, 100}))
    )
    weighted_df = aggregate_examples(bucketed_df.withColumn("part", subset_pct), "part")

    train_sets = _build_training_sets(
        weighted_df, {pct: f"part <= {pct}" for pct in percentages}
    )
    grid = list(product(classifiers, train_sets))
    test_df = weighted_df.filter("part IS NULL")
    trials = [
        Trial(name, classifiers[name], train_sets[pct], test_df) for name, pct in grid
    ]
    null_metrics = dict.fromkeys(["auc", "accuracy", "training_time"])
    runs = [
        run if trial.training.has_both_labels else replace(run, **null_metrics)
        for trial, run in zip(trials, run_trials(trials))
    ]
    return summarise_runs(runs, train_pct=[pct for _, pct in grid])


def _build_training_sets(
    df: DataFrame, predicates: Mapping[int, str]
) -> dict[int, TrainingSet]:
    builders = [
        partial(TrainingSet.of, df.filter(predicate))
        for predicate in predicates.values()
    ]
    return dict(zip(predicates, run_concurrently(df.sparkSession, builders)))
