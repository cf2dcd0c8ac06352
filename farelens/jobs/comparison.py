"""End-to-end model comparison: clean trips, train classifiers on one split and write a report."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.hashing import SEED
from farelens.functions.trips import DEFAULT_RULES, TripRules
from farelens.jobs.preparation import LoadReport
from farelens.jobs.report import write_report
from farelens.learning.classifiers import standard_classifiers
from farelens.learning.experiments import (
    TrialResult,
    aggregate_examples,
    fit_trials,
    evaluate_runs,
    summarise_runs,
    build_split_trials,
)
from farelens.operators.confusion import CELLS
from farelens.operators.curves import models_with_curve, numbered_roc_points
from farelens.operators.features import build_examples_or_nulls
from farelens.operators.runs import best_models
from farelens.operators.splits import FILE_KEY, TRAIN_SHARE, TRIP_KEY, train_test_split
from farelens.runtime import run_concurrently, union_all
from farelens.sources.trip_files import read_trips

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Experiment:
    """Configuration for a model comparison."""

    classifiers: Mapping[str, Estimator] = field(default_factory=standard_classifiers)
    rules: TripRules = DEFAULT_RULES
    train_share: float = TRAIN_SHARE
    seed: int = SEED


@dataclass(frozen=True)
class ComparisonResult:
    """Comparison output. ``table`` has a row per run; ``winners`` has the best model per metric."""

    load: LoadReport
    runs: list[TrialResult]
    table: DataFrame
    winners: dict[str, str]


def compare_on_files(
    spark: SparkSession,
    input_path: str,
    results_folder: str,
    config: Experiment | None = None,
) -> ComparisonResult:
    """Run the comparison on raw trip files. Raises an error if the input is missing."""
    return compare_on_trips(
        read_trips(spark, input_path), results_folder, config, FILE_KEY
    )


def compare_on_trips(
    trips: DataFrame,
    results_folder: str,
    config: Experiment | None = None,
    key_cols: Sequence[str] = TRIP_KEY,
) -> ComparisonResult:
    """Run the comparison on a trips DataFrame, scanning it exactly once.

    Writes ``confusion_matrices``, ``winners`` and ``trip_counts`` in addition to the
    ``write_report`` tables.
    """
    spark, config = trips.sparkSession, config or Experiment()
    split_col = train_test_split(key_cols, config.train_share, config.seed)
    df = aggregate_examples(
        build_examples_or_nulls(trips, [split_col], config.rules), "split"
    )
    valid_df = df.filter("label IS NOT NULL")
    load_report, trials = run_concurrently(
        spark,
        [
            lambda: LoadReport.of(df),
            lambda: build_split_trials(config.classifiers, valid_df),
        ],
    )

    fitted = fit_trials(trials)
    for run in fitted:
        log.info(
            "Fitted %s to %d trips in %.2f s.",
            run.name,
            run.train_rows,
            run.training_time,
        )
    predictions = union_all(
        run.predictions.withColumn("model", F.lit(run.name)) for run in fitted
    )
    runs, roc_points = run_concurrently(
        spark, [lambda: evaluate_runs(fitted), lambda: numbered_roc_points(predictions)]
    )

    # One row per classifier. Coalesce to one partition so each derived table is a single file.
    summary = summarise_runs(runs).coalesce(1)
    best_df = best_models(summary.withColumn("run_id", F.lit(0))).select(
        "metric", "model", "value"
    )
    extra_tables = {
        "confusion_matrices": summary.select("model", *CELLS),
        "winners": best_df,
        "trip_counts": load_report.as_table(spark),
    }
    results = summary.select("model", "auc", "accuracy", "training_time")
    write_report(
        results,
        roc_points,
        models_with_curve(predictions),
        results_folder,
        extra_tables,
    )

    best_model_by_metric = {row.metric: row.model for row in best_df.collect()}
    log.info("Best models: %s", best_model_by_metric)
    return ComparisonResult(load_report, runs, summary, best_model_by_metric)
