"""Write model evaluation reports as a folder of CSV tables for plotting."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.auc import evaluate
from farelens.operators.curves import models_with_curve, numbered_roc_points, roc_chart
from farelens.operators.predictions import materialize_weighted_scores, is_evaluable
from farelens.operators.runs import METRICS, metric_values
from farelens.runtime import checkpoint, run_concurrently
from farelens.sources.results import write_results

log = logging.getLogger(__name__)


def write_report(
    results: DataFrame,
    roc_points: DataFrame,
    models_with_roc: DataFrame,
    results_folder: str,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the following tables in overwrite mode:

    - ``results``: the input results, one row per model.
    - ``metric_values``: one row per model and metric, for the comparison chart.
    - ``roc_curves``: each model's ROC points and AUC, plus the random-classifier baseline.
    - ``models_without_curve``: models missing from ``models_with_roc`` because they lack one
      of the classes or finite scores.
    """
    spark = results.sparkSession
    metric_cols = [
        metric.column for metric in METRICS if metric.column in results.columns
    ]

    def write_models_without_curve() -> None:
        missing_df = checkpoint(
            results.select("model").join(models_with_roc, "model", "left_anti")
        )
        write_results(missing_df, results_folder, "models_without_curve")
        if count := missing_df.count():
            log.warning(
                "Models without an ROC curve: %d. See models_without_curve.", count
            )

    tables = {
        "roc_curves": roc_chart(roc_points, results).sortWithinPartitions(
            "model", "point_no"
        ),
        "results": results,
        "metric_values": metric_values(results.select("model", *metric_cols)),
        **(extra_tables or {}),
    }
    writes = [
        partial(write_results, df, results_folder, name) for name, df in tables.items()
    ]
    run_concurrently(spark, [write_models_without_curve, *writes])


def report_on_predictions(predictions: DataFrame, results_folder: str) -> DataFrame:
    """Evaluate logged predictions, write the report and return its ``results`` table.

    ``best_auc`` and ``best_accuracy`` flag the best models among those with a non-null AUC. Ties
    are broken by model name, ascending.
    """
    scores = materialize_weighted_scores(predictions)
    evaluable_df = scores.filter(is_evaluable())
    tasks = [
        lambda: checkpoint(
            evaluate(scores).select("model", "n", "skipped", "auc", "accuracy")
        ),
        lambda: numbered_roc_points(evaluable_df),
    ]
    metrics, roc_points = run_concurrently(predictions.sparkSession, tasks)
    best_df = metrics.filter("auc IS NOT NULL").selectExpr(
        "min(struct(-auc, model)).model AS best_auc",
        "min(struct(-accuracy, model)).model AS best_accuracy",
    )
    results = metrics.withColumns(
        {
            flag: F.col("model").eqNullSafe(model)
            for flag, model in best_df.first().asDict().items()
        }
    )
    write_report(results, roc_points, models_with_curve(evaluable_df), results_folder)
    return results
