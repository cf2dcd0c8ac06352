"""Compare models within and across runs.

A run table has ``run_id``, ``model_order`` (the model's position in its run), ``model`` and metric
columns. Rows with the same ``run_id`` and ``model_order`` are duplicates and are counted once.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.numeric import is_finite
from farelens.operators.running import sort_within_groups, with_running_aggregates


class Metric(NamedTuple):
    """A metric's column name, its display title, and whether higher values are better."""

    column: str
    title: str
    higher_wins: bool


METRICS = (
    Metric("auc", "AUC", True),
    Metric("accuracy", "Accuracy", True),
    Metric("training_time", "Training Time (s)", False),
)


def metric_values(results: DataFrame) -> DataFrame:
    """Unpivot the available metric columns into ``metric`` and ``value`` rows."""
    metric_titles = {
        column: title for column, title, _ in METRICS if column in results.columns
    }
    id_columns = [name for name in results.columns if name not in metric_titles]
    value_columns = [
        F.col(column).alias(title) for column, title in metric_titles.items()
    ]
    return results.unpivot(id_columns, value_columns, "metric", "value")


def metric_comparison(runs: DataFrame) -> DataFrame:
    """Return one value per run, model and metric for the comparison bar chart."""
    return metric_values(runs.distinct())


def best_models(runs: DataFrame) -> DataFrame:
    """Return the best model per run and metric.

    Non-finite values are ignored. Ties are broken by the lowest ``model_order``.
    """
    model_struct = F.expr("struct(model_order, model)")
    aggregations = []
    for metric in METRICS:
        value = F.col(metric.column)
        sort_key = F.struct(
            (-value if metric.higher_wins else value).alias("place"),
            model_struct.alias("entry"),
            value.alias("value"),
        )
        aggregations.append(
            F.min(F.when(is_finite(value), sort_key)).alias(metric.column)
        )
    best = metric_values(runs.groupBy("run_id").agg(*aggregations)).filter(
        "value IS NOT NULL"
    )
    return best.select("run_id", "metric", "value.entry.*", "value.value")


def run_stability(runs: DataFrame) -> DataFrame:
    """Summarize each model's finite metric values across runs.

    ``wins`` is the number of runs in which the model ranked first on the metric.
    """
    values = (
        metric_comparison(runs)
        .filter(is_finite("value"))
        .select("model", "metric", "value")
    )
    wins = best_models(runs).selectExpr("model", "metric", "true AS won")
    return (
        values.unionByName(wins, allowMissingColumns=True)
        .groupBy("model", "metric")
        .agg(
            F.expr("count(value) AS n"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_samp(value) AS std_dev"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("count(won) AS wins"),
        )
    )


def speed_quality_tradeoff(runs: DataFrame) -> DataFrame:
    """Compute each model's ``slowdown``, ``auc_gap`` and ``dominated`` flag within its run.

    A model is Pareto-dominated if another is at least as good in both AUC and training time, and
    strictly better in one. With models sorted from fastest to slowest, these are the models whose
    (AUC, speed) is below the running maximum.
    """
    valid = runs.filter(is_finite("auc") & is_finite("training_time")).filter(
        "training_time > 0"
    )
    deduped = valid.select(
        "run_id", "model_order", "model", "auc", "training_time"
    ).distinct()
    ordered = sort_within_groups(
        deduped, ["run_id"], "training_time", F.desc("auc"), "model_order"
    )
    with_merit = ordered.selectExpr(
        "*", "struct(auc, -training_time AS speed) AS merit"
    )
    return with_running_aggregates(
        with_merit, ["run_id"], {"merit": F.max, "training_time": F.min}
    ).selectExpr(
        "run_id",
        "model_order",
        "model",
        "training_time / training_time_total AS slowdown",
        "merit_total.auc - auc AS auc_gap",
        "nvl(merit_before > merit, false) AS dominated",
    )
