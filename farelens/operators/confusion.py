"""Count-based metrics: confusion matrices, accuracy, precision, recall and calibration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.numeric import is_binary, sum_weights_where, weighted_mean
from farelens.operators.features import row_weight
from farelens.operators.predictions import is_classified

# Maps each confusion matrix cell to its (label, prediction) pair.
CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

BY_MODEL = ("model",)


def cell_counts(weight: Column | int = 1) -> list[Column]:
    """Build an aggregate for each confusion matrix cell from ``label`` and ``prediction``."""
    return [
        sum_weights_where(
            F.expr(f"label = {label} AND prediction = {predicted}"), weight
        ).alias(cell)
        for cell, (label, predicted) in CELLS.items()
    ]


def accuracy_from_cells() -> Column:
    """Compute accuracy from the four confusion matrix columns; null if all are 0."""
    return F.expr("try_divide(tn + tp, tn + fp + fn + tp)")


def confusion_matrix(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the confusion matrix per group, counting rows that match no cell as ``skipped``."""
    weight = row_weight(scored)
    skipped = sum_weights_where(~is_classified().eqNullSafe(True), weight).alias(
        "skipped"
    )
    return scored.groupBy(*by).agg(*cell_counts(weight), skipped)


def accuracy(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute accuracy and the majority-class baseline for each group."""
    return _nonempty_confusion_counts(scored, by).selectExpr(
        *by,
        "n",
        "tn + tp AS correct",
        "(tn + tp) / n AS accuracy",
        "greatest(tn + fp, fn + tp) / n AS majority_accuracy",
    )


def precision_recall_f1(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute precision, recall and F1 per class; a metric is null if its denominator is 0."""
    per_class = _nonempty_confusion_counts(scored, by).selectExpr(
        *by,
        """stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp)
           AS (label, support, predicted, hits)""",
    )
    return per_class.selectExpr(
        "*",
        "try_divide(hits, predicted) AS precision",
        "try_divide(hits, support) AS recall",
        "try_divide(2 * hits, support + predicted) AS f1",
    )


def probability_calibration(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, bins: int = 10
) -> DataFrame:
    """Compare predicted and observed high-fare rates in equal-width probability bins."""
    probability = F.col("probability")
    label = F.col("label")
    weight = row_weight(scored)
    bin_index = F.least(F.floor(probability * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.filter(is_binary("label") & probability.between(0, 1))
        .groupBy(*by, bin_index.alias("band"))
        .agg(
            F.sum(weight).alias("n"),
            sum_weights_where(label == 1, weight).alias("positives"),
            weighted_mean(probability, weight).alias("mean_probability"),
            weighted_mean(label, weight).alias("positive_rate"),
            weighted_mean((probability - label) * (probability - label), weight).alias(
                "brier"
            ),
        )
    )


def _nonempty_confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = (
        scored.filter(is_classified())
        .groupBy(*by)
        .agg(*cell_counts(row_weight(scored)))
    )
    return counts.selectExpr("*", "tn + fp + fn + tp AS n").filter("n > 0")
