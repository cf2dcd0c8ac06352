"""Threshold-based metrics: ROC curves, precision-recall curves and optimal thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.numeric import sum_weights_where
from farelens.operators.auc import count_labels_by_score
from farelens.operators.confusion import BY_MODEL, accuracy_from_cells
from farelens.operators.features import label_counts, row_weight
from farelens.operators.predictions import is_rankable
from farelens.operators.running import (
    CHUNK,
    POSITION,
    sort_within_groups,
    preceding_rows_window,
    with_running_aggregates,
)
from farelens.operators.splits import TEST, TRAIN
from farelens.runtime import broadcast_if_small, checkpoint

CHANCE_LINE = "Random Classifier"

_IS_HIGHEST_THRESHOLD = "tp + fp = positives + negatives"
_HAS_BOTH_LABELS = "positives_total > 0 AND negatives_total > 0"

# A point with the same step as the next one is collinear with its neighbours and can be dropped.
_IS_CORNER = f"""{_IS_HIGHEST_THRESHOLD} OR step_before IS NULL
    OR step_before.positives != positives OR step_before.negatives != negatives"""


def threshold_sweep(scored: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Compute metrics per group at each distinct score, predicting 1 when score >= threshold.

    Each row has ``threshold``, ``tp``, ``fp``, ``tpr`` and ``fpr``, plus the ``positives`` and
    ``negatives`` at that score and their group totals. ``step_before`` holds the counts at the next
    lower score.
    """
    counts = sort_within_groups(count_labels_by_score(scored, by, score), by, "score")
    steps = counts.withColumn("step", F.struct("score", "positives", "negatives"))
    cumulative = with_running_aggregates(
        steps, by, {"positives": F.sum, "negatives": F.sum, "step": F.max}
    )
    return cumulative.selectExpr(
        "*",
        "score AS threshold",
        "positives_total - positives_before AS tp",
        "negatives_total - negatives_before AS fp",
    ).selectExpr(
        "*",
        "try_divide(tp, positives_total) AS tpr",
        "try_divide(fp, negatives_total) AS fpr",
    )


def roc_curve(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    score: str = "score",
    drop_redundant: bool = True,
) -> DataFrame:
    """Compute the exact ROC curve per group, including the origin with a null threshold."""
    points = threshold_sweep(scored, by, score)
    if drop_redundant:
        points = points.filter(_IS_CORNER)
    origin = {
        "threshold": "NULL",
        "fp": "0L",
        "tp": "0L",
        "fpr": "0 * fpr",
        "tpr": "0 * tpr",
    }
    return points.select(*by, _with_origin(origin, _IS_HIGHEST_THRESHOLD))


def numbered_roc_points(scored: DataFrame) -> DataFrame:
    """Return ROC points with a zero-based ``point_no`` for each model that has both labels."""
    corners = (
        threshold_sweep(scored, BY_MODEL, "score")
        .filter(f"{_HAS_BOTH_LABELS} AND ({_IS_CORNER})")
        .selectExpr("model", "fpr", "tpr", "1L AS points", POSITION, CHUNK)
    )
    numbered = with_running_aggregates(corners, BY_MODEL, {"points": F.sum}).selectExpr(
        "*", "points_total - points_before AS point_no"
    )
    origin = {"point_no": "0L", "fpr": "0D", "tpr": "0D"}
    return numbered.select("model", _with_origin(origin, "point_no = 1"))


def models_with_curve(scored: DataFrame) -> DataFrame:
    """Return the models that ``numbered_roc_points`` includes, using only their label counts."""
    totals = (
        scored.filter(is_rankable("score")).groupBy("model").agg(*label_counts(scored))
    )
    return totals.filter("positives > 0 AND negatives > 0").select("model")


def roc_chart(points: DataFrame, aucs: DataFrame) -> DataFrame:
    """Join ``numbered_roc_points`` output to each model's ``auc`` and add the chance diagonal."""
    points_with_auc = points.join(
        broadcast_if_small(aucs.select("model", "auc")), "model"
    )
    curves = points_with_auc.selectExpr(
        "model", "false AS chance", "point_no", "fpr", "tpr", "auc"
    )
    diagonal = points.sparkSession.range(2, numPartitions=1).selectExpr(
        f"'{CHANCE_LINE}' AS model",
        "true AS chance",
        "id AS point_no",
        "double(id) AS fpr",
        "double(id) AS tpr",
    )
    return curves.unionByName(diagonal, allowMissingColumns=True)


def downsample_roc_curve(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    score: str = "score",
    max_points: int = 1000,
) -> DataFrame:
    """Downsample each exact ROC curve to the origin plus at most ``max_points``, for plotting.

    The curve is split into equal-length segments and the last point of each is kept, so every
    dropped point is within ``2 / max_points`` of a retained one.
    """
    segment_ends = (
        threshold_sweep(scored, by, score)
        .filter(_HAS_BOTH_LABELS)
        .groupBy(*by, curve_segment(max_points))
        .agg(
            F.min("threshold").alias("threshold"),
            *(F.max(c).alias(c) for c in ("fpr", "tpr")),
        )
    )
    point_no = (F.count("*").over(preceding_rows_window(by, "stretch")) + 1).cast("int")
    origin = {"point_no": "0", "threshold": "NULL", "fpr": "0D", "tpr": "0D"}
    return segment_ends.withColumn("point_no", point_no).select(
        *by, _with_origin(origin, "point_no = 1")
    )


def curve_segment(num_segments: int) -> Column:
    """Assign each ROC point to one of ``num_segments`` equal-length segments, numbered from 1."""
    return F.expr(f"ceil((fpr + tpr) / 2 * {num_segments}) AS stretch")


def precision_recall_curve(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, score: str = "margin"
) -> DataFrame:
    """Compute precision and recall where recall increases, plus ``average_precision`` per group."""
    recall_steps = threshold_sweep(scored, by, score).filter("positives > 0")
    points = checkpoint(
        recall_steps.selectExpr(
            f"struct({', '.join(by)}) AS curve",
            "threshold",
            "tp",
            "fp",
            "tp / (tp + fp) AS precision",
            "tpr AS recall",
            "positives",
        )
    )
    average_precisions = points.groupBy("curve").agg(
        F.expr("sum(precision * positives) / sum(positives) AS average_precision")
    )
    return points.join(broadcast_if_small(average_precisions), "curve").select(
        "curve.*", "threshold", "tp", "fp", "precision", "recall", "average_precision"
    )


def best_f1_threshold(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Find the margin threshold that maximizes F1, breaking ties by the highest threshold.

    Also returns ``default_f1``, the F1 of the default decision rule, margin > 0.
    """
    # Thresholds that add only negatives never improve F1, but those above 0 affect default_f1.
    summary = (
        threshold_sweep(scored, by, "margin")
        .filter("positives_total > 0 AND (positives > 0 OR threshold > 0)")
        .groupBy(*by)
        .agg(
            F.expr(
                """max(struct(2 * tp / (tp + fp + positives_total) AS f1, threshold, tp, fp,
                                 positives_total - tp AS fn)) AS best"""
            ),
            F.expr("sum(if(threshold > 0, positives, 0)) AS hits"),
            F.expr("sum(if(threshold > 0, positives + negatives, 0)) AS predicted"),
        )
    )
    return summary.filter("best IS NOT NULL").selectExpr(
        *by,
        *(f"best.{name}" for name in ("threshold", "tp", "fp", "fn", "f1")),
        "2 * hits / (predicted + best.tp + best.fn) AS default_f1",
    )


def best_cutoff_rule(
    examples: DataFrame, feature_col: str = "trip_distance"
) -> DataFrame:
    """Fit a decision stump (high fare if feature > cutoff) and evaluate it on the test split.

    Selects the cutoff with the best training accuracy, breaking ties by the smallest cutoff.
    Returns no rows if there are no training examples.
    """
    weight = row_weight(examples)
    conditions = {
        f"{split}_{name}": F.expr(f"split = '{split}' AND label = {label}")
        for split in (TRAIN, TEST)
        for label, name in ((0, "normal"), (1, "high"))
    }
    counts = examples.groupBy(F.col(feature_col).alias("cutoff")).agg(
        *(
            sum_weights_where(condition, weight).alias(name)
            for name, condition in conditions.items()
        )
    )
    cumulative = with_running_aggregates(
        sort_within_groups(counts, (), "cutoff"), (), dict.fromkeys(conditions, F.sum)
    )
    candidates = cumulative.filter("train_normal + train_high > 0").selectExpr(
        "cutoff",
        """(train_normal_before + train_normal + train_high_total - train_high_before - train_high)
           / (train_normal_total + train_high_total) AS train_accuracy""",
        "test_normal_before + test_normal AS tn",
        "test_normal_total - test_normal_before - test_normal AS fp",
        "test_high_before + test_high AS fn",
        "test_high_total - test_high_before - test_high AS tp",
    )
    best_rule = candidates.orderBy(F.desc("train_accuracy"), "cutoff").limit(1)
    return best_rule.withColumn("test_accuracy", accuracy_from_cells())


def _with_origin(origin: dict[str, str], is_first_point: str) -> Column:
    """Select the columns named in ``origin``, adding a row of its values before the first point."""
    point_struct = f"struct({', '.join(origin)})"
    origin_struct = (
        f"struct({', '.join(f'{value} AS {name}' for name, value in origin.items())})"
    )
    return F.inline(
        F.expr(
            f"if({is_first_point}, array({origin_struct}, {point_struct}), array({point_struct}))"
        )
    )
