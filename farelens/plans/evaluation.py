"""Queries that evaluate logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.numeric import is_finite
from farelens.jobs.report import report_on_predictions
from farelens.learning import grouped
from farelens.operators import auc, confusion, curves, predictions, significance, slices
from farelens.plans.inputs import logged_scores
from farelens.runtime import checkpoint, run_concurrently, new_scratch_path
from farelens.sources.tables import read_table


def positive_class_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each prediction's high-fare probability, or its margin if the model outputs none."""
    return logged_scores(spark, sf_dir).select(
        "model", "trip_id", "label", "source", "score"
    )


def evaluation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full evaluation report and return per-model metrics with best-model flags."""
    return report_on_predictions(
        logged_scores(spark, sf_dir), new_scratch_path(spark, "report")
    )


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's accuracy and the majority-class baseline."""
    return confusion.accuracy(logged_scores(spark, sf_dir))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each model's true and false positives and negatives."""
    return confusion.confusion_matrix(logged_scores(spark, sf_dir))


def precision_recall_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class.

    These are more informative than accuracy when high fares are rare.
    """
    return confusion.precision_recall_f1(logged_scores(spark, sf_dir))


def probability_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed high-fare rates in ten bins per model."""
    return confusion.probability_calibration(logged_scores(spark, sf_dir))


def margin_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit Platt scaling to map each model's margins to probabilities."""
    fitted = grouped.fit_platt_scaling(logged_scores(spark, sf_dir))
    return fitted.select("model", "n", "positives", "slope", "intercept", "log_loss")


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return auc.roc_auc(logged_scores(spark, sf_dir))


def roc_auc_binned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each model's AUC with 1,000 bins, at a fraction of the cost of the exact AUC."""
    return auc.binned_auc(logged_scores(spark, sf_dir))


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, without redundant points."""
    return curves.roc_curve(logged_scores(spark, sf_dir))


def roc_curve_thinned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to at most 1,001 points for plotting at any data volume."""
    return curves.downsample_roc_curve(logged_scores(spark, sf_dir))


def roc_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ROC chart data: each model's curve and AUC, and the random-classifier baseline."""
    finite_scores = logged_scores(spark, sf_dir).filter(
        is_finite("margin") & is_finite("score")
    )
    scored = predictions.materialize_weighted_scores(finite_scores)
    tasks = [
        lambda: curves.numbered_roc_points(scored),
        lambda: checkpoint(auc.roc_auc(scored)),
    ]
    return curves.roc_chart(*run_concurrently(spark, tasks))


def precision_recall_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve and average precision."""
    return curves.precision_recall_curve(logged_scores(spark, sf_dir))


def best_f1_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the threshold that maximizes each model's F1, and its F1 at the default threshold."""
    return curves.best_f1_threshold(logged_scores(spark, sf_dir))


def metrics_by_pickup_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's accuracy and AUC by pickup hour and by weekday to find weak slices."""
    trips = read_table(spark, sf_dir, "trips")
    metrics = slices.metrics_by_pickup_time(logged_scores(spark, sf_dir), trips)
    return metrics.select(
        "model", "slice_kind", "slice_value", "n", "positives", "accuracy", "auc"
    )


def metrics_by_taxi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute error counts and AUC per model and taxi to find meters with anomalous fares."""
    trips = read_table(spark, sf_dir, "trips")
    metrics = slices.metrics_by_taxi(logged_scores(spark, sf_dir), trips)
    return metrics.select("model", "medallion", "n", "positives", "fp", "fn", "auc")


def worst_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most confident errors per model and error type, with trip details."""
    trips = read_table(spark, sf_dir, "trips")
    detail_columns = ["pickup_datetime", "trip_distance", "fare_amount"]
    return predictions.worst_errors(logged_scores(spark, sf_dir), trips, detail_columns)


def model_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the accuracies of each model pair on shared trips using McNemar's statistic."""
    return significance.model_disagreement(logged_scores(spark, sf_dir))


def auc_difference_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the AUCs of each model pair on shared trips using DeLong's test."""
    return significance.auc_difference_test(logged_scores(spark, sf_dir))


def auc_bootstrap_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's AUC with a 95% bootstrap confidence interval."""
    return significance.auc_bootstrap_interval(logged_scores(spark, sf_dir))
