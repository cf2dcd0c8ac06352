"""Queries that run a streaming job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from farelens.operators.predictions import flatten_scores
from farelens.plans.inputs import create_upload_folder
from farelens.runtime import new_scratch_path
from farelens.sources.tables import read_table, stream_table
from farelens.sources.trip_files import stream_trips
from farelens.streaming.fare_outcomes import read_fare_outcomes, start_fare_outcomes
from farelens.streaming.feed_quality import read_feed_audit, start_feed_audit
from farelens.streaming.hourly_labels import read_hourly_labels, start_hourly_labels
from farelens.streaming.ingest import read_ingest_summary, start_ingest
from farelens.streaming.model_metrics import read_model_metrics, start_model_metrics
from farelens.streaming.scoring import read_predictions, start_scoring


def stream_csv_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the uploaded files into feature and quarantine tables, and summarise both."""
    path = new_scratch_path(spark, "ingest")
    start_ingest(
        stream_trips(spark, create_upload_folder(spark, sf_dir)), path
    ).awaitTermination()
    return read_ingest_summary(spark, path)


def stream_trip_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the deduplicated stream of feed messages with each stored linear model."""
    path = new_scratch_path(spark, "scoring")
    models = read_table(spark, sf_dir, "linear_models")
    start_scoring(
        stream_table(spark, sf_dir, "trip_feed"), models, path
    ).awaitTermination()
    return read_predictions(spark, path)


def stream_cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count feed messages that are kept, awaiting a fare, removed or late, per arrival hour."""
    path = new_scratch_path(spark, "feed-audit")
    start_feed_audit(stream_table(spark, sf_dir, "trip_feed"), path).awaitTermination()
    return read_feed_audit(spark, path)


def stream_hourly_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the high-fare rate per pickup hour after all late trips, corrections and refunds."""
    path = new_scratch_path(spark, "hourly-labels")
    start_hourly_labels(
        stream_table(spark, sf_dir, "trip_feed"), path
    ).awaitTermination()
    return read_hourly_labels(spark, path)


def stream_late_fare_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate predictions on unpaid trips against their late-arriving fares, per model and day."""
    path = new_scratch_path(spark, "outcomes")
    models = read_table(spark, sf_dir, "linear_models")
    start_fare_outcomes(
        stream_table(spark, sf_dir, "trip_feed"), models, path
    ).awaitTermination()
    return read_fare_outcomes(spark, path)


def stream_model_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's running confusion matrix, accuracy and approximate AUC."""
    path = new_scratch_path(spark, "model-metrics")
    predictions = flatten_scores(stream_table(spark, sf_dir, "prediction_log"))
    start_model_metrics(predictions, path).awaitTermination()
    return read_model_metrics(spark, path)
