"""Queries that score trips with stored or saved models."""

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.trips import pickup_date
from farelens.jobs import promotion, serving
from farelens.jobs.daily_scoring import DailyScores
from farelens.operators import stored_models
from farelens.operators.auc import evaluate
from farelens.operators.features import deduplicate_with_weights
from farelens.operators.splits import TEST
from farelens.plans.inputs import load_examples_for_split, load_trip_examples
from farelens.runtime import new_scratch_path
from farelens.sources.tables import read_table

_PREDICTION = ("model", "trip_id", "label", "margin", "probability", "prediction")


def predict_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the test set with each stored linear model."""
    models = read_table(spark, sf_dir, "linear_models")
    return stored_models.predict_linear(_load_test_trips(spark, sf_dir), models).select(
        *_PREDICTION
    )


def predict_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the test set with each stored boosted-tree model."""
    nodes = read_table(spark, sf_dir, "tree_nodes")
    return stored_models.predict_trees(_load_test_trips(spark, sf_dir), nodes).select(
        *_PREDICTION
    )


def quality_by_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute test accuracy and log loss per boosting iteration for each stored tree model."""
    nodes = read_table(spark, sf_dir, "tree_nodes")
    return stored_models.quality_by_tree(_load_test_trips(spark, sf_dir), nodes)


def saved_model_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily accuracy and AUC for the stored linear models on historical trips."""
    examples = deduplicate_with_weights(
        load_trip_examples(spark, sf_dir, pickup_date())
    )
    predictions = stored_models.predict_linear(
        examples, read_table(spark, sf_dir, "linear_models")
    )
    group_cols = ["model", "pickup_date"]
    return evaluate(predictions, group_cols).select(
        *group_cols, "n", "positives", "accuracy", "auc"
    )


def model_save_and_serve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the three classifiers, then reload them to score the feed."""
    models_dir = new_scratch_path(spark, "models")
    serving.train_and_save(read_table(spark, sf_dir, "trips"), models_dir)
    return serving.score_with_saved_models(
        read_table(spark, sf_dir, "trip_feed"), models_dir
    )


def daily_batch_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the feed in daily batches, write date-partitioned tables, and summarise them."""
    models = read_table(spark, sf_dir, "linear_models")
    scores = DailyScores(spark, new_scratch_path(spark, "daily-scores"))
    scores.catch_up(read_table(spark, sf_dir, "trip_feed"), models)
    return scores.summary(models)


def model_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate a retrained model against the stored models on new trips, and promote the best."""
    tables = (
        read_table(spark, sf_dir, name)
        for name in ("trips", "trip_feed", "linear_models")
    )
    return promotion.promote_best_model(*tables, new_scratch_path(spark, "promotion"))


def _load_test_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_examples_for_split(spark, sf_dir, TEST)
