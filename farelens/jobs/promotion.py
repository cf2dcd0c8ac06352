"""Select the production model by comparing a retrained model with stored models on new trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.trips import FEATURES
from farelens.learning.classifiers import logistic_regression
from farelens.learning.experiments import aggregate_examples
from farelens.learning.inspection import COEFFICIENT_COLUMNS, fit_linear_models_table
from farelens.learning.training import TrainingSet
from farelens.operators.auc import evaluate
from farelens.operators.features import build_examples_or_nulls
from farelens.operators.stored_models import predict_linear
from farelens.runtime import checkpoint, union_all
from farelens.sources.batch_table import BatchTable
from farelens.sources.tables import SCHEMAS
from farelens.sources.trip_versions import VERSION_COLUMNS

RETRAINED = "retrained"


def promote_best_model(
    trips: DataFrame, feed: DataFrame, stored_models: DataFrame, folder: str
) -> DataFrame:
    """Publish the linear model with the best AUC on new trips and return one row per candidate.

    Uses the latest version of each trip. A new logistic regression model (flagged ``fresh``) is
    trained on those in ``trips``, provided both classes are present. Trips found only in the feed
    form the holdout set for all models. Ties are broken in favour of stored models, then by model
    name. Nothing is published if no model has an AUC.
    """
    examples = aggregate_examples(_get_latest_examples(trips, feed), "loaded")
    train_set = TrainingSet.of(examples.filter("loaded"))
    holdout_df = examples.filter("NOT loaded")
    retrained = fit_linear_models_table({RETRAINED: logistic_regression()}, train_set)
    candidates = union_all(
        [
            stored_models.selectExpr("*", "false AS fresh"),
            retrained.selectExpr(
                "*", "true AS fresh", f"{train_set.size}L AS train_rows"
            ),
        ]
    ).withColumn("entry", F.expr("concat(int(fresh), model)"))

    # Stored and retrained models may share a name, so use entry as the join key and tie-breaker.
    predictions = predict_linear(
        holdout_df, candidates.withColumn("model", F.col("entry"))
    )
    metrics = evaluate(predictions).selectExpr("model AS entry", "n", "auc", "accuracy")
    df = checkpoint(candidates.join(metrics, "entry", "left"))
    (best_entry,) = (
        df.filter("auc IS NOT NULL")
        .selectExpr("min(struct(-auc, entry)).entry")
        .first()
    )
    result = df.withColumn("promoted", F.col("entry").eqNullSafe(best_entry))
    if best_entry is not None:
        published = _published_models_table(trips.sparkSession, folder)
        published.replace(
            result.filter("promoted").coalesce(1), published.next_number()
        )
    summary_exprs = (
        "train_rows",
        "nvl(n, 0) AS test_rows",
        "auc",
        "accuracy",
        "promoted",
    )
    return result.selectExpr("model", "fresh", *COEFFICIENT_COLUMNS, *summary_exprs)


def load_published_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest fully published model as a ``linear_models`` table; empty if none exists."""
    return _published_models_table(spark, folder).read()


def _get_latest_examples(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each trip's latest version, if valid. ``loaded`` is false for feed-only trips."""
    versions = union_all(
        [
            build_examples_or_nulls(trips, ["trip_id"]),
            build_examples_or_nulls(feed, ["trip_id", *VERSION_COLUMNS]),
        ]
    )
    latest_df = versions.groupBy("trip_id").agg(
        F.max(F.struct(*VERSION_COLUMNS, *FEATURES, "label")).alias("newest"),
        F.expr("bool_or(message_id IS NULL) AS loaded"),
    )
    return latest_df.select("loaded", "newest.*").filter("label IS NOT NULL")


def _published_models_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/published_models", SCHEMAS["linear_models"])
