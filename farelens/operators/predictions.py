"""Flatten classifier output into the schema that the metrics expect, and inspect predictions."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from farelens.functions.numeric import is_binary, is_finite
from farelens.functions.scores import positive_class_value
from farelens.operators.features import WEIGHT_COL, deduplicate_with_weights, row_weight
from farelens.runtime import broadcast_if_small, checkpoint


def flatten_scores(predictions: DataFrame, raw: str = "raw_prediction") -> DataFrame:
    """Extract the positive-class values from per-class arrays or ML vectors.

    The result has ``margin``, ``probability`` (null for models without one) and ``score``: the
    probability if the row has that array, otherwise the margin. ``source`` records which was used.
    """
    margins = _as_class_array(predictions, raw)
    probabilities = _as_class_array(predictions, "probability")
    return predictions.withColumns(
        {
            "margin": positive_class_value(margins),
            "probability": positive_class_value(probabilities),
            "score": positive_class_value(F.coalesce(probabilities, margins)),
            "source": F.when(probabilities.isNull(), "raw_prediction").otherwise(
                "probability"
            ),
        }
    ).drop(raw)


def materialize_weighted_scores(scored: DataFrame) -> DataFrame:
    """Checkpoint a prediction log as deduplicated, weighted rows so metrics can share one scan."""
    prediction_cols = ("model", "label", "prediction", "margin", "score")
    return checkpoint(
        deduplicate_with_weights(
            scored.select(*prediction_cols, row_weight(scored).alias(WEIGHT_COL))
        )
    )


def is_rankable(score_col: str = "margin") -> Column:
    """Check whether a row is valid for ranking metrics such as AUC."""
    return is_binary("label") & is_finite(score_col)


def is_classified() -> Column:
    """Check whether a row is valid for count-based metrics such as accuracy."""
    return is_binary("label") & is_binary("prediction")


def is_evaluable() -> Column:
    """Check whether a row is valid for both ranking and count-based metrics."""
    return is_classified() & is_finite("margin")


def worst_errors(
    scored: DataFrame, trips: DataFrame, detail_cols: Sequence[str], limit: int = 100
) -> DataFrame:
    """Return each model's most confident false positives and negatives, with trip ``detail_cols``.

    Spark applies the rank limit within each task before the shuffle, so no single partition
    receives all of a model's errors. Duplicate predictions are counted once.
    """
    error_kind = F.expr("""CASE WHEN label = 0 AND margin > 0 THEN 'false_positive'
                          WHEN label = 1 AND margin <= 0 THEN 'false_negative' END""")
    errors = (
        scored.filter(is_finite("margin") & error_kind.isNotNull())
        .select("model", error_kind.alias("error_kind"), "trip_id", "margin")
        .distinct()
    )
    confidence_window = Window.partitionBy("model", "error_kind").orderBy(
        F.abs("margin").desc(), "trip_id"
    )
    ranked = errors.withColumn("error_rank", F.row_number().over(confidence_window))
    top_errors = broadcast_if_small(ranked.filter(F.col("error_rank") <= limit))

    # An outer join cannot broadcast its preserved side, so filter the trips with a semi join first.
    error_trips = trips.select("trip_id", *detail_cols).join(
        top_errors, "trip_id", "left_semi"
    )
    return top_errors.join(broadcast_if_small(error_trips), "trip_id", "left").select(
        "model", "error_kind", "error_rank", "trip_id", "margin", *detail_cols
    )


def _as_class_array(predictions: DataFrame, col_name: str) -> Column:
    if col_name not in predictions.columns:
        return F.lit(None).cast("array<double>")
    if isinstance(predictions.schema[col_name].dataType, ArrayType):
        return F.col(col_name)
    return vector_to_array(F.col(col_name))
