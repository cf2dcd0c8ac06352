"""Column expressions for margins, probabilities and predicted classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.trips import FEATURE_WEIGHTS, FEATURES


def positive_class_value(class_values: Column) -> Column:
    """Return the positive-class value: the array's second element, or its only element."""
    return F.get(class_values, F.when(F.size(class_values) > 1, 1).otherwise(0))


def linear_margin(
    feature_cols: Sequence[str] = FEATURES, weight_cols: Sequence[str] = FEATURE_WEIGHTS
) -> Column:
    """Compute ``intercept`` plus the dot product of the feature and weight columns."""
    terms = (
        F.col(feature) * F.col(weight)
        for feature, weight in zip(feature_cols, weight_cols)
    )
    return sum(terms, F.col("intercept"))


def predicted_class(margin: Column) -> Column:
    """Return 1 for a positive margin, null for a null margin, and 0 otherwise."""
    return (margin > 0).cast("int")
