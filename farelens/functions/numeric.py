"""Numeric column expressions that safely handle null, NaN and extreme values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def is_binary(col_name: str) -> Column:
    """Check whether the column value is 0 or 1."""
    return F.col(col_name).isin(0, 1)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` in a numerically stable form that avoids overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the negative log likelihood of a 0/1 label from the positive-class log odds."""
    return softplus((1 - 2 * label) * log_odds)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the mean of ``value`` with ``weight`` as the frequency weight."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def sum_weights_where(condition: Column, weight: Column | int = 1) -> Column:
    """Aggregate function: sum the weights of rows matching ``condition``; 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))
