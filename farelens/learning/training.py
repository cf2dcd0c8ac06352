"""Training and scoring for any MLlib binary classifier.

MLlib scans its input dozens or hundreds of times, so the trips are deduplicated once into
weighted examples and the solvers iterate over those. The loss is unchanged, but the cost of
each pass scales with the number of distinct examples rather than the number of trips.
"""

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.trips import FEATURES
from farelens.operators.features import (
    VECTOR_COL,
    WEIGHT_COL,
    label_counts,
    deduplicate_with_weights,
    row_weight,
)
from farelens.operators.predictions import flatten_scores
from farelens.runtime import checkpoint

log = logging.getLogger(__name__)

# Below this partition size, task startup overhead outweighs the extra parallelism.
ROWS_PER_TASK = 100_000

# Limits for expanding weighted examples back into trips: maximum trips per chunk and per task.
TRIPS_PER_PIECE = 10_000
TRIPS_PER_TASK = 2_000_000

# Maximum distinct rows per distance bin: passenger flags * hours * days of the week * labels.
_CELLS_PER_BIN = 2 * 24 * 7 * 2

_OUTPUTS = ("rawPrediction", "probability", "prediction")

# For other models, such as random forests and neural networks, class 1's raw prediction alone
# does not rank rows. Their margin is ``probability - 0.5`` when a probability is available.
_RAW_OUTPUT_IS_MARGIN = (
    LogisticRegressionModel,
    GBTClassificationModel,
    SQLTransformer,
)


@dataclass(frozen=True)
class TrainingSet:
    """Deduplicated, weighted examples, checkpointed for reuse across fits."""

    rows: DataFrame
    positives: int
    negatives: int

    @classmethod
    def of(cls, examples: DataFrame) -> Self:
        """Build a training set in one scan, using only the feature, label and weight columns."""
        weighted_df = examples.select(
            *FEATURES, "label", row_weight(examples).alias(WEIGHT_COL)
        )
        deduped_df = checkpoint(deduplicate_with_weights(weighted_df))
        num_rows, positives, negatives = deduped_df.agg(
            F.count("*"), *label_counts(deduped_df)
        ).first()
        return cls(
            deduped_df.coalesce(_num_partitions_for(num_rows)), positives, negatives
        )

    @property
    def size(self) -> int:
        """The number of trips before deduplication."""
        return self.positives + self.negatives

    @property
    def has_both_labels(self) -> bool:
        """Whether both positive and negative examples are present."""
        return self.positives > 0 and self.negatives > 0


class FitResult(NamedTuple):
    """A fitted pipeline that accepts raw feature columns, and its training time in seconds."""

    model: PipelineModel
    seconds: float

    @property
    def classifier(self) -> Transformer:
        """The fitted classifier, which is the last pipeline stage."""
        return self.model.stages[-1]


def fit(
    estimator: Estimator, train_set: TrainingSet, features: Sequence[str] = FEATURES
) -> FitResult:
    """Fit a classifier, or a pipeline that reads ``features`` and ``label`` and ends in one.

    If either class is missing, return a constant model that predicts the observed class.
    """
    start_time = time.perf_counter()
    if not train_set.has_both_labels:
        log.warning("Training lacks a label, so the model predicts a constant.")
        stages = [_assembler(features), _constant_classifier(train_set.positives > 0)]
    elif not _supports_frequency_weights(estimator):
        stages = _fit_stages(estimator, _expand_weighted_rows(train_set), features)
    elif isinstance(estimator, GBTClassifier):
        stages = _fit_on_binned_distance(estimator, train_set, features)
    else:
        stages = _fit_stages(estimator, train_set.rows, features)
    return FitResult(PipelineModel(stages), time.perf_counter() - start_time)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score feature rows, adding ``margin``, ``probability``, ``score`` and ``prediction``."""
    scored_df = flatten_scores(model.transform(rows), raw="rawPrediction")
    if not isinstance(model.stages[-1], _RAW_OUTPUT_IS_MARGIN):
        scored_df = scored_df.withColumn(
            "margin", F.expr("nvl(probability - 0.5D, margin)")
        )
    prediction = F.expr("int(prediction) AS prediction")
    return scored_df.select(*rows.columns, "margin", "probability", "score", prediction)


def _supports_frequency_weights(estimator: Estimator) -> bool:
    """Return whether the estimator treats a weight of n as n identical rows.

    This is false for estimators that sample or count rows, even if they accept a weight column.
    """
    if isinstance(estimator, GBTClassifier):
        return (
            estimator.getSubsamplingRate() == 1
            and estimator.getMinInstancesPerNode() == 1
        )
    return isinstance(estimator, (LogisticRegression, LinearSVC))


def _fit_stages(
    estimator: Estimator, rows: DataFrame, input_cols: Sequence[str]
) -> list[Transformer]:
    column_params = {f"{name}Col": name for name in (VECTOR_COL, "label", *_OUTPUTS)}
    if WEIGHT_COL in rows.columns:
        column_params["weightCol"] = WEIGHT_COL
    param_map = {
        estimator.getParam(name): value
        for name, value in column_params.items()
        if estimator.hasParam(name)
    }
    assembler = _assembler(input_cols)
    return [assembler, estimator.copy(param_map).fit(assembler.transform(rows))]


def _fit_on_binned_distance(
    gbt: GBTClassifier, train_set: TrainingSet, features: Sequence[str]
) -> list[Transformer]:
    """Bin ``trip_distance``, deduplicate the binned examples and fit the boosted trees.

    Trees only split between bins, so examples in the same bins can be merged. With 32 bins that
    leaves at most 21,504 rows for any number of trips. Bin edges come from a histogram at
    0.01-mile resolution, whose size is bounded by the valid distance range.
    """
    num_bins = gbt.getMaxBins()
    quantiles = [i / num_bins for i in range(1, num_bins)]
    edges_df = train_set.rows.agg(
        F.percentile(F.round("trip_distance", 2), quantiles, F.col(WEIGHT_COL))
    )
    bin_sql = " + ".join(
        f"int(trip_distance > {edge!r}D)" for edge in sorted(set(edges_df.first()[0]))
    )
    # A Bucketizer would mark the bins as categorical, and the trees would ignore their order.
    binner = SQLTransformer(
        statement=f"SELECT *, {bin_sql} AS distance_bin FROM __THIS__"
    )

    binned_df = deduplicate_with_weights(
        binner.transform(train_set.rows).drop("trip_distance")
    )
    # Floating-point rounding breaks ties between splits, so determinism needs a fixed row order.
    max_rows = num_bins * _CELLS_PER_BIN
    partitioned_df = binned_df.repartition(
        _num_partitions_for(max_rows), "distance_bin"
    )
    sorted_df = checkpoint(partitioned_df.sortWithinPartitions(*binned_df.columns))
    input_cols = [
        "distance_bin" if name == "trip_distance" else name for name in features
    ]
    # Above max(10,000, maxBins ** 2) rows MLlib draws split candidates from a sample, which
    # misrepresents weighted rows and can leave a feature with no candidates. The data is already
    # binned, so raising maxBins adds no splits; it only prevents the sampling.
    unsampled_gbt = gbt.copy({gbt.maxBins: max(num_bins, math.isqrt(max_rows) + 1)})
    return [binner, *_fit_stages(unsampled_gbt, sorted_df, input_cols)]


def _expand_weighted_rows(train_set: TrainingSet) -> DataFrame:
    """Explode weighted examples into one row per trip.

    High-weight examples are first split into chunks and repartitioned to avoid skew.
    """
    parallelism = train_set.rows.sparkSession.sparkContext.defaultParallelism
    min_partitions, max_partitions = (
        math.ceil(train_set.size / n) for n in (TRIPS_PER_TASK, TRIPS_PER_PIECE)
    )
    offsets_sql = f"explode(sequence(0L, weight - 1, {TRIPS_PER_PIECE}L)) AS start"
    copies_sql = (
        f"explode(sequence(1L, least({TRIPS_PER_PIECE}L, weight - start))) AS copy_no"
    )
    chunks_df = train_set.rows.selectExpr("*", offsets_sql)
    partitioned_df = chunks_df.repartition(
        max(min_partitions, min(parallelism, max_partitions)), *chunks_df.columns
    )
    return partitioned_df.selectExpr(*FEATURES, "label", copies_sql)


def _assembler(input_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(input_cols), outputCol=VECTOR_COL)


def _constant_classifier(high_fare: bool) -> SQLTransformer:
    margin = 20 if high_fare else -20
    return SQLTransformer(
        statement=f"""SELECT *, array({margin}D) AS rawPrediction, {high_fare:d}D AS prediction,
                          array({high_fare:d}D) AS probability FROM __THIS__"""
    )


def _num_partitions_for(rows: int) -> int:
    return max(1, math.ceil(rows / ROWS_PER_TASK))
