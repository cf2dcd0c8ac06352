"""Classifier diagnostics: coefficients, convergence and feature importance."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.numeric import log_loss, weighted_mean
from farelens.functions.scores import linear_margin, predicted_class
from farelens.functions.trips import FEATURE_WEIGHTS, FEATURES
from farelens.learning.classifiers import logistic_regression
from farelens.learning.experiments import aggregate_examples
from farelens.learning.training import TrainingSet, fit
from farelens.operators.confusion import CELLS, cell_counts
from farelens.operators.features import WEIGHT_COL
from farelens.operators.splits import TEST, TRAIN, side
from farelens.operators.stored_models import cross_join_models
from farelens.runtime import run_concurrently, create_local_dataframe
from farelens.sources.tables import SCHEMAS

COEFFICIENT_COLUMNS = ("intercept", *FEATURE_WEIGHTS)
_COEFFICIENTS_SCHEMA = ", ".join(f"{name} double" for name in COEFFICIENT_COLUMNS)


def fit_linear_coefficients(
    estimator: Estimator, train_set: TrainingSet, features: Sequence[str] = FEATURES
) -> dict[str, float]:
    """Fit a linear classifier and return its intercept and unscaled coefficients.

    Features omitted from ``features`` get a coefficient of 0.
    """
    model = fit(estimator, train_set, features).classifier
    coefs = dict(zip(features, model.coefficients.toArray().tolist()))
    return dict(
        zip(
            COEFFICIENT_COLUMNS,
            [model.intercept, *(coefs.get(name, 0.0) for name in FEATURES)],
        )
    )


def coefficients(estimator: Estimator, train_set: TrainingSet) -> DataFrame:
    """Return a linear classifier's ``coefficient`` per ``term``; empty if a class is missing."""
    values = (
        fit_linear_coefficients(estimator, train_set).values()
        if train_set.has_both_labels
        else []
    )
    terms = ("intercept", *FEATURES)
    records = (
        {"term": term, "coefficient": value} for term, value in zip(terms, values)
    )
    return create_local_dataframe(
        train_set.rows.sparkSession, records, "term string, coefficient double"
    )


def fit_linear_models_table(
    estimators: Mapping[str, Estimator], train_set: TrainingSet
) -> DataFrame:
    """Fit linear classifiers and return the model table used by daily and live scoring.

    The result is empty if either class is missing.
    """

    def fit_model_record(name: str) -> dict:
        kind = "logistic" if isinstance(estimators[name], LogisticRegression) else "svm"
        return {
            "model": name,
            "kind": kind,
            **fit_linear_coefficients(estimators[name], train_set),
        }

    spark = train_set.rows.sparkSession
    names = estimators if train_set.has_both_labels else ()
    records = run_concurrently(
        spark, [partial(fit_model_record, name) for name in names]
    )
    return create_local_dataframe(spark, records, SCHEMAS["linear_models"])


def loss_by_iteration(
    estimator: LogisticRegression, train_set: TrainingSet
) -> DataFrame:
    """Return the training ``loss`` per ``iteration``. Iteration 0 is the intercept-only model."""
    losses = []
    if train_set.has_both_labels:
        losses = fit(estimator, train_set).classifier.summary.objectiveHistory
    records = (
        {"iteration": iteration, "loss": loss} for iteration, loss in enumerate(losses)
    )
    return create_local_dataframe(
        train_set.rows.sparkSession, records, "iteration int, loss double"
    )


def feature_importance(gbt: GBTClassifier, train_set: TrainingSet) -> DataFrame:
    """Return normalised impurity-based feature importances; all 0 if the trees have no splits."""
    importances = [0.0] * len(FEATURES)
    if train_set.has_both_labels:
        importances = (
            fit(gbt, train_set).classifier.featureImportances.toArray().tolist()
        )
    records = (
        {"feature": name, "importance": value}
        for name, value in zip(FEATURES, importances)
    )
    return create_local_dataframe(
        train_set.rows.sparkSession, records, "feature string, importance double"
    )


def class_weighted_logistic(examples: DataFrame) -> DataFrame:
    """Return the coefficients and test confusion matrix of a class-balanced logistic regression.

    The result is empty if either class is missing from the training split.
    """
    weighted_df = aggregate_examples(examples, "split")
    train_set = TrainingSet.of(side(weighted_df, TRAIN))
    records = []
    if train_set.has_both_labels:
        pos_weight = train_set.negatives / train_set.positives
        weight = F.col(WEIGHT_COL) * F.when(F.col("label") == 1, pos_weight).otherwise(
            1.0
        )
        balanced_set = replace(
            train_set, rows=train_set.rows.withColumn(WEIGHT_COL, weight)
        )
        coefs = fit_linear_coefficients(logistic_regression(), balanced_set)

        test_df = side(weighted_df, TEST).withColumns(
            {name: F.lit(value) for name, value in coefs.items()}
        )
        predictions_df = test_df.withColumn(
            "prediction", predicted_class(linear_margin())
        )
        confusion_counts = predictions_df.agg(*cell_counts(F.col(WEIGHT_COL))).first()
        records.append(
            {**coefs, "test_rows": sum(confusion_counts), **confusion_counts.asDict()}
        )
    counts_schema = ", ".join(f"{name} bigint" for name in ("test_rows", *CELLS))
    return create_local_dataframe(
        examples.sparkSession, records, f"{_COEFFICIENTS_SCHEMA}, {counts_schema}"
    )


def feature_ablation(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on all features, and again with each feature left out.

    Return each variant's coefficients and mean train and test log loss. The result is empty if
    either class is missing from the training split.
    """
    spark = examples.sparkSession
    weighted_df = aggregate_examples(examples, "split")
    train_set = TrainingSet.of(side(weighted_df, TRAIN))

    def fit_without(left_out: str) -> dict:
        features = [name for name in FEATURES if name != left_out]
        return {
            "left_out": left_out,
            **fit_linear_coefficients(logistic_regression(), train_set, features),
        }

    variants = ("none", *FEATURES) if train_set.has_both_labels else ()
    records = run_concurrently(spark, [partial(fit_without, name) for name in variants])
    models_df = create_local_dataframe(
        spark, records, f"left_out string, {_COEFFICIENTS_SCHEMA}"
    )

    loss_df = cross_join_models(weighted_df, models_df).withColumn(
        "loss", log_loss(linear_margin(), F.col("label"))
    )
    return loss_df.groupBy(*models_df.columns).agg(
        *(
            weighted_mean(
                F.col("loss"), F.expr(f"if(split = '{split}', weight, 0)")
            ).alias(f"{split}_loss")
            for split in (TRAIN, TEST)
        )
    )
