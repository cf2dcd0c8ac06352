"""Queries that fit models to the trips."""

from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.trips import pickup_date, zone_columns
from farelens.jobs import comparison
from farelens.learning import (
    classifiers,
    experiments,
    fares,
    grouped,
    inspection,
    training,
    tuning,
)
from farelens.operators.confusion import CELLS
from farelens.operators.revenue import forecast_revenue
from farelens.operators.splits import TEST, TRAIN, train_validation_test_split
from farelens.plans.inputs import (
    load_examples_for_split,
    load_examples_with_split,
    load_trip_examples,
    create_upload_folder,
)
from farelens.runtime import new_scratch_path
from farelens.sources.tables import read_table


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the three models' test metrics and training times on the uploaded files."""
    input_path = create_upload_folder(spark, sf_dir)
    results_dir = new_scratch_path(spark, "comparison")
    results = comparison.compare_on_files(spark, input_path, results_dir).table
    return results.select(
        "model", "auc", "accuracy", "training_time", "train_rows", "test_rows"
    )


def trained_confusion_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the models on the trips table and return their test confusion matrices."""
    trips = read_table(spark, sf_dir, "trips")
    results = comparison.compare_on_trips(
        trips, new_scratch_path(spark, "comparison")
    ).table
    return results.select("model", "positives", "negatives", *CELLS, "auc", "accuracy")


def train_and_evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a logistic regression and return its split sizes, test metrics and training time."""
    name = classifiers.LOGISTIC
    estimator = classifiers.logistic_regression()
    run = experiments.train_and_evaluate(
        name, estimator, load_examples_with_split(spark, sf_dir)
    )
    size_cols = ["train_rows", "test_rows", F.col("positives").alias("test_positives")]
    return experiments.summarise_runs([run]).select(
        "model", *size_cols, "auc", "accuracy", "training_time"
    )


def logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the logistic high-fare classifier and return its coefficients."""
    return inspection.coefficients(
        classifiers.logistic_regression(), _load_training_set(spark, sf_dir)
    )


def linear_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the linear support vector classifier and return its coefficients."""
    return inspection.coefficients(
        classifiers.linear_svm(), _load_training_set(spark, sf_dir)
    )


def refitted_linear_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit both linear classifiers on all valid trips and return new ``linear_models`` rows."""
    estimators = {
        classifiers.LOGISTIC: classifiers.logistic_regression(),
        classifiers.SVM: classifiers.linear_svm(),
    }
    training_set = training.TrainingSet.of(load_trip_examples(spark, sf_dir))
    return inspection.fit_linear_models_table(estimators, training_set)


def logistic_convergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the logistic regression's training loss per iteration."""
    estimator = classifiers.logistic_regression()
    return inspection.loss_by_iteration(estimator, _load_training_set(spark, sf_dir))


def tree_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return their feature importances."""
    return inspection.feature_importance(
        classifiers.boosted_trees(), _load_training_set(spark, sf_dir)
    )


def predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression and score the test set."""
    predictions = _score_test_trips(spark, sf_dir, classifiers.logistic_regression())
    return predictions.select("trip_id", "label", "score", "prediction")


def gradient_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and score the test set."""
    predictions = _score_test_trips(spark, sf_dir, classifiers.boosted_trees())
    return predictions.select("trip_id", "label", "margin", "probability", "prediction")


def neural_net_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a neural network and score the test set."""
    predictions = _score_test_trips(spark, sf_dir, classifiers.build_neural_network())
    return predictions.select("trip_id", "label", "probability", "prediction")


def class_weighted_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and evaluate a logistic model with balanced class weights, as high fares are rare."""
    return inspection.class_weighted_logistic(load_examples_with_split(spark, sf_dir))


def feature_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's contribution by refitting the logistic model without it."""
    return inspection.feature_ablation(load_examples_with_split(spark, sf_dir))


def cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the three classifiers and return per-fold metrics."""
    examples = load_trip_examples(spark, sf_dir, "trip_id")
    results = experiments.cross_validate(classifiers.standard_classifiers(), examples)
    return results.select("model", "fold", "train_rows", "test_rows", "auc", "accuracy")


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate and time the three classifiers fitted on 10%, 30% and 100% of the training set."""
    examples = load_trip_examples(spark, sf_dir, "trip_id")
    results = experiments.learning_curve(classifiers.standard_classifiers(), examples)
    size_cols = ["train_pct", "train_rows", "test_rows"]
    return results.select("model", *size_cols, "auc", "accuracy", "training_time")


def grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return validation results for six boosted-tree configurations and test AUC for the best."""
    return tuning.grid_search(
        load_trip_examples(spark, sf_dir, train_validation_test_split())
    ).trials


def bayesian_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each classifier's Bayesian search trials and the test AUC of its best trial."""
    examples = load_trip_examples(spark, sf_dir, train_validation_test_split())
    return tuning.bayesian_search(examples).trials


def rolling_retrain_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a logistic regression on each week, training it on the preceding 28 days."""
    return grouped.backtest_weekly_retraining(
        load_trip_examples(spark, sf_dir, pickup_date())
    )


def zone_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression for each 0.05-degree pickup zone."""
    return grouped.zone_models(
        load_trip_examples(spark, sf_dir, *zone_columns(cells_per_degree=20))
    )


def fare_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual and estimated test fares, or no rows if the training set is empty."""
    train, test = (
        load_examples_for_split(spark, sf_dir, name, "fare_amount")
        for name in (TRAIN, TEST)
    )
    model = fares.fit_fare_model(train)
    predictions = (
        model.transform(test)
        if model
        else test.limit(0).selectExpr("*", "0D AS estimate")
    )
    return predictions.select("trip_id", "fare_amount", "estimate")


def revenue_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each taxi's forecast and actual revenue for the seven days from 25 March 2013."""
    return forecast_revenue(read_table(spark, sf_dir, "trips"), date(2013, 3, 25))


def _load_training_set(spark: SparkSession, sf_dir: str) -> training.TrainingSet:
    return training.TrainingSet.of(load_examples_for_split(spark, sf_dir, TRAIN))


def _score_test_trips(
    spark: SparkSession, sf_dir: str, estimator: Estimator
) -> DataFrame:
    fit_result = training.fit(estimator, _load_training_set(spark, sf_dir))
    return training.predict(
        fit_result.model, load_examples_for_split(spark, sf_dir, TEST)
    )
