"""MLlib estimators for the classifiers being compared. Keyword arguments override the defaults."""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler

from farelens.functions.hashing import SEED
from farelens.functions.trips import FEATURES
from farelens.operators.features import VECTOR_COL

LOGISTIC = "Logistic Regression"
SVM = "Support Vector Machine"
BOOSTED_TREES = "Gradient Boosting Trees"


def logistic_regression(**settings) -> LogisticRegression:
    """Build an unregularised logistic regression with an intercept."""
    return LogisticRegression(maxIter=100, regParam=0.0).setParams(**settings)


def linear_svm(**settings) -> LinearSVC:
    """Build an unregularised linear support vector machine with an intercept."""
    return LinearSVC(maxIter=100, regParam=0.0, tol=1e-6).setParams(**settings)


def boosted_trees(**settings) -> GBTClassifier:
    """Build a gradient-boosted classifier with 20 trees and logistic loss."""
    gbt = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32, seed=SEED)
    return gbt.setParams(**settings)


def build_neural_network(hidden_units: int = 6, **settings) -> Pipeline:
    """Build a pipeline that standardises the features and fits an MLP with one hidden layer."""
    scaler = StandardScaler(inputCol=VECTOR_COL, outputCol="scaled", withMean=True)
    mlp = MultilayerPerceptronClassifier(
        featuresCol="scaled",
        layers=[len(FEATURES), hidden_units, 2],
        maxIter=100,
        blockSize=1024,
        seed=SEED,
    )
    return Pipeline(stages=[scaler, mlp.setParams(**settings)])


def standard_classifiers() -> dict[str, Estimator]:
    """Return the three default classifiers keyed by name, in tie-breaking order."""
    return {
        LOGISTIC: logistic_regression(),
        SVM: linear_svm(),
        BOOSTED_TREES: boosted_trees(),
    }
