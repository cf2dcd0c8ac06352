"""Train and save models, then load them in a separate run to score new trips."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.trips import FEATURES
from farelens.learning.classifiers import standard_classifiers
from farelens.learning.training import TrainingSet, fit, predict
from farelens.operators.features import build_examples, extract_scorable_features
from farelens.runtime import run_concurrently, union_all
from farelens.sources.model_store import load_models, save_model, list_saved_model_names

log = logging.getLogger(__name__)


def train_and_save(
    trips: DataFrame,
    models_folder: str,
    classifiers: Mapping[str, Estimator] | None = None,
) -> list[str]:
    """Train classifiers missing from ``models_folder`` on all valid trips and return their names.

    Each model is saved as soon as it is fitted, so an interrupted run resumes with the rest.
    """
    spark, classifiers = trips.sparkSession, classifiers or standard_classifiers()
    saved_names = list_saved_model_names(spark, models_folder)
    missing_names = [name for name in classifiers if name not in saved_names]
    if not missing_names:
        return []
    train_set = TrainingSet.of(build_examples(trips))

    def fit_and_save(name: str) -> None:
        save_model(
            spark,
            models_folder,
            name,
            fit(classifiers[name], train_set).model,
            FEATURES,
        )
        log.info("Saved %s, fitted to %d trips.", name, train_set.size)

    run_concurrently(spark, [partial(fit_and_save, name) for name in missing_names])
    return missing_names


def score_with_saved_models(
    messages: DataFrame,
    models_folder: str,
    key: Sequence[str] = ("message_id", "trip_id"),
) -> DataFrame:
    """Return each saved model's ``margin`` and ``prediction`` per distinct scorable message."""
    models = load_models(messages.sparkSession, models_folder)
    features_df = extract_scorable_features(messages, key).distinct()
    return union_all(
        predict(
            saved_model.fitted, features_df.select(*key, *saved_model.features)
        ).select(F.lit(name).alias("model"), *key, "margin", "prediction")
        for name, saved_model in models.items()
    )
