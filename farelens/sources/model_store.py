"""File-based store for fitted models. A save is committed by writing its manifest last."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession

from farelens.runtime import run_concurrently, create_local_dataframe
from farelens.sources.folders import new_attempt_id, marking_writer, subfolders

_MANIFEST_SCHEMA = "name string, subfolder string, features array<string>"


class SavedModel(NamedTuple):
    """A fitted model and the ordered feature columns it was trained on."""

    fitted: PipelineModel
    features: list[str]


def save_model(
    spark: SparkSession,
    folder: str,
    name: str,
    model: PipelineModel,
    features: Sequence[str],
) -> None:
    """Save a model to a new subfolder, isolating it from partial output of interrupted saves."""
    subfolder = f"model-{new_attempt_id()}"
    model.save(f"{folder}/{subfolder}/model")
    manifest = {"name": name, "subfolder": subfolder, "features": list(features)}
    marking_writer(create_local_dataframe(spark, [manifest], _MANIFEST_SCHEMA)).json(
        f"{folder}/{subfolder}/manifest"
    )


def list_saved_model_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of all committed models."""
    return set(_read_manifests(spark, folder))


def load_models(spark: SparkSession, folder: str) -> dict[str, SavedModel]:
    """Load all committed models, keyed by name. Raise ``FileNotFoundError`` if there are none."""
    manifests = _read_manifests(spark, folder)
    if not manifests:
        raise FileNotFoundError(f"There is no completely saved model in {folder}.")

    def load_model(manifest: Row) -> SavedModel:
        model = PipelineModel.load(f"{folder}/{manifest.subfolder}/model")
        return SavedModel(model, manifest.features)

    models = run_concurrently(
        spark, [partial(load_model, manifest) for manifest in manifests.values()]
    )
    return dict(zip(manifests, models))


def _read_manifests(spark: SparkSession, folder: str) -> dict[str, Row]:
    committed_dirs = list(subfolders(spark, folder, holding="manifest/_SUCCESS"))
    if not committed_dirs:
        return {}
    paths = [f"{folder}/{subfolder}/manifest" for subfolder in committed_dirs]
    manifests = spark.read.schema(_MANIFEST_SCHEMA).json(paths).collect()
    return {manifest.name: manifest for manifest in sorted(manifests)}
