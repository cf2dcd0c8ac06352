"""Input loaders shared by multiple queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from farelens.operators.features import build_examples
from farelens.operators.predictions import flatten_scores
from farelens.operators.splits import TRIP_KEY, train_test_split
from farelens.runtime import new_scratch_path
from farelens.sources.tables import read_table
from farelens.sources.trip_files import restore_uploads


def load_trip_examples(
    spark: SparkSession, sf_dir: str, *keep: Column | str
) -> DataFrame:
    """Load the ``keep`` columns, features and label for every valid row of ``trips``."""
    return build_examples(read_table(spark, sf_dir, "trips"), keep)


def load_examples_with_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the trip examples with ``trip_id`` and an 80/20 train/test ``split`` column."""
    return load_trip_examples(spark, sf_dir, "trip_id", train_test_split())


def load_examples_for_split(
    spark: SparkSession, sf_dir: str, split_name: str, *keep: str
) -> DataFrame:
    """Load the training or test examples with ``trip_id``, filtering by split before parsing."""
    trips = read_table(spark, sf_dir, "trips").filter(train_test_split() == split_name)
    return build_examples(trips, [*TRIP_KEY, *keep])


def logged_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load ``prediction_log`` and flatten it to the schema the metric operators expect."""
    return flatten_scores(read_table(spark, sf_dir, "prediction_log"))


def create_upload_folder(spark: SparkSession, sf_dir: str) -> str:
    """Restore the uploads archived in ``trip_lines`` as CSVs in a new folder and return its path."""
    folder = new_scratch_path(spark, "uploads")
    restore_uploads(read_table(spark, sf_dir, "trip_lines"), folder)
    return folder
