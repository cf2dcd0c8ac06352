"""Queries that load, clean, describe and split trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.jobs import preparation
from farelens.jobs.feature_store import FeatureStore
from farelens.operators import cleaning, features, splits
from farelens.plans.inputs import (
    load_examples_with_split,
    load_trip_examples,
    create_upload_folder,
)
from farelens.runtime import new_scratch_path, union_all
from farelens.sources.tables import read_table
from farelens.sources.trip_files import read_trips


def trips_csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each non-blank uploaded line into 17 fields; unparseable values become null."""
    return read_trips(spark, create_upload_folder(spark, sf_dir))


def csv_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count blank lines, malformed lines and valid trips per uploaded file."""
    return cleaning.file_audit(read_table(spark, sf_dir, "trip_lines"))


def feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four features and the label of each valid trip in the uploaded files."""
    return preparation.load_examples(spark, create_upload_folder(spark, sf_dir)).rows


def train_test_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the uploaded trips as training and test feature vectors with their split keys."""
    datasets = preparation.load_train_test_sets(
        spark, create_upload_folder(spark, sf_dir), splits.FILE_KEY
    )
    columns = [*splits.FILE_KEY, *features.vector_elements(), "label"]
    return union_all(
        df.select(*columns, F.lit(name).alias("split"))
        for name, df in ((splits.TRAIN, datasets.train), (splits.TEST, datasets.test))
    )


def clean_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trips with an in-range distance and fare and a parseable pickup time."""
    return cleaning.clean_trips(read_table(spark, sf_dir, "trips"))


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the trips loaded, and those kept and removed by cleaning."""
    return cleaning.cleaning_audit(read_table(spark, sf_dir, "trips"))


def rejected_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the clean and quarantine tables, and return each rejected trip's validation errors."""
    trips = read_table(spark, sf_dir, "trips")
    tables = preparation.quarantine_trips(trips, new_scratch_path(spark, "quarantine"))
    return tables.rejected.select("trip_id", *cleaning.FAULT_COLUMNS)


def pickup_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trip's timezone-naive pickup time, hour and weekday, or nulls if unparseable."""
    parsed = features.with_pickup_time(read_table(spark, sf_dir, "trips"))
    return parsed.select(
        "trip_id", "pickup_timestamp", "pickup_hour", "pickup_dayofweek"
    )


def pickup_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pickup hour (0 to 23) of each valid trip."""
    return load_trip_examples(spark, sf_dir, "trip_id").select("trip_id", "pickup_hour")


def pickup_dayofweek(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pickup day of week (1 = Sunday, 7 = Saturday) of each valid trip."""
    return load_trip_examples(spark, sf_dir, "trip_id").select(
        "trip_id", "pickup_dayofweek"
    )


def passenger_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the passenger flag of each valid trip: 1 if its duration is positive, else 0."""
    return load_trip_examples(spark, sf_dir, "trip_id").select(
        "trip_id", "passenger_count"
    )


def high_fare_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the label of each valid trip: 1 for a fare above $30, else 0."""
    return load_trip_examples(spark, sf_dir, "trip_id").select("trip_id", "label")


def label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and percentage of high and normal fares among valid trips."""
    return features.label_distribution(load_trip_examples(spark, sf_dir))


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature vector elements and label of each valid trip."""
    vectors = features.assemble_feature_vector(
        load_trip_examples(spark, sf_dir, "trip_id")
    )
    return vectors.select("trip_id", *features.vector_elements(), "label")


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign valid trips to a deterministic, approximately 80/20 train/test split."""
    return load_examples_with_split(spark, sf_dir).select("trip_id", "label", "split")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign valid trips to an exact 80/20 train/test split, stratified by label."""
    return splits.stratified_split(high_fare_label(spark, sf_dir))


def split_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and class balance of the training and test sets."""
    return splits.split_sizes(load_examples_with_split(spark, sf_dir))


def feature_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the trip feature table, upsert the feed in weekly batches, and return the table."""
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    store.create(read_table(spark, sf_dir, "trips"))
    store.catch_up(read_table(spark, sf_dir, "trip_feed"))
    return store.read()


def traffic_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each valid trip's features with zone and citywide traffic from the preceding hour."""
    trips = read_table(spark, sf_dir, "trips")
    return preparation.enrich_with_traffic(trips, new_scratch_path(spark, "traffic"))
