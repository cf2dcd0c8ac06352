"""Queries that profile the trip data before modelling."""

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.trips import zone_columns
from farelens.learning import clustering
from farelens.operators import curves, profiling
from farelens.operators.features import extract_scorable_features
from farelens.plans.inputs import load_examples_with_split, load_trip_examples
from farelens.sources.tables import TRIP_FIELDS, read_table


def trip_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile missing values, distinct counts and ranges for the 17 raw trip fields."""
    return profiling.column_profile(
        read_table(spark, sf_dir, "trips").select(*TRIP_FIELDS)
    )


def high_fare_rate_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the trip count and high-fare rate for each of the 168 hours of the week."""
    return profiling.high_fare_rate_by_time(load_trip_examples(spark, sf_dir))


def high_fare_rate_by_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the trip count, high-fare rate and median distance per 0.01-degree pickup zone."""
    zone_cols = zone_columns(cells_per_degree=100)
    return profiling.high_fare_rate_by_zone(
        load_trip_examples(spark, sf_dir, *zone_cols)
    )


def pickup_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group pickup locations into ten k-means clusters and summarise high fares per cluster."""
    examples = load_trip_examples(spark, sf_dir, "pickup_longitude", "pickup_latitude")
    return clustering.cluster_pickups(examples)


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations among the four features and the label."""
    return profiling.feature_correlations(load_trip_examples(spark, sf_dir))


def feature_bin_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the edges of 32 quantile bins per feature (the candidate tree split points)."""
    return profiling.feature_bin_edges(load_trip_examples(spark, sf_dir))


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature drift between historical trips and deduplicated feed messages."""
    baseline = extract_scorable_features(read_table(spark, sf_dir, "trips"))
    current = extract_scorable_features(
        read_table(spark, sf_dir, "trip_feed"), ["message_id"]
    ).distinct()
    return profiling.feature_drift(baseline, current)


def distance_rule_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the best distance threshold for high fares, as a baseline for trained models."""
    return curves.best_cutoff_rule(load_examples_with_split(spark, sf_dir))
