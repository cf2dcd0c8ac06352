"""Maintain the high-fare rate per pickup hour, accounting for corrections and refunds.

Streaming aggregations cannot retract rows, but a correction must undo the contribution of the
trip's previous version. Each trip's current version is therefore persisted, and each micro-batch
updates the hourly counts by the delta between the new versions and those they supersede.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.trips import (
    high_fare_label,
    is_valid,
    start_of_hour,
    unchecked_pickup_time,
)
from farelens.sources.batch_table import BatchTable
from farelens.sources.trip_versions import VERSION_COLUMNS
from farelens.streaming.control import add_to_counts, start
from farelens.streaming.version_ranges import RangePartitionedVersions


def start_hourly_labels(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count each trip's latest version if it is valid, regardless of how late it arrives."""
    window_start = F.when(is_valid(), start_of_hour(unchecked_pickup_time())).alias(
        "window_start"
    )
    versions_df = feed.select(
        "trip_id", *VERSION_COLUMNS, window_start, high_fare_label()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        changelog_df = (
            _versions(spark, folder)
            .update(batch_df, batch_id)
            .filter("window_start IS NOT NULL")
        )
        deltas_df = changelog_df.selectExpr(
            "window_start", "sign AS n", "sign * label AS positives"
        )
        add_to_counts(
            _counts_table(spark, folder), deltas_df, ["window_start"], batch_id
        )

    return start(versions_df, process_batch, folder, every)


def read_hourly_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trip count, high-fare count and high-fare percentage per non-empty pickup hour."""
    return (
        _counts_table(spark, folder)
        .read()
        .selectExpr("*", "100 * positives / n AS pct")
    )


def _versions(spark: SparkSession, folder: str) -> RangePartitionedVersions:
    return RangePartitionedVersions(
        spark, f"{folder}/trip_versions", "window_start timestamp_ntz, label int"
    )


def _counts_table(spark: SparkSession, folder: str) -> BatchTable:
    schema = "window_start timestamp_ntz, n bigint, positives bigint"
    return BatchTable(spark, f"{folder}/hourly_labels", schema)
