"""A feature table updated incrementally with new trips, corrections and refunds."""

from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.trips import FEATURES
from farelens.operators.features import (
    EXAMPLE_SCHEMA,
    build_examples,
    build_examples_or_nulls,
)
from farelens.sources.arrivals import filter_by_arrival_date, count_rows_per_day
from farelens.sources.folders import scratch_folder
from farelens.sources.trip_versions import VERSION_COLUMNS, TripVersions


class FeatureStore:
    """Stores the features and label of every trip whose latest version is valid.

    Each write is atomic, and merges are idempotent and order-independent: an older revision
    never overwrites a newer one or restores a deleted trip.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = TripVersions(spark, folder, EXAMPLE_SCHEMA)

    def create(self, trips: DataFrame) -> None:
        """Run the initial load from ``trips``. Does nothing if the table exists."""
        if self._versions.log.is_empty():
            null_version = [
                F.expr("int(NULL) AS revision"),
                F.expr("bigint(NULL) AS message_id"),
            ]
            self._versions.log.replace(
                build_examples(trips, ["trip_id", *null_version]), 0
            )

    def merge(self, messages: DataFrame) -> None:
        """Apply a batch of messages as trip upserts and deletes."""
        self._versions.add(
            build_examples_or_nulls(messages, ["trip_id", *VERSION_COLUMNS])
        )

    def catch_up(self, feed: DataFrame, days_per_batch: int = 7) -> list[date]:
        """Merge a feed in batches by arrival date and return each merged batch's start date.

        Previously merged batches are skipped unless they have new rows. Regardless of how many
        batches are pending, the feed is read twice: once to count rows per day and once to stage
        the pending rows, partitioned by batch.
        """
        batches = defaultdict(dict)
        for day, row_count in sorted(count_rows_per_day(feed).items()):
            # date.min is a Monday, so seven-day batches align with calendar weeks.
            batches[(day - date.min).days // days_per_batch][day] = row_count

        merged_tags = {batch.tag for batch in self._versions.log.batches()}
        pending = {}
        for batch_id, daily_counts in batches.items():
            start_date = date.min + timedelta(batch_id * days_per_batch)
            tag = f"{start_date}_{days_per_batch}_{sum(daily_counts.values())}"
            if tag not in merged_tags:
                pending[batch_id] = start_date, tag
        if not pending:
            return []

        messages = filter_by_arrival_date(
            feed, [day for batch_id in pending for day in batches[batch_id]]
        )
        batch = F.expr(
            f"datediff(arrival_date, DATE '0001-01-01') div {days_per_batch} AS batch"
        )
        versions = build_examples_or_nulls(
            messages, [batch, "trip_id", *VERSION_COLUMNS]
        )
        reader = feed.sparkSession.read.schema(self._versions.log.schema)
        with scratch_folder(feed.sparkSession, "due-messages") as staging_path:
            versions.write.partitionBy("batch").parquet(staging_path)
            for batch_id, (_, tag) in pending.items():
                self._versions.add(
                    reader.parquet(f"{staging_path}/batch={batch_id}"), tag
                )
        return [start_date for start_date, _ in pending.values()]

    def read(self) -> DataFrame:
        """Return one row per trip with its source ``message_id`` (null for the initial load)."""
        latest_df = self._versions.current().filter("label IS NOT NULL")
        return latest_df.select("trip_id", *FEATURES, "label", "message_id")

    def compact(self) -> None:
        """Compact the merged batches into the base table so that reads are a plain scan again."""
        self._versions.compact()
