"""A versioned trip table that supports upserts from later messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.runtime import broadcast_if_small
from farelens.sources.batch_table import BatchTable

# Versions are ordered by revision, then message ID. Nulls, as in an initial load, sort lowest.
VERSION_COLUMNS = ("revision", "message_id")


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each trip. Map-side aggregation limits skew from hot keys."""
    value_columns = [
        name
        for name in versions_df.columns
        if name not in ("trip_id", *VERSION_COLUMNS)
    ]
    latest_df = versions_df.groupBy("trip_id").agg(
        F.max(F.struct(*VERSION_COLUMNS, *value_columns)).alias("newest")
    )
    return latest_df.select("trip_id", "newest.*")


class TripVersions:
    """A merge-on-read table: batches append versions and never rewrite stored trips.

    Rows contain ``trip_id``, ``revision``, ``message_id`` and the columns in ``value_schema``.
    To delete a trip, add a tombstone (a version with null values). It is retained so that older
    versions cannot reappear.
    """

    def __init__(self, spark: SparkSession, folder: str, value_schema: str):
        schema = f"trip_id bigint, revision int, message_id bigint, {value_schema}"
        self.log = BatchTable(spark, folder, schema)

    def add(self, versions_df: DataFrame, tag: str = "batch") -> None:
        """Append each trip's latest version in ``versions_df`` as the next batch."""
        self.log.append(get_latest_versions(versions_df), self.log.next_number(), tag)

    def current(self) -> DataFrame:
        """Return the latest version of every trip, including tombstones.

        Unchanged trips are not shuffled as long as the changed IDs are few enough to broadcast.
        """
        snapshot_df, deltas_df = self.log.read_parts()
        changed_ids_df = broadcast_if_small(deltas_df.select("trip_id").distinct())
        matched_df = snapshot_df.filter("message_id IS NOT NULL").join(
            changed_ids_df, "trip_id", "left_semi"
        )
        unchanged_df = snapshot_df.join(changed_ids_df, "trip_id", "left_anti")
        return unchanged_df.unionByName(
            get_latest_versions(deltas_df.unionByName(matched_df))
        )

    def compact(self) -> None:
        """Write the current versions as a snapshot, so readers can skip all earlier batches.

        Run this periodically, with no concurrent writers.
        """
        if not self.log.is_empty():
            self.log.replace(self.current(), self.log.next_number() - 1)
