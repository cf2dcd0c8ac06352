"""Streaming state for each trip's latest version, range-partitioned by trip ID.

A correction can apply to a trip of any age, but IDs are assigned in load order, so a micro-batch
touches few ranges. It reads, appends to and compacts only those partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.runtime import checkpoint, filter_by_keys, create_local_dataframe
from farelens.sources.folders import subfolders
from farelens.sources.trip_versions import get_latest_versions

IDS_PER_RANGE = 1 << 20
BATCHES_PER_COMPACTION = 50

# Range IDs wrap around at this value, which bounds the partition count even for sparse trip IDs.
_RANGES = 1 << 14


class RangePartitionedVersions:
    """A state table of ``trip_id``, ``revision``, ``message_id`` and the given ``fields``.

    The partition layout is ``id_range=R/since=S/batch_no=N``. Batch ``S`` holds a snapshot of the
    range, and later batches append deltas. A batch only reads the output of earlier batches, which
    have all completed. Replays write duplicate rows but do not change any trip's latest version.
    """

    def __init__(self, spark: SparkSession, folder: str, fields: str):
        self.spark, self.folder = spark, folder
        self.schema = f"trip_id bigint, revision int, message_id bigint, {fields}"

    def update(self, versions_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its trips' latest versions before and after the update.

        Before rows have ``sign`` -1 and after rows have ``sign`` 1, so unchanged trips cancel out.
        """
        id_range = F.expr(f"pmod(trip_id div {IDS_PER_RANGE}, {_RANGES}) AS id_range")
        incoming_df = checkpoint(get_latest_versions(versions_df))
        padded_batch_id = f"{batch_id:010d}"
        affected_paths = []
        paths_to_compact = []
        target_partitions = []
        for (range_id,) in incoming_df.select(id_range).distinct().collect():
            snapshot_id, paths = self._parts(range_id, padded_batch_id)
            affected_paths += paths
            if len(paths) >= BATCHES_PER_COMPACTION:
                paths_to_compact += paths
                snapshot_id = padded_batch_id
            target_partitions.append(
                {
                    "id_range": range_id,
                    "since": snapshot_id,
                    "batch_no": padded_batch_id,
                }
            )

        before_df = checkpoint(
            get_latest_versions(
                filter_by_keys(self._scan(affected_paths), incoming_df, "trip_id")
            )
        )
        merged_df = get_latest_versions(
            self._scan(paths_to_compact).unionByName(incoming_df)
        ).select("*", id_range)
        partitions_df = create_local_dataframe(
            self.spark,
            target_partitions,
            "id_range bigint, since string, batch_no string",
        )
        output_df = merged_df.join(F.broadcast(partitions_df), "id_range").hint(
            "rebalance", "id_range"
        )
        output_df.write.mode("append").partitionBy(*partitions_df.columns).parquet(
            self.folder
        )

        after_df = get_latest_versions(before_df.unionByName(incoming_df))
        return after_df.withColumn("sign", F.lit(1)).unionByName(
            before_df.withColumn("sign", F.lit(-1))
        )

    def _parts(self, range_id: int, padded_batch_id: str) -> tuple[str, list[str]]:
        """Return a range's latest snapshot ID and live partition paths before the given batch."""
        folder = f"{self.folder}/id_range={range_id}"
        snapshot_ids = (
            name.partition("=")[2] for name in subfolders(self.spark, folder, "since=*")
        )
        snapshot_id = next(
            (candidate for candidate in snapshot_ids if candidate < padded_batch_id),
            padded_batch_id,
        )
        batch_dirs = subfolders(
            self.spark, f"{folder}/since={snapshot_id}", "batch_no=*"
        )
        previous_dirs = (
            name for name in batch_dirs if name < f"batch_no={padded_batch_id}"
        )
        return snapshot_id, [
            f"{folder}/since={snapshot_id}/{name}" for name in previous_dirs
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
