"""Size-balanced sharding over fixed virtual slots, using only built-in DataFrame functions.

Each record is hashed by text into one of a few thousand slots, so identical texts share a shard.
A small, versioned map assigns slots to shards. Rebalancing updates that map, so only records in
reassigned slots have to move.

A slot larger than the target shard size, e.g. due to heavily duplicated text, is marked
*scattered*: its records are rehashed by id and text across all slots to remove the skew.
"""

import heapq
import math
from bisect import bisect_left, insort
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.columns import (
    constant_array,
    document_key,
    unique_column_name,
    text_or_empty,
    with_lookup_columns,
)
from farelens.sources.folders import new_attempt_id, marking_writer, subfolders

SLOTS = 4_096
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """Versioned mapping from each virtual slot to its shard and ``scattered`` flag."""

    version: int
    shards: int
    shard_of_slot: tuple[int, ...]
    scattered: tuple[bool, ...]

    def virtual_slot(self, id_col: str, text_col: str) -> Column:
        num_slots = F.lit(len(self.scattered))
        text_slot = F.pmod(F.xxhash64(text_or_empty(text_col)), num_slots).cast("int")
        record_slot = F.pmod(
            F.xxhash64(document_key(id_col, text_col)), num_slots
        ).cast("int")
        is_scattered = constant_array(self.scattered, "boolean")[text_slot]
        return (
            F.when(is_scattered, record_slot).otherwise(text_slot)
            if any(self.scattered)
            else text_slot
        )


def record_size(text_col: str) -> Column:
    """Return the text's size in UTF-8 bytes (0 for null), plus one byte for a separator."""
    return F.octet_length(text_or_empty(text_col)).cast("long") + 1


def plan_shards(
    records: DataFrame,
    num_shards: int,
    slots: int = SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SlotMap:
    """Build the initial slot map, assigning slots largest first to the least-loaded shard.

    Ties go to the shard with fewer slots, then to the lower shard number. Empty slots are assigned
    too, so the map also covers future records.
    """
    unassigned_map = SlotMap(0, num_shards, (num_shards,) * slots, (False,) * slots)
    return rebalance(unassigned_map, records, id_col=id_col, text_col=text_col)


def rebalance(
    current: SlotMap,
    records: DataFrame,
    num_shards: int | None = None,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SlotMap:
    """Return the next slot map version, rebalanced for changed records or a new shard count.

    Slots move from the largest shard to the smallest until the two differ by at most ``tolerance``
    times the target shard size, or no move improves the balance. Other slots keep their shard.
    """
    num_shards = current.shards if num_shards is None else num_shards
    if not 1 <= num_shards <= len(current.shard_of_slot):
        raise ValueError(
            "There must be at least one shard, and no more shards than slots."
        )
    slot_bytes = _collect_slot_bytes(current, records, id_col, text_col)
    target_bytes = sum(slot_bytes) / num_shards
    scattered = tuple(
        flag or size > target_bytes for flag, size in zip(current.scattered, slot_bytes)
    )
    if scattered != current.scattered:
        slot_bytes = _collect_slot_bytes(
            replace(current, scattered=scattered), records, id_col, text_col
        )
    assignments = _assign_orphaned_slots(current.shard_of_slot, slot_bytes, num_shards)
    balanced = _balance_shard_loads(
        assignments, slot_bytes, num_shards, tolerance * target_bytes
    )
    return SlotMap(current.version + 1, num_shards, balanced, scattered)


def assign_shards(
    records: DataFrame,
    slot_map: SlotMap,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, the zero-based row index within a shard.

    Positions follow a hash of id and text, so each shard is pseudorandomly ordered regardless of
    input order. Null ids are allowed. Duplicate rows get adjacent positions in the same shard.
    """
    slot = slot_map.virtual_slot(id_col, text_col)
    key = document_key(id_col, text_col)
    # Split each shard into sub-partitions (lanes) that are numbered in parallel. There are about
    # as many lanes as slots, which bounds the size of the broadcast offset table.
    lanes_per_shard = math.ceil(len(slot_map.shard_of_slot) / slot_map.shards)
    temp_cols = [
        unique_column_name(records, base_name)
        for base_name in ("slot", "order", "lane")
    ]
    record_slot, sort_key, lane = map(F.col, temp_cols)
    shard = constant_array(slot_map.shard_of_slot, "int")[record_slot]
    keyed_df = records.withColumns({temp_cols[0]: slot, temp_cols[1]: key}).withColumn(
        temp_cols[2],
        shard * lanes_per_shard + F.pmod(F.hash(sort_key), F.lit(lanes_per_shard)),
    )

    lane_counts = keyed_df.groupBy(lane.alias("key")).count()
    shard_window = Window.partitionBy(F.floor(F.col("key") / lanes_per_shard)).orderBy(
        "key"
    )
    offset = F.sum("count").over(shard_window) - F.col("count")
    lane_position = (
        F.row_number().over(
            Window.partitionBy(lane).orderBy(F.xxhash64(sort_key), sort_key)
        )
        - 1
    )
    return with_lookup_columns(
        keyed_df,
        lane,
        F.broadcast(lane_counts.select("key", offset.alias("offset"))),
        lambda lookup: {
            "virtual_slot": record_slot,
            "shard": shard,
            "position": lookup["offset"] + lane_position,
        },
    ).drop(*temp_cols)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write ``assign_shards`` output to a new folder, partitioned by shard and sorted by position."""
    sharded_df.orderBy("shard", "position").write.partitionBy("shard").parquet(folder)


def save_slot_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Save a slot map alongside earlier versions. Existing versions are never overwritten."""
    if _find_stored_version(spark, folder, slot_map.version):
        raise FileExistsError(f"{folder} already holds version {slot_map.version}.")
    entries = spark.range(len(slot_map.shard_of_slot), numPartitions=1).select(
        F.lit(slot_map.version).alias("version"),
        F.lit(slot_map.shards).alias("shards"),
        F.col("id").cast("int").alias("virtual_slot"),
        constant_array(slot_map.shard_of_slot, "int")[F.col("id")].alias("shard"),
        constant_array(slot_map.scattered, "boolean")[F.col("id")].alias("scattered"),
    )
    marking_writer(entries).parquet(
        f"{folder}/v{slot_map.version:09d}-{new_attempt_id()}"
    )


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap:
    """Load a fully written slot map version, defaulting to the latest."""
    version_dir = _find_stored_version(spark, folder, version)
    if version_dir is None:
        raise FileNotFoundError(f"{folder} holds no such slot map.")
    rows = spark.read.parquet(f"{folder}/{version_dir}").collect()
    entries = sorted(rows, key=lambda entry: entry.virtual_slot)
    return SlotMap(
        entries[0].version,
        entries[0].shards,
        tuple(entry.shard for entry in entries),
        tuple(entry.scattered for entry in entries),
    )


def _find_stored_version(
    spark: SparkSession, folder: str, version: int | None
) -> str | None:
    pattern = "v*" if version is None else f"v{version:09d}-*"
    return next(subfolders(spark, folder, pattern, holding="_SUCCESS"), None)


def _collect_slot_bytes(
    slot_map: SlotMap, records: DataFrame, id_col: str, text_col: str
) -> list[int]:
    by_slot = records.groupBy(slot_map.virtual_slot(id_col, text_col).alias("slot"))
    totals = dict(by_slot.agg(F.sum(record_size(text_col))).collect())
    return [totals.get(slot, 0) for slot in range(len(slot_map.shard_of_slot))]


def _assign_orphaned_slots(
    shard_of_slot: tuple[int, ...], slot_bytes: list[int], num_shards: int
) -> list[int]:
    """Assign slots without a valid shard to the least-loaded shard, or by modulo if empty."""
    assignments = list(shard_of_slot)
    loads = [[0, 0, shard] for shard in range(num_shards)]
    for slot, shard in enumerate(assignments):
        if shard < num_shards:
            loads[shard][0] += slot_bytes[slot]
            loads[shard][1] += 1
    heapq.heapify(loads)
    orphaned_slots = [
        slot for slot, shard in enumerate(assignments) if shard >= num_shards
    ]
    for slot in sorted(orphaned_slots, key=lambda slot: -slot_bytes[slot]):
        if slot_bytes[slot]:
            load, slot_count, assignments[slot] = loads[0]
            heapq.heapreplace(
                loads, [load + slot_bytes[slot], slot_count + 1, assignments[slot]]
            )
        else:
            assignments[slot] = slot % num_shards
    return assignments


def _balance_shard_loads(
    assignments: list[int], slot_bytes: list[int], num_shards: int, max_gap: float
) -> tuple[int, ...]:
    """Greedily move slots from the most-loaded shard to the least-loaded one.

    Each move takes the largest slot below half the gap, falling back to the smallest slot.
    """
    shard_slots = [[] for _ in range(num_shards)]
    for slot, shard in enumerate(assignments):
        if slot_bytes[slot]:
            insort(shard_slots[shard], (slot_bytes[slot], slot))
    loads = [sum(size for size, _ in entries) for entries in shard_slots]
    while True:
        source = loads.index(max(loads))
        target = loads.index(min(loads))
        gap = loads[source] - loads[target]
        if gap <= max_gap or shard_slots[source][0][0] >= gap:
            return tuple(assignments)
        num_candidates = bisect_left(shard_slots[source], (gap / 2, 0))
        size, slot = shard_slots[source].pop(max(num_candidates - 1, 0))
        insort(shard_slots[target], (size, slot))
        assignments[slot] = target
        loads[source] -= size
        loads[target] += size
