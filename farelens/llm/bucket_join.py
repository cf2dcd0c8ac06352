"""Self-join on a bucket key, for large numbers of small entries with few candidate pairs.

Per-row overhead would far exceed the size of an entry, so each task packs its entries by shard
(a set of whole buckets) and shuffles one array per shard. Any two entries in a bucket are then
either compared within their shard or both deferred for processing by ``tiles``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelens.llm.batches import runs
from farelens.llm.shipping import ship_library

SHARD_ENTRIES = 1 << 18
# Approximate size at which a bucket is considered skewed and is split across shards.
CROWD_ENTRIES = 1 << 17
# Entries with more candidates than this belong to a dense cluster, whose pairs are not emitted.
FAMILY_PARTNERS = 8

_GATHERED_ENTRIES = 1 << 19
_LEAST_LOCAL_CROWD = 16
_SCRAMBLE = 0x61C8864680B583EB

type Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
type Wanted = Callable[[np.ndarray], np.ndarray]
type Entries = Callable[[pa.RecordBatch], Iterable[np.ndarray]]
type Candidates = Callable[[np.ndarray, Wanted], Pairs]


def entry_dtype(bucket: str, **fields: str) -> np.dtype:
    """Return the structured NumPy dtype of an entry with the given bucket type and extra fields."""
    return np.dtype(
        [("bucket", bucket), ("node", "<i8"), *fields.items(), ("crowded", "?")]
    )


def find_candidates(
    rows: DataFrame,
    entries: Entries,
    dtype: np.dtype,
    estimated_entries: int,
    candidates: Candidates,
    extra_fields: Sequence[str],
) -> DataFrame:
    """Return candidate pairs and deferred entries from about ``estimated_entries`` entries.

    The columns are ``node, partner, size, bucket`` and ``extra_fields``. A row with a null bucket
    is a candidate pair. Any other row is an entry deferred because it has many candidates or its
    bucket is skewed. Its ``partner``, if not null, is one of its candidates. Its ``size`` is the
    number of deferred entries in its bucket, or ``CROWD_ENTRIES`` for a skewed bucket.

    ``candidates`` receives entries sorted by bucket and yields index pairs. It may skip indices
    rejected by the predicate passed as its second argument.
    """
    spark = rows.sparkSession
    ship_library(spark)
    shards = max(1, math.ceil(estimated_entries / SHARD_ENTRIES))
    num_partitions = min(
        shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards // 8)
    )
    partition_entries = partial(
        _partition_entries, entries, shards, CROWD_ENTRIES / max(estimated_entries, 1)
    )
    fields = ["bucket", *extra_fields]
    schema = ", ".join(f"{name} long" for name in ["node", "partner", "size", *fields])

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(
            _unpack_entries(shard["entries"].to_pylist(), dtype), candidates, fields
        )

    return (
        rows.mapInArrow(partition_entries, "shard int, entries binary")
        .repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(search, schema)
        .distinct()
    )


def _partition_entries(
    entries: Entries, shards: int, crowd_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        for chunk in entries(batch):
            buffered.append(chunk)
            if sum(map(len, buffered)) >= _GATHERED_ENTRIES:
                yield _pack_by_shard(buffered, shards, crowd_share)
                buffered = []
    if buffered:
        yield _pack_by_shard(buffered, shards, crowd_share)


def _pack_by_shard(
    chunks: list[np.ndarray], shards: int, crowd_share: float
) -> pa.RecordBatch:
    """Pack entries into one row per shard, salting buckets with over ``crowd_share`` of them.

    One entry per skewed bucket stays unsalted to flag the bucket as skewed in its original shard.
    """
    entries = np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )
    keys = entries["bucket"].astype(np.int64)
    threshold = max(_LEAST_LOCAL_CROWD, math.ceil(crowd_share * len(entries)))
    sorted_keys = np.sort(entries["bucket"])
    if len(
        skewed_keys := np.unique(
            sorted_keys[threshold:][sorted_keys[threshold:] == sorted_keys[:-threshold]]
        )
    ):
        skewed_indices = np.flatnonzero(np.isin(keys, skewed_keys))
        entries["crowded"][skewed_indices] = True
        salted_indices = np.delete(
            skewed_indices, np.unique(keys[skewed_indices], return_index=True)[1]
        )
        keys[salted_indices] += entries["node"][salted_indices]
    hashes = (keys * _SCRAMBLE >> 32) & 0xFFFFFFFF
    target_shards = (hashes * shards >> 32).astype(np.min_scalar_type(shards))
    order = np.argsort(target_shards, kind="stable")
    entry_bytes = entries.view(np.uint8).reshape(-1, entries.itemsize)
    parts = list(runs(target_shards[order]))
    # A columnar layout lets near-constant bytes compress well in the shuffle.
    packed = [
        entry_bytes.take(order[part], axis=0).T.copy().tobytes() for part in parts
    ]
    shard_ids = pa.array(
        target_shards[order[[part.start for part in parts]]], pa.int32()
    )
    return pa.record_batch(
        {"shard": shard_ids, "entries": pa.array(packed, pa.binary())}
    )


def _unpack_entries(packed: list[bytes], dtype: np.dtype) -> np.ndarray:
    columns = [
        np.frombuffer(part, np.uint8).reshape(dtype.itemsize, -1) for part in packed
    ]
    entry_bytes = np.concatenate([part.T.copy() for part in columns])
    order = np.argsort(entry_bytes.view(dtype)["bucket"].ravel())
    return entry_bytes.take(order, axis=0).view(dtype).ravel()


def _search_shard(
    entries: np.ndarray, candidates: Candidates, fields: list[str]
) -> pa.Table:
    """Return a shard's pairs and deferred entries. Neither grows quadratically with bucket size."""
    buckets = entries["bucket"].copy()
    nodes = entries["node"]
    bucket_indices = np.cumsum(np.append(0, buckets[1:] != buckets[:-1]))
    pair_budget = np.bincount(bucket_indices) * FAMILY_PARTNERS
    pair_budget[bucket_indices[entries["crowded"]]] = -1

    def is_within_budget(indices: np.ndarray) -> np.ndarray:
        return pair_budget[bucket_indices[indices]] >= 0

    pair_chunks = [np.empty((2, 0), np.int32)]
    for left, right in candidates(entries, is_within_budget):
        np.subtract.at(pair_budget, bucket_indices[left], 1)
        pair_chunks.append(np.stack([left, right]).astype(np.int32))
    pairs = np.hstack(pair_chunks)
    is_high_degree = (
        np.bincount(pairs.ravel(), minlength=len(entries)) > FAMILY_PARTNERS
    )
    is_deferred = is_high_degree | (pair_budget < 0)[bucket_indices]
    sizes = np.bincount(bucket_indices[is_deferred], minlength=len(pair_budget))
    sizes[bucket_indices[entries["crowded"]]] = CROWD_ENTRIES
    min_partners = nodes.copy()
    for src, dst in (pairs, pairs[::-1]):
        np.minimum.at(min_partners, src, nodes[dst])

    endpoints = nodes[pairs[:, ~is_deferred[pairs].all(axis=0)]]
    pair_columns = {"node": endpoints.max(axis=0), "partner": endpoints.min(axis=0)}
    deferred_columns = {
        "node": nodes[is_deferred],
        "partner": pa.array(
            min_partners[is_deferred],
            mask=min_partners[is_deferred] == nodes[is_deferred],
        ),
        "size": sizes[bucket_indices[is_deferred]],
        **{name: entries[name][is_deferred].astype(np.int64) for name in fields},
    }
    return pa.concat_tables(
        [pa.table(deferred_columns), pa.table(pair_columns)], promote_options="default"
    )
