"""Tests that the bucket join either emits each candidate pair or returns both of its entries."""

from itertools import combinations

import numpy as np
import pytest

from farelens.llm import bucket_join


@pytest.mark.parametrize("crowd", [bucket_join.CROWD_ENTRIES, 100])
def test_covers_all_pairs_and_defers_large_clusters(frame, monkeypatch, crowd):
    monkeypatch.setattr(bucket_join, "SHARD_ENTRIES", 100)
    monkeypatch.setattr(bucket_join, "CROWD_ENTRIES", crowd)
    # Entries are candidates if bucket and kind match. Bucket 0 is large and has a dense cluster.
    keys = [(0, min(n // 2, 140)) for n in range(300)] + [
        (1 + n // 3, 0) for n in range(90)
    ]
    df = frame(
        [(n, *key) for n, key in enumerate(keys)], "node long, bucket long, kind long"
    )
    dtype = bucket_join.entry_dtype("<i8", kind="<i8")

    def build_entries(batch):
        entries = np.zeros(batch.num_rows, dtype)
        for name in batch.schema.names:
            entries[name] = batch[name]
        yield entries

    def find_pairs(entries, predicate):
        join_keys = entries[["bucket", "kind"]]
        yield np.nonzero(np.triu(join_keys[:, None] == join_keys, 1))

    result = bucket_join.find_candidates(
        df, build_entries, dtype, len(keys), find_pairs, ["kind"]
    ).collect()
    emitted_pairs = {(row.partner, row.node) for row in result if row.bucket is None}
    deferred = {
        row.node: (row.bucket, row.kind) for row in result if row.bucket is not None
    }
    assert deferred == {
        node: keys[node] for node in range(0 if crowd < 300 else 280, 300)
    }
    pairs = [
        pair
        for pair in combinations(range(len(keys)), 2)
        if keys[pair[0]] == keys[pair[1]]
    ]
    assert emitted_pairs == {pair for pair in pairs if pair[0] not in deferred}
