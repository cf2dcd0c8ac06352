"""Test shard balance, assignment stability and slot map persistence."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from farelens.llm import sharding
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

ROWS = [
    (doc_id, generate_text(doc_id % 2_500, doc_id % 2_500 % 90))
    for doc_id in range(3_000)
]


def compute_shard_imbalance(rows):
    bytes_by_shard = Counter()
    for row in rows:
        bytes_by_shard[row.shard] += len((row.text or "").encode()) + 1
    return max(bytes_by_shard.values()) / min(bytes_by_shard.values()) - 1


def test_shards_are_balanced_contiguous_and_colocate_duplicates(corpus, collected):
    input_rows = [*ROWS, *enumerate(EDGE_CASE_TEXTS), ROWS[5], (None, "no id")]
    records_df = corpus(input_rows)
    slot_map = sharding.plan_shards(records_df, 8)
    rows = collected(sharding.assign_shards(records_df, slot_map))
    assert (
        Counter(row[:2] for row in rows) == Counter(input_rows)
        and compute_shard_imbalance(rows) < 0.01
    )

    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
        shards_by_text[row.text].add(row.shard)
        assert slot_map.shard_of_slot[row.virtual_slot] == row.shard
    assert sorted(positions_by_shard) == list(range(8)) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )

    shuffled_df = corpus(
        random.Random(1).sample(input_rows, len(input_rows))
    ).repartition(5)
    assert rows == collected(
        sharding.assign_shards(shuffled_df, sharding.plan_shards(shuffled_df, 8))
    )


def test_duplicates_exceeding_shard_size_are_spread_across_shards(corpus, collected):
    records_df = corpus(
        [*ROWS, *((doc_id, generate_text(0)) for doc_id in range(3_000, 4_500))]
    )
    slot_map = sharding.plan_shards(records_df, 8)
    assert sum(slot_map.scattered) == 1
    assert (
        compute_shard_imbalance(collected(sharding.assign_shards(records_df, slot_map)))
        < 0.01
    )


@pytest.mark.parametrize("shards, most_moved", [(8, 0), (9, 1.1 / 9), (7, 1.1 / 8)])
def test_rebalance_keeps_data_movement_near_minimum(
    corpus, collected, shards, most_moved
):
    records_df = corpus(ROWS)
    initial_map = sharding.plan_shards(records_df, 8)
    rebalanced_map = sharding.rebalance(initial_map, records_df, shards)
    rows = collected(sharding.assign_shards(records_df, rebalanced_map))
    moved_chars = sum(
        len(row.text)
        for row in rows
        if initial_map.shard_of_slot[row.virtual_slot] != row.shard
    )
    assert (
        moved_chars <= most_moved * sum(len(row.text) for row in rows)
        and compute_shard_imbalance(rows) < 0.02
    )
    assert rebalanced_map.version == 2 and set(rebalanced_map.shard_of_slot) == set(
        range(shards)
    )


def test_slot_map_versions_are_saved_without_overwriting(spark, corpus, tmp_path):
    initial_map = sharding.plan_shards(corpus(ROWS), 2, slots=64)
    rebalanced_map = sharding.rebalance(initial_map, corpus(ROWS), 3)
    with pytest.raises(FileNotFoundError):
        sharding.load_slot_map(spark, str(tmp_path))
    for slot_map in (initial_map, rebalanced_map):
        sharding.save_slot_map(spark, slot_map, str(tmp_path))
    with pytest.raises(FileExistsError):
        sharding.save_slot_map(spark, initial_map, str(tmp_path))
    assert sharding.load_slot_map(spark, str(tmp_path)) == rebalanced_map
    assert sharding.load_slot_map(spark, str(tmp_path), version=1) == initial_map


def test_written_shards_are_sorted_by_position(corpus, tmp_path):
    records_df = corpus(ROWS[:200])
    assigned_df = sharding.assign_shards(
        records_df, sharding.plan_shards(records_df, 2)
    )
    sharding.write_shards(assigned_df, str(tmp_path / "out"))
    shard_positions = [
        pq.read_table(tmp_path / f"out/shard={n}")["position"].to_pylist()
        for n in (0, 1)
    ]
    assert sum(map(len, shard_positions)) == 200 and all(
        p == list(range(len(p))) for p in shard_positions
    )


def test_handles_empty_input_and_rejects_zero_shards(corpus):
    slot_map = sharding.plan_shards(corpus([]), 8)
    assert set(Counter(slot_map.shard_of_slot).values()) == {512}
    assert sharding.assign_shards(corpus([]), slot_map).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        sharding.plan_shards(corpus([]), 0)
