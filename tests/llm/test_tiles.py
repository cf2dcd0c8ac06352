"""Test that tiles stay small, scale linearly with group size and cover all cross-group pairs."""

from collections import defaultdict
from itertools import combinations

from farelens.llm import tiles


def entries(spark, count, per_tile, root="0L"):
    columns = [
        "7L AS bucket",
        "id AS node",
        f"1D / {per_tile} AS load",
        f"{root} AS root",
    ]
    return spark.range(count).selectExpr(*columns)


def members(tiled_df):
    nodes_by_tile = defaultdict(list)
    for tile, node in tiled_df.select("tile", "node").collect():
        nodes_by_tile[tile].append(node)
    return [sorted(nodes) for nodes in nodes_by_tile.values()]


def test_ring_tiles_are_bounded_and_contain_each_entry_twice(spark):
    entries_df = entries(spark, 20_000, per_tile=256)
    tile_sizes = list(
        map(
            len,
            members(
                tiles.ring_tiles(entries_df, tiles.find_oversized_buckets(entries_df))
            ),
        )
    )
    assert sum(tile_sizes) == 2 * 20_000 and max(tile_sizes) < 1.5 * 256


def test_connected_component_is_only_compared_with_other_groups(spark):
    assert tiles.assign_cross_group_tiles(
        entries(spark, 20_000, per_tile=256)
    ).isEmpty()
    multi_group_df = entries(spark, 20_000, per_tile=256, root="least(id, 50)")
    assert tiles.assign_cross_group_tiles(multi_group_df).count() < 2 * 20_000


def test_every_cross_group_pair_shares_a_tile(spark):
    tiled_df = tiles.assign_cross_group_tiles(
        entries(spark, 90, per_tile=8, root="least(id div 3, 10)")
    )
    covered_pairs = {
        pair for nodes in members(tiled_df) for pair in combinations(nodes, 2)
    }
    roots = [min(node // 3, 10) for node in range(90)]
    assert covered_pairs >= {
        (a, b) for a, b in combinations(range(90), 2) if roots[a] != roots[b]
    }
