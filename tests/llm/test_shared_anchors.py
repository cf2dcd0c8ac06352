"""Test that pruning anchors of lines that share many buckets preserves all candidate pairs."""

import random
from collections import defaultdict
from itertools import combinations

from farelens.llm import shared_anchors
from farelens.llm.line_anchors import ANY_POSITION, SCALE_MODULUS


def find_aligned_pairs(entries):
    """Return cross-group node pairs that pass the length and position filters in any bucket."""
    buckets, pairs = defaultdict(list), set()
    for entry in sorted(entries, key=lambda entry: entry.length):
        buckets[entry.bucket].append(entry)
    for members in buckets.values():
        for shorter, longer in combinations(members, 2):
            length_diff = longer.length - shorter.length
            max_edits = longer.length // 5
            shift = (
                0
                if ANY_POSITION in (shorter.at, longer.at)
                else 2 * (longer.at - shorter.at) - length_diff
            )
            is_cross_group = shorter.root != longer.root and shorter.lead != longer.lead
            if is_cross_group and max(length_diff, abs(shift)) <= max_edits:
                pairs.add(frozenset((shorter.node, longer.node)))
    return pairs


def test_anchor_pruning_preserves_candidate_pairs(frame):
    # Nodes below 60 form one connected component, nodes below 120 share a passage,
    # and the rest each fall into two random buckets.
    rng, buckets = random.Random(1), defaultdict(list)
    for node in range(160):
        root, length = (
            (0, rng.randint(495, 505)) if node < 60 else (node, rng.randint(380, 660))
        )
        if node < 120:
            start, first_anchor = (0, 0) if node < 60 else (rng.randrange(150), 20)
            positions = {
                first_anchor + n: start + 10 * n
                for n in range(20)
                if rng.random() < 0.95
            }
        else:
            positions = {n: rng.randrange(200) for n in rng.sample(range(40), 2)}
        for anchor_id, position in positions.items():
            position = ANY_POSITION if rng.random() < 0.02 else position
            buckets[anchor_id * SCALE_MODULUS + 5].append(
                (node, root, length, position)
            )
    rows = [
        (*entry, key, len(members))
        for key, members in buckets.items()
        for entry in members
    ]
    anchors_df = frame(
        rows, "node long, root long, length long, at long, bucket long, size long"
    )

    lengths_df = anchors_df.select("node", "length").distinct()
    pruned_rows = (
        shared_anchors.find_unresolved_anchors(anchors_df, 0.8)
        .join(lengths_df, "node")
        .collect()
    )
    assert find_aligned_pairs(pruned_rows) >= find_aligned_pairs(
        anchors_df.selectExpr("*", "node AS lead").collect()
    )
    assert len(pruned_rows) < len(rows) / 4
