"""Test SimHash fingerprints, multi-index lookup and grouping against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm import near_duplicates
from farelens.llm.fingerprints import majority_bits
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, add_typos, generate_text


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 254, 255, 256, 700]), max_size=6), st.booleans()
)
def test_majority_bits_handles_any_segment_length(counts, all_bits_set):
    hashes = np.random.default_rng(sum(counts)).integers(
        2**64, size=sum(counts), dtype=np.uint64
    )
    hashes |= np.uint64((2**64 - 1) * all_bits_set)
    expected = [
        brute_force.bitwise_majority(segment)
        for segment in np.split(hashes, np.cumsum(counts))[:-1]
    ]
    assert majority_bits(hashes, counts).view(np.uint64).tolist() == expected


@pytest.mark.parametrize(
    "distance, crowded", [(0, 256), (1, 256), (2, 256), (2, 3), (3, 8)]
)
def test_finds_each_pair_within_hamming_distance_once(frame, distance, crowded):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(120)
    ]
    fingerprints = sorted({centre ^ mask for centre in centres for mask in flip_masks})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    fingerprints_df = frame(zip(signed), "fingerprint long")
    actual = near_duplicates.find_close_fingerprints(
        fingerprints_df, distance, crowded
    ).collect()
    expected = [
        (signed[a], signed[b])
        for a, b in brute_force.find_hamming_pairs(fingerprints, distance)
    ]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_groups_match_brute_force_for_duplicates_and_edge_cases(corpus):
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        add_typos(long_text, -1),
        "A b",
        "a\tB",
        *[generate_text(2)] * 40,
    ]
    texts += [
        add_typos(generate_text(3, 1_500), *range(0, 10 * n, 10)) for n in range(25)
    ]
    rows = list(zip(random.Random(1).sample(range(-50, 50), len(texts)), texts))

    actual = near_duplicates.near_duplicate_groups(corpus(rows)).collect()
    actual_hex = [
        (doc_id, f"{fingerprint % 2**64:016x}", root)
        for doc_id, fingerprint, root in actual
    ]
    assert sorted(actual_hex) == sorted(brute_force.near_duplicate_groups(rows))
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 3
    )


def test_handles_null_ids_and_duplicate_rows(corpus, collected):
    a, b, c = (generate_text(seed) for seed in range(3))
    documents_df = corpus(
        [(None, a), (7, a), (7, a), (9, a), (None, b), (None, b), (7, c)]
    )
    groups = (
        near_duplicates.near_duplicate_groups(documents_df)
        .drop("fingerprint")
        .collect()
    )
    expected = [(None, 7), (7, 7), (7, 7), (9, 7), (None, None), (None, None), (7, 7)]
    assert sorted(map(tuple, groups), key=repr) == sorted(expected, key=repr)
    deduplicated = collected(near_duplicates.drop_near_duplicates(documents_df))
    assert len(deduplicated) == 3 and {row[:2] for row in deduplicated} == {
        (7, a),
        (7, c),
        (None, b),
    }


def test_empty_corpus_returns_no_groups(corpus):
    assert near_duplicates.near_duplicate_groups(corpus([])).collect() == []
