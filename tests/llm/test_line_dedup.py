"""Tests for fuzzy line deduplication against an all-pairs reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm import edit_distance, line_anchors, line_dedup, tiles
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, add_typos, generate_text

LINE_STRATEGY = st.text("ab é🙂", max_size=80)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    LINE_STRATEGY, LINE_STRATEGY, LINE_STRATEGY, st.sampled_from([0.3, 0.5, 0.8, 1.0])
)
def test_edit_similarity(left, right, affix, min_similarity):
    left = affix + left + affix
    right = affix + right + affix
    distance = brute_force.levenshtein(left, right)
    assert edit_distance.levenshtein(left, right) == distance
    expected = distance <= (1 - min_similarity) * max(len(left), len(right)) + 1e-9
    assert edit_distance.similar(left, right, min_similarity) == expected


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aB1 .\n\t\r\x0b\x00\x1c\xa0É—🙂", max_size=30), min_size=1, max_size=5
    )
)
def test_describe_lines_matches_per_line_reference(texts):
    def describe_each_line(text):
        for line_number, line in enumerate(text.split("\n")):
            if words := brute_force.tokenize_words(line) or brute_force.words(line):
                normalized = " ".join(words).encode()
                word_hashes = [xxhash.xxh3_64_intdigest(word) for word in set(words)]
                fingerprint = brute_force.bitwise_majority(word_hashes)
                yield line_number, len(normalized), xxhash.xxh3_128_digest(
                    normalized
                ), fingerprint

    for text, lines in zip(
        texts, line_dedup.describe_lines(pa.array(texts)).to_pylist()
    ):
        actual = [(*fields, bits % 2**64) for *fields, bits in map(dict.values, lines)]
        assert actual == list(describe_each_line(text))


@pytest.mark.parametrize(
    "lines, tables", [(0, 5), (10**6, 5), (10**9, 15), (10**10, 35)]
)
def test_close_fingerprints_share_a_block_at_any_corpus_size(lines, tables):
    masks = line_dedup.block_masks(4, lines)
    rng = random.Random(1)
    assert len(masks) == tables
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "limit, value",
    [("TILE_LINES", 2_048), ("TILE_LINES", 6), ("_LINES_PER_BUCKET", 1e-3)],
)
def test_matches_reference_for_any_tile_or_bucket_size(
    corpus, collected, monkeypatch, limit, value
):
    monkeypatch.setattr(line_dedup, limit, value)
    rng = random.Random(1)
    base = generate_text(1, 120)
    cluster = [
        add_typos(base, *rng.sample(range(120), rng.randint(1, 3))) for _ in range(50)
    ]
    reordered = [" ".join(rng.sample(base.split(), 120)) for _ in range(4)]
    lines = [*cluster, *reordered, *(generate_text(n, n % 9) for n in range(40))]
    lines += ["Share THIS!", "share—this"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=5))) for n in rng.sample(range(-50, 50), 70)
    ]

    expected = brute_force.remove_duplicate_lines(rows)
    actual = collected(line_dedup.dedup_lines(corpus(rows)))
    assert {row.doc_id: row.text for row in actual} == expected
    remaining_lines = "\n".join(expected.values()).split("\n")
    assert sum(line in cluster for line in remaining_lines) < 35
    assert sum(line in reordered for line in remaining_lines) == 4


def test_groups_similar_lines_regardless_of_fingerprint(corpus, collected):
    # Synthetic data: lines, and copies with a replaced word, typos or missing spaces.
    lines = [
        "house",
        "horse",
        "hose",
        "漢字🙂漢字",
        "漢字x漢字",
        "=" * 200,
        ("=" * 19 + "-") * 10,
    ]
    for seed in range(120):
        size = 2 + seed
        line = generate_text(seed, size)
        words = line.split()
        words[size // 2] = generate_text(-1 - seed, 1)
        variants = [
            " ".join(words),
            add_typos(line, *range(0, size, 3)),
            line.replace(" ", "", 4),
        ]
        lines += [line, variants[seed % 3]]
    rows = list(enumerate(lines))

    expected = brute_force.remove_duplicate_lines(rows)
    assert sum(not text for text in expected.values()) > 110
    actual = collected(line_dedup.dedup_lines(corpus(rows)))
    assert {row.doc_id: row.text for row in actual} == expected


@pytest.mark.parametrize("least", [0.6, 0.8])
def test_deduplicates_at_similarity_threshold_but_not_below(corpus, collected, least):
    rows = []
    for length in range(10, 520, 15):
        for extra_edits in (0, 1):
            line = generate_text(2 * length + extra_edits, length).replace(" ", "")[
                :length
            ]
            rows += [
                (len(rows), line),
                (len(rows) + 1, line[: round(least * length) - extra_edits]),
            ]
    rules = line_dedup.LineDedupRules(min_similarity=least)
    actual = collected(line_dedup.dedup_lines(corpus(rows), rules=rules))
    assert [row.n_removed for row in actual] == [0, 1, 0, 0] * (len(rows) // 4)


def test_lines_outside_large_clusters_are_not_shuffled_row_by_row(
    corpus, collected, monkeypatch
):
    # Synthetic data: lines, and copies with a random fifth of their characters corrupted.
    rng = random.Random(1)
    lines = [generate_text(seed, 50) for seed in range(200)]
    for line in lines[:]:
        corrupted = set(rng.sample(range(len(line)), len(line) // 5))
        lines.append(
            "".join("0" if i in corrupted else char for i, char in enumerate(line))
        )
    tiled_counts, ring_tiles = [], tiles.ring_tiles

    def spy_ring_tiles(entries, crowded):
        tiled_counts.append(entries.count())
        return ring_tiles(entries, crowded)

    monkeypatch.setattr(tiles, "ring_tiles", spy_ring_tiles)
    removed = [
        row.n_removed
        for row in collected(line_dedup.dedup_lines(corpus(enumerate(lines))))
    ]
    assert sum(tiled_counts) < len(lines)
    assert sum(removed[:200]) == 0 and sum(removed[200:]) >= 170


def test_partial_matches_do_not_retile_a_cluster_per_anchor(
    corpus, collected, monkeypatch
):
    # Synthetic data: near-duplicates of a line, and other lines that contain a third of it.
    rng, base = random.Random(1), generate_text(1, 90)
    cluster = sorted({add_typos(base, *rng.sample(range(90), 2)) for _ in range(400)})
    partial_matches = []
    for start in range(0, 61, 10):
        words = generate_text(-2 - start, 90).split()
        words[start : start + 30] = base.split()[start : start + 30]
        partial_matches.append(" ".join(words))
    tiled_counts, ring_tiles = [], tiles.ring_tiles

    def spy_ring_tiles(entries, crowded):
        tiled_counts.append(entries.count())
        return ring_tiles(entries, crowded)

    monkeypatch.setattr(tiles, "ring_tiles", spy_ring_tiles)
    actual = collected(
        line_dedup.dedup_lines(corpus(enumerate(cluster + partial_matches)))
    )
    assert [row.text for row in actual if row.text] == [cluster[0], *partial_matches]
    assert sum(tiled_counts) < 5 * len(cluster)


def test_lines_with_common_prefix_or_suffix_match_only_if_similar(corpus, collected):
    # Synthetic data: lines that share a passage as a suffix or a repeated phrase as a prefix.
    suffix = generate_text(-1, 30)
    prefix = "buy it now " * 15
    lines = [f"{generate_text(seed, 4 + seed % 12)} {suffix}" for seed in range(40)]
    lines += [f"{prefix}{generate_text(seed, 4 + seed % 12)}" for seed in range(40, 80)]
    rows = list(enumerate(lines))

    expected = brute_force.remove_duplicate_lines(rows)
    assert 15 < sum(not text for text in expected.values()) < 65
    actual = collected(line_dedup.dedup_lines(corpus(rows)))
    assert {row.doc_id: row.text for row in actual} == expected


@pytest.mark.parametrize(
    "longest, least", [(6, 0.5), (70, 0.5), (140, 0.55), (200, 0.55)]
)
def test_batch_prefilter_passes_similar_pairs(longest, least):
    rng, (left_ids, right_ids) = random.Random(1), np.triu_indices(30, 1)
    lines = [
        "".join(rng.choices("aé🙂", k=rng.randint(longest // 2, longest)))
        for _ in range(30)
    ]
    expected = [
        brute_force.levenshtein(a, b) <= (1 - least) * max(len(a), len(b)) + 1e-9
        for a, b in (
            (lines[left], lines[right]) for left, right in zip(left_ids, right_ids)
        )
    ]
    assert any(expected) and not all(expected)
    actual = edit_distance.Screen(lines, least).passes(
        np.tile(left_ids, 30), np.tile(right_ids, 30)
    )
    assert actual.tolist() == expected * 30


def test_pairs_resolved_in_batch_skip_scalar_comparison(monkeypatch):
    lines = [generate_text(seed, 40)[:120] for seed in range(400)]
    right_lines = [
        add_typos(line, 3) if i % 2 else lines[i - 1] for i, line in enumerate(lines)
    ]
    nodes = list(range(len(lines)))
    pairs = pa.record_batch(
        {"left": nodes, "right": nodes, "left_line": lines, "right_line": right_lines}
    )
    scalar_calls = []
    original_cost = edit_distance._word_by_word_cost

    def spy_cost(left, right, limit):
        scalar_calls.append(left)
        return original_cost(left, right, limit)

    monkeypatch.setattr(edit_distance, "_word_by_word_cost", spy_cost)
    (matches,) = line_dedup._similar_pairs(iter([pairs]), line_dedup.LineDedupRules())
    assert matches["left"].to_pylist() == nodes[1::2]
    assert scalar_calls == []


def test_pairs_of_varying_lengths_are_batched(monkeypatch):
    lines = [generate_text(seed, 250)[: 100 + 9 * (seed // 2)] for seed in range(200)]
    scalar_calls = []
    original_similar = edit_distance.similar

    def spy_similar(left, right, min_similarity):
        scalar_calls.append(left)
        return original_similar(left, right, min_similarity)

    monkeypatch.setattr(edit_distance, "similar", spy_similar)
    left_ids = np.arange(0, len(lines), 2)
    assert not edit_distance.Screen(lines, 0.8).links(left_ids, left_ids + 1).any()
    assert len(scalar_calls) < len(left_ids) / 2


def test_prefilter_rejects_common_prefix_pair_by_scanning_from_the_end():
    # A pair still active after all others finish is left undecided, as a forward scan would cause.
    lines = [generate_text(seed, 200)[:900] for seed in range(200)]
    lines += [lines[0], lines[0][:600] + lines[1][600:]]
    left_ids = np.arange(0, len(lines), 2)
    assert not edit_distance.Screen(lines, 0.8).passes(left_ids, left_ids + 1).any()


def test_distance_is_exact_up_to_limit_for_any_edit_position():
    # Synthetic data: random strings, and copies with substrings deleted, inserted or replaced.
    rng, lines, expected = random.Random(1), [], []
    for length in range(5, 600, 7):
        chars = rng.choices("abcdé🙂", k=length)
        left = "".join(chars)
        for pos in rng.sample(
            [0, length // 2, length * 7 // 8, rng.randrange(length)], 2
        ):
            num_deleted, num_inserted = (rng.randint(0, length // 5) for _ in range(2))
            chars[pos : pos + num_deleted] = rng.choices("abcdé🙂", k=num_inserted)
        right = "".join(chars)
        distance = brute_force.levenshtein(left, right)
        assert edit_distance.levenshtein(left, right, distance) == distance
        assert edit_distance.levenshtein(left, right, distance - 1) >= distance
        lines += [left, right]
        expected.append(distance <= 0.2 * max(len(left), len(right)) + 1e-9)
    assert any(expected) and not all(expected)
    left_ids = np.tile(np.arange(0, len(lines), 2), 40)
    assert (
        edit_distance.Screen(lines, 0.8).passes(left_ids, left_ids + 1).tolist()
        == expected * 40
    )


def test_context_filter_rejects_only_pairs_over_mismatch_limit():
    def decode_context(packed):
        bits = packed[:, None] >> np.arange(32) & 1
        return ["".join(map(str, side)) for side in bits[:2] + 2 * bits[2:]]

    def count_mismatches(left, right):
        pairs = zip(decode_context(left), decode_context(right))
        return 64 - sum(
            next(brute_force.common_subsequence_lengths(a, [b])) for a, b in pairs
        )

    rng = np.random.default_rng(1)
    contexts, noise = rng.integers(-(2**31), 2**31, (2, 400, 4), np.int32)
    noise[:200] &= (1 << rng.integers(8, 31, (200, 1), np.int32)) - 1
    noise[200:] <<= rng.integers(0, 24, (200, 1), np.int32)
    expected = np.array(list(map(count_mismatches, contexts, contexts ^ noise)))
    indices, mismatches = line_anchors._filter_by_context_mismatches(
        contexts, contexts ^ noise, 14
    )
    assert 50 < len(indices) < 350
    assert indices.tolist() == np.flatnonzero(expected <= 14).tolist()
    assert mismatches.tolist() == expected[indices].tolist()


def test_near_duplicates_match_without_full_edit_distance(monkeypatch):
    lines = [generate_text(seed, 30 + 40 * seed) for seed in range(50)]
    variants = [add_typos(line, 0, 11, -1).replace(" ", " né ", 2) for line in lines]
    nodes = list(range(len(lines)))
    pairs = pa.record_batch(
        {"left": nodes, "right": nodes, "left_line": lines, "right_line": variants}
    )
    monkeypatch.setattr(
        line_dedup, "Screen", lambda *_: pytest.fail("compared in full")
    )
    (matches,) = line_dedup._similar_pairs(iter([pairs]), line_dedup.LineDedupRules())
    assert matches["left"].to_pylist() == nodes


@pytest.mark.parametrize("least", [0.3, 0.8, 1.0])
def test_upper_bound_check_has_no_false_positives(least):
    # Synthetic data: characters that share some UTF-8 bytes, and randomly edited copies.
    rng = random.Random(1)
    left_lines = []
    right_lines = []
    for _ in range(1_500):
        alphabet = rng.choice(["ab", "abcdefgh ", "aéèũ漢湢🙂🙃\x00"])
        chars = rng.choices(alphabet, k=rng.randint(1, 150))
        left_lines.append("".join(chars))
        for _ in range(rng.randint(0, len(chars) // 4 + 1)):
            i = rng.randint(0, len(chars))
            chars[i : i + rng.randint(0, 3)] = rng.choices(
                alphabet, k=rng.randint(0, 3)
            )
        right_lines.append("".join(chars))
    is_similar = edit_distance.is_similar_by_upper_bound(
        pa.array(left_lines), pa.array(right_lines), least
    )
    assert is_similar.any() and not is_similar.all()
    for left, right in (
        (left_lines[i], right_lines[i]) for i in np.flatnonzero(is_similar)
    ):
        max_edits = (1 - least) * max(len(left), len(right)) + 1e-9
        assert brute_force.levenshtein(left, right) <= max_edits


@pytest.mark.parametrize("letters", [3, 60, 400])
def test_batch_similarity_is_exact_for_any_alphabet_size(letters):
    # Synthetic data: random strings, and copies edited to be near the similarity threshold.
    rng = random.Random(1)
    alphabet = [chr(0x4E00 + i) for i in range(letters)]
    lines = []
    for length in [*range(1, 200, 3), 63, 64, 65, 128]:
        line_alphabet = alphabet[: rng.choice([3, letters])]
        chars = rng.choices(line_alphabet, k=length)
        lines.append("".join(chars))
        for _ in range(length // 4 + rng.randint(0, 3)):
            i, (num_deleted, num_inserted) = rng.randrange(length), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            chars[i : i + num_deleted] = rng.choices(alphabet, k=num_inserted)
        lines.append("".join(chars))
    expected = [
        brute_force.levenshtein(left, right) <= 0.2 * max(len(left), len(right)) + 1e-9
        for left, right in zip(lines[::2], lines[1::2])
    ]
    assert any(expected) and not all(expected)
    left_ids = np.tile(np.arange(0, len(lines), 2), 30)
    assert (
        edit_distance.Screen(lines, 0.8).links(left_ids, left_ids + 1).tolist()
        == expected * 30
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(LINE_STRATEGY, LINE_STRATEGY, st.integers(1, 9))
def test_common_subsequences(left, right, repeats):
    left, right = left * repeats, right * repeats
    lcs_length = next(brute_force.common_subsequence_lengths(left, [right]))
    assert edit_distance.has_common_subsequence(left, right, lcs_length)
    assert not edit_distance.has_common_subsequence(left, right, lcs_length + 1)


def test_lines_with_few_candidates_are_verified_without_sketches(
    corpus, collected, monkeypatch
):
    # Synthetic data: lines, copies with typos, and lines that share only a prefix.
    lines = [generate_text(seed, 30) for seed in range(20)]
    variants = [add_typos(line, *range(0, 30, 4)) for line in lines]
    prefix_matches = [
        f"{line[:90]} {generate_text(-1 - seed, 16)}"
        for seed, line in enumerate(lines, 100)
    ]
    rows = list(enumerate(lines + variants + prefix_matches))
    monkeypatch.setattr(line_dedup, "_sketched", lambda *_: pytest.fail("sketched"))
    actual = collected(line_dedup.dedup_lines(corpus(rows)))
    assert [row.text for row in actual] == lines + [""] * len(variants) + prefix_matches


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_close_fingerprints_are_found_once_without_comparing_whole_buckets(
    monkeypatch, distance
):
    rng = np.random.default_rng(1)
    masks = line_dedup.block_masks(distance, 1)
    # All originals share a bucket under the last mask; the first has a cluster of near-duplicates.
    originals = rng.integers(-(2**63), 2**63, 1_500) & ~masks[-1]
    variants = np.append(originals, originals[[0] * 100])
    for _ in range(distance + 1):
        variants ^= (rng.random(len(variants)) < 0.7) << rng.integers(
            0, 64, len(variants)
        )
    fingerprints = np.append(originals, variants)
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    batch = pa.record_batch(
        {"node": np.arange(len(distances)), "fingerprint": fingerprints}
    )
    blocks = np.sort(
        np.concatenate([*line_dedup._blocks(batch, masks)]), order="bucket"
    )
    comparison_counts = []
    bitwise_count = np.bitwise_count

    def spy_bitwise_count(differences):
        comparison_counts.append(differences.size)
        return bitwise_count(differences)

    monkeypatch.setattr(np, "bitwise_count", spy_bitwise_count)
    pairs = np.hstack(
        [*line_dedup._close_pairs_by_bands(blocks, lambda _: True, masks, distance)]
    )
    actual = np.sort(blocks["node"][pairs], axis=0).T.tolist()
    assert sorted(actual) == np.argwhere(np.triu(distances <= distance, 1)).tolist()
    assert sum(comparison_counts) < len(originals) ** 2 / 2


def test_shifted_lines_are_similar_only_within_edit_limit(monkeypatch):
    text = generate_text(1, 400).replace(" ", "")
    for left, right in [(text[:1_000], text[100:1_100]), (text[:950], text[75:1_075])]:
        assert edit_distance.similar(left, right, 0.8) and edit_distance.similar(
            right, left, 0.8
        )
    assert not edit_distance.similar(text[:1_000], text[101:1_101], 0.8)
    monkeypatch.setattr(
        edit_distance, "levenshtein", lambda *_: pytest.fail("compared in full")
    )
    assert not edit_distance.similar(text[:1_000], text[180:1_180], 0.8)


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(corpus, collected):
    lines = [generate_text(seed, 6) for seed in range(9_000)]
    long_text = "\n".join(lines + lines[:1_000])
    rows = [
        (20, "a b\n\n---\nA, b.\n---\n==="),
        (21, "c\na b"),
        (21, "c\na b"),
        (22, long_text),
    ]
    documents_df = corpus([*enumerate(EDGE_CASE_TEXTS), *rows, (None, "c\nd")])
    actual = collected(line_dedup.dedup_lines(documents_df))
    assert [(row.text, row.n_removed) for row in actual[:-5]] == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    assert [(row.text, row.n_lines, row.n_removed) for row in actual[-5:]] == [
        ("a b\n\n---\n===", 5, 2),
        ("c", 2, 1),
        ("c", 2, 1),
        ("\n".join(lines), 10_000, 1_000),
        ("d", 2, 1),
    ]


def test_empty_input(corpus):
    assert line_dedup.dedup_lines(corpus([])).collect() == []
