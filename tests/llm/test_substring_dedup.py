"""Test substring deduplication against a brute-force set of all earlier windows."""

import random

import pytest

from farelens.llm import window_index
from farelens.llm.substring_dedup import Block, find_long_factors, remove_repeated_spans
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text


def assert_matches_brute_force(actual, input_rows, window_size):
    expected = brute_force.remove_duplicate_windows(input_rows, window_size)
    texts = dict(input_rows)
    assert [row.doc_id for row in actual] == sorted(texts)
    for row in actual:
        assert row.kept_text == " ".join(expected[row.doc_id])
        words = brute_force.words(row.text)
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(words),
            len(expected[row.doc_id]),
        )
        for start, length, source_id, source_start in row.factors:
            assert source_id < row.doc_id and length >= window_size
            assert (
                words[start:][:length]
                == brute_force.words(texts[source_id])[source_start:][:length]
            )


def test_finds_match_across_factor_boundary():
    reference_blocks = [
        Block(1, 0, b"a b c d".split()),
        Block(2, 10, b"x c d e".split()),
    ]
    assert find_long_factors(b"a b c d e f".split(), reference_blocks, 3) == [
        (0, 4, 1, 0),
        (2, 3, 2, 11),
    ]


def test_window_matching_uses_one_grouped_map_regardless_of_bucket_count(
    frame, monkeypatch
):
    monkeypatch.setattr(window_index, "TEXT_BYTES_PER_BUCKET", 1)
    texts_df = frame(
        [(doc_id, generate_text(1, 1_000)) for doc_id in (1, 2)], "id long, text string"
    )
    links_df = window_index.find_reference_links(texts_df, 13, 64)
    assert (
        links_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("FlatMapGroupsInArrow")
        == 1
    )
    assert sorted(links_df.collect()) == [(2, 1, block) for block in range(16)]


@pytest.mark.parametrize("size", [2_000, 500, 1])
def test_dense_overlaps_across_chunks_blocks_and_buckets(
    corpus, collected, monkeypatch, size
):
    monkeypatch.setattr(window_index, "TEXT_BYTES_PER_BUCKET", size)
    rng = random.Random(1)
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 120)]
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randrange(70))))
        for doc_id in doc_ids
    ]
    actual = collected(remove_repeated_spans(corpus(rows), min_words=7, block_words=4))
    assert_matches_brute_force(actual, rows, 7)
    assert (
        0.2
        < sum(row.n_removed for row in actual) / sum(row.n_words for row in actual)
        < 0.8
    )


def test_handles_shared_passages_duplicates_and_edge_cases(corpus, collected):
    long_text = generate_text(1, 30_000)
    passage = generate_text(2, 55)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        f"{passage} {passage}",
        "spam " * 500,
        "spam " * 900,
    ]
    texts += [
        f"{generate_text(n)} {passage}\n{generate_text(-n - 99)}" for n in range(10, 40)
    ]
    texts += [" ".join(long_text.split()[-count:]) for count in (12, 13)] + [
        passage.upper()
    ]
    actual = collected(remove_repeated_spans(corpus(enumerate(texts))))
    assert_matches_brute_force(actual, list(enumerate(texts)), 13)
    assert actual[8].factors == [(0, 30_000, 7, 0)]
    assert [row.n_removed for row in actual[-3:]] == [0, 13, 0]


def test_handles_null_ids_and_duplicate_rows(corpus, collected):
    a, b, c = (generate_text(seed, 20) for seed in range(3))
    rows = [
        (1, a),
        (1, a),
        (1, b),
        (2, a),
        (2, a),
        (3, b),
        (4, c),
        (None, a),
        (None, c),
    ]
    actual = collected(remove_repeated_spans(corpus(rows)))
    assert [row.n_removed for row in actual] == [0, 0, 0, 20, 20, 20, 0, 0, 0]


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_input_without_a_full_window_is_unchanged(corpus, rows):
    assert (
        remove_repeated_spans(corpus(rows)).select("doc_id", "kept_text").collect()
        == rows
    )
