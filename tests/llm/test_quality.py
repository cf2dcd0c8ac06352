"""Test the nearest-neighbour quality classifier. The low-quality texts are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from farelens.llm import quality
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def example(seed):
    words = generate_text(seed, 30 + seed % 200).split()
    low_quality_texts = [
        " ".join(words[:2] * 40),
        "### ".join(words),
        " ".join(words).upper(),
    ]
    return (
        (low_quality_texts[seed % 7], 0)
        if seed % 7 < 3
        else (" ".join(words).capitalize() + ".", 1)
    )


@pytest.fixture
def trained(corpus, frame):
    documents_df = corpus((doc_id, example(doc_id)[0]) for doc_id in range(400))
    labels_df = frame(
        [(doc_id, example(doc_id)[1]) for doc_id in range(-50, 400)], LABELS_SCHEMA
    )
    return quality.train_quality_model(documents_df, labels_df, max_examples=250)


def test_classifies_held_out_texts_and_scores_edge_cases(corpus, collected, trained):
    assert len(trained.labels) == 250
    held_out = [example(seed) for seed in range(1_000, 1_200)]
    texts = [
        *(text for text, _ in held_out),
        *EDGE_CASE_TEXTS,
        generate_text(1, 300) + generate_text(2, 30_000).upper(),
    ]
    documents_df = corpus([*enumerate(texts), (None, texts[4]), (None, texts[4])])
    scores = [
        row.score for row in collected(quality.score_quality(documents_df, trained))
    ]
    assert [int(score >= quality.THRESHOLD) for score in scores[:200]] == [
        label for _, label in held_out
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[200] == scores[201] and scores[4] == scores[-1] == scores[-2]
    assert scores[-3] < quality.THRESHOLD


def test_blockwise_knn_scores_match_full_sort_with_ties(trained):
    labels = np.random.default_rng(1).random(500)
    model = replace(
        trained, vectors=np.tile(trained.vectors, (2, 1)), labels=labels, neighbours=5
    )
    texts = pa.array([example(seed)[0] for seed in range(2_000, 2_150)])
    vectors = quality._apply_tfidf(quality.term_counts(texts), model.idf) @ model.basis
    for score, vector in zip(model.scores(texts), vectors):
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        is_neighbour = similarities >= np.sort(similarities)[-5] - 1e-9
        assert is_neighbour.sum() >= 6
        assert score == pytest.approx(
            np.average(labels[is_neighbour], weights=similarities[is_neighbour])
        )


def test_term_counts_are_independent_of_adjacent_rows():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b a b",
        "a b a b",
        "b b",
        generate_text(1),
    ]
    unbatched_counts = np.vstack(
        [quality.term_counts(pa.array([text])) for text in texts]
    )
    assert (quality.term_counts(pa.array(texts)) == unbatched_counts).all()


def test_handles_duplicate_conflicting_and_invalid_labels(corpus, frame):
    documents_df = corpus(
        [(1, "a"), (1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (9, 0),
    ]
    assert quality.train_quality_model(
        documents_df, frame(labels, LABELS_SCHEMA)
    ).labels.tolist() == [1, 0.5]


def test_handles_empty_tables(corpus, frame, collected):
    untrained_model = quality.train_quality_model(corpus([]), frame([], LABELS_SCHEMA))
    assert (
        collected(quality.score_quality(corpus([(1, "a")]), untrained_model))[0].score
        == 1
    )
    assert quality.score_quality(corpus([]), untrained_model).collect() == []
