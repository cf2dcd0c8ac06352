"""A k-nearest-neighbours (k-NN) text quality classifier.

Texts are converted to TF-IDF vectors over hashed terms and projected onto the leading singular
vectors of the labelled sample (latent semantic analysis). The labelled vectors are broadcast, and
texts are scored in blocks using their exact cosine similarity to every labelled vector.

Each word yields three features: the word itself, its shape, and the distance to its previous
occurrence. This makes spam and garbled text cluster together regardless of language or topic.
"""

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farelens.llm.batches import make_text_udf, to_utf8_bytes
from farelens.llm.columns import column, text_or_empty
from farelens.runtime import checkpoint

MAX_EXAMPLES = 8_000
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.7

_WORD_TERMS = 1_024
_SHAPE_TERMS = 256
_ECHO_TERMS = 32
_LENGTH_TERMS = 16
_TERM_GROUP_OFFSETS = np.cumsum(
    [0, _WORD_TERMS, _SHAPE_TERMS, _ECHO_TERMS, _LENGTH_TERMS]
)
_GROUP_WEIGHTS = 0.5, 1.0, 1.0, 0.3
_EXAMPLE_BLOCK_SIZE = 1_024
_TEXT_BLOCK_SIZE = 64
_TIE_TOLERANCE = 1e-9

# Character classes for the first and last byte of a word. Class 0 is whitespace.
_BYTE_CLASSES = (
    string.whitespace,
    string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]",
)
_CLASS_OF_BYTE = np.array(
    [
        next((n for n, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars), 7)
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted model: IDF weights, LSA basis, and the training examples' unit vectors and labels."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text as the cosine-weighted mean label of its nearest neighbours.

        Examples tied with the k-th neighbour are included. A text with no similar examples gets
        the overall mean label. A model with no examples cannot reject anything and returns all 1s.
        """
        if not len(self.labels):
            return np.ones(len(texts))
        vectors = _l2_normalise(_apply_tfidf(term_counts(texts), self.idf) @ self.basis)
        scores = np.full(len(texts), self.labels.mean())
        kth = max(0, len(self.labels) - self.neighbours)
        for start in range(0, len(texts), _TEXT_BLOCK_SIZE):
            similarities = vectors[start : start + _TEXT_BLOCK_SIZE] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth, None] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            text_indices, example_indices = np.divmod(
                np.flatnonzero(similarities >= cutoff), len(self.labels)
            )
            weights = similarities[text_indices, example_indices]
            total_weight = np.bincount(text_indices, weights, len(similarities))
            positive_weight = np.bincount(
                text_indices, weights * self.labels[example_indices], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + _TEXT_BLOCK_SIZE],
                where=total_weight > 0,
            )
        return scores.round(9)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` labelled documents, sampled by a hash of the id.

    The limit bounds the data collected to the driver and later broadcast. Labels other than 0 and
    1, null ids and labels with no matching document are ignored. Duplicate rows count once, an id
    with both labels gets 0.5, and an id with several texts uses the first in byte order.
    """
    doc_id = column(id_col).cast("long").alias("id")
    texts_df = documents.select(doc_id, text_or_empty(text_col).alias("text"))
    sampled_labels_df = checkpoint(
        labels.select(doc_id, column(label_col).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(((F.min("label") + F.max("label")) / 2).alias("label"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    term_counts_udf = make_text_udf(_compressed_term_counts, "binary")
    examples = sorted(
        texts_df.join(F.broadcast(sampled_labels_df), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("id", "label", term_counts_udf(F.col("text")).alias("counts"))
        .collect()
    )
    counts = np.zeros((len(examples), _TERM_GROUP_OFFSETS[-1]), np.int32)
    for row, example in zip(counts, examples):
        row[:] = np.frombuffer(zlib.decompress(example["counts"]), "<i4")
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    blocks = np.array_split(counts, 1 + len(counts) // _EXAMPLE_BLOCK_SIZE)
    gram = sum(
        tfidf.T @ tfidf for tfidf in (_apply_tfidf(block, idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    basis = np.ascontiguousarray(
        eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -dimensions:]
    )
    vectors = np.vstack(
        [_l2_normalise(_apply_tfidf(block, idf) @ basis) for block in blocks]
    )
    example_labels = np.array([example["label"] for example in examples])
    return QualityModel(idf, basis, vectors, example_labels, neighbours)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1, computed from each row's full text alone.

    Identical texts get identical scores. Null and empty texts are scored as having no words.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return documents.withColumn(score_col, score_udf(text_or_empty(text_col)))


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a row per text: word, shape and repetition counts and a one-hot word-count bucket."""
    encoded = to_utf8_bytes(texts)
    hashes_by_text = [
        np.fromiter(map(xxh3_64_intdigest, t.lower().split()), np.uint64)
        for t in encoded
    ]
    word_counts = np.array([len(hashes) for hashes in hashes_by_text])
    hashes = np.concatenate(hashes_by_text)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    byte_classes = _CLASS_OF_BYTE.take(
        np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    )
    starts, ends = (np.flatnonzero(np.diff(byte_classes > 0)) + 1).reshape(-1, 2).T
    length_buckets = np.minimum((ends - starts) // 4, 3)
    shapes = length_buckets * 64 + byte_classes[starts] * 8 + byte_classes[ends - 1]

    def build_count_matrix(
        row_indices: np.ndarray, terms: np.ndarray, num_terms: int
    ) -> np.ndarray:
        flat_indices = row_indices * num_terms + np.minimum(
            terms.astype(np.int64), num_terms - 1
        )
        return np.bincount(flat_indices, minlength=len(texts) * num_terms).reshape(
            -1, num_terms
        )

    return np.hstack(
        [
            build_count_matrix(
                text_indices, hashes % np.uint64(_WORD_TERMS), _WORD_TERMS
            ),
            build_count_matrix(text_indices, shapes, _SHAPE_TERMS),
            build_count_matrix(
                text_indices,
                _repetition_features(hashes + text_indices.astype(np.uint64)),
                _ECHO_TERMS,
            ),
            build_count_matrix(
                np.arange(len(texts)), np.frexp(word_counts)[1], _LENGTH_TERMS
            ),
        ]
    )


def _repetition_features(keys: np.ndarray) -> np.ndarray:
    """Encode each word's log2-bucketed gap since its last occurrence and a repeated-phrase flag."""
    position_bits = np.uint64(len(keys).bit_length())
    sorted_keys = np.sort(keys << position_bits | np.arange(len(keys), dtype=np.uint64))
    positions = (sorted_keys & ((np.uint64(1) << position_bits) - np.uint64(1))).astype(
        np.int64
    )
    gaps = np.zeros(len(keys), np.int64)
    gaps[positions[1:]] = np.diff(positions) * (
        np.diff(sorted_keys >> position_bits) == 0
    )
    in_repeated_phrase = (gaps > 0) & (gaps == np.roll(gaps, 1))
    return 2 * np.frexp(gaps)[1] + in_repeated_phrase


def _compressed_term_counts(texts: pa.Array) -> pa.Array:
    return pa.array([zlib.compress(row, 1) for row in term_counts(texts).astype("<i4")])


def _apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply sublinear TF-IDF weighting and scale each term group to a fixed L2 norm."""
    weights = np.sqrt(counts, dtype=np.float64)
    weights *= idf
    for group, scale in zip(
        np.split(weights, _TERM_GROUP_OFFSETS[1:-1], axis=1), _GROUP_WEIGHTS
    ):
        group *= scale / _lengths(group)
    return weights


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), _TIE_TOLERANCE)[
        :, None
    ]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _lengths(vectors)
