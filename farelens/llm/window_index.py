"""Index linking each document to blocks of earlier documents that share a word window (n-gram).

Every window in the corpus is indexed. Each task reads a few megabytes of text at a time,
deduplicates its windows locally, and hash-partitions the rest into buckets, packed at about seven
bytes per window. A passage is therefore shuffled once per input chunk regardless of its frequency,
which keeps buckets balanced. The number of buckets grows with the corpus.

A single shuffle co-locates identical windows at any corpus size. With more buckets, each packed
row holds fewer windows, so the overhead per window increases.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farelens.llm.batches import iter_chunk_slices, runs, to_utf8_bytes
from farelens.llm.shipping import ship_library

TEXT_BYTES_PER_BUCKET = 4 << 20

_DIGEST_BYTES = 6
_DIGEST_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ROUTE_FACTOR = np.uint64(0xD1342543DE82EF95)
_PACKED = "bucket int, digests binary, places binary, links binary"
_LINKS = "id long, source long, block long"


def find_reference_links(texts: DataFrame, window: int, block_words: int) -> DataFrame:
    """Return distinct ``id, source, block`` links to blocks of documents with ``source < id``.

    ``texts`` must have non-null ``id`` and ``text`` columns. Any window of a document that also
    occurs in a document with a smaller id is guaranteed to start in one of its linked blocks.
    """
    spark = texts.sparkSession
    ship_library(spark)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = num_partitions * math.ceil(
        total_bytes / TEXT_BYTES_PER_BUCKET / num_partitions
    )

    # Sort for determinism, so a retried task produces the same chunks and output rows.
    sorted_df = texts.select("id", "text").sortWithinPartitions("id", "text")
    bucket_windows = partial(
        _bucket_windows, window, block_words, TEXT_BYTES_PER_BUCKET, buckets
    )
    packed_df = sorted_df.mapInArrow(bucket_windows, _PACKED).repartitionById(
        num_partitions, "bucket"
    )
    return (
        packed_df.groupBy("bucket").applyInArrow(_find_bucket_links, _LINKS).distinct()
    )


def _bucket_windows(
    window: int,
    block_words: int,
    piece_bytes: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], piece_bytes):
            digests, bucket_hashes, places = _hash_windows(
                batch[chunk_slice], window, block_words
            )
            if len(digests):
                first_idx, links = _find_first_occurrences(digests, places)
                yield _pack_buckets(
                    bucket_hashes[first_idx] % buckets,
                    digests[first_idx],
                    places[:, first_idx],
                    links,
                )


def _hash_windows(
    texts: pa.RecordBatch, window: int, block_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return window digests, bucket hashes and positions (a 2 x N array of ids and block numbers)."""
    word_lists = (text.split() for text in to_utf8_bytes(texts["text"]))
    hashes_per_doc = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64) for words in word_lists
    ]
    lengths = np.array([len(hashes) for hashes in hashes_per_doc])
    counts = np.maximum(lengths - window + 1, 0)
    offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets + np.repeat(np.cumsum(lengths) - lengths, counts)
    word_hashes = np.concatenate([*hashes_per_doc, np.zeros(window, np.uint64)])

    def compute_polynomial_hashes(multiplier: np.uint64) -> np.ndarray:
        sums = np.zeros(len(word_hashes) - window, np.uint64)
        for shift in range(window):
            sums += word_hashes[shift : shift + len(sums)]
            sums *= multiplier
        return sums[starts]

    places = np.stack(
        [np.repeat(texts["id"].to_numpy(), counts), offsets // block_words]
    )
    # Swap the byte order because the high bytes of a polynomial hash are the best mixed.
    return (
        compute_polynomial_hashes(_DIGEST_FACTOR).byteswap(),
        compute_polynomial_hashes(_ROUTE_FACTOR).byteswap(),
        places,
    )


def _find_first_occurrences(
    digests: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each digest's smallest-id occurrence, and links to it from larger ids."""
    ids, blocks = places
    order = np.argsort(digests)
    sorted_digests = digests[order]
    is_first = np.append(True, sorted_digests[1:] != sorted_digests[:-1])
    repeated = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
    dup_idx = order[repeated]
    dup_idx = order[repeated] = dup_idx[
        np.lexsort((blocks[dup_idx], ids[dup_idx], sorted_digests[repeated]))
    ]
    first_idx = dup_idx[is_first[repeated]][np.cumsum(is_first[repeated]) - 1]
    links = np.column_stack([ids[dup_idx], ids[first_idx], blocks[first_idx]])
    links = links[links[:, 1] < links[:, 0]]
    links = links[np.lexsort(links.T)]
    distinct_links = np.vstack(
        [links[:1], links[1:][(links[1:] != links[:-1]).any(axis=1)]]
    )
    return np.sort(order[is_first]), distinct_links


def _pack_buckets(
    buckets: np.ndarray, digests: np.ndarray, places: np.ndarray, links: np.ndarray
) -> pa.RecordBatch:
    """Pack windows into one row per bucket, distributing locally resolved links round-robin."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    buckets, places = buckets[order], places[:, order]
    truncated_digests = (
        digests[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_DIGEST_BYTES]
    )
    bucket_spans = list(runs(buckets))
    return pa.record_batch(
        {
            "bucket": buckets[[span.start for span in bucket_spans]].astype(np.int32),
            "digests": [truncated_digests[span].tobytes() for span in bucket_spans],
            "places": [_compress_positions(places[:, span]) for span in bucket_spans],
            "links": [
                links[i :: len(bucket_spans)].tobytes()
                for i in range(len(bucket_spans))
            ],
        }
    )


def _find_bucket_links(packed: pa.Table) -> pa.Table:
    """Return the links between one bucket's windows, plus those resolved before the shuffle."""
    truncated_digests = np.frombuffer(b"".join(packed["digests"].to_pylist()), np.uint8)
    padded_digests = np.pad(
        truncated_digests.reshape(-1, _DIGEST_BYTES), ((0, 0), (0, 8 - _DIGEST_BYTES))
    )
    places = np.hstack(
        [
            _decompress_positions(compressed)
            for compressed in packed["places"].to_pylist()
        ]
    )
    _, links = _find_first_occurrences(padded_digests.view("<u8").ravel(), places)
    map_side_links = np.frombuffer(
        b"".join(packed["links"].to_pylist()), np.int64
    ).reshape(-1, 3)
    return pa.table(
        list(np.vstack([links, map_side_links]).T), ["id", "source", "block"]
    )


def _compress_positions(places: np.ndarray) -> bytes:
    """Delta-encode ids and compress the positions by byte plane.

    Id deltas and block numbers are small, so most byte planes compress to almost nothing.
    """
    encoded = np.stack([np.diff(places[0], prepend=0), places[1]]).astype("<i8")
    planes = encoded.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_positions(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(2, 8, -1)
    id_deltas, blocks = planes.transpose(0, 2, 1).copy().view("<i8").reshape(2, -1)
    return np.stack([np.cumsum(id_deltas), blocks])
