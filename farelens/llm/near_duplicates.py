"""Near-duplicate detection using SimHash and multi-index hashing.

Distinct fingerprints are indexed by each of their two 32-bit segments. Two fingerprints within
the maximum Hamming distance must be close in at least one segment, so each fingerprint probes a
small Hamming ball around its segments for candidates, then verifies the full distance (Norouzi
et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelens.llm.batches import make_text_udf, to_utf8_bytes
from farelens.llm.columns import (
    constant_array,
    document_key,
    unique_column_name,
    text_or_empty,
)
from farelens.llm.components import connected_components
from farelens.llm.fingerprints import majority_bits
from farelens.llm.lookups import lookup_join, salted_join
from farelens.runtime import broadcast_if_small, checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 256
HASH_SEED = 42

_SEGMENT_BITS = 32
_MAX_SUPPORTED_DISTANCE = 4


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle
    counts. A text shorter than one shingle is treated as a single shingle. Null texts and texts
    with no words hash to 0.
    """
    simhash_udf = make_text_udf(
        partial(_compute_simhashes, shingle_words=shingle_words), "long"
    )
    return simhash_udf(F.coalesce(text, F.lit("")))


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Texts with no words have fingerprint 0 and are grouped like any other. Duplicate rows and rows
    with a null id are included; ``component_id`` is null only if every id in the group is null.
    """
    hashed_df = _fingerprint_documents(documents, id_col, text_col, shingle_words)
    return salted_join(
        hashed_df, _find_canonical_documents(hashed_df, max_distance), ["fingerprint"]
    ).select(
        F.when(~F.col("document.unnumbered"), F.col("document.id")).alias(id_col),
        "fingerprint",
        F.when(~F.col("leader.unnumbered"), F.col("leader.id")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``near_duplicate_groups``.

    Null ids sort last, ties are broken by a hash of the text, and identical rows are deduplicated.
    """
    hashed_df = _fingerprint_documents(documents, id_col, text_col, shingle_words)
    key_col = unique_column_name(documents, "document")
    canonical_df = _find_canonical_documents(hashed_df, max_distance).filter(
        "earliest = leader"
    )
    keyed_df = documents.withColumn(
        key_col, document_key(id_col, text_col)
    ).dropDuplicates([key_col])
    return keyed_df.join(
        canonical_df.select(F.col("leader").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def find_close_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return one ``fingerprint, neighbour`` row per distinct pair within ``max_distance``.

    Buckets with more than ``hot_bucket_threshold`` entries are not scanned. A probe that hits a
    hot bucket also enumerates the Hamming ball around its other segment and joins on the full
    fingerprint. This bounds the work per probe regardless of skew, without changing the result.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    low = "fingerprint & 4294967295"
    high = f"shiftrightunsigned(fingerprint, {_SEGMENT_BITS})"
    segments_df = fingerprints.selectExpr(
        "fingerprint",
        f"stack(2, 0, {low}, {high}, 1, {high}, {low}) AS (segment, value, rest)",
    )
    index_df = segments_df.toDF("neighbour", "segment", "bucket", "neighbour_rest")
    bucket_keys = ["segment", "bucket"]
    bucket_sizes_df = index_df.groupBy(*bucket_keys).count()
    hot_buckets_df = broadcast_if_small(
        bucket_sizes_df.filter(F.col("count") > hot_bucket_threshold).select(
            *bucket_keys
        )
    )

    # A matching pair that exceeds the first radius in one segment is within the second radius in
    # the other. Probe only from the larger segment values so that each pair is found once.
    radii = max_distance // 2, (max_distance - 1) // 2
    masks = F.when(F.col("segment") == 0, _hamming_ball_masks(radii[0])).otherwise(
        _hamming_ball_masks(radii[1])
    )
    probes_df = (
        segments_df.withColumn("flips", F.explode(masks))
        .withColumn("bucket", F.expr("value ^ flips"))
        .filter("bucket <= value")
    )
    candidates_df = probes_df.join(
        index_df.join(hot_buckets_df, bucket_keys, "left_anti"), bucket_keys
    )
    if not hot_buckets_df.isEmpty():
        remaining_masks = F.array(
            *(
                _hamming_ball_masks(max_distance - num_flips)
                for num_flips in range(radii[0] + 1)
            )
        )
        hot_probes_df = (
            probes_df.join(hot_buckets_df, bucket_keys, "left_semi")
            .withColumn(
                "neighbour_rest", F.explode(remaining_masks[F.bit_count("flips")])
            )
            .withColumn("neighbour_rest", F.expr("rest ^ neighbour_rest"))
        )
        candidates_df = candidates_df.unionByName(
            hot_probes_df.join(index_df, [*bucket_keys, "neighbour_rest"])
        )
    return (
        candidates_df.filter("flips != 0 OR neighbour_rest < rest")
        .filter(f"segment = 0 OR bit_count(rest ^ neighbour_rest) > {radii[0]}")
        .filter(f"bit_count(fingerprint ^ neighbour) <= {max_distance}")
        .select("fingerprint", "neighbour")
    )


def _hamming_ball_masks(radius: int) -> Column:
    """Return all XOR masks that flip at most ``radius`` bits of a segment."""
    bit_sets = (
        bits
        for n in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), n)
    )
    return constant_array((sum(1 << bit for bit in bits) for bits in bit_sets), "long")


def _fingerprint_documents(
    documents: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    return checkpoint(
        documents.select(
            document_key(id_col, text_col).alias("document"),
            simhash(text_or_empty(text_col), shingle_words).alias("fingerprint"),
        )
    )


def _find_canonical_documents(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum document key per fingerprint (``earliest``) and per group (``leader``)."""
    distinct_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(F.min("document").alias("earliest"))
    )
    components_df = connected_components(
        find_close_fingerprints(distinct_df, max_distance)
    )
    members_df = checkpoint(
        distinct_df.join(components_df.toDF("fingerprint", "root"), "fingerprint")
    )
    canonical_df = members_df.groupBy("root").agg(F.min("earliest").alias("leader"))
    mapping_df = lookup_join(members_df, canonical_df, ["root"]).select(
        "fingerprint", "leader"
    )
    joined_df = distinct_df.join(mapping_df, "fingerprint", "left")
    return checkpoint(joined_df.withColumn("leader", F.coalesce("leader", "earliest")))


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = []
    for text in to_utf8_bytes(texts):
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes.append(
            np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        )
    return pa.array(
        majority_bits(
            np.concatenate(hashes), [len(text_hashes) for text_hashes in hashes]
        )
    )
