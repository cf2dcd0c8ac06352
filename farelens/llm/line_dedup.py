"""Remove duplicate and near-duplicate lines across a corpus.

Exact duplicates are merged first, so each line is one row regardless of its frequency. The distinct
lines are joined on pigeonhole blocks of their SimHash fingerprints, which cheaply finds the closest
duplicates. A few edits can flip many fingerprint bits, so the lines are also joined on character
n-grams (see ``line_anchors``). Text is fetched only for candidates, to verify edit similarity. A
line with many candidates is first compared with two of them; buckets that still span several groups
are then searched in ``tiles``, where lines that share many buckets are included only once (see
``shared_anchors``). One occurrence is kept per connected component.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from farelens.llm import bucket_join, line_anchors, shared_anchors, tiles
from farelens.llm.batches import (
    build_list_array,
    iter_chunk_slices,
    runs,
    make_text_udf,
    to_utf8_bytes,
    rebatch_by_key,
)
from farelens.llm.bucket_join import Pairs, Wanted
from farelens.llm.columns import (
    column,
    document_key,
    let,
    unique_column_name,
    text_or_empty,
    with_lookup_columns,
)
from farelens.llm.components import connected_components
from farelens.llm.edit_distance import Screen, is_similar_by_upper_bound, similar
from farelens.llm.fingerprints import majority_bits
from farelens.llm.lookups import lookup_join, sparse_join
from farelens.runtime import (
    broadcast_if_small,
    checkpoint,
    materialize_to_parquet,
    union_all,
)
from farelens.sources.folders import scratch_folder

TILE_LINES = 2_048
TILE_BYTES = 8 << 20

_LINES_PER_BUCKET = 512
_ROWS_AT_ONCE = 64
_COMPARED_AT_ONCE = 1 << 17
_SMALL_BUCKET = 32
_SCREENED_BYTES = 3 << 20
_SCRAMBLE = np.uint64(0x2545F4914F6CDD1D)
_BLOCK = bucket_join.entry_dtype("<i8", fingerprint="<i8", mask_no="<i4")
_LINK = "left long, right long"
_WIDE_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]+"
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_SPACES = bytes.maketrans(_ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS))

type _Candidates = Callable[[pa.RecordBatch], Pairs]


@dataclass(frozen=True)
class LineDedupRules:
    """Thresholds for near-duplicate detection.

    Lines with an edit similarity of at least ``min_similarity`` are duplicates. Lines whose
    fingerprints are within Hamming distance ``max_distance`` are always compared.
    """

    max_distance: int = 4
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 32 or not 0 < self.min_similarity <= 1:
            raise ValueError("Need 0 <= max_distance < 32 and 0 < min_similarity <= 1.")


def dedup_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: LineDedupRules = LineDedupRules(),
) -> DataFrame:
    """Remove duplicate lines from the texts, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared in lower case, with each run of spaces and
    punctuation collapsed to one space; punctuation-only lines are compared as is. Blank lines are
    kept and not counted. Each duplicate group keeps its first line in the document with the
    smallest id. Null ids sort last, and a hash of the text breaks ties. Rows with the same id and
    text are treated as one document and get the same result. A null text stays null.
    """
    texts = documents.select(
        document_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    )
    with scratch_folder(documents.sparkSession, "lines") as folder:
        lines = materialize_to_parquet(_distinct_lines(texts), folder)
        groups = _find_duplicate_groups(lines, rules, folder)
        lines_to_keep = broadcast_if_small(
            _select_lines_to_keep(lines.select("node", "place"), groups)
        )
    key = document_key(id_col, text_col)
    result_col = unique_column_name(documents, "result")
    deduplicated = with_lookup_columns(
        documents,
        key,
        lines_to_keep,
        lambda kept: {result_col: _rebuild_document(text_col, kept)},
    )
    fields = {text_col: "text", "n_lines": "n_lines", "n_removed": "n_removed"}
    output_cols = {name: F.col(result_col)[field] for name, field in fields.items()}
    return deduplicated.withColumns(output_cols).drop(result_col)


def block_masks(max_distance: int, lines: int) -> list[int]:
    """Build bitmasks such that fingerprints within ``max_distance`` match under at least one.

    When split into ``max_distance + k`` blocks, two such fingerprints match in at least ``k``.
    ``k`` grows with the number of lines, which keeps buckets small without affecting the result.
    """
    required_bits = math.log2(max(lines, 1) / _LINES_PER_BUCKET)
    blocks_per_mask = next(
        k for k in range(1, 65) if 64 * k / (max_distance + k) >= required_bits
    )
    num_blocks = max_distance + blocks_per_mask
    boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
    )
    return masks.view(np.int64).tolist()


def describe_lines(texts: pa.Array, spelled: bool = False) -> pa.Array:
    """Return the line number, byte length, digest and fingerprint of each text's non-blank lines.

    The fingerprint is the SimHash of the line's distinct words. If ``spelled`` is true, also
    include the normalised line and its length.
    """
    lines = pc.split_pattern(texts, "\n")
    words = _normalise_and_tokenize(lines.flatten())
    normalised = pc.binary_join(words, " ")
    text_nos = pc.list_parent_indices(lines).to_numpy()
    sizes = pc.binary_length(normalised).to_numpy()
    fields = {
        "line_no": pa.array(
            np.arange(len(words)) - lines.offsets.to_numpy()[text_nos], pa.int32()
        ),
        "bytes": sizes,
        "digest": pa.array(
            map(xxh3_128_digest, to_utf8_bytes(normalised)), pa.binary()
        ),
        "fingerprint": _compute_simhashes(words),
    }
    if spelled:
        fields |= {"line": normalised, "length": pc.utf8_length(normalised)}
    non_blank = pa.record_batch(fields).filter(sizes > 0).to_struct_array()
    return build_list_array(
        non_blank, np.bincount(text_nos[sizes > 0], minlength=len(texts))
    )


def _normalise_and_tokenize(lines: pa.Array) -> pa.ListArray:
    """Normalise each line and split it into words; a blank line yields one empty word."""
    lines = lines.cast(pa.string())
    lowercased = pc.replace_substring_regex(pc.utf8_lower(lines), _WIDE_SEPARATORS, " ")
    cleaned = pa.array(
        [line.translate(_TO_SPACES).strip() for line in to_utf8_bytes(lowercased)],
        pa.string(),
    )
    normalised = pc.if_else(
        pc.equal(cleaned, ""), pc.ascii_trim_whitespace(lines), cleaned
    )
    return pc.ascii_split_whitespace(normalised)


def _compute_simhashes(words: pa.ListArray) -> np.ndarray:
    """Compute the SimHash of each list's distinct words, hashing each word once across all lists."""
    encoded = words.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_utf8_bytes(encoded.dictionary)), np.uint64
    )
    keys = np.sort(
        pc.list_parent_indices(words).to_numpy() << 32 | encoded.indices.to_numpy()
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return majority_bits(
        hashes[keys & 0xFFFFFFFF], np.bincount(keys >> 32, minlength=len(words))
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return one ``node`` per normalised ``line``, with its length, fingerprint and first occurrence."""
    line_schema = "line_no: int, bytes: int, digest: binary, fingerprint: long, line: string, length: int"
    describe_udf = make_text_udf(
        partial(describe_lines, spelled=True), f"array<struct<{line_schema}>>"
    )
    first_occurrence = F.min(
        F.struct(F.struct("document", "line_no").alias("place"), "line")
    ).alias("first")
    return (
        texts.select(
            "document", F.inline_outer(describe_udf(F.make_valid_utf8("text")))
        )
        .filter("digest IS NOT NULL")
        .groupBy("fingerprint", "digest", "bytes", "length")
        .agg(first_occurrence)
        .select("fingerprint", "bytes", "length", "first.*")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _select_lines_to_keep(places: DataFrame, groups: DataFrame) -> DataFrame:
    """Return, per document ``key``, the ``line_nos`` that are the first occurrence of their group."""
    grouped = checkpoint(sparse_join(places, groups, ["node"]))
    first_occurrences = grouped.groupBy("root").agg(F.min("place").alias("first"))
    duplicates = (
        lookup_join(grouped, first_occurrences, ["root"])
        .filter("place != first")
        .select("node")
    )
    return (
        places.join(broadcast_if_small(duplicates), "node", "left_anti")
        .groupBy(F.col("place.document").alias("key"))
        .agg(F.collect_list("place.line_no").alias("line_nos"))
    )


def _find_duplicate_groups(
    lines: DataFrame, rules: LineDedupRules, folder: str
) -> DataFrame:
    """Return ``node, root`` for each line that has a near-duplicate."""
    count_exprs = [
        F.count_if(_in_length_range(scales, rules))
        for scales in line_anchors.SCALE_SETS
    ]
    line_count, *scale_counts = lines.agg(F.count("*"), *count_exprs).first()
    masks = block_masks(rules.max_distance, line_count)
    find_close_pairs = partial(
        _close_pairs_in_buckets, masks=masks, max_distance=rules.max_distance
    )
    simhash_candidates = bucket_join.find_candidates(
        lines.select("node", "fingerprint"),
        partial(_blocks, masks=masks),
        _BLOCK,
        line_count * len(masks),
        partial(_close_pairs_by_bands, masks=masks, max_distance=rules.max_distance),
        ["fingerprint", "mask_no"],
    )
    simhash_candidates = materialize_to_parquet(simhash_candidates, folder)
    anchor_candidates = union_all(
        materialize_to_parquet(
            _find_anchor_candidates(lines, scales, scale_count, rules), folder
        )
        for scales, scale_count in zip(line_anchors.SCALE_SETS, scale_counts)
    )

    members = union_all([simhash_candidates, anchor_candidates]).filter(
        "bucket IS NOT NULL AND partner IS NOT NULL"
    )
    probe_pairs = members.groupBy("node").agg(
        F.explode(F.array(F.min("partner"), F.max("partner")))
    )
    direct_pairs = _select_candidate_pairs(simhash_candidates).union(
        _select_candidate_pairs(anchor_candidates)
    )
    pairs = checkpoint(direct_pairs.union(probe_pairs).distinct())
    groups = connected_components(_filter_similar_pairs(lines, pairs, rules))

    load = F.greatest(F.lit(1 / TILE_LINES), F.col("bytes") / TILE_BYTES).alias("load")
    entries = _filter_unresolved_buckets(
        _entries_with_roots(simhash_candidates.drop("size"), groups)
    )
    if not entries.isEmpty():
        entries = checkpoint(sparse_join(lines.select("node", load), entries, ["node"]))
        groups = _merge_similar_groups(
            lines,
            entries,
            partial(_close_pairs_in_tiles, find_close_pairs),
            rules,
            groups,
        )
    entries = shared_anchors.find_unresolved_anchors(
        _entries_with_roots(anchor_candidates, groups), rules.min_similarity
    )
    if not entries.isEmpty():
        signatures = (
            _sketched(lines, entries.select("node"), rules)
            .select("*", load)
            .drop("bytes")
        )
        entries = entries.join(signatures, ["node", "scale"])
        find_likely_pairs = partial(
            line_anchors.likely_pairs, min_similarity=rules.min_similarity
        )
        groups = _merge_similar_groups(
            lines,
            materialize_to_parquet(entries, folder),
            find_likely_pairs,
            rules,
            groups,
        )
    return groups


def _blocks(batch: pa.RecordBatch, masks: list[int]) -> Iterator[np.ndarray]:
    """Yield one entry per line and mask, salted so that no two masks share a bucket."""
    for mask_no, mask in enumerate(masks):
        blocks = np.zeros(batch.num_rows, _BLOCK)
        salt = xxh3_64_intdigest(b"%d" % mask_no) >> 1
        blocks["node"], blocks["fingerprint"] = batch["node"], batch["fingerprint"]
        blocks["bucket"] = (blocks["fingerprint"] & mask) ^ salt
        blocks["mask_no"] = mask_no
        yield blocks


def _in_length_range(scales: range, rules: LineDedupRules) -> Column:
    return F.col("length").between(
        *line_anchors.length_range(scales, rules.min_similarity)
    )


def _find_anchor_candidates(
    lines: DataFrame, scales: range, line_count: int, rules: LineDedupRules
) -> DataFrame:
    """Run ``bucket_join.find_candidates`` on the ``line_count`` lines with anchors at these scales."""
    min_similarity = rules.min_similarity
    return bucket_join.find_candidates(
        lines.filter(_in_length_range(scales, rules)).select("node", "line"),
        partial(line_anchors.entries, scales=scales, min_similarity=min_similarity),
        line_anchors.ENTRY_DTYPE,
        line_count * line_anchors.ANCHORS_PER_LINE,
        partial(line_anchors.alike_around, min_similarity=min_similarity),
        ["at", "length"],
    )


def _select_candidate_pairs(candidates: DataFrame) -> DataFrame:
    return (
        candidates.filter("bucket IS NULL")
        .select("node", "partner")
        .toDF("left", "right")
    )


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("left", "right")).alias("node"))


def _lookup_lines(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    return sparse_join(lines.select("node", "line"), nodes.distinct(), ["node"])


def _sketched(lines: DataFrame, nodes: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return ``node, bytes`` and the ``line_anchors.SIGNATURE_SCHEMA`` fields per node and scale."""
    signature_udf = make_text_udf(
        partial(line_anchors.describe, min_similarity=rules.min_similarity),
        line_anchors.SIGNATURE_SCHEMA,
    )
    signatures = _lookup_lines(lines, nodes).select(
        "node",
        F.octet_length("line").alias("bytes"),
        signature_udf(F.col("line")).alias("scales"),
    )
    return checkpoint(signatures).select("node", "bytes", F.inline("scales"))


def _filter_similar_pairs(
    lines: DataFrame, pairs: DataFrame, rules: LineDedupRules
) -> DataFrame:
    """Keep the node pairs whose lines meet the edit similarity threshold."""
    line_texts = checkpoint(_lookup_lines(lines, _ends(pairs)))
    for side in ("left", "right"):
        pairs = pairs.join(line_texts.toDF(side, f"{side}_line"), side)
    # Sort by length, since only pairs of similar length can be compared in one batch.
    sorted_pairs = pairs.sortWithinPartitions(F.octet_length("left_line"))
    return sorted_pairs.mapInArrow(partial(_similar_pairs, rules=rules), _LINK)


def _entries_with_roots(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the bucket entries in ``candidates``, each with the ``root`` of its line's group."""
    return (
        candidates.filter("bucket IS NOT NULL")
        .drop("partner")
        .join(broadcast_if_small(groups), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets that span more than one group."""
    buckets = entries.groupBy("bucket").agg(F.expr("min(root) < max(root) AS mixed"))
    return checkpoint(
        lookup_join(entries, buckets.filter("mixed").drop("mixed"), ["bucket"])
    )


def _merge_similar_groups(
    lines: DataFrame,
    entries: DataFrame,
    candidates: _Candidates,
    rules: LineDedupRules,
    known_groups: DataFrame,
) -> DataFrame:
    """Merge each bucket's similar candidates into ``known_groups`` and return ``node, root``."""
    oversized = tiles.find_oversized_buckets(entries)
    edges = _build_verified_edges(
        lines, tiles.ring_tiles(entries, oversized), candidates, rules
    )
    groups = connected_components(known_groups.union(edges))

    unresolved = oversized.filter(F.col("parts") > tiles.COMPLETE_RING)
    if unresolved.isEmpty():
        return groups
    members = lookup_join(entries.drop("root"), unresolved, ["bucket"], "left_semi")
    with_roots = members.join(groups, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    edges = _build_verified_edges(
        lines, tiles.assign_cross_group_tiles(checkpoint(with_roots)), candidates, rules
    )
    return connected_components(groups.union(edges))


def _build_verified_edges(
    lines: DataFrame, tiled: DataFrame, candidates: _Candidates, rules: LineDedupRules
) -> DataFrame:
    """Return enough verified edges to connect all similar candidates within each tile."""
    entries = tiled.drop("bucket", "load")
    candidate_rows = checkpoint(
        _repartition_by_tile(entries).mapInArrow(
            partial(_filter_candidate_rows, candidates=candidates), entries.schema
        )
    )
    with_text = candidate_rows.join(
        _lookup_lines(lines, candidate_rows.select("node")), "node"
    )
    return _repartition_by_tile(with_text).mapInArrow(
        partial(_build_spanning_forest, candidates=candidates, rules=rules), _LINK
    )


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    # Small partitions can still need many comparisons, so fix the count to prevent AQE coalescing.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, "tile").sortWithinPartitions("tile")


def _close_pairs(fingerprints: np.ndarray, max_distance: int) -> Pairs:
    """Yield a bucket's pairs within Hamming distance ``max_distance``, a few rows at a time."""
    chunk_size = min(_ROWS_AT_ONCE, math.ceil(_COMPARED_AT_ONCE / len(fingerprints)))
    for start in range(0, len(fingerprints) - 1, chunk_size):
        remaining = fingerprints[start:]
        differences = remaining[:chunk_size, None] ^ remaining
        matches = np.flatnonzero(np.bitwise_count(differences) <= max_distance)
        if len(matches) > len(differences):
            left, right = np.divmod(matches, len(remaining))
            yield start + left[left < right], start + right[left < right]


def _close_pairs_in_buckets(
    blocks: np.ndarray, wanted: Wanted | None, masks: list[int], max_distance: int
) -> Pairs:
    """Yield same-bucket pairs within ``max_distance``, each only under its first matching mask."""
    buckets = blocks["bucket"].copy()
    fingerprints = blocks["fingerprint"].astype(np.uint64)

    def deduplicate_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        differences = (fingerprints[left] ^ fingerprints[right]).view(np.int64)
        mask_nos = blocks["mask_no"][left]
        is_first = np.ones(len(left), bool)
        for mask_no, mask in enumerate(masks[: mask_nos.max(initial=0)]):
            is_first &= (differences & mask != 0) | (mask_nos <= mask_no)
        return left[is_first], right[is_first]

    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(starts, append=len(buckets))
    is_small = sizes <= _SMALL_BUCKET
    rows = np.flatnonzero(np.repeat(is_small, sizes))
    ends = np.repeat(starts + sizes, sizes)
    for offset in range(1, sizes[is_small].max(initial=0)):
        rows = rows[rows + offset < ends[rows]]
        differences = fingerprints[rows] ^ fingerprints[rows + offset]
        matches = rows[np.bitwise_count(differences) <= max_distance]
        yield deduplicate_pairs(matches, matches + offset)
    for start, size in zip(starts[~is_small], sizes[~is_small]):
        for left, right in _close_pairs(
            fingerprints[start : start + size], max_distance
        ):
            yield deduplicate_pairs(start + left, start + right)
            if wanted and not wanted(start):
                break


def _close_pairs_by_bands(
    blocks: np.ndarray, wanted: Wanted, masks: list[int], max_distance: int
) -> Pairs:
    """Yield the same pairs as ``_close_pairs_in_buckets`` without an all-pairs comparison.

    With their bits interleaved across ``max_distance + 1`` bands, close fingerprints match in at
    least one whole band. Buckets are therefore split by each band in turn, and a pair is emitted
    only for its first matching band.
    """
    num_bands = max_distance + 1
    bands = [
        np.uint64(sum(1 << bit for bit in range(low, 64, num_bands)))
        for low in range(num_bands)
    ]
    buckets = blocks["bucket"].copy()
    fingerprints = blocks["fingerprint"].astype(np.uint64)
    bucket_nos = np.cumsum(np.append(0, buckets[1:] != buckets[:-1]))
    for band_no, band in enumerate(bands):
        band_keys = bucket_nos << 32 | ((fingerprints & band) * _SCRAMBLE >> 32).view(
            np.int64
        )
        order = np.argsort(band_keys)
        same_key = np.diff(band_keys[order]) == 0
        rows = order[np.append(same_key, False) | np.append(False, same_key)]
        band_blocks = blocks.take(rows)
        band_blocks["bucket"] = band_keys[rows]
        pairs = _close_pairs_in_buckets(
            band_blocks, lambda i: wanted(rows[i]), masks, max_distance
        )
        for left, right in pairs:
            left, right = rows[left], rows[right]
            differences = fingerprints[left] ^ fingerprints[right]
            is_first = differences & band == 0
            for earlier_band in bands[:band_no]:
                is_first &= differences & earlier_band != 0
            yield left[is_first], right[is_first]


def _close_pairs_in_tiles(
    is_close: bucket_join.Candidates, batch: pa.RecordBatch
) -> Pairs:
    """Find the pairs with close fingerprints in a batch, using its tiles as buckets."""
    field_to_column = {
        "bucket": "tile",
        "fingerprint": "fingerprint",
        "mask_no": "mask_no",
    }
    blocks = np.zeros(batch.num_rows, _BLOCK)
    for field, name in field_to_column.items():
        blocks[field] = batch[name]
    return is_close(blocks, None)


def _filter_candidate_rows(
    batches: Iterator[pa.RecordBatch], candidates: _Candidates
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that form a candidate pair with a row from another group in the same tile."""
    for batch in rebatch_by_key(batches, "tile"):
        roots = batch["root"].to_numpy()
        is_candidate = np.zeros(batch.num_rows, bool)
        for left, right in candidates(batch):
            is_candidate[np.stack([left, right])[:, roots[left] != roots[right]]] = True
        yield batch.filter(is_candidate)


def _similar_pairs(
    batches: Iterator[pa.RecordBatch], rules: LineDedupRules
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_similar = is_similar_by_upper_bound(
            batch["left_line"], batch["right_line"], rules.min_similarity
        )
        unresolved = np.flatnonzero(~is_similar)
        for chunk in iter_chunk_slices(
            batch["left_line"].take(unresolved), _SCREENED_BYTES
        ):
            pairs = batch.take(unresolved[chunk])
            left_lines = pairs["left_line"].to_pylist()
            right_lines = pairs["right_line"].to_pylist()
            rows = np.arange(pairs.num_rows)
            screen = Screen(left_lines + right_lines, rules.min_similarity)
            is_similar[unresolved[chunk]] = screen.links(rows, rows + len(rows))
        yield batch.select(["left", "right"]).filter(is_similar)


def _chunk_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of whole tiles, each with about ``_SCREENED_BYTES`` of text."""
    for batch in rebatch_by_key(batches, "tile"):
        byte_offsets = np.cumsum(np.append(0, pc.binary_length(batch["line"])))
        keys = batch["tile"].to_numpy()
        for chunk in runs(byte_offsets[np.searchsorted(keys, keys)] // _SCREENED_BYTES):
            yield batch[chunk]


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch], candidates: _Candidates, rules: LineDedupRules
) -> Iterator[pa.RecordBatch]:
    """Build a spanning forest of the similar candidates, skipping pairs already connected."""
    for batch in _chunk_tiles(batches):
        lines = batch["line"].to_pylist()
        roots, edges = batch["root"].to_numpy().copy(), []
        screen = Screen(lines, rules.min_similarity)
        for left_rows, right_rows in candidates(batch):
            to_verify = np.flatnonzero(roots[left_rows] != roots[right_rows])
            to_verify = to_verify[
                screen.passes(left_rows[to_verify], right_rows[to_verify])
            ]
            for left, right in zip(
                left_rows[to_verify].tolist(), right_rows[to_verify].tolist()
            ):
                if roots[left] == roots[right]:
                    continue
                if similar(lines[left], lines[right], rules.min_similarity):
                    roots[roots == roots[right]] = roots[left]
                    edges.append((left, right))
        endpoints = batch["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        yield pa.record_batch({"left": endpoints[:, 0], "right": endpoints[:, 1]})


def _rebuild_document(text_col: str, kept: Column) -> Column:
    """Rebuild a document from its ``kept`` and blank lines as a ``text, n_lines, n_removed`` struct."""
    line_nos = F.coalesce(kept["line_nos"], F.array())

    def build_result(lines: Column, blank_line_nos: Column) -> Column:
        output_lines = F.transform(
            F.sort_array(F.concat(line_nos, blank_line_nos)), lambda i: lines[i]
        )
        non_blank_count = F.size(lines) - F.size(blank_line_nos)
        return F.struct(
            F.when(
                column(text_col).isNotNull(), F.array_join(output_lines, "\n")
            ).alias("text"),
            non_blank_count.alias("n_lines"),
            (non_blank_count - F.size(line_nos)).alias("n_removed"),
        )

    def rebuild_from_lines(lines: Column) -> Column:
        other_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return let(
            F.filter(other_line_nos, lambda i: ~lines[i].rlike(r"\S")),
            partial(build_result, lines),
        )

    return let(F.split(text_or_empty(text_col), "\n"), rebuild_from_lines)
