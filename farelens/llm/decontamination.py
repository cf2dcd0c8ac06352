"""Detect benchmark contamination in documents using only built-in DataFrame functions.

Each document is scanned with sliding windows of the same length as the benchmark items. Windows
and items get SimHash fingerprints, multi-index hashing finds every item within a Hamming radius
of a window, and candidates are verified by the exact weighted Jaccard similarity of their
shingles. Shingles are weighted by frequency in both the fingerprint and the similarity.

A shingle is *known* if it occurs in an item of the window's size. A window whose fraction of known
shingles is below ``min_similarity`` cannot reach that threshold, and a window with an unknown
shingle at its edge is no more similar than the adjacent window without it. Both bounds are used to
prune windows before fingerprinting. At least one best-matching window is always retained.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.columns import column, let, unique_column_name, text_or_empty
from farelens.llm.lookups import lookup_join, sparse_join, with_skewed_lookup_columns
from farelens.runtime import broadcast_if_small, checkpoint, union_all

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class MatchRules:
    """Shingle size and thresholds for matching a window to a benchmark item.

    At similarity 0.8, the Hamming distance between fingerprints averages 10 bits and exceeds 17
    for about 1 in 170 pairs. It is lower for closer matches and zero for exact matches.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius <= 64
        ):
            raise ValueError(
                "Need shingle_words >= 1, 0 < min_similarity <= 1, 0 <= radius <= 64."
            )


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, discarding whitespace and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the best window for each matched item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match is a struct of ``item_id,
    similarity, first_word, n_words``, with zero-based word offsets; ties go to the earliest window.
    Matching depends only on the text, so ids may be null or duplicated in both tables. Texts and
    items are never truncated, and a text shorter than an item is treated as a single window. Items
    shorter than a shingle require an exact match. Texts and items that are null or have no tokens
    never match.
    """
    no_matches = F.array().cast(
        "array<struct<item_id: long, similarity: double, first_word: int, n_words: int>>"
    )
    return with_skewed_lookup_columns(
        documents,
        _text_key(text_or_empty(text_col)),
        _find_matches_by_text(documents, benchmark, text_col, rules),
        lambda lookup_row: {
            "contaminated": lookup_row.isNotNull(),
            "matches": F.coalesce(lookup_row["matches"], no_matches),
        },
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    key_col = unique_column_name(documents, "key")
    matched_keys = _find_matches_by_text(documents, benchmark, text_col, rules).select(
        F.col("key").alias(key_col)
    )
    keyed_documents = documents.withColumn(key_col, _text_key(text_or_empty(text_col)))
    return lookup_join(keyed_documents, matched_keys, [key_col], "left_anti").drop(
        key_col
    )


def expand_with_long_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each line of at least ``min_words`` words as an extra item with the same ``item_id``.

    Use this for corpora that have been deduplicated by line, which can remove the middle of a
    quoted item and leave only fragments.
    """
    lines = benchmark.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    long_lines = lines.filter(F.size(tokenize_words(F.col("text"))) >= min_words)
    return benchmark.select("item_id", "text").union(long_lines).distinct()


def _find_matches_by_text(
    documents: DataFrame, benchmark: DataFrame, text_col: str, rules: MatchRules
) -> DataFrame:
    """Return ``key, matches`` for each distinct contaminated text."""
    text = text_or_empty(text_col)
    texts = documents.select(_text_key(text).alias("key"), text.alias("text"))
    items = checkpoint(
        benchmark.select(
            column("item_id").cast("long").alias("item_id"),
            tokenize_words(text_or_empty("text")).alias("words"),
        )
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(rules.shingle_words)))
    )
    widths = [
        row.width
        for row in items.filter("width > 0").select("width").distinct().collect()
    ]
    verified_matches = union_all(
        _find_verified_matches(
            texts, items.filter(F.col("width") == width), width, rules
        )
        for width in sorted(widths) or [rules.shingle_words]
    )
    match = F.struct("item_id", "similarity", "first_word", "n_words")
    rank_key = F.struct("similarity", -F.col("first_word"), "n_words")
    best_matches = verified_matches.groupBy("key", "item_id").agg(
        F.max_by(match, rank_key).alias("match")
    )
    matches = F.sort_array(F.collect_list("match")).alias("matches")
    return best_matches.groupBy("key").agg(matches)


def _find_verified_matches(
    texts: DataFrame, items: DataFrame, width: int, rules: MatchRules
) -> DataFrame:
    """Return verified window-item pairs for items with shingles of ``width`` words."""
    shingled_items = items.select(
        "item_id", _shingle_hashes(F.col("words"), width).alias("item")
    )
    fingerprinted_items = checkpoint(
        shingled_items.withColumns(
            {"size": F.size("item"), "item_print": _simhash(F.col("item"))}
        )
    )
    windows = checkpoint(
        _build_candidate_windows(
            texts, fingerprinted_items, width, rules.min_similarity
        ).withColumn("window_print", _simhash(F.col("window")))
    )
    candidates = _join_within_hamming_radius(
        windows, fingerprinted_items, rules.radius
    ).join(broadcast_if_small(fingerprinted_items), ["size", "item_print"])
    return candidates.select(
        "key",
        "item_id",
        _weighted_jaccard(F.col("window"), F.col("item")).alias("similarity"),
        "first_word",
        (F.size("window") + width - 1).alias("n_words"),
    ).filter(F.col("similarity") >= rules.min_similarity)


def _build_candidate_windows(
    texts: DataFrame, items: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Return ``key, size, first_word, window`` for item-sized shingle windows that could match."""
    known_shingles = items.select(F.explode("item").alias("shingle"), "size").distinct()
    text_shingles = (
        texts.select("key", tokenize_words(F.col("text")).alias("words"))
        .select(
            "key",
            F.posexplode(_shingles(F.col("words"), width)).alias("place", "words"),
        )
        .select("key", "place", F.xxhash64("words").alias("shingle"))
    )
    known_positions = (
        sparse_join(text_shingles, known_shingles, ["shingle"], hot_keys=True)
        .groupBy("key", "size")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    starts = _candidate_window_starts(F.col("places"), F.col("size"), min_similarity)
    windows_by_key = broadcast_if_small(
        known_positions.select("key", "size", F.explode(starts).alias("first_word"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("size", "first_word")).alias("wanted"))
    )
    matched_texts = sparse_join(
        texts, windows_by_key.select("key"), ["key"], hot_keys=True
    )
    candidate_texts = matched_texts.dropDuplicates(["key"]).join(windows_by_key, "key")
    hashes = let(
        tokenize_words(F.col("text")), lambda words: _shingle_hashes(words, width)
    )

    def clamp_to_text(window: Column) -> Column:
        max_start = F.greatest(F.size("hashes") - window["size"], F.lit(0))
        return window.withField("first_word", F.least(window["first_word"], max_start))

    return (
        candidate_texts.select("key", "wanted", hashes.alias("hashes"))
        .select(
            "key",
            "hashes",
            F.inline(F.array_distinct(F.transform("wanted", clamp_to_text))),
        )
        .selectExpr(
            "key", "size", "first_word", "slice(hashes, first_word + 1, size) AS window"
        )
    )


def _candidate_window_starts(
    positions: Column, size: Column, min_coverage: float
) -> Column:
    """Filter sorted known-shingle positions to those starting a window with enough coverage.

    A window is skipped if shifting it back by one would replace an unknown last shingle with a
    known first shingle.
    """
    min_known = F.greatest(F.ceil(size * min_coverage - 1e-9).cast("int"), F.lit(1))

    def is_candidate(position: Column, index: Column) -> Column:
        has_coverage = F.coalesce(
            F.get(positions, index + min_known - 1) - position < size, F.lit(False)
        )
        follows_known = F.get(positions, index - 1).eqNullSafe(position - 1)
        tail_positions = F.slice(positions, index + min_known, size - min_known + 1)
        return has_coverage & (
            ~follows_known | F.array_contains(tail_positions, position + size - 1)
        )

    return F.filter(positions, is_candidate)


def _join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join each window exactly once to every same-size ``item_print`` within the Hamming radius.

    When split into more than ``radius / 2`` blocks, two such fingerprints must have a block that
    differs in at most one bit. Each item is therefore indexed by its blocks and their one-bit
    variants.
    """
    num_blocks = max(2, radius // 2 + 1)
    spans = [
        range(64 * block // num_blocks, 64 * (block + 1) // num_blocks)
        for block in range(num_blocks)
    ]

    def split_blocks(fingerprint: Column) -> Column:
        shifted = [F.shiftrightunsigned(fingerprint, span.start) for span in spans]
        return F.array(
            *(bits.bitwiseAND(2 ** len(span) - 1) for bits, span in zip(shifted, spans))
        )

    flip_masks = F.lit([0, *(1 << bit for bit in range(max(map(len, spans))))])
    index = (
        items.select("size", "item_print")
        .distinct()
        .select(
            "*", F.posexplode(split_blocks(F.col("item_print"))).alias("block", "bits")
        )
        .withColumn("flip", F.explode(flip_masks))
        .selectExpr("size", "block", "bits ^ flip AS bits", "item_print")
    )
    probes = windows.select(
        "*", F.posexplode(split_blocks(F.col("window_print"))).alias("block", "bits")
    )
    diff_bits = F.col("window_print").bitwiseXOR(F.col("item_print"))
    block_matches = F.transform(
        split_blocks(diff_bits), lambda bits: F.bit_count(bits) <= 1
    )
    return (
        probes.join(broadcast_if_small(index), ["size", "block", "bits"])
        .filter(F.bit_count(diff_bits) <= radius)
        .filter(F.array_position(block_matches, True) == F.col("block") + 1)
    )


def _text_key(text: Column) -> Column:
    """Hash text to a 128-bit join key so that collisions are negligible at any corpus size."""
    return F.struct(
        *(F.xxhash64(F.lit(half), text).alias(half) for half in ("high", "low"))
    )


def _shingles(words: Column, width: int) -> Column:
    """Return every sequence of ``width`` consecutive words as a struct."""
    num_shingles = F.greatest(F.size(words) - width + 1, F.lit(0))
    return F.arrays_zip(
        *(F.slice(words, offset + 1, num_shingles) for offset in range(width))
    )


def _shingle_hashes(words: Column, width: int) -> Column:
    return F.transform(_shingles(words, width), lambda shingle: F.xxhash64(shingle))


def _simhash(hashes: Column) -> Column:
    """Compute a SimHash fingerprint from the bits set in more than half of the hashes."""

    def set_majority_bit(fingerprint: Column, mask: Column) -> Column:
        votes = F.size(F.filter(hashes, lambda value: value.bitwiseAND(mask) != 0))
        has_majority = votes * 2 > F.size(hashes)
        return F.when(has_majority, fingerprint.bitwiseOR(mask)).otherwise(fingerprint)

    bit_masks = F.expr(
        "array(" + ", ".join(f"shiftleft(1L, {bit})" for bit in range(64)) + ")"
    )
    return F.aggregate(bit_masks, F.lit(0).cast("long"), set_majority_bit)


def _weighted_jaccard(left: Column, right: Column) -> Column:
    """Compute weighted Jaccard similarity: sum(min count) / sum(max count) over all shingles."""

    def hash_occurrences(sorted_hashes: Column) -> Column:
        def hash_with_ordinal(value: Column, index: Column) -> Column:
            ordinal = index + 1 - F.array_position(sorted_hashes, value)
            return F.xxhash64(
                value,
                F.when(F.get(sorted_hashes, index - 1) == value, ordinal).otherwise(0),
            )

        return F.transform(sorted_hashes, hash_with_ordinal)

    occurrence_hashes = [
        let(F.sort_array(hashes), hash_occurrences) for hashes in (left, right)
    ]
    return let(
        F.size(F.array_intersect(*occurrence_hashes)),
        lambda overlap: overlap / (F.size(left) + F.size(right) - overlap),
    )
