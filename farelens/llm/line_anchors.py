"""Generate candidate line pairs for edit similarity checks from shared character n-grams.

Edits leave substrings of a line unchanged, at nearly the same position in both versions. Each line
therefore emits a sample of its n-grams (anchors), selected by hash so that similar lines tend to
select the same ones. Short lines use short n-grams and emit all of them. Two lines that share an
anchor are candidates if the anchor positions, line lengths and surrounding characters (context) are
consistent with the similarity threshold. This takes few bytes per anchor and leaves few pairs. When
very many lines share an anchor, MinHash sketches of the whole lines replace the context check.

Anchor selection and sketches are probabilistic, so false negatives are possible, mainly for pairs
near the similarity threshold whose single-character edits are spread across the whole line.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from farelens.llm.batches import build_list_array, iter_chunk_slices, to_utf8_bytes
from farelens.llm.bucket_join import Pairs, Wanted, entry_dtype

ANCHORS_PER_LINE = 32
# ``around`` stores two bits per context character: low bits before and after, then high bits.
ENTRY_DTYPE = entry_dtype("<u4", length="<i4", at="<i4", around="(4,)<i4")
# Sentinel position for an anchor that repeats within its line; it aligns with any position.
ANY_POSITION = -1
# A bucket key modulo this value gives its scale.
SCALE_MODULUS = 8
# Scales never share a bucket, so they can be joined sequentially to use less scratch space.
SCALE_SETS = (range(4), range(4, 5), range(5, 6))
SIGNATURE_SCHEMA = (
    "array<struct<scale: long, length: int, letters: long, sketch: binary>>"
)

# Per scale: (minimum length of a pair's longer line, anchor n-gram width, sketch n-gram width).
_SCALES = ((0, 3, 2), (6, 4, 2), (20, 6, 3), (48, 8, 3), (128, 11, 4), (400, 12, 6))
# The edit rate that the anchor widths are tuned for. Higher rates need shorter anchors.
_BASELINE_EDIT_RATE = 0.2
# Characters compared on each side of an anchor, after a gap that tends to hold the rest of its words.
_CONTEXT_CHARS = 32
_GAP = 4
# Comparing this many context characters per side already rejects most unrelated pairs.
_PREFILTER_CHARS = 21
# The edit rate in the context may exceed that of the whole line by this factor.
_LOCAL_EDIT_FACTOR = 1.1
_SKETCH_BINS = 128
# Full sketches match in 1 of 15 bins by chance. A lower value leaves room for sampling error.
_CHANCE_MATCH_RATE = 0.04
# Longer lines would nearly saturate the character bitmask.
_CHAR_MASK_MAX_LENGTH = 128
_BATCH_BYTES = 1 << 17
_PAIR_BATCH_SIZE = 1 << 13
_NEIGHBOUR_BATCH_SIZE = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MARK_HASH_MULTIPLIER = np.uint64(0x6A09E667F3BCC909)
_LOWEST_BIT_OF_EACH_BIN = np.uint64(0x1111111111111111)


def length_range(scales: range, min_similarity: float) -> tuple[int, int]:
    """Return the min and max length at which a line, or a similar longer one, is in these scales."""
    boundaries = [*(start for start, *_ in _SCALES), 2**31]
    return (
        math.ceil(boundaries[scales.start] * min_similarity - 1e-6),
        boundaries[scales.stop] - 1,
    )


def entries(
    batch: pa.RecordBatch, scales: range, min_similarity: float
) -> Iterator[np.ndarray]:
    """Yield ``ENTRY_DTYPE`` records for the anchors of each ``node, line`` row at these scales."""
    lengths = pc.utf8_length(batch["line"]).to_numpy()
    for scale in scales:
        indices = _indices_at_scale(lengths, scale, min_similarity)
        lines = batch.take(indices)
        width = _anchor_width(scale, min_similarity)
        for chunk in iter_chunk_slices(lines["line"], _BATCH_BYTES):
            codes, sizes = _padded_code_points(
                lines["line"][chunk], lengths[indices[chunk]]
            )
            line_ids, positions, hashes, is_repeated = _select_anchors(
                codes, sizes, width
            )
            records = np.zeros(len(line_ids), ENTRY_DTYPE)
            records["bucket"] = hashes * np.uint64(SCALE_MODULUS) + np.uint64(scale)
            records["node"] = lines["node"][chunk].to_numpy()[line_ids]
            records["length"] = sizes[line_ids] - 2
            records["at"] = np.where(is_repeated, ANY_POSITION, positions)
            records["around"] = _hash_anchor_context(
                codes, sizes, line_ids, positions, width
            )
            yield records


def alike_around(anchors: np.ndarray, wanted: Wanted, min_similarity: float) -> Pairs:
    """Yield candidate pairs of entries in each bucket whose anchor contexts are similar."""
    buckets = anchors["bucket"].copy()
    lengths = anchors["length"].copy()
    contexts = anchors["around"].copy()
    widths = np.array(
        [_anchor_width(scale, min_similarity) for scale in range(len(_SCALES))]
    )
    spans = widths + 2 * (_GAP + _CONTEXT_CHARS)
    max_mismatches = round(
        2
        * _CONTEXT_CHARS
        * max(_BASELINE_EDIT_RATE, 1 - min_similarity)
        * _LOCAL_EDIT_FACTOR
    )
    aligned = _aligned_pairs(buckets, lengths, anchors["at"], min_similarity, wanted)
    for short, long in _rebatch_pairs(aligned):
        passed, mismatches = _filter_by_context_mismatches(
            contexts.take(short, axis=0), contexts.take(long, axis=0), max_mismatches
        )
        short, long = short[passed], long[passed]
        # The context wraps around a short line several times, counting its edits on every pass.
        num_passes = np.ceil(
            spans[buckets[short] % SCALE_MODULUS] / (lengths[short] + 2)
        )
        is_similar = mismatches <= num_passes * _allowed_edits(
            lengths[long], min_similarity
        )
        yield short[is_similar], long[is_similar]


def describe(lines: pa.Array, min_similarity: float) -> pa.Array:
    """Compute each line's character bitmask and sketch at its scale and those of similar longer lines."""
    signatures = []
    line_ids = []
    lengths = pc.utf8_length(lines).to_numpy()
    for scale, (min_length, _, sketch_width) in enumerate(_SCALES):
        if len(indices := _indices_at_scale(lengths, scale, min_similarity)):
            codes, sizes = _padded_code_points(lines.take(indices), lengths[indices])
            fields = {
                "scale": np.full(len(indices), scale),
                "length": pa.array(sizes - 2, pa.int32()),
                "letters": (
                    _char_bitmasks(codes, sizes)
                    if min_length < _CHAR_MASK_MAX_LENGTH
                    else 0 * sizes
                ),
                "sketch": _minhash_sketches(codes, sizes, sketch_width),
            }
            signatures.append(pa.record_batch(fields).to_struct_array())
            line_ids.append(indices)
    line_ids = np.concatenate(line_ids)
    order = np.argsort(line_ids, kind="stable")
    return build_list_array(
        pa.concat_arrays(signatures).take(order), np.bincount(line_ids)
    )


def likely_pairs(batch: pa.RecordBatch, min_similarity: float) -> Pairs:
    """Yield candidate pairs of line signatures that share a ``tile`` and differ in ``root``.

    ``at`` is the anchor position. Lines with the same ``lead`` anchor at the same offset are left
    to that anchor's bucket, so a shared substring does not produce the same pair repeatedly.
    """
    tiles, roots, lengths, positions, leads = (
        batch[name].to_numpy() for name in ("tile", "root", "length", "at", "lead")
    )

    def iter_cross_group_pairs() -> Pairs:
        for short, long in _aligned_pairs(tiles, lengths, positions, min_similarity):
            is_new = (roots[short] != roots[long]) & (leads[short] != leads[long])
            yield short[is_new], long[is_new]

    return _rebatch_pairs(
        _filter_pairs_by_sketch(batch, iter_cross_group_pairs(), min_similarity)
    )


def _filter_pairs_by_sketch(
    signatures: pa.RecordBatch, pairs: Pairs, min_similarity: float
) -> Pairs:
    """Keep the (shorter, longer) row pairs whose character bitmasks and sketches are similar enough."""
    lengths = signatures["length"].to_numpy().astype(np.int64)
    char_masks = signatures["letters"].to_numpy().view(np.uint64)
    sketches = np.frombuffer(b"".join(to_utf8_bytes(signatures["sketch"])), np.uint64)
    sketches = sketches.reshape(-1, _SKETCH_BINS // 16).T.copy()

    min_lengths, _, widths = np.array(_SCALES).T
    unchanged_rate = min_similarity ** widths[np.digitize(lengths, min_lengths) - 1]
    # Expected Jaccard similarity under scattered edits, minus a margin for lines with few n-grams.
    min_match_rate = unchanged_rate / (2 - unchanged_rate) - 2 / lengths
    min_match_rate += (
        (1 - min_match_rate) * (lengths >= _SKETCH_BINS) * _CHANCE_MATCH_RATE
    )
    max_edits = _allowed_edits(lengths, min_similarity)
    for short, long in pairs:
        added = np.bitwise_count(char_masks[long] & ~char_masks[short])
        removed = np.bitwise_count(char_masks[short] & ~char_masks[long])
        within_limit = (
            np.maximum(added, removed + lengths[long] - lengths[short])
            <= max_edits[long]
        )
        short = short[within_limit]
        long = long[within_limit]
        short_sketches = sketches.take(short, axis=1)
        long_sketches = sketches.take(long, axis=1)
        filled_bins = _count_filled_bins(short_sketches | long_sketches)
        is_similar = (
            filled_bins - _count_filled_bins(short_sketches ^ long_sketches)
            >= min_match_rate[long] * filled_bins
        )
        yield short[is_similar], long[is_similar]


def _indices_at_scale(
    lengths: np.ndarray, scale: int, min_similarity: float
) -> np.ndarray:
    min_length, max_length = length_range(range(scale, scale + 1), min_similarity)
    return np.flatnonzero((min_length <= lengths) & (lengths <= max_length))


def _anchor_width(scale: int, min_similarity: float) -> int:
    shrink_factor = _BASELINE_EDIT_RATE / max(_BASELINE_EDIT_RATE, 1 - min_similarity)
    return max(1, int(_SCALES[scale][1] * shrink_factor))


def _allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    return ((1 - min_similarity) * lengths + 1e-9).astype(np.int64)


def _padded_code_points(
    lines: pa.Array, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each line with a line feed at both ends; return all code points and the padded lengths."""
    padded = "\n" + "\n\n".join(lines.to_numpy(zero_copy_only=False)) + "\n"
    codes = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    return codes, lengths.astype(np.int64) + 2


def _aligned_pairs(
    buckets: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
    min_similarity: float,
    wanted: Wanted | None = None,
) -> Pairs:
    """Yield (shorter, longer) row pairs in each bucket with compatible lengths and positions."""
    keys = np.cumsum(np.append(0, buckets[1:] != buckets[:-1])) << 32 | lengths
    order = np.argsort(keys)
    keys = keys[order]
    lengths = lengths[order].astype(np.int64)
    positions = positions[order]
    max_lengths = np.minimum(lengths / min_similarity + 1e-6, 2**31).astype(np.int64)
    rows = np.flatnonzero(np.diff(keys) <= (max_lengths - lengths)[:-1])
    last_rows = np.searchsorted(keys, (keys - lengths + max_lengths)[rows], "right") - 1

    # Each edit changes an anchor's offset (characters before it minus after it) by at most one.
    offsets = np.where(
        positions == ANY_POSITION, np.nan, 2.0 * positions - lengths
    ).astype(np.float32)
    max_edits = _allowed_edits(lengths, min_similarity).astype(np.float32)
    offset_windows, max_edit_windows = (
        sliding_window_view(
            np.pad(values, (0, _NEIGHBOUR_BATCH_SIZE)), _NEIGHBOUR_BATCH_SIZE
        )
        for values in (offsets, max_edits)
    )
    out_of_range = ~np.tri(_NEIGHBOUR_BATCH_SIZE, dtype=bool)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        short = rows[start : start + _PAIR_BATCH_SIZE]
        ends = last_rows[start : start + _PAIR_BATCH_SIZE]
        cursors = short + 1
        while (
            is_active := (cursors <= ends) & (wanted is None or wanted(order[short]))
        ).any():
            short = short[is_active]
            cursors = cursors[is_active]
            ends = ends[is_active]
            misaligned = (
                abs(offset_windows[cursors] - offsets[short, None])
                > max_edit_windows[cursors]
            )
            matches = np.flatnonzero(
                ~(misaligned | out_of_range.take(ends - cursors, axis=0, mode="clip"))
            )
            window_ids = matches // _NEIGHBOUR_BATCH_SIZE
            yield order[short][window_ids], order[
                cursors[window_ids] + (matches - window_ids * _NEIGHBOUR_BATCH_SIZE)
            ]
            cursors += _NEIGHBOUR_BATCH_SIZE


def _rebatch_pairs(pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> Pairs:
    """Regroup pairs into batches of ``_PAIR_BATCH_SIZE`` for CPU cache efficiency."""
    buffer, count = [], 0
    for left, right in pairs:
        buffer.append((left, right))
        count += len(left)
        if count >= _PAIR_BATCH_SIZE:
            left, right = map(np.concatenate, zip(*buffer))
            while len(left) >= _PAIR_BATCH_SIZE:
                yield left[:_PAIR_BATCH_SIZE], right[:_PAIR_BATCH_SIZE]
                left = left[_PAIR_BATCH_SIZE:]
                right = right[_PAIR_BATCH_SIZE:]
            buffer, count = [(left, right)], len(left)
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _hash_anchor_context(
    codes: np.ndarray,
    sizes: np.ndarray,
    line_ids: np.ndarray,
    positions: np.ndarray,
    width: int,
) -> np.ndarray:
    """Hash the ``_CONTEXT_CHARS`` characters before and after every anchor to two bits each.

    The context wraps around at the ends of a line. Each wrap hashes differently, so it adds
    information about a short line.
    """
    starts = np.cumsum(sizes) - sizes
    line_nos = np.arange(len(sizes))
    pad_width = _GAP + _CONTEXT_CHARS
    padded_starts = starts + pad_width * (2 * line_nos + 1)
    offsets = np.arange(-pad_width, pad_width, dtype=np.int32)
    spans = sizes.astype(np.int32)[:, None]
    wraps = np.where(offsets < 0, -1, 1)
    wrapped_positions = offsets + (offsets < 0) * spans
    if sizes.min() < pad_width:
        wraps, wrapped_positions = np.divmod(offsets + (offsets >= 0) * spans, spans)
    padding = codes.take(starts[:, None] + wrapped_positions)
    padding += (wraps.astype(np.int64) << 21).view(np.uint64)
    padding *= _HASH_MULTIPLIER

    segment_sizes = np.full((len(sizes), 3), pad_width)
    segment_sizes[:, 1] = sizes
    in_line = np.repeat(
        np.tile([False, True, False], len(sizes)), segment_sizes.ravel()
    )
    char_hashes = np.empty(len(in_line), np.uint8)
    char_hashes[in_line] = _highest_bytes(codes * _MARK_HASH_MULTIPLIER) >> 6
    char_hashes[~in_line] = _highest_bytes(_mix_hashes(padding).ravel()) >> 6

    context_starts = (
        padded_starts[line_ids] + positions + np.array([[-pad_width], [width + _GAP]])
    )
    byte_offsets = context_starts >> 3
    bit_offsets = context_starts & 7
    bit_planes = []
    for bit in (1, 2):
        packed = np.append(
            np.packbits(char_hashes & bit, bitorder="little"), np.zeros(8, np.uint8)
        )
        words = np.ndarray(len(packed) - 7, "<i8", packed, strides=1)
        bit_planes.append((words.take(byte_offsets) >> bit_offsets).astype(np.int32))
    return np.vstack(bit_planes).T


def _highest_bytes(values: np.ndarray) -> np.ndarray:
    return values.astype("<u8", copy=False).view(np.uint8)[7::8].copy()


def _filter_by_context_mismatches(
    left: np.ndarray, right: np.ndarray, max_mismatches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and mismatch counts of the context pairs within ``max_mismatches``.

    Mismatches are the characters outside a side's longest common subsequence, so their count is a
    lower bound on its edit distance. A side never has fewer mismatches than its prefix, which
    allows early pruning. Uses the bit-vector algorithm of Hyyrö (2004).
    """
    inverted_left, right_bits = (~left).T.copy(), right.T.copy()
    unmatched, indices = np.full((2, len(left)), -1, np.int32), np.arange(len(left))
    for steps in (range(_PREFILTER_CHARS), range(_PREFILTER_CHARS, _CONTEXT_CHARS)):
        equal_bits = np.empty_like(right_bits)
        matched, carried = equal_bits[:2], equal_bits[2:]
        for step in steps:
            np.left_shift(right_bits, _CONTEXT_CHARS - 1 - step, out=equal_bits)
            equal_bits >>= _CONTEXT_CHARS - 1
            equal_bits ^= inverted_left
            matched &= carried
            matched &= unmatched
            np.add(unmatched, matched, out=carried)
            unmatched -= matched
            unmatched |= carried
        mismatches = np.add(
            *np.bitwise_count(unmatched.view(np.uint32) << _CONTEXT_CHARS - steps.stop)
        )
        passed = np.flatnonzero(mismatches <= max_mismatches)
        inverted_left, right_bits, unmatched = (
            rows.take(passed, axis=1) for rows in (inverted_left, right_bits, unmatched)
        )
        indices = indices[passed]
        mismatches = mismatches[passed]
    return indices, mismatches


def _rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every window of ``width`` codes by recursive doubling."""
    if width == 1:
        return codes * _HASH_MULTIPLIER
    if width % 2:
        return (
            _rolling_hashes(codes, width - 1)[:-1] + codes[width - 1 :]
        ) * _HASH_MULTIPLIER
    half = width // 2
    half_hashes = _rolling_hashes(codes, half)
    hashes = half_hashes[:-half] * np.uint64(pow(int(_HASH_MULTIPLIER), half, 2**64))
    hashes += half_hashes[half:]
    return hashes


def _hash_ngrams(
    codes: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each n-gram's line index, its hash, and whether it repeats within the line.

    Each occurrence hashes differently, so a repetitive line is not represented only by its few
    irregular n-grams.
    """
    window_hashes = _rolling_hashes(codes, width)
    in_line = np.ones(len(codes), bool)
    in_line[np.cumsum(sizes)[:, None] - np.arange(1, width)] = False
    hashes = window_hashes[in_line[: len(window_hashes)]]
    line_ids = np.repeat(np.arange(len(sizes)), sizes - width + 1)

    # Pack line, hash and position into one integer, since sort is much faster than argsort.
    line_bits = len(sizes).bit_length()
    position_bits = len(hashes).bit_length()
    position_mask = np.uint64((1 << position_bits) - 1)
    sort_keys = hashes >> np.uint64(line_bits)
    sort_keys &= ~position_mask
    sort_keys |= line_ids.view(np.uint64) << np.uint64(64 - line_bits)
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    repeats = np.flatnonzero(sort_keys[1:] ^ sort_keys[:-1] <= position_mask)
    earlier = sort_keys[repeats] & position_mask
    later = sort_keys[repeats + 1] & position_mask
    indices = np.arange(len(repeats))
    ranks = (
        indices
        - np.maximum.accumulate(indices * (np.diff(repeats, prepend=-2) > 1))
        + 1
    )
    hashes[later] += ranks.view(np.uint64)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[earlier] = is_repeated[later] = True
    return line_ids, _mix_hashes(hashes), is_repeated


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(29)
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _select_anchors(
    codes: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Select about ``ANCHORS_PER_LINE`` n-grams with the lowest hashes from each line.

    Return each anchor's line index, position and hash, and whether it repeats within the line.
    """
    line_ids, hashes, is_repeated = _hash_ngrams(codes, sizes, width)
    counts = sizes - width + 1
    thresholds = ((ANCHORS_PER_LINE << 32) // counts).view(np.uint64)
    selected = np.flatnonzero(hashes >> np.uint64(32) < np.repeat(thresholds, counts))
    positions = selected - (np.cumsum(counts) - counts)[line_ids[selected]]
    return line_ids[selected], positions, hashes[selected], is_repeated[selected]


def _char_bitmasks(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each line's characters into a 64-bit mask. An edit at most sets one bit and clears one."""
    _, hashes, _ = _hash_ngrams(codes, sizes, 1)
    bits = np.uint64(1) << (hashes >> np.uint64(58))
    return np.bitwise_or.reduceat(bits, np.cumsum(sizes) - sizes).view(np.int64)


def _minhash_sketches(codes: np.ndarray, sizes: np.ndarray, width: int) -> pa.Array:
    """Build each line's MinHash sketch: four bits of the minimum n-gram hash per bin, 0 if empty."""
    line_ids, hashes, _ = _hash_ngrams(codes, sizes, width)
    empty = np.iinfo(np.uint64).max
    min_hashes = np.full(len(sizes) * _SKETCH_BINS, empty, np.uint64)
    bins = hashes.view(np.int64) & (_SKETCH_BINS - 1)
    np.minimum.at(min_hashes, line_ids * _SKETCH_BINS + bins, hashes)
    nibbles = np.where(min_hashes == empty, 0, min_hashes % 15 + 1).astype(np.uint8)
    packed = (nibbles[::2] << 4 | nibbles[1::2]).reshape(len(sizes), -1)
    return pa.array([row.tobytes() for row in packed], pa.binary())


def _count_filled_bins(sketches: np.ndarray) -> np.ndarray:
    folded = sketches | sketches >> np.uint64(2)
    folded |= folded >> np.uint64(1)
    return np.bitwise_count(folded & _LOWEST_BIT_OF_EACH_BIN).sum(
        axis=0, dtype=np.int16
    )
