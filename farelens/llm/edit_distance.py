"""Edit-distance similarity between pairs of lines."""

import math
import sys
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from farelens.llm.batches import iter_chunk_slices

_WORDS_AHEAD = 8
_COMPARED_AT_ONCE = 1 << 21
_BLOCK = 64
_CLASSES = 63
# Number of most frequent characters that each get a dedicated character class.
_OWN_CLASSES = 47
_CHARACTERS_AT_ONCE = 1 << 16
# Number of characters sampled at each end of a pair of lines to find which end differs more.
_END = 16
# Lookahead, in bytes, for resynchronizing two lines after a mismatch.
_BYTES_AHEAD = 24
# Maximum consecutive failed resync attempts for short lines; long lines are allowed more.
_VAIN_SEARCHES = 3
_PAIRS_AT_ONCE = 1 << 12


def similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether ``1 - Levenshtein distance / longer length`` is at least ``min_similarity``."""
    max_edits = int((1 - min_similarity) * max(len(left), len(right)) + 1e-9)
    if abs(len(left) - len(right)) > max_edits:
        return False
    if _word_by_word_cost(left, right, max_edits) <= max_edits:
        return True
    left, right = _strip_common_affixes(left, right)
    min_lcs_length = max(len(left), len(right)) - max_edits
    if min_lcs_length <= 0:
        return True
    is_candidate = has_common_subsequence(left, right, min_lcs_length, max_edits)
    return is_candidate and levenshtein(left, right, max_edits) <= max_edits


def is_similar_by_upper_bound(
    lefts: pa.Array, rights: pa.Array, min_similarity: float
) -> np.ndarray:
    """Return a mask of the line pairs that an edit-distance upper bound proves ``similar``.

    This confirms most near-duplicates in linear time. The remaining pairs may still be similar.
    """
    max_lengths = np.maximum(
        pc.utf8_length(lefts).to_numpy(), pc.utf8_length(rights).to_numpy()
    )
    max_edits = ((1 - min_similarity) * max_lengths + 1e-9).astype(np.int64)
    is_similar = np.zeros(len(lefts), bool)
    for chunk in iter_chunk_slices(lefts):
        parts = (lefts[chunk], rights[chunk], pa.array([bytes(_BLOCK)]))
        _, offsets, data = pa.concat_arrays(
            p.cast(pa.large_binary()) for p in parts
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64, 2 * len(parts[0]) + 1)
        starts = offsets[:-1].reshape(2, -1).copy()
        ends = offsets[1:].reshape(2, -1)
        is_similar[chunk] = _within_edit_budget(
            np.frombuffer(data, np.uint8), starts, ends, max_edits[chunk]
        )
    return is_similar


def _within_edit_budget(
    data: np.ndarray, places: np.ndarray, ends: np.ndarray, budget: np.ndarray
) -> np.ndarray:
    """Check whether replacing the differing spans of each UTF-8 range pair fits within ``budget``.

    A span costs the byte length of its longer side, an upper bound on the characters it affects.
    """
    blocks = sliding_window_view(data, _BLOCK)
    lookahead = sliding_window_view(
        np.ndarray(len(data) - 7, "<u8", data, strides=1), _BYTES_AHEAD
    )
    skips = np.indices((_BYTES_AHEAD, _BYTES_AHEAD)).reshape(2, -1)
    proximity = (_BYTES_AHEAD - skips.max(axis=0)).astype(np.uint8)
    active = np.arange(len(budget))
    within_budget = np.zeros(len(budget), bool)
    failures = np.zeros_like(budget)
    max_failures = _VAIN_SEARCHES + (budget // 256) ** 2
    while len(active):
        mismatches = blocks[places[0]] != blocks[places[1]]
        mismatches[:, -1] = True
        prefix_lengths = np.minimum(
            mismatches.argmax(axis=1), (ends - places).min(axis=0)
        )
        places += prefix_lengths

        diverged = np.flatnonzero(prefix_lengths < _BLOCK - 1)
        matches = (
            lookahead[places[0, diverged], :, None]
            == lookahead[places[1, diverged], None, :]
        )
        nearest = (
            matches.view(np.uint8).reshape(-1, len(proximity)) * proximity
        ).argmax(axis=1)
        skipped = np.where(nearest > 0, skips[:, nearest], _BYTES_AHEAD // 2)
        skipped = np.minimum(skipped, (ends - places)[:, diverged])
        places[:, diverged] += skipped
        budget[diverged] -= skipped.max(axis=0)
        failures[active[diverged]] = np.where(
            nearest > 0, 0, failures[active[diverged]] + 1
        )

        remaining = ends - places
        within_budget[active] = remaining.max(axis=0) <= budget
        pending = (
            ~within_budget[active]
            & (abs(remaining[0] - remaining[1]) <= budget)
            & (failures < max_failures)[active]
        )
        active = active[pending]
        places = places[:, pending]
        ends = ends[:, pending]
        budget = budget[pending]
    return within_budget


class Screen:
    """Vectorized ``similar`` checks for pairs drawn from a fixed sequence of lines.

    Characters are compared by class, which never overestimates the distance, so there are no false
    negatives. The distance is exact if either line has only characters with a dedicated class.
    """

    def __init__(self, lines: Sequence[str], min_similarity: float) -> None:
        self._lines = lines
        self._min_similarity = min_similarity
        self._lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self._allowed = ((1 - min_similarity) * self._lengths + 1e-9).astype(np.int64)
        encoded = _char_classes(("\n" * _BLOCK).join(["", *lines, ""]))
        self._starts = np.cumsum(self._lengths + _BLOCK) - self._lengths
        self._backward_starts = 2 * len(encoded) - self._starts - self._lengths
        self._exact = np.maximum.reduceat(encoded, self._starts) < _OWN_CLASSES
        self._filler = encoded[0]
        self._blocks = sliding_window_view(
            np.concatenate([encoded, encoded[::-1]]), _BLOCK
        )

    def passes(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return a mask of the line index pairs that may be similar."""
        return self._compared(lefts, rights)[0]

    def links(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return a mask of the line index pairs that are verified to be similar."""
        is_similar, finished = self._compared(lefts, rights)
        is_exact = finished & (self._exact[lefts] | self._exact[rights])
        for pair in np.flatnonzero(is_similar & ~is_exact):
            left = self._lines[lefts[pair]]
            right = self._lines[rights[pair]]
            is_similar[pair] = similar(left, right, self._min_similarity)
        return is_similar

    def _compared(
        self, lefts: np.ndarray, rights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: pairs that may be similar, and pairs whose comparison finished."""
        swapped = self._lengths[lefts] < self._lengths[rights]
        long_ids, short_ids = np.where(swapped, [rights, lefts], [lefts, rights])
        passed = (
            self._lengths[long_ids] - self._lengths[short_ids]
            <= self._allowed[long_ids]
        )
        finished = np.zeros(len(long_ids), bool)
        pairs = np.flatnonzero(passed)
        pairs = pairs[np.argsort(-self._lengths[long_ids[pairs]])]
        for start in range(0, len(pairs), _PAIRS_AT_ONCE):
            batch = pairs[start : start + _PAIRS_AT_ONCE]
            passed[batch], finished[batch] = self._within_reach(
                long_ids[batch], short_ids[batch]
            )
        return passed, finished

    def _from_unlike_end(self, pairs: np.ndarray) -> np.ndarray:
        """Return the offsets for scanning each pair from the end that differs more.

        Each column of ``pairs`` holds two line indices. Reversing both lines preserves their
        distance, and reaching mismatches sooner allows an earlier exit.
        """
        offsets = self._starts[pairs], self._backward_starts[pairs]
        head_matches, tail_matches = (
            np.equal(*self._blocks[starts, :_END]).sum(axis=1) for starts in offsets
        )
        return np.where(head_matches <= tail_matches, *offsets)

    def _within_reach(
        self, long_ids: np.ndarray, short_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Check each pair's banded edit distance against its budget, one block of rows at a time.

        Pairs are sorted longest first, so those whose band reaches a column always form a prefix.
        Both lines are padded with the same value, which does not change their distance.
        """
        lengths = self._lengths[long_ids]
        max_edits = self._allowed[long_ids]
        length_diff = lengths - self._lengths[short_ids]
        slack = (max_edits - length_diff) // 2
        widths = _BLOCK + max_edits
        rows, starts = self._from_unlike_end(np.stack([long_ids, short_ids]))
        passed = np.ones(len(long_ids), bool)
        finished = np.zeros(len(long_ids), bool)
        active = np.arange(_count_outlier_bands(widths), len(long_ids))
        processed = 0
        # Distance at each band's top-left corner, and the horizontal deltas to its right.
        corners = length_diff + slack
        deltas = _leading_bit_masks(
            corners[active], widths[active].max(initial=0) // _BLOCK + 1
        ).repeat(2, 1)
        columns = starts - corners
        ends = starts + self._lengths[short_ids]
        while len(active):
            top = rows[active] + processed
            left = columns[active] + processed
            self._descend(deltas, top, left, ends[active], widths[active])
            processed += _BLOCK
            lower_bounds = (
                corners[active] + _BLOCK + _total(deltas, _BLOCK + slack[active])
            )
            corners[active] += _BLOCK + _total(deltas[:1], _BLOCK)
            passed[active] = lower_bounds <= max_edits[active]
            finished[active] = ~passed[active] | (processed >= lengths[active])

            pending = np.flatnonzero(~finished[active])
            pending = pending[_count_outlier_bands(widths[active[pending]]) :]
            active = active[pending]
            deltas = np.roll(deltas.take(pending, axis=2), -1, axis=0)
            deltas[-1] = 0
        return passed, finished

    def _descend(
        self,
        deltas: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        ends: np.ndarray,
        widths: np.ndarray,
    ) -> None:
        """Advance each pair's horizontal ``deltas`` down one block of rows, in place."""
        position_masks = np.zeros(len(rows) * _CLASSES, np.uint64)
        pair_offsets = np.arange(0, len(position_masks), _CLASSES)
        for row, classes in enumerate(self._blocks[rows].T):
            np.add.at(position_masks, pair_offsets + classes, np.uint64(1 << row))

        vert_pos = ~np.zeros(len(rows), np.uint64)
        vert_neg = np.zeros(len(rows), np.uint64)
        for word, start in zip(deltas, range(0, widths[0], _BLOCK)):
            in_band = slice(np.count_nonzero(widths > start))
            block_starts = columns[in_band] + start
            block = self._blocks[block_starts.clip(0, len(self._blocks) - 1)]
            remaining = (ends[in_band] - block_starts).clip(0, _BLOCK).astype(np.uint8)
            block[np.arange(_BLOCK, dtype=np.uint8) >= remaining[:, None]] = (
                self._filler
            )
            matches = (
                position_masks.take(pair_offsets[in_band] + classes)
                for classes in block.T[: widths[0] - start]
            )
            _advance_myers_block(
                matches, word[:, in_band], vert_pos[in_band], vert_neg[in_band]
            )


def _count_outlier_bands(widths: np.ndarray) -> int:
    """Return how many of the widest bands are faster to compare individually than in a batch."""
    return int(np.argmin(np.append(widths, 0) + 6 * np.arange(len(widths) + 1)))


def _char_classes(text: str) -> np.ndarray:
    """Map each character to a class based on its frequency rank in an evenly spaced sample."""
    counts = np.bincount(_code_points(text[:: len(text) // _CHARACTERS_AT_ONCE | 1]))
    observed = np.flatnonzero(counts)
    frequent = observed[np.argsort(-counts[observed])[:_OWN_CLASSES]]
    shared_classes = np.arange(_OWN_CLASSES, _CLASSES, dtype=np.uint8)
    classes = np.tile(shared_classes, sys.maxunicode // len(shared_classes) + 1)
    classes[frequent] = np.arange(len(frequent))
    boundaries = range(0, len(text) + _CHARACTERS_AT_ONCE, _CHARACTERS_AT_ONCE)
    return np.concatenate(
        [
            classes.take(_code_points(text[low:high]))
            for low, high in pairwise(boundaries)
        ]
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _leading_bit_masks(counts: np.ndarray | int, words: int) -> np.ndarray:
    """Build a mask of ``words`` 64-bit words per pair, with the leading ``counts`` bits set."""
    bits_per_word = (counts - _BLOCK * np.arange(words)[:, None, None]).clip(0, _BLOCK)
    return ~(~np.uint64(0) >> bits_per_word.astype(np.uint64))


def _total(deltas: np.ndarray, columns: np.ndarray | int) -> np.ndarray:
    """Sum each pair's horizontal deltas over its first ``columns`` columns."""
    bit_counts = np.bitwise_count(deltas & _leading_bit_masks(columns, len(deltas)))
    return columns - bit_counts.sum(axis=(0, 1), dtype=np.int64)


def _advance_myers_block(
    matches: Iterable[np.ndarray],
    deltas: np.ndarray,
    vert_pos: np.ndarray,
    vert_neg: np.ndarray,
) -> None:
    """Advance a block's vertical delta vectors by up to 64 columns, following Myers (1999).

    ``deltas`` holds two words of horizontal deltas per pair: one marks non-positive deltas and the
    other negative ones. Bits for the block's top edge shift out as those for its bottom edge
    shift in.
    """
    one = np.array(1, np.uint64)
    high_bit = np.array(_BLOCK - 1, np.uint64)
    shifted, carries = np.empty((2, 2, *deltas.shape), np.uint64)
    (horizontal, edge), (carry_in, carry_out) = shifted, carries
    (horiz_nonpos, horiz_neg), carry_neg, diagonal = (
        horizontal,
        carry_in[1],
        np.empty_like(vert_pos),
    )
    edge[:], remaining_bits = deltas, _BLOCK
    for match_mask in matches:
        np.right_shift(edge, high_bit, out=carry_in)
        match_mask |= carry_neg
        np.bitwise_and(match_mask, vert_pos, out=diagonal)
        diagonal += vert_pos
        diagonal ^= vert_pos
        diagonal |= match_mask
        diagonal |= vert_neg
        np.bitwise_or(diagonal, vert_pos, out=horiz_nonpos)
        horiz_nonpos ^= vert_neg
        np.bitwise_and(diagonal, vert_pos, out=horiz_neg)

        np.right_shift(horizontal, high_bit, out=carry_out)
        shifted <<= one
        shifted |= carries
        np.bitwise_and(diagonal, horiz_nonpos, out=match_mask)
        np.bitwise_xor(diagonal, match_mask, out=vert_neg)
        np.bitwise_xor(horiz_nonpos, match_mask, out=vert_pos)
        vert_pos |= horiz_neg
        remaining_bits -= 1
    deltas[:] = edge << np.uint64(remaining_bits)


def has_common_subsequence(
    left: str, right: str, length: int, max_edits: int | None = None
) -> bool:
    """Check for a common subsequence of ``length``, using the bit-vector method of Hyyrö (2004).

    This is much cheaper than ``levenshtein`` because it only evaluates diagonals that could contain
    one. If ``max_edits`` is set, subsequences that need more insertions and deletions to align may
    be missed.
    """
    ahead = len(left) - length
    behind = len(right) - length
    if max_edits is not None:
        length_diff = len(left) - len(right)
        ahead = min(ahead, (max_edits + length_diff) // 2)
        behind = min(behind, (max_edits - length_diff) // 2)
    if min(ahead, behind) < 0:
        return False
    position_masks = _char_position_masks(left)
    step = max(48, behind // 4)
    low = high = prefix_lcs = unmatched = 0
    for start in range(0, len(right), step):
        chunk = right[start : start + step]
        processed = start + len(chunk)
        shift = max(0, start - behind) - low
        lcs_bits = ~unmatched & (1 << high - low) - 1
        prefix_lcs += (lcs_bits & (1 << shift) - 1).bit_count()
        low, high = low + shift, min(len(left), processed + ahead)
        band = (1 << high - low) - 1
        unmatched = band ^ lcs_bits >> shift
        band_masks = {
            char: position_masks.get(char, 0) >> low & band for char in set(chunk)
        }
        for char in chunk:
            matched = unmatched & band_masks[char]
            unmatched = unmatched + matched | unmatched - matched
        row = max(0, processed + len(left) - len(right) - low)
        if (
            prefix_lcs
            + (~unmatched & (1 << row) - 1).bit_count()
            + len(right)
            - processed
            < length
        ):
            return False
    return True


def levenshtein(left: str, right: str, limit: float = math.inf) -> int:
    """Compute the edit distance in code points, using the bit-vector algorithm of Myers (1999).

    Only diagonals reachable within ``limit`` edits are evaluated. Once the distance is known to
    exceed the limit, an unspecified value above the limit is returned instead.
    """
    length_diff = len(left) - len(right)
    max_edits = int(min(limit, max(len(left), len(right))))
    if (distance := abs(length_diff)) > max_edits:
        return distance
    ahead = (max_edits + length_diff) // 2
    behind = (max_edits - length_diff) // 2
    position_masks = _char_position_masks(left)
    step = max(48, max_edits // 8)
    low = high = corner = vert_pos = vert_neg = 0

    def sum_deltas(rows: int) -> int:
        row_mask = (1 << rows) - 1
        return (vert_pos & row_mask).bit_count() - (vert_neg & row_mask).bit_count()

    for start in range(0, len(right), step):
        chunk = right[start : start + step]
        processed = start + len(chunk)
        shift = max(0, start - behind) - low
        corner = corner + sum_deltas(shift) + len(chunk)
        overlap = high - low - shift
        low, high = low + shift, min(len(left), processed + ahead)
        band = (1 << high - low) - 1
        vert_pos, vert_neg = (
            vert_pos >> shift | band >> overlap << overlap,
            vert_neg >> shift,
        )
        band_masks = {
            char: position_masks.get(char, 0) >> low & band for char in set(chunk)
        }
        for char in chunk:
            matches = band_masks[char] | vert_neg
            diagonal = ((matches & vert_pos) + vert_pos) ^ vert_pos | matches
            horiz_pos = (vert_neg | band ^ (diagonal | vert_pos)) << 1 | 1
            horiz_neg = (vert_pos & diagonal) << 1
            vert_pos, vert_neg = (
                horiz_neg | band ^ (diagonal | horiz_pos)
            ) & band, horiz_pos & diagonal & band
        # Early exit is safe: distances never decrease along the DP diagonal ending at the result.
        if (row := processed + length_diff - low) >= 0 and (
            distance := corner + sum_deltas(row)
        ) > limit:
            break
    return distance


def _char_position_masks(text: str) -> dict[str, int]:
    """Map each distinct character to a bitmask of its positions in the text."""
    codes = _code_points(text)
    alphabet = [*set(text)]
    masks = {}
    step = _COMPARED_AT_ONCE // (len(text) + 1) + 1
    for start in range(0, len(alphabet), step):
        batch = alphabet[start : start + step]
        matches = codes == np.fromiter(map(ord, batch), np.uint32)[:, None]
        for char, bits in zip(batch, np.packbits(matches, axis=1, bitorder="little")):
            masks[char] = int.from_bytes(bits.tobytes(), "little")
    return masks


def _word_by_word_cost(left: str, right: str, limit: int) -> int:
    """Compute a linear-time upper bound on the edit distance by replacing differing word spans.

    Return a value above ``limit`` as soon as the bound exceeds it or there are too many
    consecutive mismatches.
    """
    left_words = left.split(" ")
    right_words = right.split(" ")
    cost = i = j = mismatches = 0
    while i < len(left_words) and j < len(right_words):
        if left_words[i] == right_words[j]:
            i, j, mismatches = i + 1, j + 1, 0
            continue
        deleted, inserted = _find_resync_offsets(
            left_words[i : i + _WORDS_AHEAD], right_words[j : j + _WORDS_AHEAD]
        )
        cost += _replacement_cost(
            left_words[i : i + deleted], right_words[j : j + inserted]
        )
        i = i + deleted
        j = j + inserted
        mismatches = mismatches + 1
        if cost > limit or mismatches > _WORDS_AHEAD:
            return limit + 1
    return cost + _replacement_cost(left_words[i:], right_words[j:])


def _find_resync_offsets(
    left_words: list[str], right_words: list[str]
) -> tuple[int, int]:
    """Return each side's offset to the nearest common word bigram, or ``(1, 1)`` if none exists."""
    left_bigrams = list(pairwise(left_words))
    right_bigrams = list(pairwise(right_words))
    common = set(left_bigrams).intersection(right_bigrams)
    offsets = sorted(
        (left_bigrams.index(bigram), right_bigrams.index(bigram)) for bigram in common
    )
    return min(offsets, key=max, default=(1, 1))


def _replacement_cost(left_words: list[str], right_words: list[str]) -> int:
    remainders = _strip_common_affixes(
        " ".join([*left_words, ""]), " ".join([*right_words, ""])
    )
    return max(map(len, remainders))


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = 0
        for left_char, right_char in zip(left, right):
            if left_char != right_char:
                break
            prefix_length += 1
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right
