"""Combine a text's feature hashes into a 64-bit SimHash fingerprint by bitwise majority vote."""

from collections.abc import Sequence

import numpy as np

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE_COUNT = 255


def majority_bits(hashes: np.ndarray, counts: Sequence[int]) -> np.ndarray:
    """Return an int64 fingerprint for each group of ``counts[i]`` consecutive hashes.

    A bit is set if it is set in more than half of the group's hashes. An empty group yields 0.
    """
    sizes = np.asarray(counts, np.int64)
    fingerprints = np.zeros(len(sizes), np.int64)
    if not len(hashes):
        return fingerprints

    # Each addition counts eight bit positions, one per byte, so sum in chunks to avoid overflow.
    non_empty = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    chunk_starts = np.union1d(starts, np.arange(0, len(hashes), _MAX_BYTE_COUNT))
    partial_counts = np.empty((len(chunk_starts), 8, 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat(
            (hashes >> np.uint64(bit)) & _LOWEST_BIT_OF_EACH_BYTE, chunk_starts
        )
        partial_counts[:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)

    votes = np.add.reduceat(
        partial_counts.reshape(-1, 64),
        np.searchsorted(chunk_starts, starts),
        dtype=np.int32,
    )
    has_majority = votes > sizes[non_empty, None] // 2
    fingerprints[non_empty] = (
        np.packbits(has_majority, axis=1, bitorder="little").view("<i8").ravel()
    )
    return fingerprints
