"""Helpers for processing Arrow batches in chunks sized independently of the session config."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from farelens.llm.shipping import ship_library

CHUNK_BYTES = 1 << 20


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` with a bounded row count. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    return runs((np.cumsum(sizes) - sizes) // chunk_bytes)


def runs(keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries, len(keys)])
        if stop
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to about 1 MB of text at a time."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Workers are reused, so Arrow's pool would retain memory freed by earlier tasks.
            pa.default_memory_pool().release_unused()
            for chunk in iter_chunk_slices(texts):
                yield func(texts[chunk])

    ship_library(SparkSession.active())
    return F.arrow_udf(process_chunks, result_type)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def build_list_array(values: pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no key spans two batches."""
    buffered = []
    for batch in batches:
        if batch.num_rows:
            combined = (
                pa.Table.from_batches([*buffered, batch])
                .combine_chunks()
                .to_batches()[0]
            )
            keys = combined[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            buffered = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    yield from buffered
