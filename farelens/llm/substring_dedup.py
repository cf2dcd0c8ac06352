"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

A document's reference consists of all documents with a smaller id, split into overlapping blocks
and indexed by word window. A block that shares no window with the document cannot produce a long
factor, so the index joins each document only to matching blocks. The document is then factorised
greedily against those blocks, and its long factors become duplicate spans.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.batches import iter_chunk_slices, to_utf8_bytes
from farelens.llm.columns import (
    column,
    unique_column_name,
    text_or_empty,
    with_derived_columns,
)
from farelens.llm.lookups import salted_join, sparse_join
from farelens.llm.window_index import find_reference_links
from farelens.runtime import checkpoint

MIN_WORDS = 13
BLOCK_WORDS = 64

_FACTOR_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "source": pa.int64(),
        "source_start": pa.int32(),
    }
)
_PARSE_ARROW_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "n_words": pa.int64(),
        "n_kept": pa.int64(),
        "factors": pa.list_(_FACTOR_ARROW_TYPE),
    }
)
_PARSE_SCHEMA = (
    "struct<kept: binary, n_words: long, n_kept: long, "
    "factors: array<struct<start: int, length: int, source: long, source_start: int>>>"
)


class Factor(NamedTuple):
    """A span of ``length`` words at ``start`` matching document ``source`` at ``source_start``."""

    start: int
    length: int
    source: int
    source_start: int


class Block(NamedTuple):
    """Consecutive words of document ``source``, beginning at word offset ``start``."""

    source: int
    start: int
    words: list[bytes]


def remove_repeated_spans(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add ``kept_text``, ``n_words``, ``n_removed`` and ``factors`` (the duplicate spans).

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it
    is part of ``min_words`` consecutive words that also occur in the original text of a document
    with a smaller id. Remaining words are joined by single spaces. Duplicates within a document or
    between rows with the same id are kept. Rows with a null id are neither deduplicated nor used
    as a source. Factors use zero-based word offsets and may overlap; see ``Factor``.
    """
    doc_id = column(id_col).cast("long")
    text = text_or_empty(text_col)
    texts = documents.select(doc_id.alias("id"), text.alias("text")).filter(
        "id IS NOT NULL"
    )
    links = checkpoint(find_reference_links(texts, min_words, block_words))

    required_blocks = links.groupBy(F.col("source").alias("id")).agg(
        F.collect_set("block").alias("blocks")
    )
    extract_blocks = partial(
        _extract_blocks, block_words=block_words, overlap=min_words - 1
    )
    blocks = sparse_join(texts, required_blocks, ["id"]).mapInArrow(
        extract_blocks, "source long, block long, words binary"
    )
    join_key = unique_column_name(documents, "id")
    reference_col = unique_column_name(documents, "reference")
    block = F.struct("source", (F.col("block") * block_words).alias("start"), "words")
    references = (
        salted_join(links, blocks, ["source", "block"])
        .groupBy(F.col("id").alias(join_key))
        .agg(F.collect_set(block).alias(reference_col))
    )

    @F.arrow_udf(_PARSE_SCHEMA)
    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_batch, reference_batch in batches:
            for chunk_slice in iter_chunk_slices(text_batch):
                pairs = zip(
                    to_utf8_bytes(text_batch[chunk_slice]), reference_batch[chunk_slice]
                )
                yield pa.array(
                    [_deduplicate_text(*pair, min_words) for pair in pairs],
                    _PARSE_ARROW_TYPE,
                )

    # Use a hash of the text for null ids to avoid skew: null keys would all go to one task.
    return with_derived_columns(
        documents.join(
            references, F.coalesce(doc_id, F.xxhash64(text)) == F.col(join_key), "left"
        ),
        parse(text, F.when(doc_id.isNotNull(), F.col(reference_col))),
        lambda parsed: {
            "kept_text": parsed["kept"].cast("string"),
            "n_words": parsed["n_words"],
            "n_removed": parsed["n_words"] - parsed["n_kept"],
            "factors": parsed["factors"],
        },
    ).drop(join_key, reference_col)


def find_long_factors(
    words: list[bytes], reference: Iterable[Block], min_words: int
) -> list[Factor]:
    """Greedily factorise ``words`` against the reference; return factors of at least ``min_words``.

    After each factor, parsing resumes at the first window that crosses its end. A plain greedy
    parse would split a match spanning that boundary and could miss its short remainder.
    """
    index = defaultdict(list)
    for block in sorted(reference):
        for offset, window in enumerate(_sliding_windows(block.words, min_words)):
            index[window].append((block, offset))

    factors, next_start = [], 0
    for start, window in enumerate(_sliding_windows(words, min_words) if index else ()):
        if start < next_start or window not in index:
            continue
        matches = (
            Factor(
                start,
                _common_prefix_length(words, start, block.words, pos),
                block.source,
                block.start + pos,
            )
            for block, pos in index[window]
        )
        factor = max(matches, key=lambda match: match.length)
        next_start = start + factor.length - min_words + 1
        if factors and _is_continuation(factors[-1], factor):
            previous = factors.pop()
            factor = previous._replace(length=start + factor.length - previous.start)
        factors.append(factor)
    return factors


def _is_continuation(previous: Factor, current: Factor) -> bool:
    """Return whether two factors form a single match split by a block boundary."""
    offset = current.start - previous.start
    is_aligned = (current.source, current.source_start) == (
        previous.source,
        previous.source_start + offset,
    )
    return is_aligned and offset <= previous.length


def _sliding_windows(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[shift:] for shift in range(width)))


def _common_prefix_length(
    words: list[bytes], start: int, block: list[bytes], offset: int
) -> int:
    """Return the length of the common prefix of ``words[start:]`` and ``block[offset:]``."""
    ref_words = block[offset : offset + len(words) - start]
    doc_words = words[start : start + len(ref_words)]
    if doc_words == ref_words:
        return len(doc_words)
    return next(
        i
        for i, (doc_word, ref_word) in enumerate(zip(doc_words, ref_words))
        if doc_word != ref_word
    )


def _deduplicate_text(text: bytes, reference: pa.ListScalar, min_words: int) -> dict:
    words = text.split()
    blocks = (
        Block(b["source"], b["start"], b["words"].split())
        for b in reference.as_py() or ()
    )
    factors = find_long_factors(words, blocks, min_words)
    kept_words, previous_end = [], 0
    for factor in factors:
        kept_words += words[previous_end : factor.start]
        previous_end = factor.start + factor.length
    kept_words += words[previous_end:]
    return {
        "kept": b" ".join(kept_words),
        "n_words": len(words),
        "n_kept": len(kept_words),
        "factors": factors,
    }


def _extract_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Extract each requested block, plus ``overlap`` words to complete its last window."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            chunk, blocks = batch[chunk_slice], []
            for row, text in zip(
                chunk.select(["id", "blocks"]).to_pylist(), to_utf8_bytes(chunk["text"])
            ):
                words = text.split()
                for block in row["blocks"]:
                    span = words[
                        block * block_words : (block + 1) * block_words + overlap
                    ]
                    blocks.append(
                        {"source": row["id"], "block": block, "words": b" ".join(span)}
                    )
            yield pa.RecordBatch.from_pylist(blocks)
