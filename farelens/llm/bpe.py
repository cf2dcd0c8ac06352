"""Byte-level BPE encoding and decoding of text columns.

The vocabulary is read once and broadcast. Each Python worker compiles its own transducer from it
and reuses it across tasks. No shuffle is required. Invalid UTF-8 is replaced with U+FFFD.
"""

import base64
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.batches import build_list_array, make_text_udf
from farelens.llm.columns import column, valid_utf8_text, with_derived_columns
from farelens.llm.shipping import ship_library
from farelens.llm.transducer import Transducer
from farelens.llm.utf8_stream import Utf8Stream

# Pre-tokenization pattern for 50,000-token byte-level vocabularies; pieces are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the cache to about 25 MB per Python worker.
_CACHE_MAX_ENTRIES = 170_000
_CACHE_MAX_PIECE_LENGTH = 40
_DECODE_BATCH_IDS = 16_384
_DECODE_BATCH_ROWS = 256
_REPLACEMENT_BYTES = "\ufffd".encode()


class Tokenizer:
    """A byte-level BPE tokenizer defined by merge ranks and a pre-tokenization pattern."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes((byte,)) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self.ranks, self.pattern = ranks, pattern

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.ranks, self.pattern)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tokenizer from a local file with a base64 token and its rank on each line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special token strings are treated as ordinary text."""
        packed = map(
            self._pieces.__getitem__, self._splitter.findall(text, concurrent=False)
        )
        return np.frombuffer(b"".join(packed), np.int32)

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the decoded text for each chunk of ids, followed by a final flush.

        An incremental UTF-8 decoder carries incomplete characters over to the next chunk. Unknown
        ids and invalid byte sequences become U+FFFD.
        """
        decoder = Utf8Stream()
        for ids in chunks:
            indices = np.minimum(
                np.asarray(ids, np.int64).view(np.uint64), len(self._spellings) - 1
            )
            token_bytes = self._spellings.take(indices)
            yield decoder.feed(
                token_bytes.buffers()[2][: token_bytes.total_values_length].to_pybytes()
            )
        yield decoder.finish()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids."""
        starts = range(0, len(ids), _DECODE_BATCH_IDS)
        return "".join(
            self.decode_stream(
                ids[start : start + _DECODE_BATCH_IDS] for start in starts
            )
        )

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _pieces(self) -> "_EncodedPieces":
        return _EncodedPieces(Transducer(self.ranks))

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """Token bytes indexed by id, with a final U+FFFD entry for out-of-range ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank, _REPLACEMENT_BYTES) for rank in range(max(tokens) + 2)]
        )


class _EncodedPieces(dict):
    """A bounded cache of packed token ids by piece. Long pieces are encoded but not cached."""

    def __init__(self, transducer: Transducer) -> None:
        super().__init__()
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._transducer.encode(piece.encode())).tobytes()
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(piece) <= _CACHE_MAX_PIECE_LENGTH:
            self[piece] = packed
        return packed


def encode_texts(
    documents: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add token ids, encoding each row independently. Null or empty text gives an empty array."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    encode_udf = make_text_udf(
        lambda texts: _encode_batch(texts, broadcast_tokenizer.value), "array<int>"
    )
    return documents.withColumn(ids_col, encode_udf(valid_utf8_text(text_col)))


def decode_ids(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add decoded text. A null array is treated as empty; null or unknown ids become U+FFFD."""
    ship_library(df.sparkSession)
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
                yield _decode_batch(
                    id_lists[start : start + _DECODE_BATCH_ROWS],
                    broadcast_tokenizer.value,
                )

    return df.withColumn(text_col, decode_udf(F.coalesce(column(ids_col), F.array())))


def encode_and_decode(
    documents: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass, like ``encode_texts`` then ``decode_ids``."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(texts, broadcast_tokenizer.value)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(ids, broadcast_tokenizer.value)], ["ids", "decoded"]
        )

    round_trip_udf = make_text_udf(
        round_trip, "struct<ids: array<int>, decoded: string>"
    )
    return with_derived_columns(
        documents,
        round_trip_udf(valid_utf8_text(text_col)),
        lambda result: {"token_ids": result["ids"], "decoded": result["decoded"]},
    )


def _encode_batch(texts: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    ids = [tokenizer.encode(text) for text in texts.to_pylist()]
    return build_list_array(pa.array(np.concatenate(ids)), map(len, ids))


def _decode_batch(id_lists: pa.ListArray, tokenizer: Tokenizer) -> pa.Array:
    end_offsets = np.cumsum(id_lists.value_lengths())
    sequences = np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets[:-1])
    return pa.array([tokenizer.decode(ids) for ids in sequences], pa.string())
