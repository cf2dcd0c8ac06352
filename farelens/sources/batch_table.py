"""A Parquet table made up of numbered, atomically committed batches."""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.runtime import create_local_dataframe
from farelens.sources.folders import new_attempt_id, marking_writer, subfolders

# Directory fan-out: consecutive batches per span directory, and children per directory above it.
SPAN = 100

_LEVELS = 3
_ADDED = "added"
_MERGED = "merged"
_WHOLE = "whole"


class Batch(NamedTuple):
    """A committed batch, stored in a directory named ``<number>.<kind>.<attempt>.<tag>``."""

    number: int
    kind: str
    tag: str
    path: str


class BatchTable:
    """A table with one directory per batch, committed by Spark's ``_SUCCESS`` marker.

    A batch is an append, a compaction of its span's appends, or a full snapshot of the table.
    Writes are idempotent per batch ID, so an interrupted job can safely retry its last step.
    Directories are nested by batch ID, which bounds the listing cost of writing or finding the
    latest batch as the table grows. Batches are immutable, so writes never disrupt readers.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def batches(self) -> Iterator[Batch]:
        """Yield committed batches, newest first. A snapshot precedes other batches with its ID."""
        for span_dir in self._spans(self.folder, _LEVELS):
            yield from self._finished(span_dir)

    def is_empty(self) -> bool:
        """Return whether the table has no committed batches."""
        return not any(self.batches())

    def next_number(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there is none."""
        return next((batch.number + 1 for batch in self.batches()), 0)

    def append(self, rows: DataFrame, batch_id: int, tag: str = "batch") -> None:
        """Append ``rows`` as batch ``batch_id``; ``tag`` lets a job identify the batch later."""
        self._write(rows, batch_id, _ADDED, tag)

    def append_and_merge(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch and, if it is the last in its span, compact the span's small files.

        Each row is rewritten once, and readers then open a single directory for the span.
        """
        self.append(rows, batch_id)
        if (batch_id + 1) % SPAN == 0:
            batches = list(self._finished(self._span_of(batch_id)))
            if all(batch.kind == _ADDED for batch in batches):
                self._write(
                    self._scan(batches).hint("rebalance"), batch_id, _MERGED, "span"
                )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as a full snapshot of the table as of ``batch_id``."""
        self._write(rows, batch_id, _WHOLE, "table")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch ID."""
        snapshot, deltas = self._live(before)
        return self._scan(snapshot + deltas)

    def read_parts(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and the rows appended since."""
        snapshot, deltas = self._live(None)
        return self._scan(snapshot), self._scan(deltas)

    def _live(self, before: int | None) -> tuple[list[Batch], list[Batch]]:
        deltas = []
        for span_dir in self._spans(self.folder, _LEVELS):
            for batch in self._finished(span_dir):
                if before is not None and batch.number >= before:
                    continue
                if batch.kind == _WHOLE:
                    return [batch], deltas
                deltas.append(batch)
                if batch.kind == _MERGED:
                    break
        return [], deltas

    def _spans(self, folder: str, depth: int) -> Iterator[str]:
        """Lazily list the span directories, newest first."""
        for name in subfolders(self.spark, folder, "[0-9]*"):
            path = f"{folder}/{name}"
            yield from self._spans(path, depth - 1) if depth > 1 else [path]

    def _span_of(self, batch_id: int) -> str:
        start_ids = (
            batch_id - batch_id % SPAN**level for level in range(_LEVELS, 0, -1)
        )
        return "/".join([self.folder, *(f"{start_id:010d}" for start_id in start_ids)])

    def _finished(self, span_dir: str, prefix: str = "") -> Iterator[Batch]:
        names = subfolders(self.spark, span_dir, f"{prefix}*", holding="_SUCCESS")
        for _, attempts in groupby(names, key=lambda name: name.split(".")[:2]):
            name = next(attempts)
            batch_id, kind, _, tag = name.split(".", 3)
            yield Batch(int(batch_id), kind, tag, f"{span_dir}/{name}")

    def _scan(self, batches: list[Batch]) -> DataFrame:
        if not batches:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(batch.path for batch in batches)
        )

    def _write(self, rows: DataFrame, batch_id: int, kind: str, tag: str) -> None:
        span_dir = self._span_of(batch_id)
        prefix = _batch_prefix(batch_id, kind)
        if not any(self._finished(span_dir, prefix)):
            path = f"{span_dir}/{prefix}{new_attempt_id()}.{tag}"
            marking_writer(rows.select(*self.schema.names)).parquet(path)


def _batch_prefix(batch_id: int, kind: str) -> str:
    return f"{batch_id:010d}.{kind}."
