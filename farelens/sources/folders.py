"""Directory utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from farelens.runtime import new_scratch_path
from farelens.sources.tables import escape_glob


def subfolders(
    spark: SparkSession, folder: str, pattern: str = "*", holding: str | None = None
) -> Iterator[str]:
    """Yield the names in ``folder`` that match a glob pattern, in descending order.

    A missing folder yields nothing. If ``holding`` is set, only directories containing that
    relative path are included; this check is evaluated lazily.
    """
    fs, glob_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    for status in reversed(fs.globStatus(glob_path) or []):
        path = status.getPath()
        if holding is None or fs.exists(path.suffix(f"/{holding}")):
            yield path.getName()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists without listing its parent."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the shared scratch directory and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def marking_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker last, regardless of cluster defaults."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def new_attempt_id() -> str:
    """Generate a unique directory suffix for a write attempt, so retries need no cleanup."""
    return uuid.uuid4().hex[:12]


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
