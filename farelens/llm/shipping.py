"""Distribute this package to the executors so it does not need to be installed on them."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from farelens.runtime import new_scratch_path

_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package to shared storage and register it with ``addPyFile``, once per SparkContext.

    Skipped when running from an archive, which ``--py-files`` has already distributed.
    """
    package_dir = Path(__file__).resolve().parents[1]
    with _lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        path = spark._jvm.org.apache.hadoop.fs.Path(
            f"{new_scratch_path(spark, 'library')}.zip"
        )
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        stream = file_system.create(path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
        _shipped_contexts.add(spark.sparkContext)
