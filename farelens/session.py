"""Spark session configuration for the CLI. The library itself accepts any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small queries, which overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "farelens") -> SparkSession.Builder:
    """Return a builder configured with ``SETTINGS``; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
