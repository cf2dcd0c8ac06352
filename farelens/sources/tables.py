"""Schemas and readers for warehouse tables, each stored as a Parquet file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession

# Trip field names and data types, in trip file column order.
TRIP_FIELDS = {
    "medallion": "string",
    "hack_license": "string",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "trip_time_in_secs": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "string",
    "fare_amount": "double",
    "surcharge": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}

TRIP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_FIELDS.items()
)

SCHEMAS = {
    "trips": f"trip_id bigint, {TRIP_SCHEMA}",
    "trip_lines": "line_id bigint, file_name string, line string",
    "trip_feed": (
        f"message_id bigint, trip_id bigint, revision int, received_at timestamp_ntz, {TRIP_SCHEMA}"
    ),
    "prediction_log": (
        "trip_id bigint, model string, label int, raw_prediction array<double>, "
        "probability array<double>, prediction double"
    ),
    "run_results": (
        "run_id bigint, model_order int, model string, auc double, accuracy double, "
        "training_time double"
    ),
    "linear_models": (
        "model string, kind string, intercept double, w_distance double, w_passenger double, "
        "w_hour double, w_dayofweek double"
    ),
    "tree_nodes": (
        "model string, tree_no int, node_no int, feature string, threshold double, "
        "node_value double"
    ),
}

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{warehouse}/{name}.parquet")


def stream_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    pattern = f"{escape_glob(warehouse)}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**rate_limit_options(spark))
        .parquet(pattern)
    )


def rate_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return file stream options that split a backlog into micro-batches sized for the cluster."""
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that a path matches literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))
