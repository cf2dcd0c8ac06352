"""Spark runtime helpers for shared scratch storage, size-checked broadcasts and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

BROADCAST_BYTES = 64 * 1024 * 1024
CONCURRENT_ACTIONS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="farelens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Materialize ``rows`` to a new Parquet directory under ``folder`` and release shuffle files.

    For large datasets, this uses a fraction of the scratch space that ``checkpoint`` would.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    materialized = spark.read.parquet(path)
    # Spark removes shuffle files only after garbage collection, which rarely runs on the driver.
    spark._jvm.System.gc()
    return materialized


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it is within the size limit.

    A larger DataFrame is returned without the hint, so Spark falls back to a shuffle join.
    """
    checkpointed = checkpoint(rows)
    return F.broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` once and return whether its estimated size is at most ``BROADCAST_BYTES``."""
    string_cols = [
        df[field.name].cast("string")
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + 8 * (
        len(df.columns) + 1
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= BROADCAST_BYTES


def filter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the rows whose numeric join ``key`` occurs in ``lookup_df``.

    The semi join avoids shuffling the table if the keys are small enough to broadcast. When keys
    increase over time, the range predicate also lets the scan skip most Parquet files.
    """
    keys = broadcast_if_small(lookup_df.select(key).distinct())
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    return df.where(F.col(key).between(min_key, max_key)).join(keys, key, "left_semi")


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients or timings, without running a Spark job."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
