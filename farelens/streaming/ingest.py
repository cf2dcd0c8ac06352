"""Ingest trip files into a feature table as they land, quarantining invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.trips import (
    feature_columns,
    high_fare_label,
    is_valid,
    pickup_date,
)
from farelens.operators.cleaning import FAULT_COLUMNS, rejected_trips
from farelens.operators.features import EXAMPLE_SCHEMA
from farelens.runtime import checkpoint, run_concurrently
from farelens.sources.batch_table import BatchTable
from farelens.sources.tables import TRIP_SCHEMA
from farelens.streaming.control import start

_SCHEMAS = {
    "features": f"pickup_date date, {EXAMPLE_SCHEMA}",
    "quarantine": ", ".join(
        [TRIP_SCHEMA, *(f"{column} string" for column in FAULT_COLUMNS)]
    ),
}


def start_ingest(
    trips: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append valid trips to the feature table as labelled examples and quarantine the rest."""
    # Parsing dominates the cost, so parse the files once for both tables.
    example = F.struct(pickup_date(), *feature_columns(), high_fare_label())
    validated_df = trips.withColumn("example", F.when(is_valid(), example)).select(
        "example",
        F.when(F.isnull("example"), F.struct(*trips.columns)).alias("rejected"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        checkpointed_df = checkpoint(batch_df)
        valid_df = checkpointed_df.filter("example IS NOT NULL").select("example.*")
        invalid_df = rejected_trips(
            checkpointed_df.filter("example IS NULL").select("rejected.*")
        )
        write_tasks = [
            lambda: _ingest_table(spark, folder, "features").append_and_merge(
                valid_df, batch_id
            ),
            lambda: _ingest_table(spark, folder, "quarantine").append_and_merge(
                invalid_df, batch_id
            ),
        ]
        run_concurrently(spark, write_tasks)

    return start(validated_df, process_batch, folder, every)


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``pickup_date``, features and label of every valid trip ingested so far."""
    return _ingest_table(spark, folder, "features").read()


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read all quarantined rows with their trip fields and validation errors."""
    return _ingest_table(spark, folder, "quarantine").read()


def read_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistics per pickup date, plus a null-date row counting quarantined rows, if any."""
    by_date = read_features(spark, folder).groupBy("pickup_date")
    daily_stats_df = by_date.agg(
        F.expr("count(*) AS n"),
        F.expr("sum(label) AS positives"),
        F.expr("sum(passenger_count) AS with_passenger"),
        F.expr("avg(trip_distance) AS mean_distance"),
    )
    quarantine_count_df = (
        read_quarantine(spark, folder).selectExpr("count(*) AS n").filter("n > 0")
    )
    return daily_stats_df.unionByName(quarantine_count_df, allowMissingColumns=True)


def _ingest_table(spark: SparkSession, folder: str, name: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/{name}", _SCHEMAS[name])
