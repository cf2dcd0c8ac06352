"""Prediction metrics sliced by trip attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.trips import pickup_time
from farelens.operators.auc import evaluate
from farelens.operators.features import deduplicate_with_weights
from farelens.operators.predictions import is_evaluable
from farelens.runtime import checkpoint

UNKNOWN_TIME = -1


def metrics_by_pickup_time(scored: DataFrame, trips: DataFrame) -> DataFrame:
    """Evaluate each model by pickup hour and, separately, by day of week.

    Predictions with no matching trip or no parseable pickup time are assigned to slice -1.
    """
    parsed = trips.withColumn("pickup", pickup_time())
    hour_of_week = ((F.dayofweek("pickup") - 1) * 24 + F.hour("pickup")).alias(
        "hour_of_week"
    )
    enriched = _with_trip_column(scored, parsed, hour_of_week).selectExpr(
        "*",
        f"nvl(hour_of_week % 24, {UNKNOWN_TIME}) AS hour",
        f"nvl(int(hour_of_week div 24) + 1, {UNKNOWN_TIME}) AS dayofweek",
    )
    return evaluate(
        enriched, slice_by=["hour", "dayofweek"], tasks=_get_shuffle_partitions(scored)
    )


def metrics_by_taxi(scored: DataFrame, trips: DataFrame) -> DataFrame:
    """Evaluate each model by medallion; missing trips and medallions form one null group.

    Medallions are long strings, so they are hashed to reduce shuffle size and joined back at the
    end. On a hash collision, this falls back to shuffling the raw medallions.
    """
    medallion = F.col("medallion")
    medallion_hash = F.when(medallion.isNotNull(), F.xxhash64(medallion)).alias("taxi")
    lookup = checkpoint(
        trips.select(medallion).distinct().select(medallion_hash, medallion)
    )
    if not lookup.groupBy("taxi").count().filter("count > 1").isEmpty():
        return evaluate(
            _with_trip_column(scored, trips, medallion), ["model", "medallion"]
        )

    hashed = _with_trip_column(scored, trips, medallion_hash)
    metrics = evaluate(hashed, ["model", "taxi"], tasks=_get_shuffle_partitions(scored))
    columns = metrics.withColumnRenamed("taxi", "medallion").columns
    return metrics.join(lookup, "taxi", "left").select(columns)


def _with_trip_column(scored: DataFrame, trips: DataFrame, column: Column) -> DataFrame:
    """Left-join a trip column to evaluable predictions, deduplicating first to avoid hot keys."""
    evaluable = scored.filter(is_evaluable()).select(
        "model", "trip_id", "label", "margin", "prediction"
    )
    return deduplicate_with_weights(evaluable).join(
        trips.select("trip_id", column), "trip_id", "left"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
