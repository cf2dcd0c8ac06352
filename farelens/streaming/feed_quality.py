"""Monitor hourly data quality metrics for the trip feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.trips import (
    arrival_date,
    has_valid_fare,
    is_scorable,
    start_of_hour,
    unchecked_pickup_time,
)
from farelens.sources.batch_table import BatchTable
from farelens.streaming.control import add_to_counts, start
from farelens.streaming.ledger import deduplicate_messages

LATE_AFTER_HOURS = 24

_SCHEMA = """window_start timestamp_ntz, loaded bigint, kept bigint, awaiting_fare bigint,
             removed bigint, late bigint"""


def start_feed_audit(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count distinct messages per arrival hour as kept, awaiting a fare, removed and late.

    Windows never close, so delayed messages are still counted. State stays small, at only 8,760
    windows per year.
    """
    scorable_pickup = F.when(is_scorable(), unchecked_pickup_time())
    quality_flags_df = feed.withColumns(
        {"pickup": scorable_pickup, "paid": has_valid_fare()}
    ).select(
        "message_id",
        arrival_date(),
        start_of_hour(F.col("received_at")).alias("window_start"),
        F.expr("pickup IS NOT NULL AND paid AS kept"),
        F.expr("pickup IS NOT NULL AND fare_amount IS NULL AS awaiting_fare"),
        F.expr(f"received_at > pickup + INTERVAL {LATE_AFTER_HOURS} HOURS AS late"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = [
            F.count_if(name).alias(name) for name in ("kept", "awaiting_fare", "late")
        ]
        deltas_df = (
            deduplicate_messages(batch_df, folder, batch_id)
            .groupBy("window_start")
            .agg(F.count("*").alias("loaded"), *count_exprs)
            .selectExpr("*", "loaded - kept - awaiting_fare AS removed")
        )
        add_to_counts(
            _audit_table(batch_df.sparkSession, folder),
            deltas_df,
            ["window_start"],
            batch_id,
        )

    return start(quality_flags_df, process_batch, folder, every)


def read_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current audit counts for every hour that has messages."""
    return _audit_table(spark, folder).read()


def _audit_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/hourly_audit", _SCHEMA)
