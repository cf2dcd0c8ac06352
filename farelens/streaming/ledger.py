"""Streaming state for processed messages, stored in a table partitioned by arrival date.

Duplicates and fares can be arbitrarily late, so no watermark could bound a state store, and a
stateful operator would shuffle all duplicates of a message to one task. Because duplicates share
an arrival date, a micro-batch only reads the partitions it touches, however long the stream runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.runtime import checkpoint, filter_by_keys, create_local_dataframe
from farelens.sources.folders import exists


class Ledger:
    """An append-only state table with the given schema, plus ``arrival_date`` and a batch ID."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = f"{schema}, arrival_date date"

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows. A replayed batch appends duplicates, which ``recall`` ignores."""
        batch_df = df.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        # Rebalance to avoid small files and to split skewed dates across tasks.
        writer = batch_df.hint("rebalance", "arrival_date").write
        writer.mode("append").partitionBy("arrival_date").parquet(self.folder)

    def recall(
        self, incoming_df: DataFrame, join_key: str, batch_id: int, days_around: int = 0
    ) -> DataFrame:
        """Return distinct rows from before ``batch_id`` that match ``incoming_df`` on ``join_key``.

        Only partitions within ``days_around`` days of an incoming arrival date are read.
        """
        paths = []
        if exists(self.spark, self.folder):
            date_range_expr = (
                f"sequence(arrival_date - {days_around}, arrival_date + {days_around})"
            )
            dates_df = (
                incoming_df.select("arrival_date")
                .distinct()
                .selectExpr(f"explode({date_range_expr}) AS day")
            )
            partition_dates = {
                day for (day,) in dates_df.selectExpr("string(day)").collect()
            }
            candidate_paths = (
                f"{self.folder}/arrival_date={day}" for day in partition_dates
            )
            paths = [path for path in candidate_paths if exists(self.spark, path)]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)

        reader = self.spark.read.schema(f"batch_no bigint, {self.schema}")
        state_df = reader.option("basePath", self.folder).parquet(*paths)
        previous_df = state_df.filter(f"batch_no < {batch_id}").drop("batch_no")
        return checkpoint(filter_by_keys(previous_df, incoming_df, join_key).distinct())


def deduplicate_messages(batch_df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Deduplicate messages within a micro-batch and against all earlier batches.

    ``batch_df`` must have ``message_id`` and ``arrival_date``. A replay returns the same rows.
    """
    ledger = Ledger(
        batch_df.sparkSession, f"{folder}/seen_messages", "message_id bigint"
    )
    incoming_df = checkpoint(batch_df.distinct())
    duplicates_df = ledger.recall(incoming_df, "message_id", batch_id)
    ledger.record(incoming_df.select("message_id", "arrival_date"), batch_id)
    return incoming_df.join(duplicates_df, "message_id", "left_anti")
