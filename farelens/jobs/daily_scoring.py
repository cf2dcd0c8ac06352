"""Incremental daily scoring of feed messages with the stored linear models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.features import extract_features_or_nulls
from farelens.operators.stored_models import predict_linear, cross_join_models
from farelens.runtime import checkpoint, run_concurrently, create_local_dataframe
from farelens.sources.arrivals import filter_by_arrival_date, count_rows_per_day
from farelens.sources.batch_table import BatchTable
from farelens.sources.folders import subfolders

_SCHEMAS = {
    "predictions": "model string, message_id bigint, trip_id bigint, margin double, prediction int",
    "unscorable": "message_id bigint, trip_id bigint, trip_distance double, pickup_datetime string",
}
_JOURNAL_SCHEMA = "arrival_date date, feed_rows bigint"


class DailyScores:
    """Manages the ``predictions`` and ``unscorable`` tables, partitioned by ``arrival_date``.

    A journal tracks the days fully written to both tables, with each day's feed row count at
    scoring time. A day is removed from the journal before it is overwritten and added back
    afterwards, so ``catch_up`` can resume after a failure at any point. If the feed is partitioned
    by ``arrival_date``, only the partitions being scored are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._journal = BatchTable(spark, f"{folder}/finished_days", _JOURNAL_SCHEMA)

    def score_days(
        self, feed: DataFrame, models: DataFrame, first: date, last: date | None = None
    ) -> None:
        """Score one day or an inclusive date range, overwriting only those partitions."""
        last = last or first
        if last < first:
            raise ValueError(f"The last day, {last}, lies before the first, {first}.")
        reset_counts = {day: 0 for day in self.finished_days() if first <= day <= last}
        self._score(feed, models, reset_counts | count_rows_per_day(feed, first, last))

    def catch_up(
        self,
        feed: DataFrame,
        models: DataFrame,
        first: date = date.min,
        last: date = date.max,
    ) -> None:
        """Score days that are incomplete or have new rows, optionally within a date range.

        Safe on a live feed: a partial day is rescored once more rows have arrived.
        """
        scored = self._scored_rows()
        current = count_rows_per_day(feed, first, last)
        self._score(
            feed,
            models,
            {day: n for day, n in current.items() if n > scored.get(day, 0)},
        )

    def finished_days(self) -> set[date]:
        """Return the days fully written for the rows that had arrived at scoring time."""
        return set(self._scored_rows())

    def predictions(self) -> DataFrame:
        """Return one prediction per model and scorable message."""
        return self._read("predictions")

    def unscorable(self) -> DataFrame:
        """Return the unscorable messages, with the two fields that can fail validation."""
        return self._read("unscorable")

    def summary(self, models: DataFrame) -> DataFrame:
        """Summarise predictions and unscorable messages per model and day."""
        skipped = (
            self.unscorable().groupBy("arrival_date").agg(F.count("*").alias("skipped"))
        )
        skipped_by_model = cross_join_models(skipped, models.select("model"))
        return (
            self.predictions()
            .unionByName(skipped_by_model, allowMissingColumns=True)
            .groupBy("model", "arrival_date")
            .agg(
                F.expr("count(prediction) AS scored"),
                F.expr("nvl(sum(skipped), 0) AS unscorable"),
                F.expr("count_if(prediction = 1) AS predicted_high"),
                F.expr("avg(margin) AS mean_margin"),
            )
        )

    def _score(
        self, feed: DataFrame, models: DataFrame, pending_counts: dict[date, int]
    ) -> None:
        """Score the pending days, overwrite their partitions and journal their row counts."""
        if not pending_counts:
            return
        raw_inputs = F.struct("trip_distance", "pickup_datetime").alias("fault")
        keep = ["arrival_date", "message_id", "trip_id", raw_inputs]
        messages = extract_features_or_nulls(
            filter_by_arrival_date(feed, pending_counts), keep
        )
        # Keep the raw inputs only for messages that failed feature extraction.
        flagged_df = messages.withColumn(
            "fault", F.expr("if(trip_distance IS NULL, fault, NULL)")
        )
        # Rebalance to avoid small files and to split skewed days across tasks.
        df = checkpoint(flagged_df.distinct().hint("rebalance", "arrival_date"))
        scorable_df = df.filter("fault IS NULL")
        invalid_df = df.filter("fault IS NOT NULL")

        day_flags = df.select("arrival_date", F.isnull("fault")).distinct().collect()
        scorable_days = {day for day, is_scorable in day_flags if is_scorable}
        unscorable_days = {day for day, is_scorable in day_flags if not is_scorable}
        pending_days = set(pending_counts)
        scored_counts = self._scored_rows()
        if pending_days & scored_counts.keys():
            self._record(
                {day: n for day, n in scored_counts.items() if day not in pending_days}
            )

        predictions = predict_linear(scorable_df, models)
        unscorable_df = invalid_df.select(
            "arrival_date", "message_id", "trip_id", "fault.*"
        )
        writes = [
            lambda: self._replace(
                "predictions", predictions, pending_days - scorable_days
            ),
            lambda: self._replace(
                "unscorable", unscorable_df, pending_days - unscorable_days
            ),
        ]
        run_concurrently(self.spark, writes)
        self._record(scored_counts | pending_counts)

    def _replace(self, table: str, df: DataFrame, empty_days: set[date]) -> None:
        path = f"{self.folder}/{table}"
        empty_df = create_local_dataframe(self.spark, [], _SCHEMAS[table])
        writer = df.select(*empty_df.columns, "arrival_date").write.partitionBy(
            "arrival_date"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )

        # Dynamic partition overwrite skips days that no longer have rows, so clear them explicitly.
        partitions = {f"arrival_date={day}" for day in empty_days}
        for partition in partitions.intersection(subfolders(self.spark, path)):
            empty_df.write.mode("overwrite").parquet(f"{path}/{partition}")

    def _scored_rows(self) -> dict[date, int]:
        return dict(self._journal.read().collect())

    def _record(self, scored_counts: dict[date, int]) -> None:
        records = (
            {"arrival_date": day, "feed_rows": n} for day, n in scored_counts.items()
        )
        journal_df = create_local_dataframe(self.spark, records, self._journal.schema)
        self._journal.replace(journal_df.coalesce(1), self._journal.next_number())

    def _read(self, table: str) -> DataFrame:
        schema = f"{_SCHEMAS[table]}, arrival_date date"
        if table not in subfolders(self.spark, self.folder):
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
