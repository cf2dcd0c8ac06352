"""Measure live accuracy by matching predictions on unpaid trips to fares received within a day.

Messages may be processed out of order, so a fare can precede its open (unpaid) message or supersede
a previously matched fare. Predictions and fares are therefore persisted in a state table. Each
micro-batch looks up only its own trips in nearby date partitions and corrects their counts.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.numeric import sum_weights_where
from farelens.functions.trips import arrival_date, high_fare_label, has_valid_fare
from farelens.operators.confusion import cell_counts
from farelens.operators.features import extract_features_or_nulls
from farelens.operators.outcomes import with_fare_outcomes
from farelens.operators.stored_models import predict_linear
from farelens.runtime import checkpoint, run_concurrently, union_all
from farelens.sources.batch_table import BatchTable
from farelens.streaming.control import add_to_counts, start
from farelens.streaming.ledger import Ledger

WAIT_HOURS = 24

_MESSAGE_COLUMNS = ("message_id", "trip_id", "received_at", "arrival_date")
_EVENT_SCHEMA = """message_id bigint, trip_id bigint, received_at timestamp_ntz, model string,
                   prediction int, label int"""
_COUNT_SCHEMA = """model string, arrival_date date, tn bigint, fp bigint, fn bigint, tp bigint,
                   unresolved bigint"""


def start_fare_outcomes(
    feed: DataFrame, models: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Score each open message once per stored linear model and count the prediction outcomes."""
    label = F.when(has_valid_fare(), high_fare_label()).alias("label")
    features_df = extract_features_or_nulls(
        feed,
        ["message_id", "trip_id", "received_at", arrival_date(), label, "fare_amount"],
    )
    # A valid fare provides a label even if its own message is not scorable.
    is_open = "fare_amount IS NULL AND trip_distance IS NOT NULL"
    messages_df = features_df.filter(f"label IS NOT NULL OR ({is_open})").drop(
        "fare_amount"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        ledger = Ledger(spark, f"{folder}/events", _EVENT_SCHEMA)
        incoming_df = checkpoint(batch_df.distinct())
        existing_events_df = ledger.recall(
            incoming_df, "trip_id", batch_id, days_around=math.ceil(WAIT_HOURS / 24)
        )
        new_events_df = _build_events(
            incoming_df.join(existing_events_df, "message_id", "left_anti"), models
        )

        def update_counts() -> None:
            deltas_df = _compute_count_deltas(existing_events_df, new_events_df)
            add_to_counts(
                _counts_table(spark, folder),
                deltas_df,
                ["model", "arrival_date"],
                batch_id,
            )

        run_concurrently(
            spark, [lambda: ledger.record(new_events_df, batch_id), update_counts]
        )

    return start(messages_df, process_batch, folder, every)


def read_fare_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read confusion matrix and ``unresolved`` counts by model and open-message arrival date."""
    return _counts_table(spark, folder).read()


def _build_events(messages_df: DataFrame, models: DataFrame) -> DataFrame:
    predictions_df = predict_linear(messages_df.filter("label IS NULL"), models)
    fares_df = messages_df.filter("label IS NOT NULL")
    return union_all(
        [
            predictions_df.select(*_MESSAGE_COLUMNS, "model", "prediction"),
            fares_df.select(*_MESSAGE_COLUMNS, "label"),
        ]
    )


def _compute_count_deltas(
    existing_events_df: DataFrame, new_events_df: DataFrame
) -> DataFrame:
    """Return the outcome counts with the new events minus the counts without them."""
    signed_events_df = existing_events_df.selectExpr(
        "*", "explode(array(-1, 1)) AS sign"
    ).unionByName(new_events_df.selectExpr("*", "1 AS sign"))
    outcomes_df = with_fare_outcomes(
        signed_events_df, WAIT_HOURS, by=["trip_id", "sign"]
    )
    sign = F.col("sign")
    unresolved_count = sum_weights_where(F.isnull("label"), sign).alias("unresolved")
    return outcomes_df.groupBy("model", "arrival_date").agg(
        *cell_counts(sign), unresolved_count
    )


def _counts_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/outcomes", _COUNT_SCHEMA)
