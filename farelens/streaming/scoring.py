"""Predict high fares for trip messages as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.trips import arrival_date
from farelens.operators.features import extract_features_or_nulls
from farelens.operators.stored_models import predict_linear
from farelens.sources.batch_table import BatchTable
from farelens.streaming.control import start
from farelens.streaming.ledger import deduplicate_messages

_SCHEMA = """model string, message_id bigint, trip_id bigint, margin double, probability double,
             prediction int"""


def start_scoring(
    feed: DataFrame, models: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one prediction per stored linear model and distinct message, exactly once.

    Unscorable messages are retained with null results.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = predict_linear(
            deduplicate_messages(batch_df, folder, batch_id), models
        )
        _predictions_table(batch_df.sparkSession, folder).append_and_merge(
            predictions_df, batch_id
        )

    messages_df = extract_features_or_nulls(
        feed, ["message_id", "trip_id", arrival_date()]
    )
    return start(messages_df, process_batch, folder, every)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all predictions stored so far."""
    return _predictions_table(spark, folder).read()


def _predictions_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/predictions", _SCHEMA)
