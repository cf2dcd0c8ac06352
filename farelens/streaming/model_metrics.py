"""Update each model's evaluation metrics as its predictions are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelens.operators.auc import auc_from_sketches, build_margin_sketches
from farelens.operators.confusion import BY_MODEL, accuracy_from_cells, cell_counts
from farelens.operators.predictions import is_evaluable
from farelens.runtime import checkpoint
from farelens.sources.batch_table import BatchTable
from farelens.streaming.control import start

_SCHEMA = "model string, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, auc double"


def start_model_metrics(
    scored: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track exact confusion matrix counts and accuracy, and approximate AUC to within 0.002.

    State is bounded to a few quantile sketches per model, regardless of prediction volume.
    """
    sketches_df = build_margin_sketches(
        scored.filter(is_evaluable()), BY_MODEL, tallies=cell_counts()
    )

    def process_batch(state_df: DataFrame, batch_id: int) -> None:
        # Spark only commits its state when the batch is evaluated. Force evaluation even on
        # replay, when the table may already hold the result and skip the write.
        metrics_df = auc_from_sketches(checkpoint(state_df), BY_MODEL)
        table = _metrics_table(state_df.sparkSession, folder)
        table.replace(
            metrics_df.withColumn("accuracy", accuracy_from_cells()), batch_id
        )

    return start(sketches_df, process_batch, folder, every, output_mode="complete")


def read_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current metrics for every model with evaluable predictions."""
    return _metrics_table(spark, folder).read()


def _metrics_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/metrics", _SCHEMA)
