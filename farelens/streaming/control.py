"""Helpers for restartable ``foreachBatch`` streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.sources.batch_table import BatchTable


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``folder``.

    Spark replays the in-flight batch after a restart, so ``process_batch`` must be idempotent.
    With a ``trigger_interval`` such as '1 minute', the query runs until it is stopped.
    Without one, it processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{folder}/progress").start()


def add_to_counts(
    table: BatchTable, deltas_df: DataFrame, key_columns: Sequence[str], batch_id: int
) -> None:
    """Add ``deltas_df`` to the counts stored before ``batch_id``, dropping all-zero rows.

    Starting from the state before the batch makes replays idempotent.
    """
    previous_df = table.read(before=batch_id)
    count_columns = previous_df.drop(*key_columns).columns
    totals_df = (
        previous_df.unionByName(deltas_df)
        .groupBy(*key_columns)
        .agg(*(F.sum(c).alias(c) for c in count_columns))
    )
    table.replace(
        totals_df.filter(" OR ".join(f"{name} != 0" for name in count_columns)),
        batch_id,
    )
