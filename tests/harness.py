"""Spark execution helpers shared by several test modules."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from unittest import mock

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from farelens.operators import running


def run_actions_concurrently(actions):
    """Run named actions concurrently, since each leaves most cores idle on small tables.

    Returns completed futures, so that an exception is raised in the test that reads the result.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def small_chunks(spark):
    """Force small groups to span partitions and chunks, as large ones do on a cluster."""
    with (
        mock.patch.object(running, "CHUNK_ROWS", 7),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator of rows read across all scans."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        counter.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean").asNondeterministic()()), counter


def collect_with_shuffle_loss(df):
    """Return the rows before and after losing half of each shuffle, and the number of shuffles.

    Simulates executor loss: only some tasks of each stage are recomputed.
    """
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    existing_ids, rdd = get_shuffle_ids(), df.rdd
    baseline_rows = rdd.collect()
    new_ids = get_shuffle_ids() - existing_ids
    for shuffle_id in new_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, server_id)
    return baseline_rows, rdd.collect(), len(new_ids)


class ShuffleStats(NamedTuple):
    """Column types and number of rows written by a shuffle exchange."""

    columns: dict[str, str]
    rows: int


def capture_shuffles(build_df):
    """Collect ``build_df()`` and return stats for each shuffle, including checkpointed plans."""
    original = DataFrame.checkpoint
    with mock.patch.object(
        DataFrame, "checkpoint", autospec=True, side_effect=original
    ) as spy:
        result_df = build_df()
    result_df.collect()
    dfs = [*(call.args[0] for call in spy.call_args_list), result_df]
    plans = (df._jdf.queryExecution().executedPlan() for df in dfs)
    return [shuffle for plan in plans for shuffle in _find_shuffles(plan)]


def _find_shuffles(plan):
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        yield from _find_shuffles(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _find_shuffles(plan.plan())
    elif name == "Exchange":
        columns = {
            field.name(): field.dataType().typeName()
            for field in plan.schema().fields()
        }
        yield ShuffleStats(
            columns, plan.metrics().apply("shuffleRecordsWritten").value()
        )
    for index in range(children.size()):
        yield from _find_shuffles(children.apply(index))
