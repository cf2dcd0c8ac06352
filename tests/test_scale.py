"""Tests for query plan properties that matter at scale, and fallbacks above size limits."""

import re

import pytest
from pyspark.sql import functions as F

from farelens import runtime
from farelens.cli import QUERIES
from farelens.operators import running, stored_models
from farelens.plans import evaluation_sql, live_sql, preparation_sql, scoring_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.harness import setting, collect_with_shuffle_loss


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def only_hints(spark):
    """Disable automatic broadcast joins, leaving explicit broadcast hints in effect."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_warehouse, plan_of):
    plan = plan_of(QUERIES["label_distribution"](spark, odd_warehouse))
    filters = re.search(r"PushedFilters: .*", plan)[0]
    assert (
        "LessThan(trip_distance,100.0)" in filters
        and "GreaterThan(fare_amount,0.0)" in filters
    )
    assert (
        "struct<pickup_datetime:string,trip_distance:double,fare_amount:double>" in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_trips",
        "assemble_features",
        "train_test_split",
        "predict_linear",
        "predict_trees",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, odd_warehouse, plan_of, name
):
    assert not re.search(
        "Exchange|Join|EvalPython", plan_of(QUERIES[name](spark, odd_warehouse))
    )


def test_skewed_key_with_tied_values_is_split_across_partitions(
    spark, many_chunks, monkeypatch
):
    monkeypatch.setattr(running, "CHUNK_ROWS", 100)
    df = spark.range(8000).selectExpr(
        "if(id < 7000, NULL, id) AS key", "1 AS value", "id"
    )
    partition_id = F.spark_partition_id()
    sorted_df = running.sort_within_groups(df, ["key"], "value", "id").withColumn(
        "task", partition_id
    )
    result = running.with_running_aggregates(
        sorted_df, ["key"], {"value": F.sum}
    ).toPandas()
    assert result.groupby(running.CHUNK).size().max() <= 100
    assert result.groupby("task").size().max() < 2000
    skewed = result[result.key.isna()]
    assert (skewed.value_before == skewed.id).all() and set(skewed.value_total) == {
        7000
    }


@pytest.mark.parametrize("name", ["metrics_by_taxi", "roc_curve"])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, odd_warehouse, many_chunks, name
):
    expected, recomputed, shuffle_count = collect_with_shuffle_loss(
        QUERIES[name](spark, odd_warehouse)
    )
    assert shuffle_count >= 3
    assert_same_rows(recomputed, expected)


def test_broadcasts_only_within_size_limit(spark, only_hints, monkeypatch, plan_of):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 1000)
    for length, should_broadcast in ((1, True), (500, False)):
        lookup_df = runtime.broadcast_if_small(
            spark.range(3).withColumn("text", F.lit("x" * length))
        )
        assert (
            "BroadcastHashJoin" in plan_of(spark.range(9).join(lookup_df, "id"))
        ) == should_broadcast


SQL_EXCEEDING_LIMITS = {
    "predict_linear": scoring_sql.PREDICT_LINEAR,
    "predict_trees": scoring_sql.PREDICT_TREES,
    "stream_trip_scoring": live_sql.STREAM_TRIP_SCORING,
    "worst_errors": evaluation_sql.WORST_ERRORS,
    "feature_table_upsert": preparation_sql.FEATURE_TABLE_UPSERT,
}


@pytest.mark.parametrize("name", SQL_EXCEEDING_LIMITS)
def test_results_match_sql_when_broadcast_and_inline_limits_are_exceeded(
    spark, odd_warehouse, only_hints, monkeypatch, name
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(stored_models, "MAX_INLINE_MODELS", 1)
    monkeypatch.setattr(stored_models, "MAX_INLINE_NODES", 1)
    assert_matches_sql(
        QUERIES[name](spark, odd_warehouse), SQL_EXCEEDING_LIMITS[name], odd_warehouse
    )
