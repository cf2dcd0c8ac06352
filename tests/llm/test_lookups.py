"""Tests that salted joins match regular joins while spreading hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelens import runtime
from farelens.llm import lookups
from farelens.llm.lookups import salted_join, bloom_prefilter, sparse_join
from tests.harness import setting, collect_with_shuffle_loss

FACTS_SCHEMA = "doc_id long, fact string"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_handles_hot_missing_and_null_keys(corpus, frame, how):
    df = corpus([(key, "same") for key in [1] * 20 + [2] * 20 + [None] * 20 + [3, 4]])
    lookup_df = frame(
        [(1, "hot"), (3, "rare"), (5, "unused"), (None, "null")], FACTS_SCHEMA
    )
    actual_df = salted_join(df, lookup_df, ["doc_id"], how)
    expected_df = df.join(lookup_df, "doc_id", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("hot_keys", [False, True])
def test_sparse_join_over_broadcast_limit_matches_inner_join(
    corpus, frame, monkeypatch, hot_keys
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    df = corpus([(key, "same") for key in [1] * 20 + [2] * 20 + [None, 3, 4]])
    lookup_df = frame(
        [(1, "hot"), (1, "twice"), (3, "rare"), (5, "unused"), (None, "null")],
        FACTS_SCHEMA,
    )
    joined_df = sparse_join(df, lookup_df, ["doc_id"], hot_keys)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "doc_id").collect()
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # Same fill ratio as the full-size Bloom filter with ten million keys.
    monkeypatch.setattr(lookups, "SIEVE_WORDS", 210)
    passed_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(101_000), spark.range(1_000), ["id"]
        ).collect()
    }
    assert passed_ids >= set(range(1_000)) and len(passed_ids) < 1_000 + 0.02 * 100_000


def test_empty_input(corpus, frame):
    assert (
        salted_join(
            corpus([]), frame([(1, "unused")], FACTS_SCHEMA), ["doc_id"]
        ).collect()
        == []
    )


def test_salted_join_spreads_hot_key_and_recovers_from_shuffle_loss(spark):
    df = spark.range(6_000, numPartitions=12).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(6_000, numPartitions=2).selectExpr(
        "id AS key", "-id AS fact"
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined_df = salted_join(df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        baseline_rows, recomputed_rows, _ = collect_with_shuffle_loss(joined_df)
    assert len({row.task for row in baseline_rows if row.key == 0}) > 1
    assert len(baseline_rows) == 6_000 and sorted(recomputed_rows) == sorted(
        baseline_rows
    )
