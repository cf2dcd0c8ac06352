"""Tests for batch job outputs, idempotency and crash recovery."""

import random
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from farelens.functions.trips import arrival_date
from farelens.jobs import comparison, serving
from farelens.jobs.daily_scoring import DailyScores
from farelens.jobs.feature_store import FeatureStore
from farelens.jobs.report import report_on_predictions
from farelens.learning import classifiers, training
from farelens.operators.features import extract_scorable_features
from farelens.plans import evaluation, preparation_sql, scoring_sql
from farelens.plans import training as queries
from farelens.plans.inputs import logged_scores, create_upload_folder
from farelens.sources import model_store
from farelens.sources.batch_table import BatchTable
from farelens.sources.tables import read_table
from tests import brute_force, made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.harness import with_read_counter

MODELS = [classifiers.LOGISTIC, classifiers.SVM, classifiers.BOOSTED_TREES]


def read_exported_csv(output_dir, name):
    return pd.concat(map(pd.read_csv, sorted(Path(output_dir, name).glob("*.csv"))))


@pytest.fixture
def feed(spark, odd_warehouse):
    return read_table(spark, odd_warehouse, "trip_feed")


@pytest.fixture
def models(spark, odd_warehouse):
    return read_table(spark, odd_warehouse, "linear_models")


def test_model_comparison_end_to_end(spark, odd_warehouse, tmp_path):
    summary = comparison.compare_on_files(
        spark, create_upload_folder(spark, odd_warehouse), str(tmp_path)
    )

    columns, rows = run_sql(preparation_sql.TRAIN_TEST_SETS, odd_warehouse)
    trips = pd.DataFrame(rows, columns=list(dict(columns))).rename(
        columns={"f0": "trip_distance"}
    )
    test = trips.query("split == 'test'")
    assert summary.load.loaded == len(
        run_sql(preparation_sql.TRIPS_CSV_SCAN, odd_warehouse)[1]
    )
    assert (summary.load.kept, summary.load.high_fares) == (
        len(trips),
        trips.label.sum(),
    )
    for run in summary.runs:
        assert (run.train_rows, run.test_rows) == (len(trips) - len(test), len(test))
        brute_force.assert_good_classifier(test, run.auc, run.accuracy)

    results = read_exported_csv(tmp_path, "results")
    assert list(results) == ["model", "auc", "accuracy", "training_time"]
    assert list(results.model) == MODELS
    results = results.set_index("model")
    assert summary.winners == {
        "AUC": results.auc.idxmax(),
        "Accuracy": results.accuracy.idxmax(),
        "Training Time (s)": results.training_time.idxmin(),
    }
    assert (
        dict(read_exported_csv(tmp_path, "winners")[["metric", "model"]].values)
        == summary.winners
    )
    assert len(read_exported_csv(tmp_path, "metric_values")) == 9
    matrices = read_exported_csv(tmp_path, "confusion_matrices").set_index("model")
    assert list(matrices.sum(axis=1)) == [len(test)] * 3

    curves = dict(
        list(
            read_exported_csv(tmp_path, "roc_curves")
            .sort_values("point_no")
            .groupby("model")
        )
    )
    assert curves.pop("Random Classifier")[["fpr", "tpr"]].values.tolist() == [
        [0, 0],
        [1, 1],
    ]
    for model in MODELS:
        area = np.trapezoid(curves[model].tpr, curves[model].fpr)
        assert area == pytest.approx(results.auc[model], abs=1e-3)
        assert np.allclose(curves[model].auc, results.auc[model])


def test_confusion_matrices_match_held_out_trips(spark, odd_warehouse, held_out):
    rows = queries.trained_confusion_matrices(spark, odd_warehouse).collect()
    assert [row.model for row in rows] == MODELS
    for row in rows:
        assert row.tp + row.fn == row.positives == held_out.label.sum()
        assert row.tn + row.fp == row.negatives == len(held_out) - row.positives
        assert row.accuracy == (row.tn + row.tp) / len(held_out)
        brute_force.assert_good_classifier(held_out, row.auc, row.accuracy)


def test_report_lists_models_without_roc_curve(spark, odd_warehouse, tmp_path):
    results = report_on_predictions(
        logged_scores(spark, odd_warehouse), str(tmp_path)
    ).toPandas()
    models_without_curve = {"one label", "high only", "unlabelled"}
    assert (
        set(read_exported_csv(tmp_path, "models_without_curve").model)
        == models_without_curve
    )
    curves = read_exported_csv(tmp_path, "roc_curves").query("~chance")
    assert set(curves.model) == set(results.model) - models_without_curve
    assert sorted(read_exported_csv(tmp_path, "results").model) == sorted(results.model)
    assert len(read_exported_csv(tmp_path, "metric_values")) == 2 * len(results)


@pytest.mark.parametrize(
    "query", [evaluation.roc_comparison, evaluation.evaluation_report]
)
def test_curves_and_metrics_scan_prediction_log_once(
    spark, odd_warehouse, odd_tables, monkeypatch, query
):
    log, rows_read = with_read_counter(logged_scores(spark, odd_warehouse))
    monkeypatch.setattr(evaluation, "logged_scores", lambda *_: log)
    query(spark, odd_warehouse).collect()
    assert rows_read.value == len(odd_tables["prediction_log"])


def test_training_resumes_and_saved_models_reproduce_scores(
    spark, odd_warehouse, odd_tables, feed, tmp_path, crash, monkeypatch
):
    trips = read_table(spark, odd_warehouse, "trips")
    model_dir = str(tmp_path)
    fitted = {}

    def capture_and_save(spark, folder, name, model, features):
        fitted[name] = model
        model_store.save_model(spark, folder, name, model, features)

    with pytest.raises(FileNotFoundError):
        serving.score_with_saved_models(feed, model_dir)
    monkeypatch.setattr(serving, "save_model", capture_and_save)
    crash(model_store, "marking_writer")
    with pytest.raises(RuntimeError, match="killed"):
        serving.train_and_save(trips, model_dir)
    (unsaved,) = set(MODELS) - model_store.list_saved_model_names(spark, model_dir)
    assert serving.train_and_save(trips, model_dir) == [unsaved]
    assert serving.train_and_save(trips, model_dir) == []

    actual = serving.score_with_saved_models(feed, model_dir).toPandas()
    messages = brute_force.get_scorable_trips(odd_tables["trip_feed"]).drop_duplicates(
        "message_id"
    )
    for name in MODELS:
        scored = messages.merge(
            actual[actual.model == name], "outer", ["message_id", "trip_id"]
        )
        expected = training.predict(
            fitted[name], extract_scorable_features(feed, ["message_id"])
        )
        margins = dict(expected.select("message_id", "margin").collect())
        assert len(scored) == len(messages)
        assert (scored.message_id.map(margins) == scored.margin).all()
        assert (scored.prediction == (scored.margin > 0)).all()
        brute_force.assert_good_predictions(scored.query("paid"), "margin", slack=0.08)


def test_scoring_is_idempotent_and_order_independent(
    spark, odd_warehouse, feed, models, tmp_path
):
    scores = DailyScores(spark, str(tmp_path))
    scores.score_days(feed, models, date(2013, 3, 11), date(2013, 3, 12))
    scores.score_days(feed, models, date(2013, 3, 11))
    existing_files = set(tmp_path.glob("predictions/*/*.parquet"))
    scores.catch_up(feed, models)
    assert existing_files < set(tmp_path.glob("predictions/*/*.parquet"))
    assert_matches_sql(
        scores.summary(models), scoring_sql.DAILY_BATCH_SCORING, odd_warehouse
    )


def test_catch_up_recovers_from_failed_rerun(
    spark, odd_warehouse, feed, models, tmp_path, crash
):
    scores = DailyScores(spark, str(tmp_path))
    day = date(2013, 3, 9)
    scores.catch_up(feed, models)
    crash(DailyScores, "_replace", on_call=2)
    with pytest.raises(RuntimeError, match="killed"):
        scores.score_days(feed.where("trip_id = 1"), models, day)
    assert day not in scores.finished_days()
    scores.catch_up(feed, models)
    assert_matches_sql(
        scores.summary(models), scoring_sql.DAILY_BATCH_SCORING, odd_warehouse
    )


def test_catch_up_completes_partially_scored_day(
    spark, odd_warehouse, feed, models, tmp_path
):
    scores = DailyScores(spark, str(tmp_path))
    scores.catch_up(
        feed.where("received_at < TIMESTAMP_NTZ '2013-03-10 12:00:00'"), models
    )
    assert date(2013, 3, 10) in scores.finished_days()
    prior_files = set(tmp_path.glob("*/arrival_date=2013-03-0*/*.parquet"))

    scores.catch_up(feed, models)
    assert prior_files and prior_files == set(
        tmp_path.glob("*/arrival_date=2013-03-0*/*.parquet")
    )
    assert_matches_sql(
        scores.summary(models), scoring_sql.DAILY_BATCH_SCORING, odd_warehouse
    )

    all_files = set(tmp_path.rglob("*.parquet"))
    scores.catch_up(feed, models)
    assert all_files == set(tmp_path.rglob("*.parquet"))


def test_scoring_one_day_prunes_other_partitions(spark, feed, models, tmp_path):
    dated_feed = feed.select("*", arrival_date())
    day = date(2013, 3, 10)
    dated_feed.write.partitionBy("arrival_date").parquet(
        str(tmp_path / "trip_feed.parquet")
    )
    for part_file in tmp_path.glob("trip_feed.parquet/*/*.parquet"):
        if part_file.parent.name != f"arrival_date={day}":
            part_file.write_text(
                "made-up damage that any read of this day would trip over"
            )

    scores = DailyScores(spark, str(tmp_path / "scores"))
    scores.score_days(read_table(spark, str(tmp_path), "trip_feed"), models, day)
    message_count = dated_feed.where(f"arrival_date = '{day}'").distinct().count()
    summary = scores.summary(models).collect()
    assert {(row.arrival_date, row.scored + row.unscorable) for row in summary} == {
        (day, message_count)
    }


def test_rerun_removes_stale_rows_from_partition(spark, table, models, tmp_path):
    scores = DailyScores(spark, str(tmp_path))
    other_day = made_up.make_message(2, 2, "2013-04-02")
    invalid = made_up.make_message(
        1, 1, "2013-04-01 23:59:59.999999", trip_distance=0.0
    )
    scores.catch_up(table("trip_feed", [invalid, other_day]), models)
    assert scores.unscorable().collect() == [
        (1, 1, 0, invalid["pickup_datetime"], date(2013, 4, 1))
    ]

    corrected = invalid | {"trip_distance": 1.0}
    scores.score_days(table("trip_feed", [corrected]), models, date(2013, 4, 1))
    assert (
        scores.unscorable().count() == 0
        and scores.predictions().count() == 2 * models.count()
    )
    scores.score_days(table("trip_feed", []), models, date(2013, 4, 1))
    assert {row.message_id for row in scores.predictions().collect()} == {2}


def test_feature_store_is_unaffected_by_batch_order_replays_and_compaction(
    spark, odd_warehouse, odd_tables, table, tmp_path
):
    store = FeatureStore(spark, str(tmp_path))
    store.create(read_table(spark, odd_warehouse, "trips"))
    messages = random.Random(1).sample(
        odd_tables["trip_feed"], len(odd_tables["trip_feed"])
    )
    for start in (2, 0, 2, 1, 0):
        store.merge(table("trip_feed", messages[start::3]))
        if start == 2:
            store.compact()
    store.create(table("trips", []))
    assert_matches_sql(
        store.read(), preparation_sql.FEATURE_TABLE_UPSERT, odd_warehouse
    )


def test_late_stale_revision_does_not_restore_refunded_trip(spark, table, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.create(
        table("trips", [made_up.make_trip(trip_id=1), made_up.make_trip(trip_id=2)])
    )
    store.merge(
        table(
            "trip_feed", [made_up.make_message(5, 1, "2013-04-01", 3, fare_amount=0.0)]
        )
    )
    store.compact()
    store.merge(table("trip_feed", [made_up.make_message(9, 1, "2013-04-09", 2)]))
    assert_same_rows(
        store.read().select("trip_id", "message_id").collect(), [(2, None)]
    )


def test_feature_store_resumes_with_missing_batches(
    spark, odd_warehouse, feed, tmp_path, crash
):
    store = FeatureStore(spark, str(tmp_path))
    store.create(read_table(spark, odd_warehouse, "trips"))
    crash(BatchTable, "append", on_call=4)
    with pytest.raises(RuntimeError, match="killed"):
        store.catch_up(
            feed.where("trip_id != 1 OR day(received_at) != 8"), days_per_batch=1
        )
    assert store.read().count() > 0
    partial_day = date(2013, 3, 8)
    missing_days = [date(2013, 3, day) for day in (10, 11, 12)]
    assert store.catch_up(feed, days_per_batch=1) == [
        partial_day,
        *missing_days,
        date.max,
    ]
    assert store.catch_up(feed, days_per_batch=1) == []
    assert_matches_sql(
        store.read(), preparation_sql.FEATURE_TABLE_UPSERT, odd_warehouse
    )


def test_multi_batch_catch_up_scans_feed_twice(spark, odd_tables, feed, tmp_path):
    instrumented_feed, rows_read = with_read_counter(feed)
    assert (
        len(
            FeatureStore(spark, str(tmp_path)).catch_up(
                instrumented_feed, days_per_batch=1
            )
        )
        > 5
    )
    assert rows_read.value == 2 * len(odd_tables["trip_feed"])
