"""Test that streaming results match batch results despite out-of-order data and job failures."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from farelens.operators.predictions import flatten_scores
from farelens.plans import evaluation_sql, live, live_sql
from farelens.sources import tables
from farelens.sources.batch_table import BatchTable
from farelens.sources.tables import read_table, stream_table
from farelens.sources.trip_files import stream_trips
from farelens.streaming import version_ranges
from farelens.streaming.fare_outcomes import read_fare_outcomes, start_fare_outcomes
from farelens.streaming.feed_quality import read_feed_audit, start_feed_audit
from farelens.streaming.hourly_labels import read_hourly_labels, start_hourly_labels
from farelens.streaming.ingest import read_ingest_summary, read_quarantine, start_ingest
from farelens.streaming.model_metrics import read_model_metrics, start_model_metrics
from farelens.streaming.scoring import read_predictions, start_scoring
from tests import brute_force, made_up
from tests.compare import assert_matches_sql, run_sql


class StreamingHarness:
    """Feed a streaming source one file at a time and manage the consuming job's folder."""

    def __init__(self, spark, root, name):
        self.spark = spark
        self.root = root
        self.name = name
        self.landing = root / f"{name}.parquet"
        self.folder = str(root / "job")
        self.landing.mkdir()

    def land(self, rows):
        """Add a source file via a staging path, so a running stream never reads a partial file."""
        staging_path = self.root / "draft"
        if self.name == "trip_lines":
            staging_path.write_text(
                "\n".join(row["line"] for row in rows), encoding="utf-8"
            )
        else:
            made_up.write_table(staging_path, self.name, rows)
        staging_path.rename(self.landing / f"part-{len(list(self.landing.iterdir()))}")

    def stream(self):
        if self.name == "trip_lines":
            return stream_trips(self.spark, str(self.landing))
        return stream_table(self.spark, str(self.root), self.name)

    def forget_last_commit(self):
        """Delete the latest commit log entry to simulate a crash between batch write and commit."""
        commits_folder = self.root / "job" / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_folder.glob("[0-9]*"))
        for path in [
            *commits_folder.glob(str(last_batch_id)),
            *commits_folder.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()

    def follow(self, rows, start_query, crash, tables_written=1):
        """Deliver the rows in random order across three files, restarting the query for each.

        On the second file, crash the query before its last write, then retry and delete the commit.
        """
        shuffled_rows = random.Random(2).sample(rows, len(rows))
        for file_index in range(3):
            self.land(shuffled_rows[file_index::3])
            if file_index == 1:
                crash(BatchTable, "_write", on_call=tables_written)
                with pytest.raises(StreamingQueryException, match="killed"):
                    start_query(self.stream(), self.folder).awaitTermination()
            start_query(self.stream(), self.folder).awaitTermination()
            if file_index == 1:
                self.forget_last_commit()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingHarness(spark, tmp_path, "trip_feed")


@pytest.fixture
def models(spark, odd_warehouse):
    return read_table(spark, odd_warehouse, "linear_models")


def test_ingest(spark, tmp_path, odd_tables, odd_warehouse, crash):
    harness = StreamingHarness(spark, tmp_path, "trip_lines")
    harness.follow(odd_tables["trip_lines"], start_ingest, crash, tables_written=2)
    summary_df = read_ingest_summary(spark, harness.folder)
    assert_matches_sql(summary_df, live_sql.STREAM_CSV_FEATURES, odd_warehouse)
    header_rows = (
        read_quarantine(spark, harness.folder)
        .filter("medallion = 'medallion'")
        .collect()
    )
    assert [row[-3:] for row in header_rows] == [("missing", "missing", "unreadable")]


def test_scoring(spark, feed, models, odd_tables, odd_warehouse, crash):
    messages = odd_tables["trip_feed"]
    feed.follow(messages, lambda df, folder: start_scoring(df, models, folder), crash)
    predictions_df = read_predictions(spark, feed.folder)
    assert_matches_sql(predictions_df, live_sql.STREAM_TRIP_SCORING, odd_warehouse)


def test_batch_reads_only_affected_date_partitions(spark, feed, models):
    earlier = made_up.make_message(1, 1, "2013-04-01")
    later = made_up.make_message(2, 2, "2013-04-20")
    feed.land([earlier, later])
    start_scoring(feed.stream(), models, feed.folder).awaitTermination()

    (pruned_file,) = feed.root.glob(
        "job/seen_messages/arrival_date=2013-04-01/*.parquet"
    )
    pruned_file.write_text("made-up damage that any read of this day would trip over")
    feed.land([later, made_up.make_message(3, 3, "2013-04-20")])
    start_scoring(feed.stream(), models, feed.folder).awaitTermination()
    assert read_predictions(spark, feed.folder).count() == 3 * models.count()


def test_running_stream_processes_backlog_in_bounded_batches(
    spark, feed, odd_tables, odd_warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    messages = odd_tables["trip_feed"]
    feed.land(messages[0::3])
    feed.land(messages[1::3])
    query = start_feed_audit(feed.stream(), feed.folder, every="100 milliseconds")
    try:
        query.processAllAvailable()
        feed.land(messages[2::3])
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(list(feed.root.glob("job/hourly_audit/**/_SUCCESS"))) == 3
    audit_df = read_feed_audit(spark, feed.folder)
    assert_matches_sql(audit_df, live_sql.STREAM_CLEANING_AUDIT, odd_warehouse)


def test_feed_audit(spark, feed, odd_tables, odd_warehouse, crash):
    feed.follow(odd_tables["trip_feed"], start_feed_audit, crash)
    audit_df = read_feed_audit(spark, feed.folder)
    assert_matches_sql(audit_df, live_sql.STREAM_CLEANING_AUDIT, odd_warehouse)


@pytest.mark.parametrize("batches", [1, 2])
def test_hourly_labels(
    spark, feed, odd_tables, odd_warehouse, crash, monkeypatch, batches
):
    monkeypatch.setattr(version_ranges, "BATCHES_PER_COMPACTION", batches)
    monkeypatch.setattr(version_ranges, "IDS_PER_RANGE", 1_000)
    feed.follow(odd_tables["trip_feed"], start_hourly_labels, crash)
    hourly_df = read_hourly_labels(spark, feed.folder)
    assert_matches_sql(hourly_df, live_sql.STREAM_HOURLY_LABELS, odd_warehouse)


def test_correction_reads_only_matching_compacted_id_range(spark, feed, monkeypatch):
    monkeypatch.setattr(version_ranges, "BATCHES_PER_COMPACTION", 1)
    monkeypatch.setattr(version_ranges, "IDS_PER_RANGE", 100)
    for messages in (
        [
            made_up.make_message(n, trip_id, "2013-04-01")
            for n, trip_id in enumerate((5, 6, 105, 205))
        ],
        [made_up.make_message(7, 5, "2013-04-02", 2, fare_amount=50.0)],
    ):
        feed.land(messages)
        start_hourly_labels(feed.stream(), feed.folder).awaitTermination()

    versions_folder = feed.root / "job" / "trip_versions"
    for pattern in (
        "id_range=1/*/*/*.parquet",
        "id_range=0/since=0000000000/*/*.parquet",
    ):
        (pruned_file,) = versions_folder.glob(pattern)
        pruned_file.write_text(
            "made-up damage that any read of this folder would trip over"
        )
    feed.land(
        [made_up.make_message(n, n, "2013-04-03", 2, fare_amount=0.0) for n in (6, 205)]
    )
    start_hourly_labels(feed.stream(), feed.folder).awaitTermination()
    assert [row[1:] for row in read_hourly_labels(spark, feed.folder).collect()] == [
        (2, 1, 50)
    ]


def test_fare_outcomes(spark, feed, models, odd_tables, odd_warehouse, crash):
    messages = odd_tables["trip_feed"]
    feed.follow(
        messages, lambda df, folder: start_fare_outcomes(df, models, folder), crash
    )
    outcomes_df = read_fare_outcomes(spark, feed.folder)
    assert_matches_sql(outcomes_df, live_sql.STREAM_LATE_FARE_OUTCOMES, odd_warehouse)


def test_message_without_fare_stays_pending_then_matches_earliest_fare(
    spark, feed, models
):
    steps = [
        (
            made_up.make_message(1, 7, "2013-04-01 23:00", fare_amount=None),
            (0, 0, 0, 0, 1),
        ),
        (
            made_up.make_message(2, 7, "2013-04-02 23:00", fare_amount=40.0),
            (0, 0, 1, 0, 0),
        ),
        (
            made_up.make_message(3, 7, "2013-04-01 23:00", trip_distance=None),
            (1, 0, 0, 0, 0),
        ),
    ]
    for message, expected_counts in steps:
        feed.land([message])
        model_df = models.filter("model = 'logistic'")
        start_fare_outcomes(feed.stream(), model_df, feed.folder).awaitTermination()
        outcomes = read_fare_outcomes(spark, feed.folder).collect()
        assert outcomes == [("logistic", date(2013, 4, 1), *expected_counts)]


def test_model_metrics_are_accurate_for_narrow_margin_range(spark, tmp_path, crash):
    rng = np.random.default_rng(4)
    labels = (rng.random(12_000) < 0.4).astype(int)
    margins = 5 + 1e-9 * rng.normal(labels, 1)
    rows = [
        made_up.prediction("m", *row) for row in zip(range(12_000), labels, margins)
    ]

    harness = StreamingHarness(spark, tmp_path, "prediction_log")
    harness.follow(
        rows, lambda df, folder: start_model_metrics(flatten_scores(df), folder), crash
    )
    auc = pytest.approx(brute_force.auc(labels, margins), abs=0.002)
    confusion_counts = (0, (1 - labels).sum(), 0, labels.sum())
    assert read_model_metrics(spark, harness.folder).collect() == [
        ("m", *confusion_counts, labels.mean(), auc)
    ]


def test_model_metrics_skip_invalid_rows(spark, odd_warehouse):
    _, reference_rows = run_sql(evaluation_sql.EVALUATION_REPORT, odd_warehouse)
    expected = {
        model: (n, pytest.approx(auc, abs=0.002), accuracy)
        for model, n, _, auc, accuracy, *_ in reference_rows
        if n > 0
    }
    rows = live.stream_model_metrics(spark, odd_warehouse).collect()
    assert {
        row.model: (sum(row[1:5]), row.auc, row.accuracy) for row in rows
    } == expected
