"""Tests for reading, cleaning, profiling and splitting trips."""

import gzip
import math

import pytest
from pyspark.errors import AnalysisException

from farelens.functions.trips import TripRules
from farelens.jobs import preparation
from farelens.operators import splits
from farelens.operators.cleaning import file_audit
from farelens.operators.features import build_examples, with_pickup_time
from farelens.operators.profiling import column_profile
from farelens.plans import profiling
from farelens.plans.inputs import load_trip_examples
from farelens.sources.tables import TRIP_FIELDS, read_table
from farelens.sources.trip_files import read_lines, read_trips, stream_trips
from farelens.streaming.ingest import read_features, read_quarantine, start_ingest
from tests import brute_force, made_up
from tests.compare import assert_same_rows

# Synthetic CSV lines, most of them deliberately invalid. The first field names the case.
EDGE_CASES = """\
ok,H,2013-01-06 00:00:00,,600,2.5,0,0,0,0,CSH,10,0,0.5,0,0,10.5
fare_30,H,2013-01-07 23:59:59,,600,9,0,0,0,0,CSH,30,0,0.5,0,0,30.5
fare_30_01,H,2013-01-12 12:00:00,,600,9,0,0,0,0,"CSH,CRD",30.01,0,0.5,0,0,30.51
secs_0,H, 2013-03-10 02:30:00 ,,0,1,0,0,0,0,CSH,5,0,0.5,0,0,5.5
secs_bad,H,2013-01-01 01:00:00,,abc,1,0,0,0,0,CSH,5,0,0.5,0,0,5.5
long_row,H,2013-01-01 01:00:00,,60,1,0,0,0,0,CSH,5,0,0.5,0,0,5.5,extra

bad_time,H,not-a-time,,60,1,0,0,0,0,CSH,5,0,0.5,0,0,5.5
dist_0,H,2013-01-01 01:00:00,,60,0,0,0,0,0,CSH,5,0,0.5,0,0,5.5
dist_100,H,2013-01-01 01:00:00,,60,100,0,0,0,0,CSH,5,0,0.5,0,0,5.5
dist_nan,H,2013-01-01 01:00:00,,60,NaN,0,0,0,0,CSH,5,0,0.5,0,0,5.5
fare_0,H,2013-01-01 01:00:00,,60,1,0,0,0,0,CSH,0,0,0.5,0,0,0.5
fare_200,H,2013-01-01 01:00:00,,60,1,0,0,0,0,CSH,200,0,0.5,0,0,200.5
no_time,H,,,60,1,0,0,0,0,CSH,5,0,0.5,0,0,5.5
short_row,H,2013-01-01 01:00:00,,60,1
"""


@pytest.fixture
def edge_file(tmp_path):
    (tmp_path / "edge.csv").write_text(EDGE_CASES)
    return str(tmp_path / "edge.csv")


def test_features_and_load_report_for_edge_cases(spark, edge_file):
    examples, report = preparation.load_examples(spark, edge_file, keep=["medallion"])
    assert examples.collect() == [
        ("ok", 2.5, 1, 0, 1, 0),
        ("fare_30", 9, 1, 23, 2, 0),
        ("fare_30_01", 9, 1, 12, 7, 1),
        ("secs_0", 1, 0, 2, 1, 0),
        ("secs_bad", 1, 0, 1, 3, 0),
        ("long_row", 1, 1, 1, 3, 0),
    ]
    assert str(report) == (
        "Loaded 14 trips, kept 6, removed 8. High fares: 1 (16.67%). Normal fares: 5 (83.33%)."
    )


def test_trip_rules_are_configurable(spark, edge_file):
    rules = TripRules(max_distance=5, max_fare=300, high_fare=9)
    positives = build_examples(
        read_trips(spark, edge_file), ["medallion"], rules
    ).where("label = 1")
    assert [row.medallion for row in positives.collect()] == ["ok", "fare_200"]


def test_audits_raw_files_in_place(spark, edge_file):
    assert file_audit(read_lines(spark, edge_file)).collect() == [
        ("edge.csv", 15, 1, 1, 1, 6, 8)
    ]


def test_raises_on_missing_input_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        preparation.load_examples(spark, str(tmp_path / "nothing.csv"))


def test_malformed_line_does_not_fail_scan_or_consume_next_line(spark, tmp_path):
    # Synthetic malformed input: unclosed quote, stray quote, invalid UTF-8 and 30,000 extra fields.
    valid_line = made_up.to_csv_line(made_up.make_trip()).encode()
    lines = [
        b'"open,' + valid_line,
        b'a"b,c',
        b"\xff\xfe," + valid_line,
        valid_line + b",x" * 30_000,
        valid_line,
    ]
    (tmp_path / "trips.csv.gz").write_bytes(gzip.compress(b"\r\n".join(lines)))
    trips = read_trips(spark, str(tmp_path))
    assert trips.dtypes == list(TRIP_FIELDS.items())
    rows = trips.collect()
    assert len(rows) == 5 and rows[1][:3] == ('a"b', "c", None)
    assert rows[3].asDict() == rows[4].asDict() == made_up.make_trip()
    assert file_audit(read_lines(spark, str(tmp_path))).first().kept == 2


def test_batch_stream_and_audit_agree_on_malformed_lines(spark, tmp_path):
    # Synthetic malformed input: lone or trailing control characters, and over a million fields.
    valid_line = made_up.to_csv_line(made_up.make_trip())
    input_dir = tmp_path / "files"
    invalid_values = ["5d\t", "Infinity\t", "2.5\t", "\u0662"]
    lines = [
        "\t",
        "\x01",
        *(valid_line.replace(",2.5,", f",{value},") for value in invalid_values),
    ]
    lines += [valid_line + ",x" * 1_100_000, valid_line + ',"x"' * 1_100_000, "", "  "]
    input_dir.mkdir()
    (input_dir / "trips.csv").write_text("\n".join(lines), encoding="utf-8")

    rows = read_trips(spark, str(input_dir)).collect()
    assert [row.medallion for row in rows[:2]] == ["\t", "\x01"]
    assert [row.asDict() for row in rows[2:6]] == [
        made_up.make_trip(trip_distance=None)
    ] * 4
    assert [row.asDict() for row in rows[6:]] == [made_up.make_trip()] * 2
    assert file_audit(read_lines(spark, str(input_dir))).collect() == [
        ("trips.csv", 10, 2, 2, 2, 2, 6)
    ]

    job_dir = str(tmp_path / "job")
    start_ingest(stream_trips(spark, str(input_dir)), job_dir).awaitTermination()
    assert (
        read_features(spark, job_dir).count(),
        read_quarantine(spark, job_dir).count(),
    ) == (2, 6)


def test_csv_quoting_applies_only_to_fully_quoted_fields(spark, tmp_path):
    (tmp_path / "trips.csv").write_text('"a,""b""",""," c ","d"e,"7", 1.5 ')
    (row,) = read_trips(spark, str(tmp_path)).collect()
    assert row[:7] == ('a,"b"', None, " c ", '"d"e', 7, 1.5, None)


def test_parses_only_valid_timestamps_in_expected_format(table):
    raw_values = made_up.EDGE_CASE_VALUES["pickup_datetime"]
    trips = table(
        "trips",
        [made_up.make_trip(trip_id=0, pickup_datetime=value) for value in raw_values],
    )
    parsed = with_pickup_time(trips).selectExpr(
        "string(pickup_timestamp)", "pickup_dayofweek"
    )
    timestamps = map(brute_force.pickup, raw_values)
    assert parsed.collect() == [
        (t and str(t), t and t.isoweekday() % 7 + 1) for t in timestamps
    ]


def test_train_and_test_sets_contain_feature_vectors(spark, edge_file):
    datasets = preparation.load_train_test_sets(spark, edge_file, train_share=0.5)
    assert (
        datasets.train.dtypes
        == datasets.test.dtypes
        == [("label", "int"), ("features", "vector")]
    )
    assert (datasets.train.count(), datasets.test.count()) == (
        datasets.train_rows,
        datasets.test_rows,
    )
    assert datasets.train_rows + datasets.test_rows == 6


def test_quarantine_separates_invalid_trips_and_overwrites_on_rerun(
    spark, odd_warehouse, tmp_path, valid_trips
):
    trips = read_table(spark, odd_warehouse, "trips")
    preparation.quarantine_trips(trips.union(trips), str(tmp_path))
    clean, rejected = preparation.quarantine_trips(trips, str(tmp_path))
    assert sorted(row.trip_id for row in clean.collect()) == sorted(valid_trips.trip_id)
    assert_same_rows(
        clean.union(rejected.select(trips.columns)).collect(), trips.collect()
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_splits_do_not_depend_on_partitioning(
    spark, odd_warehouse, valid_trips, partitions
):
    examples = load_trip_examples(spark, odd_warehouse, "trip_id").repartition(
        partitions
    )
    split_df = examples.select(
        "trip_id", splits.train_test_split(), splits.train_validation_test_split()
    )
    split_names = {
        0: ("train", "train"),
        1: ("train", "validation"),
        2: ("test", "test"),
    }
    expected = [
        (trip.trip_id, *split_names[(trip.bucket >= 6400) + (trip.bucket >= 8000)])
        for trip in valid_trips.itertuples()
    ]
    assert_same_rows(split_df.collect(), expected)


def test_stratified_split_is_exact_when_cutoff_falls_inside_hash_range(spark):
    df = spark.range(400_001).selectExpr(
        "id AS trip_id", "if(id = 0, 2, id % 4 div 3) AS label"
    )
    split_df = splits.stratified_split(df, train_share=0.7, seed=5)
    digests = split_df.selectExpr(
        "label", "split", "md5('5:' || trip_id) AS digest"
    ).toPandas()
    stats = digests.groupby(["label", "split"]).digest.agg(["size", "min", "max"])
    assert list(stats["size"]) == [90_000, 210_000, 30_000, 70_000, 1]
    assert all(
        stats["max"][label, "train"] < stats["min"][label, "test"] for label in (0, 1)
    )


@pytest.mark.parametrize("share", [0, 1, 80])
def test_rejects_out_of_range_train_share(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.train_test_split(train_share=share)


def test_bin_edges_match_feature_quantiles(
    spark, odd_warehouse, empty_warehouse, valid_trips
):
    rows = profiling.feature_bin_edges(spark, odd_warehouse).collect()
    keys = [
        (feature, edge_no)
        for feature in brute_force.FEATURES
        for edge_no in range(1, 32)
    ]
    assert_same_rows([row[:2] for row in rows], keys)
    for feature, edge_no, edge in rows:
        values = valid_trips[feature]
        assert (values == edge).any()
        assert (
            (values < edge).mean() - 0.001
            <= edge_no / 32
            <= (values <= edge).mean() + 0.001
        )
    assert profiling.feature_bin_edges(spark, empty_warehouse).collect() == []


def test_column_profile_mean_does_not_overflow(table):
    fares = [1.5e308, 1.5e308, 0.0, -0.0, math.inf, None]
    trips = table(
        "trips", [made_up.make_trip(trip_id=0, fare_amount=fare) for fare in fares]
    )
    profile = column_profile(trips.select("fare_amount")).collect()
    assert profile == [("fare_amount", 1, 1, 2, 0, 1.5e308, 7.5e307)]
