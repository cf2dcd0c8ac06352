import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from farelens import cli
from farelens.jobs.daily_scoring import DailyScores
from farelens.jobs.feature_store import FeatureStore
from tests import made_up


@pytest.fixture
def run(spark, odd_tables, tmp_path):
    """Return a function that runs CLI commands against three normal-fare trips.

    Uppercase arguments are resolved to paths under ``tmp_path``.
    """
    trips = [made_up.make_trip(trip_id=trip_id) for trip_id in range(3)]
    tables = {
        "trips": trips,
        "trip_feed": [
            made_up.make_message(day, day + 5, f"2013-04-0{day}") for day in (1, 2)
        ],
        "prediction_log": [
            made_up.prediction("m", label, label, label - 0.5) for label in (0, 1)
        ],
        "linear_models": odd_tables["linear_models"],
    }
    made_up.write_warehouse(tmp_path / "WAREHOUSE", tables)
    (tmp_path / "FILES").mkdir()
    (tmp_path / "FILES" / "a.csv").write_text(
        f"{made_up.to_csv_line(made_up.make_trip())}\n" * 3
    )

    def run_command(command_line):
        argv = [
            str(tmp_path / arg) if arg.isupper() else arg
            for arg in command_line.split()
        ]
        args = cli.build_parser().parse_args(argv)
        args.run(spark, args)

    return run_command


@pytest.mark.parametrize(
    "line, written",
    [
        ("compare FILES OUT --seed 1", "results/*.csv"),
        ("features FILES OUT --high-fare 5", "*.parquet"),
        ("split FILES OUT", "train/*.parquet"),
        ("audit-files FILES OUT", "file_audit/*.csv"),
        ("quarantine WAREHOUSE OUT", "clean_trips/*.parquet"),
        ("evaluate WAREHOUSE OUT", "roc_curves/*.csv"),
        ("traffic WAREHOUSE OUT", "traffic_features/*.parquet"),
        ("forecast WAREHOUSE OUT --start 2013-02-01", "*.parquet"),
        ("ingest FILES OUT", "features/**/*.parquet"),
        ("stream WAREHOUSE OUT --job scoring", "predictions/**/*.parquet"),
        ("stream WAREHOUSE OUT --job hourly-labels", "hourly_labels/**/*.parquet"),
        ("stream WAREHOUSE OUT --job model-metrics", "metrics/**/*.parquet"),
        ("query WAREHOUSE cleaning_audit --output OUT", "*.parquet"),
    ],
)
def test_commands_write_expected_output(run, tmp_path, line, written):
    run(line)
    assert list((tmp_path / "OUT").glob(written))


def test_training_and_scoring_are_separate_commands(spark, run, tmp_path):
    run("train WAREHOUSE MODELS")
    run("score WAREHOUSE MODELS OUT")
    assert spark.read.parquet(str(tmp_path / "OUT")).count() == 6


def test_score_days_supports_until_and_redo(spark, run, tmp_path):
    scores = DailyScores(spark, str(tmp_path / "OUT"))
    run("score-days WAREHOUSE OUT --until 2013-04-01")
    assert scores.finished_days() == {date(2013, 4, 1)}
    run("score-days WAREHOUSE OUT --redo 2013-04-01 --until 2013-04-02")
    assert scores.predictions().count() == 6


def test_scoring_fails_without_published_model(run):
    run("promote WAREHOUSE MODELS")
    with pytest.raises(FileNotFoundError, match="published"):
        run("score-days WAREHOUSE OUT --published MODELS")


def test_update_features_populates_feature_store(spark, run, tmp_path):
    run("update-features WAREHOUSE OUT --compact")
    assert FeatureStore(spark, str(tmp_path / "OUT")).read().count() == 5


def test_failed_run_exits_with_error_code(tmp_path):
    command = [
        sys.executable,
        "-m",
        "farelens",
        "compare",
        tmp_path / "nothing.csv",
        tmp_path / "out",
    ]
    source_root = Path(cli.__file__).parents[1]
    result = subprocess.run(command, cwd=source_root, capture_output=True, timeout=300)
    assert result.returncode == 1 and b"PATH_NOT_FOUND" in result.stderr
