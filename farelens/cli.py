"""The command line: one command per job. Run ``python -m farelens --help`` for the list."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.hashing import SEED
from farelens.functions.trips import DEFAULT_RULES, TripRules
from farelens.jobs import comparison, preparation, promotion, report, serving
from farelens.jobs.daily_scoring import DailyScores
from farelens.jobs.feature_store import FeatureStore
from farelens.operators.cleaning import file_audit
from farelens.operators.predictions import flatten_scores
from farelens.operators.revenue import forecast_revenue
from farelens.operators.splits import TRAIN_SHARE
from farelens.plans import evaluation, live, profiling, run_history, scoring, training
from farelens.plans import preparation as preparation_queries
from farelens.session import session_builder
from farelens.sources.results import write_results
from farelens.sources.tables import read_table, stream_table
from farelens.sources.trip_files import read_lines, stream_trips
from farelens.streaming.fare_outcomes import start_fare_outcomes
from farelens.streaming.feed_quality import start_feed_audit
from farelens.streaming.hourly_labels import start_hourly_labels
from farelens.streaming.ingest import start_ingest
from farelens.streaming.model_metrics import start_model_metrics
from farelens.streaming.scoring import start_scoring

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        preparation_queries,
        profiling,
        training,
        scoring,
        evaluation,
        run_history,
        live,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_PATH_ARG_HELP = {
    "input": "a trip file, or a folder or glob of them",
    "warehouse": "the folder that holds the Parquet tables",
    "results": "the folder for result tables; those of an earlier run are replaced",
    "models": "the folder of saved models",
    "output": "a folder that does not exist yet",
    "folder": "where the job keeps its tables and its progress from run to run",
}


def compare(spark: SparkSession, args: Namespace) -> None:
    """Train the three classifiers on trip files and write the comparison report."""
    experiment = comparison.Experiment(
        rules=_rules_from_args(args), train_share=args.train_share, seed=args.seed
    )
    found = comparison.compare_on_files(spark, args.input, args.results, experiment)
    found.table.select("model", "auc", "accuracy", "training_time").show(truncate=False)


def features(spark: SparkSession, args: Namespace) -> None:
    """Write the features and labels of the valid trips in trip files."""
    preparation.load_examples(
        spark, args.input, rules=_rules_from_args(args)
    ).rows.write.parquet(args.output)


def split(spark: SparkSession, args: Namespace) -> None:
    """Write training and test sets of feature vectors from trip files."""
    sets = preparation.load_train_test_sets(
        spark, args.input, (), args.train_share, args.seed
    )
    sets.train.write.parquet(f"{args.output}/train")
    sets.test.write.parquet(f"{args.output}/test")


def audit_files(spark: SparkSession, args: Namespace) -> None:
    """Count the blank, misshapen and valid lines of each trip file."""
    write_results(file_audit(read_lines(spark, args.input)), args.results, "file_audit")


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Divide the loaded trips into a clean table and a table of rejects with their faults."""
    preparation.quarantine_trips(
        read_table(spark, args.warehouse, "trips"), args.results
    )


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Write the report on the logged predictions."""
    scored = flatten_scores(read_table(spark, args.warehouse, "prediction_log"))
    report.report_on_predictions(scored, args.results).show(truncate=False)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save those of the three classifiers that are not saved yet."""
    serving.train_and_save(read_table(spark, args.warehouse, "trips"), args.models)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the feed with the saved classifiers."""
    feed = read_table(spark, args.warehouse, "trip_feed")
    serving.score_with_saved_models(feed, args.models).write.parquet(args.output)


def promote(spark: SparkSession, args: Namespace) -> None:
    """Retrain, test against the stored linear models on new trips, and publish the winner."""
    tables = (
        read_table(spark, args.warehouse, t)
        for t in ("trips", "trip_feed", "linear_models")
    )
    promotion.promote_best_model(*tables, args.folder).show(truncate=False)


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast each taxi's daily revenue for the week from a given day."""
    trips = read_table(spark, args.warehouse, "trips")
    forecast_revenue(trips, args.start).write.parquet(args.output)


def traffic(spark: SparkSession, args: Namespace) -> None:
    """Write the feature table enriched with the traffic of the hour before each pickup."""
    preparation.enrich_with_traffic(
        read_table(spark, args.warehouse, "trips"), args.results
    )


def score_days(spark: SparkSession, args: Namespace) -> None:
    """Score the feed's new and grown days with the stored linear models, or redo given days."""
    feed = read_table(spark, args.warehouse, "trip_feed")
    models = _load_linear_models(spark, args)
    scores = DailyScores(spark, args.folder)
    if args.redo:
        scores.score_days(feed, models, args.redo, args.until)
    else:
        scores.catch_up(feed, models, last=args.until or date.max)


def update_features(spark: SparkSession, args: Namespace) -> None:
    """Create the stored feature table if need be, and merge the feed's new batches into it."""
    store = FeatureStore(spark, args.folder)
    store.create(read_table(spark, args.warehouse, "trips"))
    store.catch_up(read_table(spark, args.warehouse, "trip_feed"), args.days_per_batch)
    if args.compact:
        store.compact()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream trip files into a feature table and a quarantine as they land."""
    start_ingest(
        stream_trips(spark, args.input), args.folder, args.every
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the feed or the prediction log."""
    if args.job == "model-metrics":
        inputs = [flatten_scores(stream_table(spark, args.warehouse, "prediction_log"))]
    else:
        inputs = [stream_table(spark, args.warehouse, "trip_feed")]
    if args.job in ("scoring", "fare-outcomes"):
        inputs.append(_load_linear_models(spark, args))
    _STREAMING_JOBS[args.job](*inputs, args.folder, args.every).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write it as Parquet."""
    result = QUERIES[args.name](spark, args.warehouse)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)


_STREAMING_JOBS = {
    "scoring": start_scoring,
    "feed-audit": start_feed_audit,
    "hourly-labels": start_hourly_labels,
    "fare-outcomes": start_fare_outcomes,
    "model-metrics": start_model_metrics,
}


def build_parser() -> argparse.ArgumentParser:
    """The parser; the arguments it returns carry their command as ``run``."""
    parser = argparse.ArgumentParser(
        prog="farelens", description="High-fare classifiers on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path, help=_PATH_ARG_HELP[path])
        return options

    options = command(compare, "input", "results")
    _add_rule_options(options)
    _add_split_options(options)

    _add_rule_options(command(features, "input", "output"))
    _add_split_options(command(split, "input", "output"))
    command(audit_files, "input", "results")
    command(quarantine, "warehouse", "results")
    command(evaluate, "warehouse", "results")
    command(train, "warehouse", "models")
    command(score, "warehouse", "models", "output")
    command(promote, "warehouse", "folder")
    command(traffic, "warehouse", "results")

    options = command(forecast, "warehouse", "output")
    options.add_argument(
        "--start", type=date.fromisoformat, required=True, help="the first day"
    )

    options = command(score_days, "warehouse", "folder")
    options.add_argument(
        "--redo", type=date.fromisoformat, help="the first day to score again"
    )
    options.add_argument(
        "--until", type=date.fromisoformat, help="the last day to score"
    )
    _add_model_option(options)

    options = command(update_features, "warehouse", "folder")
    options.add_argument("--days-per-batch", type=int, default=1)
    options.add_argument(
        "--compact", action="store_true", help="fold the batches in afterwards"
    )

    _add_trigger_option(command(ingest, "input", "folder"))
    options = command(stream, "warehouse", "folder")
    options.add_argument("--job", choices=_STREAMING_JOBS, required=True)
    _add_trigger_option(options)
    _add_model_option(options)

    options = command(query, "warehouse")
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    options.add_argument("--output", help=_PATH_ARG_HELP["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with its traceback and a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelens").setLevel(logging.INFO)
    with session_builder().getOrCreate() as spark:
        args.run(spark, args)


def _add_rule_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--max-distance", type=float, default=DEFAULT_RULES.max_distance
    )
    options.add_argument("--max-fare", type=float, default=DEFAULT_RULES.max_fare)
    options.add_argument("--high-fare", type=float, default=DEFAULT_RULES.high_fare)


def _add_split_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--train-share", type=float, default=TRAIN_SHARE)
    options.add_argument("--seed", type=int, default=SEED)


def _add_trigger_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )


def _add_model_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--published", help="use the model that promote published in this folder"
    )


def _load_linear_models(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.published:
        return read_table(spark, args.warehouse, "linear_models")
    model = promotion.load_published_model(spark, args.published)
    if model.isEmpty():
        raise FileNotFoundError(f"No model has been published in {args.published}.")
    return model


def _rules_from_args(args: Namespace) -> TripRules:
    return TripRules(args.max_distance, args.max_fare, args.high_fare)
