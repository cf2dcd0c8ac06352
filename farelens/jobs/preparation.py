"""Prepare clean tables, labelled examples and train/test sets from raw trips."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.hashing import SEED
from farelens.functions.numeric import sum_weights_where
from farelens.functions.trips import DEFAULT_RULES, TripRules
from farelens.operators.cleaning import clean_trips, rejected_trips
from farelens.operators.features import (
    Kept,
    assemble_feature_vector,
    build_examples_or_nulls,
    label_counts,
    row_weight,
)
from farelens.operators.splits import (
    FILE_KEY,
    TEST,
    TRAIN,
    TRAIN_SHARE,
    side,
    train_test_split,
)
from farelens.operators.traffic import with_traffic_features
from farelens.runtime import checkpoint, run_concurrently, create_local_dataframe
from farelens.sources.trip_files import read_trips

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The number of rejected trips and the label distribution of the valid trips."""

    removed: int
    high_fares: int
    normal_fares: int

    @classmethod
    def of(cls, examples: DataFrame) -> Self:
        """Build and log a report from the output of ``build_examples_or_nulls``."""
        removed_count = sum_weights_where(F.isnull("label"), row_weight(examples))
        report = cls(*examples.agg(removed_count, *label_counts(examples)).first())
        log.info("%s", report)
        return report

    @property
    def kept(self) -> int:
        """Number of valid trips."""
        return self.high_fares + self.normal_fares

    @property
    def loaded(self) -> int:
        """Total number of trips read."""
        return self.kept + self.removed

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame of counts and each label's percentage of valid trips."""
        counts = {"loaded": self.loaded, "kept": self.kept, **vars(self)}
        df = create_local_dataframe(
            spark, [counts], ", ".join(f"{name} bigint" for name in counts)
        )
        return df.selectExpr(
            "*",
            "try_divide(100 * high_fares, kept) AS high_fare_pct",
            "try_divide(100 * normal_fares, kept) AS normal_fare_pct",
        )

    def __str__(self) -> str:
        def format_count(count: int) -> str:
            return f"{count:,} ({count / max(self.kept, 1):.2%})"

        return (
            f"Loaded {self.loaded:,} trips, kept {self.kept:,}, removed {self.removed:,}. "
            f"High fares: {format_count(self.high_fares)}. Normal fares: {format_count(self.normal_fares)}."
        )


class LoadedExamples(NamedTuple):
    """Labelled examples loaded from trip files, with their load report."""

    rows: DataFrame
    report: LoadReport


class TrainTestSets(NamedTuple):
    """Disjoint train and test sets of ``features`` vectors and ``label``, with their row counts."""

    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int


class QuarantineResult(NamedTuple):
    """The clean and rejected tables produced by trip validation."""

    clean: DataFrame
    rejected: DataFrame


def load_examples(
    spark: SparkSession,
    input_path: str,
    keep: Kept = (),
    rules: TripRules = DEFAULT_RULES,
) -> LoadedExamples:
    """Load features and labels from trip files, checkpointing so the files are parsed only once."""
    examples = checkpoint(
        build_examples_or_nulls(read_trips(spark, input_path), keep, rules)
    )
    return LoadedExamples(examples.filter("label IS NOT NULL"), LoadReport.of(examples))


def load_train_test_sets(
    spark: SparkSession,
    input_path: str,
    keep: Sequence[str] = (),
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> TrainTestSets:
    """Load trips and split by licences and pickup time, so duplicates cannot leak across splits."""
    split_col = train_test_split(FILE_KEY, train_share, seed)
    examples, report = load_examples(spark, input_path, [*keep, split_col])
    train_count = side(examples, TRAIN).count()
    test_count = report.kept - train_count
    log.info("Training set: %d trips. Test set: %d trips.", train_count, test_count)

    vectors = assemble_feature_vector(examples)
    return TrainTestSets(
        side(vectors, TRAIN), side(vectors, TEST), train_count, test_count
    )


def quarantine_trips(
    trips: DataFrame, output_folder: str, rules: TripRules = DEFAULT_RULES
) -> QuarantineResult:
    """Write the ``clean_trips`` and ``rejected_trips`` tables in overwrite mode."""
    writes = [
        lambda: _write_and_reload(
            clean_trips(trips, rules), output_folder, "clean_trips"
        ),
        lambda: _write_and_reload(
            rejected_trips(trips, rules), output_folder, "rejected_trips"
        ),
    ]
    return QuarantineResult(*run_concurrently(trips.sparkSession, writes))


def enrich_with_traffic(trips: DataFrame, output_folder: str) -> DataFrame:
    """Write the ``traffic_features`` table in overwrite mode and return it."""
    return _write_and_reload(
        with_traffic_features(trips, ["trip_id"]), output_folder, "traffic_features"
    )


def _write_and_reload(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{folder}/{table_name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{table_name}")
