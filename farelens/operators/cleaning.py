"""Trip validation filters and data quality audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.trips import DEFAULT_RULES, TripRules, is_valid, pickup_time
from farelens.sources.tables import TRIP_FIELDS
from farelens.sources.trip_files import is_blank_line, parse_lines

FAULT_COLUMNS = ("distance_fault", "fare_fault", "time_fault")


def clean_trips(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid trips, unchanged."""
    return trips.filter(is_valid(rules))


def rejected_trips(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the trips that ``clean_trips`` drops, with a rejection reason column per rule."""
    time_fault = F.when(F.isnull("pickup_datetime"), "missing").when(
        pickup_time().isNull(), "unreadable"
    )
    return trips.filter(~is_valid(rules).eqNullSafe(True)).withColumns(
        {
            "distance_fault": _range_fault("trip_distance", rules.max_distance),
            "fare_fault": _range_fault("fare_amount", rules.max_fare),
            "time_fault": time_fault,
        }
    )


def cleaning_audit(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return one row of ``loaded``, ``kept`` and ``removed`` trip counts, using a single scan."""
    counts = trips.agg(
        F.count("*").alias("loaded"), F.count_if(is_valid(rules)).alias("kept")
    )
    return counts.selectExpr("*", "loaded - kept AS removed")


def file_audit(lines: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Count blank lines, malformed lines and valid trips per ``file_name``."""
    line_checks = parse_lines(lines).select(
        "file_name",
        is_blank_line().alias("blank"),
        (F.col("n_fields") - len(TRIP_FIELDS)).alias("extra_fields"),
        is_valid(rules).alias("valid"),
    )
    counts = line_checks.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(blank) AS blank_lines"),
        F.expr("count_if(extra_fields < 0 AND NOT blank) AS short_lines"),
        F.expr("count_if(extra_fields > 0) AS long_lines"),
        F.expr("count_if(valid) AS kept"),
    )
    return counts.selectExpr("*", "n_lines - blank_lines - kept AS removed")


def _range_fault(col_name: str, upper_bound: float) -> Column:
    value = F.col(col_name)
    return (
        F.when(value.isNull() | F.isnan(value), "missing")
        .when(value <= 0, "too_low")
        .when(value >= upper_bound, "too_high")
    )
