"""Feature extraction: convert trips to examples with four features and the high-fare label.

An example may have a ``weight``, the number of trips it represents. Training and all metrics use
this column when it is present.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.numeric import sum_weights_where
from farelens.functions.trips import (
    DEFAULT_RULES,
    FEATURES,
    TripRules,
    feature_columns,
    high_fare_label,
    is_scorable,
    is_valid,
    pickup_time,
)

WEIGHT_COL = "weight"
VECTOR_COL = "features"

EXAMPLE_SCHEMA = "trip_distance double, passenger_count int, pickup_hour int, pickup_dayofweek int, label int"

Kept = Sequence[Column | str]


def with_pickup_time(trips: DataFrame) -> DataFrame:
    """Add the pickup timestamp, hour and day of week; all are null if parsing fails."""
    return trips.withColumn("pickup_timestamp", pickup_time()).withColumns(
        {
            "pickup_hour": F.hour("pickup_timestamp"),
            "pickup_dayofweek": F.dayofweek("pickup_timestamp"),
        }
    )


def build_examples(
    trips: DataFrame, keep_cols: Kept = (), rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Select ``keep_cols``, the features and the label for each valid trip."""
    return trips.filter(is_valid(rules)).select(
        *keep_cols, *feature_columns(), high_fare_label(rules)
    )


def build_examples_or_nulls(
    trips: DataFrame, keep_cols: Kept = (), rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``build_examples``, but keep invalid trips (null features and label) for counting."""
    example = F.when(
        is_valid(rules), F.struct(*feature_columns(), high_fare_label(rules))
    )
    return trips.select(*keep_cols, F.inline(F.array(example)))


def extract_scorable_features(
    trips: DataFrame, keep_cols: Kept = (), rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Select ``keep_cols`` and the features for each scorable trip, with or without a fare."""
    return trips.filter(is_scorable(rules)).select(*keep_cols, *feature_columns())


def extract_features_or_nulls(
    trips: DataFrame, keep_cols: Kept = (), rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``extract_scorable_features``, but keep unscorable trips with null features."""
    features = F.when(is_scorable(rules), F.struct(*feature_columns()))
    return trips.select(*keep_cols, F.inline(F.array(features)))


def row_weight(df: DataFrame) -> Column:
    """Return the number of trips each row represents: its ``weight``, or 1 if unweighted."""
    return F.col(WEIGHT_COL) if WEIGHT_COL in df.columns else F.lit(1)


def deduplicate_with_weights(df: DataFrame) -> DataFrame:
    """Deduplicate rows, summing their ``weight``.

    A weighted loss or metric on the result equals the unweighted one on all trips. With distances
    metered in hundredths of a mile, billions of trips reduce to at most a few million examples.
    """
    group_keys = [name for name in df.columns if name != WEIGHT_COL]
    return df.groupBy(*group_keys).agg(F.sum(row_weight(df)).alias(WEIGHT_COL))


def label_counts(df: DataFrame) -> list[Column]:
    """Build weighted count aggregates for ``positives`` (label 1) and ``negatives`` (label 0)."""
    label, weight = F.col("label"), row_weight(df)
    return [
        sum_weights_where(label == 1, weight).alias("positives"),
        sum_weights_where(label == 0, weight).alias("negatives"),
    ]


def label_distribution(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the display name, count and percentage of each label present in the data."""
    threshold = f"${rules.high_fare:g}"
    per_label = df.agg(*label_counts(df)).selectExpr(
        f"""stack(2, 1, 'High Fare (>{threshold})', positives, 0, 'Normal Fare (≤{threshold})', negatives)
            AS (label, label_name, n)""",
        "positives + negatives AS total",
    )
    return per_label.filter("n > 0").selectExpr(
        "label", "label_name", "n", "100 * n / total AS pct"
    )


def assemble_feature_vector(
    df: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace the feature columns with the unscaled ``features`` vector that classifiers expect."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=VECTOR_COL)
    return assembler.transform(df).drop(*feature_cols)


def vector_elements(size: int = len(FEATURES)) -> list[Column]:
    """Unpack the ``features`` vector into scalar columns ``f0``, ``f1``, ..."""
    values = vector_to_array(F.col(VECTOR_COL))
    return [values[index].alias(f"f{index}") for index in range(size)]
