"""Descriptive statistics of trips and their features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from farelens.functions.numeric import is_finite
from farelens.functions.trips import FEATURES
from farelens.operators.features import deduplicate_with_weights
from farelens.operators.running import sort_within_groups, with_running_aggregates
from farelens.runtime import checkpoint, create_local_dataframe

HOURS_PER_WEEK = 7 * 24


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: missing values, exact distinct count, and numeric min, max and mean.

    All columns share one scan and one shuffle, in which each task emits a distinct value only once.
    """
    stack_args = ", ".join(
        (
            f"{index}, double(`{field.name}`), string(NULL)"
            if isinstance(field.dataType, NumericType)
            else f"{index}, double(NULL), string(`{field.name}`)"
        )
        for index, field in enumerate(df.schema)
    )
    num_cols = len(df.columns)
    value_counts = deduplicate_with_weights(
        df.selectExpr(f"stack({num_cols}, {stack_args}) AS (index, number, text)")
    )
    placeholder_rows = df.sparkSession.range(num_cols, numPartitions=1).selectExpr(
        "int(id) AS index", "0L AS weight"
    )
    finite_value = F.when(is_finite("number"), F.col("number"))
    summary = (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("finite", finite_value)
        .groupBy("index")
        .agg(
            F.expr("sum(if(number IS NULL AND text IS NULL, weight, 0)) AS n_null"),
            F.expr(
                "sum(if(number IS NOT NULL AND finite IS NULL, weight, 0)) AS n_not_finite"
            ),
            F.expr("count(finite) + count(text) AS n_distinct"),
            F.expr("min(finite) AS min_value"),
            F.expr("max(finite) AS max_value"),
            F.expr("sum(if(finite IS NULL, NULL, weight)) AS n"),
            F.expr("sum(finite * weight) AS total"),
            F.expr("sum(finite / pow(2, 64) * weight) AS scaled_total"),
        )
    )
    # The sum of very large values can overflow despite a finite mean; fall back to the scaled sum.
    mean = F.when(is_finite("total"), F.expr("total / n")).otherwise(
        F.expr("scaled_total / n * pow(2, 64)")
    )
    return summary.select(
        F.get(F.lit(df.columns), "index").alias("field"),
        *("n_null", "n_not_finite", "n_distinct", "min_value", "max_value"),
        mean.alias("mean_value"),
    )


def high_fare_rate_by_time(examples: DataFrame) -> DataFrame:
    """Compute trip counts, high-fare rate and mean distance for each hour of the week.

    Hours with no trips are included.
    """
    time_keys = ["pickup_dayofweek", "pickup_hour"]
    counts = examples.groupBy(*time_keys).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(label) AS positives"),
        F.expr("avg(label) AS positive_rate"),
        F.expr("avg(trip_distance) AS mean_distance"),
    )
    time_spine = examples.sparkSession.range(
        HOURS_PER_WEEK, numPartitions=1
    ).selectExpr(
        "int(id div 24 + 1) AS pickup_dayofweek", "int(id % 24) AS pickup_hour"
    )
    # Safe to broadcast: the counts have at most one row per hour of the week.
    return time_spine.join(F.broadcast(counts), time_keys, "left").fillna(
        0, ["n", "positives"]
    )


def high_fare_rate_by_zone(
    examples: DataFrame, zone_cols: Sequence[str] = ("zone_x", "zone_y")
) -> DataFrame:
    """Compute trip counts, high-fare rate and exact median distance per zone, tolerating skew."""
    counts = examples.groupBy(*zone_cols, "trip_distance").agg(
        F.expr("count(*) AS n"), F.expr("sum(label) AS positives")
    )
    cumulative = with_running_aggregates(
        sort_within_groups(counts, zone_cols, "trip_distance"), zone_cols, {"n": F.sum}
    )
    # The median is either a single distance or the average of two adjacent ones.
    is_median_row = "n_total BETWEEN 2 * n_before AND 2 * (n_before + n)"
    return cumulative.groupBy(*zone_cols).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(positives) AS positives"),
        F.expr("sum(positives) / sum(n) AS positive_rate"),
        F.expr(f"avg(if({is_median_row}, trip_distance, NULL)) AS median_distance"),
    )


def feature_correlations(examples: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the features and the label."""
    columns = [*FEATURES, "label"]
    weighted_rows = checkpoint(
        deduplicate_with_weights(
            examples.selectExpr(*(f"double({c}) {c}" for c in columns))
        )
    )

    # Centre the values and ranks first to keep the sums of products numerically stable.
    counts = deduplicate_with_weights(
        weighted_rows.unpivot("weight", columns, "name", "value")
    )
    sorted_counts = sort_within_groups(
        counts.selectExpr("*", "value * weight AS amount"), ["name"], "value"
    )
    centred = checkpoint(
        with_running_aggregates(
            sorted_counts, ["name"], {"weight": F.sum, "amount": F.sum}
        ).selectExpr(
            "name",
            "value",
            "if(weight = weight_total, 0, value - amount_total / weight_total) AS pearson",
            "weight_before + (weight - weight_total) / 2 AS spearman",
        )
    )
    for name in columns:
        lookup = centred.filter(f"name = '{name}'").selectExpr(
            f"value AS {name}",
            f"pearson AS {name}_pearson",
            f"spearman AS {name}_spearman",
        )
        # Broadcast every lookup except distance, the only one with more than 24 distinct values.
        # Each distance matches at most 672 rows, which limits skew in that join.
        weighted_rows = weighted_rows.join(
            lookup if name == "trip_distance" else F.broadcast(lookup), name
        )

    def build_correlation_expr(a: str, b: str, method: str) -> str:
        x, y = f"{a}_{method}", f"{b}_{method}"
        denominator = f"sqrt(sum(weight * {x} * {x})) * sqrt(sum(weight * {y} * {y}))"
        return f"try_divide(sum(weight * {x} * {y}), {denominator}) AS {method}"

    pair_structs = ", ".join(
        f"struct('{a}' AS column_a, '{b}' AS column_b, nvl(sum(weight), 0) AS n, "
        f"{build_correlation_expr(a, b, 'pearson')}, {build_correlation_expr(a, b, 'spearman')})"
        for a, b in combinations(columns, 2)
    )
    return weighted_rows.agg(F.expr(f"array({pair_structs}) AS pairs")).select(
        F.inline("pairs")
    )


def feature_drift(
    old_df: DataFrame, new_df: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's old and new mean and exact Kolmogorov-Smirnov statistic, ``max_gap``."""
    cast_exprs = [f"double({name}) AS {name}" for name in feature_cols]
    combined = old_df.selectExpr("true AS is_old", *cast_exprs).union(
        new_df.selectExpr("false", *cast_exprs)
    )
    counts = (
        combined.unpivot("is_old", list(feature_cols), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.expr("count_if(is_old) AS old"), F.expr("count_if(NOT is_old) AS new"))
    )
    placeholder_rows = create_local_dataframe(
        old_df.sparkSession,
        ({"feature": name, "old": 0, "new": 0} for name in feature_cols),
        "feature string, value double, old bigint, new bigint",
    )
    sorted_counts = sort_within_groups(
        counts.unionByName(placeholder_rows), ["feature"], "value"
    )
    return (
        with_running_aggregates(
            sorted_counts, ["feature"], {"old": F.sum, "new": F.sum}
        )
        .groupBy("feature")
        .agg(
            F.expr("sum(old) AS n_old"),
            F.expr("sum(new) AS n_new"),
            F.expr("try_divide(sum(old * value), sum(old)) AS mean_old"),
            F.expr("try_divide(sum(new * value), sum(new)) AS mean_new"),
            F.expr("""max(abs(try_divide(old_before + old, old_total)
                            - try_divide(new_before + new, new_total))) AS max_gap"""),
        )
    )


def feature_bin_edges(
    examples: DataFrame, feature_cols: Sequence[str] = FEATURES, bins: int = 32
) -> DataFrame:
    """Compute the interior edges of equal-frequency bins for each feature.

    Edge k is the smallest value with a cumulative row fraction of at least ``k / bins``. Features
    have low cardinality, so exact value counts are cheaper than a quantile sketch.
    """
    counts = deduplicate_with_weights(
        examples.unpivot([], list(feature_cols), "feature", "edge")
    )
    cumulative = with_running_aggregates(
        sort_within_groups(counts, ["feature"], "edge"), ["feature"], {"weight": F.sum}
    )
    edge_ranges = cumulative.selectExpr(
        "*",
        f"int({bins} * weight_before div weight_total + 1) AS first_no",
        f"int(least({bins} * (weight_before + weight) div weight_total, {bins - 1})) AS last_no",
    )
    return edge_ranges.filter("first_no <= last_no").selectExpr(
        "feature",
        "explode(sequence(first_no, last_no)) AS edge_no",
        "double(edge) AS edge",
    )
