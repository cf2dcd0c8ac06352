"""Confidence intervals for metrics and significance tests for differences between models.

The sampling unit is the trip, so duplicate predictions are counted once.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.hashing import SEED
from farelens.functions.numeric import is_binary
from farelens.operators.confusion import BY_MODEL
from farelens.operators.curves import curve_segment, threshold_sweep
from farelens.operators.features import deduplicate_with_weights
from farelens.operators.predictions import is_classified, is_rankable
from farelens.operators.running import (
    POSITION,
    sort_within_groups,
    with_running_aggregates,
)
from farelens.runtime import checkpoint, union_all

MODEL_PAIR_COLUMNS = ("model_a", "model_b")

# Critical z-value for a two-sided test at the 5% significance level.
Z_95 = 1.96

BOOTSTRAP_SEGMENTS = 2000


def model_disagreement(scored: DataFrame) -> DataFrame:
    """Compute the contingency table and McNemar's statistic on each model pair's shared trips."""
    outcomes = scored.filter(is_classified()).withColumn(
        "right", F.expr("prediction = label")
    )
    contingency_table = (
        _pair_model_predictions(outcomes, ["right"])
        .groupBy(*MODEL_PAIR_COLUMNS)
        .agg(
            F.expr("sum(if(right_a AND right_b, weight, 0)) AS both_right"),
            F.expr("sum(if(right_a AND NOT right_b, weight, 0)) AS only_a_right"),
            F.expr("sum(if(right_b AND NOT right_a, weight, 0)) AS only_b_right"),
            F.expr("sum(if(right_a OR right_b, 0, weight)) AS both_wrong"),
        )
    )
    return contingency_table.selectExpr(
        "*",
        "try_divide(pow(only_a_right - only_b_right, 2), only_a_right + only_b_right) AS mcnemar",
    )


def auc_difference_test(scored: DataFrame) -> DataFrame:
    """Run DeLong's test on the AUCs of each model pair, using the trips both models scored.

    A pair needs at least two shared trips per label. Trips with conflicting labels are excluded.
    """
    paired = _pair_model_predictions(scored.filter(is_rankable()), ["label", "margin"])
    shared_trips = paired.filter("label_a = label_b").selectExpr(
        *MODEL_PAIR_COLUMNS, "label_a AS label", "margin_a", "margin_b", "weight"
    )
    per_label = (
        _with_concordant_counts(checkpoint(deduplicate_with_weights(shared_trips)))
        .groupBy(*MODEL_PAIR_COLUMNS, "label")
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr("sum(weight * wins_a) AS wins_a"),
            F.expr("sum(weight * wins_b) AS wins_b"),
            F.expr(
                "sum(weight * (wins_a - wins_b) * (wins_a - wins_b)) AS squared_gaps"
            ),
        )
        .filter("n >= 2")
        .selectExpr(
            "*",
            "greatest(squared_gaps - pow(wins_a - wins_b, 2) / n, 0) / (n - 1) AS var",
        )
    )
    # A trip's DeLong placement value is its concordant pair count (wins) divided by the number of
    # trips with the opposite label.
    per_pair = per_label.groupBy(*MODEL_PAIR_COLUMNS).agg(
        F.expr("max(if(label = 1, n, NULL)) AS positives"),
        F.expr("max(if(label = 0, n, NULL)) AS negatives"),
        F.expr("max(if(label = 1, wins_a, NULL)) AS wins_a"),
        F.expr("max(if(label = 1, wins_b, NULL)) AS wins_b"),
        F.expr("sqrt(sum(n * var)) AS wins_error"),
    )
    return per_pair.filter(
        "positives IS NOT NULL AND negatives IS NOT NULL"
    ).selectExpr(
        *MODEL_PAIR_COLUMNS,
        "positives",
        "negatives",
        "wins_a / (double(positives) * negatives) AS auc_a",
        "wins_b / (double(positives) * negatives) AS auc_b",
        "wins_error / (double(positives) * negatives) AS std_error",
        f"abs(wins_a - wins_b) > {Z_95}D * wins_error AS significant",
    )


def auc_bootstrap_interval(
    scored: DataFrame,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's exact AUC and percentile bootstrap interval. Requires both labels.

    Sampling rows with replacement is equivalent to a multinomial draw over any grouping of them,
    so rows are aggregated once into short segments of the exact ROC curve and the segment counts
    are resampled. Pairs within a segment keep that segment's observed concordance rate.
    """
    deduped = (
        scored.filter(is_rankable())
        .select("model", "trip_id", "label", "margin")
        .distinct()
    )
    segments = (
        threshold_sweep(deduped, BY_MODEL, "margin")
        .filter("positives_total > 0 AND negatives_total > 0")
        .groupBy("model", curve_segment(BOOTSTRAP_SEGMENTS))
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
            F.expr("sum(positives * (negatives_before + negatives / 2)) AS wins"),
        )
    )

    def bootstrap_auc(key: tuple[pa.Scalar, ...], curve: pa.Table) -> pa.Table:
        sorted_curve = curve.sort_by([("stretch", "descending")])
        positives, negatives, concordant = (
            sorted_curve[name].to_numpy().astype(float)
            for name in ("positives", "negatives", "wins")
        )
        concordant_in_segment = concordant - positives * (
            negatives.cumsum() - negatives
        )
        segment_auc = concordant_in_segment / np.maximum(positives * negatives, 1)

        counts = np.concatenate([positives, negatives])
        n = int(counts.sum())
        draws = (
            np.random.default_rng(seed)
            .multinomial(n, counts / n, num_resamples)
            .astype(float)
        )
        sampled_positives, sampled_negatives = np.hsplit(draws, 2)
        negatives_below = (
            sampled_negatives.cumsum(axis=1) - (1 - segment_auc) * sampled_negatives
        )
        pairs = sampled_positives.sum(axis=1) * sampled_negatives.sum(axis=1)
        aucs = (sampled_positives * negatives_below).sum(axis=1)[pairs > 0] / pairs[
            pairs > 0
        ]
        bounds = np.quantile(
            aucs.clip(0, 1), [(1 - confidence) / 2, (1 + confidence) / 2]
        )

        auc = concordant.sum() / (positives.sum() * negatives.sum())
        interval = {"auc": auc, "auc_low": bounds[0], "auc_high": bounds[1]}
        return pa.Table.from_pylist([{"model": key[0].as_py(), "n": n, **interval}])

    return segments.groupBy("model").applyInArrow(
        bootstrap_auc,
        "model string, n bigint, auc double, auc_low double, auc_high double",
    )


def _pair_model_predictions(scored: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``<field>_a`` and ``<field>_b`` per model pair, with the trip count as ``weight``.

    Duplicate predictions collapse to one entry per trip and model. Trips with identical entries
    are aggregated before the model pairs are generated, so no self-join on trips is needed.
    """
    entries = F.sort_array(F.collect_set(F.struct("model", *fields))).alias("entries")
    patterns = deduplicate_with_weights(
        scored.groupBy("trip_id").agg(entries).select("entries")
    )
    exploded = patterns.selectExpr(
        "weight", "entries", "posexplode(entries) AS (index, a)"
    )
    pairs = exploded.selectExpr(
        "weight", "a", "explode(slice(entries, index + 2, size(entries))) b"
    )
    columns = (
        f"{side}.`{name}` AS {name}_{side}"
        for name in ("model", *fields)
        for side in "ab"
    )
    return pairs.selectExpr(*columns, "weight")


def _with_concordant_counts(shared_trips: DataFrame) -> DataFrame:
    """Replace both models' margins with the concordant pair counts ``wins_a`` and ``wins_b``.

    Each counts the opposite-label trips that a trip is ranked correctly against, with ties counted
    as 0.5. The first count is carried through the second ranking to avoid a shuffle join.
    """
    trips = shared_trips.selectExpr(
        *MODEL_PAIR_COLUMNS,
        "label",
        "double(label * weight) AS positives",
        "double((1 - label) * weight) AS negatives",
        "margin_a",
        "margin_b",
    )
    ranked_by_a = _rank_side(trips, "a", then="margin_b")
    ranked_by_both = _rank_side(checkpoint(ranked_by_a), "b", then="place_a")
    return ranked_by_both.selectExpr(
        *MODEL_PAIR_COLUMNS,
        "label",
        "bigint(positives + negatives) AS weight",
        "wins_a",
        "wins_b",
    )


def _rank_side(trips: DataFrame, side: str, then: str) -> DataFrame:
    """Replace ``margin_<side>`` with ``wins_<side>`` and a unique sort position, ``place_<side>``.

    ``trips`` is scanned several times. ``then`` names the tie-breaker column for rows with the
    same margin and label.
    """
    margin = f"margin_{side}"
    # Most of a model's trips can tie on one margin, so joining the tie counts back would skew the
    # join. Instead, sort each tie's negatives before its positives, between two sentinel rows. The
    # first offsets the running totals so each label counts half of the other; the second undoes it.
    ties = trips.groupBy(*MODEL_PAIR_COLUMNS, margin).agg(
        F.expr("sum(positives) / 2 AS high"), F.expr("sum(negatives) / 2 AS normal")
    )
    sentinels = ties.filter("high > 0 AND normal > 0").selectExpr(
        *MODEL_PAIR_COLUMNS,
        margin,
        "stack(2, -1, high, -normal, 2, -high, normal) AS (label, positives, negatives)",
    )
    # The sort scans its input twice; checkpoint to avoid fetching all tie groups on each pass.
    ordered = sort_within_groups(
        union_all([trips, checkpoint(sentinels)]),
        MODEL_PAIR_COLUMNS,
        margin,
        "label",
        then,
    )
    running = with_running_aggregates(
        ordered.drop(margin),
        MODEL_PAIR_COLUMNS,
        {"positives": F.sum, "negatives": F.sum},
    )
    return running.filter(is_binary("label")).selectExpr(
        *trips.drop(margin).columns,
        f"if(label = 1, negatives_before, positives_total - positives_before) AS wins_{side}",
        f"{POSITION} AS place_{side}",
    )
