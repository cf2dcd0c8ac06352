"""DuckDB reference SQL for the queries in ``evaluation``."""

from farelens.plans.inputs_sql import CONFUSION_CELLS, SCORES, TRIPS, auc_sql

_RANKABLE_SCORES = f"(SELECT * FROM {SCORES} WHERE ranked)"
_EVALUABLE_SCORES = f"(SELECT * FROM {SCORES} WHERE ranked AND classified)"
_DISTINCT_RANKABLE_SCORES = (
    f"(SELECT DISTINCT model, trip_id, label, margin FROM {_RANKABLE_SCORES})"
)


def _thresholds_sql(score: str, condition: str = "true") -> str:
    """Build SQL for one point per model and distinct finite score, flagging possible ROC corners."""
    return f"""(
    SELECT *, (sum(high) OVER falling)::BIGINT AS tp, (sum(normal) OVER falling)::BIGINT AS fp,
        (sum(high) OVER whole)::BIGINT AS positives, (sum(normal) OVER whole)::BIGINT AS negatives,
        row_number() OVER falling = 1 OR high IS DISTINCT FROM lead(high) OVER falling
            OR normal IS DISTINCT FROM lead(normal) OVER falling AS is_corner
    FROM (
        SELECT model, {score} AS threshold, sum(label) AS high, sum(1 - label) AS normal
        FROM {SCORES} WHERE label IN (0, 1) AND isfinite({score}) AND {condition} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY model), falling AS (whole ORDER BY threshold DESC))"""


POSITIVE_CLASS_SCORE = f"SELECT model, trip_id, label, source, score FROM {SCORES}"

EVALUATION_REPORT = f"""
WITH metrics AS (
    SELECT model, count(*) FILTER (ranked AND classified) AS n, count(*) - n AS skipped,
        any_value(auc) AS auc,
        count(*) FILTER (ranked AND classified AND prediction = label) / nullif(n, 0) AS accuracy
    FROM {SCORES} LEFT JOIN {auc_sql(_EVALUABLE_SCORES, "model")} USING (model) GROUP BY model
)
SELECT *, auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, model) = 1
        AS best_auc,
    auc IS NOT NULL AND row_number() OVER (ORDER BY auc IS NULL, accuracy DESC, model) = 1
        AS best_accuracy
FROM metrics"""

ACCURACY = f"""
SELECT model, count(*) AS n, count(*) FILTER (prediction = label) AS correct,
    correct / n AS accuracy, greatest(sum(label), sum(1 - label)) / n AS majority_accuracy
FROM {SCORES} WHERE classified GROUP BY model"""

CONFUSION_MATRIX = f"""
SELECT model, {CONFUSION_CELLS}, count(*) FILTER (NOT classified) AS skipped
FROM {SCORES} GROUP BY model"""

PRECISION_RECALL_F1 = f"""
SELECT model, class AS label, support, predicted, hits, hits / nullif(predicted, 0) AS precision,
    hits / nullif(support, 0) AS recall, 2 * hits / nullif(support + predicted, 0) AS f1
FROM (
    SELECT model, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class AND prediction = class) AS hits
    FROM {SCORES}, (VALUES (0), (1)) AS classes(class) WHERE classified GROUP BY ALL)"""

PROBABILITY_CALIBRATION = f"""
SELECT model, least(floor(10 * p), 9)::INT AS band, count(*) AS n,
    count(*) FILTER (label = 1) AS positives, avg(p) AS mean_probability,
    avg(label) AS positive_rate, avg((p - label) * (p - label)) AS brier
FROM {SCORES} WHERE label IN (0, 1) AND p BETWEEN 0 AND 1 GROUP BY ALL"""

ROC_AUC = f"SELECT * FROM {auc_sql(_RANKABLE_SCORES, 'model')}"

ROC_CURVE = f"""
WITH points AS {_thresholds_sql("score")}
SELECT model, threshold, fp, tp, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM (
    SELECT model, threshold, fp, tp, positives, negatives FROM points WHERE is_corner
    UNION SELECT model, NULL, 0, 0, positives, negatives FROM points)"""

ROC_COMPARISON = f"""
WITH areas AS (
    SELECT model, auc FROM {auc_sql(f"(SELECT * FROM {_RANKABLE_SCORES} WHERE isfinite(score))", "model")}
    WHERE auc IS NOT NULL
)
SELECT model, false AS chance,
    row_number() OVER (PARTITION BY model ORDER BY threshold DESC) AS point_no,
    fp / negatives AS fpr, tp / positives AS tpr, auc
FROM {_thresholds_sql("score", "ranked")} JOIN areas USING (model) WHERE is_corner
UNION ALL SELECT model, false, 0, 0, 0, auc FROM areas
UNION ALL SELECT 'Random Classifier', true, i, i, i, NULL FROM range(2) AS ends(i)"""

PRECISION_RECALL_CURVE = f"""
SELECT model, threshold, tp, fp, tp / (tp + fp) AS precision, tp / positives AS recall,
    sum(tp / (tp + fp) * high / positives) OVER (PARTITION BY model) AS average_precision
FROM {_thresholds_sql("margin")} WHERE high > 0"""

BEST_F1_THRESHOLD = f"""
SELECT model, threshold, tp, fp, positives - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1, default_f1
FROM {_thresholds_sql("margin")} JOIN (
    SELECT model, 2 * count(*) FILTER (label = 1 AND margin > 0)
        / (sum(label) + count(*) FILTER (margin > 0)) AS default_f1
    FROM {_RANKABLE_SCORES} GROUP BY model HAVING sum(label) > 0) USING (model)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1"""

METRICS_BY_PICKUP_TIME = f"""
WITH sliced AS (
    SELECT model, label, margin, prediction, unnest(['hour', 'dayofweek']) AS slice_kind,
        coalesce(unnest([pickup_hour, pickup_dayofweek]), -1) AS slice_value
    FROM {_EVALUABLE_SCORES} LEFT JOIN (SELECT * EXCLUDE (label) FROM {TRIPS}) USING (trip_id)
)
SELECT model, slice_kind, slice_value, count(*) AS n, positives,
    avg((prediction = label)::INT) AS accuracy, auc
FROM sliced NATURAL JOIN {auc_sql("sliced", "model, slice_kind, slice_value")} GROUP BY ALL"""

METRICS_BY_TAXI = f"""
WITH joined AS (SELECT * FROM {_EVALUABLE_SCORES} LEFT JOIN trips USING (trip_id))
SELECT joined.model, joined.medallion, count(*) AS n, positives,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, auc
FROM joined JOIN {auc_sql("joined", "model, medallion")} AS areas
    ON joined.model = areas.model AND joined.medallion IS NOT DISTINCT FROM areas.medallion
GROUP BY ALL"""

WORST_ERRORS = f"""
SELECT model, if(label = 0, 'false_positive', 'false_negative') AS error_kind,
    (row_number() OVER (PARTITION BY model, label ORDER BY abs(margin) DESC, trip_id))::INT
        AS error_rank,
    trip_id, margin, pickup_datetime, trip_distance, fare_amount
FROM {_DISTINCT_RANKABLE_SCORES} LEFT JOIN trips USING (trip_id)
WHERE (margin > 0) != (label = 1) QUALIFY error_rank <= 100"""

MODEL_DISAGREEMENT = f"""
WITH verdicts AS (
    SELECT DISTINCT model, trip_id, prediction = label AS hit FROM {SCORES} WHERE classified
)
SELECT a.model AS model_a, b.model AS model_b, count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
    count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
    (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM verdicts AS a JOIN verdicts AS b ON a.trip_id = b.trip_id AND a.model < b.model
GROUP BY a.model, b.model"""


def _placement_sql(margin: str) -> str:
    """Build SQL for a trip's DeLong placement value.

    This is the fraction of opposite-label trips that the trip is ranked correctly against.
    """
    fraction_below = f"""(rank() OVER (PARTITION BY model_a, model_b ORDER BY {margin})
        - rank() OVER (PARTITION BY model_a, model_b, label ORDER BY {margin})
        + (count(*) OVER (PARTITION BY model_a, model_b, {margin})
           - count(*) OVER (PARTITION BY model_a, model_b, {margin}, label)) / 2)
        / (count(*) OVER (PARTITION BY model_a, model_b)
           - count(*) OVER (PARTITION BY model_a, model_b, label))"""
    return f"if(label = 1, {fraction_below}, 1 - {fraction_below})"


AUC_DIFFERENCE_TEST = f"""
WITH shared AS (
    SELECT a.model AS model_a, b.model AS model_b, label, a.margin AS margin_a, b.margin AS margin_b
    FROM {_DISTINCT_RANKABLE_SCORES} AS a JOIN {_DISTINCT_RANKABLE_SCORES} AS b USING (trip_id, label)
    WHERE a.model < b.model
), placed AS (
    SELECT *, {_placement_sql("margin_a")} AS a, {_placement_sql("margin_b")} AS b FROM shared
    WINDOW pair AS (PARTITION BY model_a, model_b)
    QUALIFY least(sum(label) OVER pair, sum(1 - label) OVER pair) >= 2
)
SELECT model_a, model_b, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
    sqrt(var_samp(a - b) FILTER (label = 1) / positives
        + var_samp(a - b) FILTER (label = 0) / negatives) AS std_error,
    abs(auc_a - auc_b) > 1.96 * std_error AS significant
FROM placed GROUP BY model_a, model_b"""
