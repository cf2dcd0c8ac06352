"""Reference SQL for the ``profiling`` queries."""

from itertools import combinations

from farelens.functions.trips import FEATURES
from farelens.plans.inputs_sql import (
    CONFUSION_CELLS,
    FEATURE_LIST,
    MESSAGES,
    TEST_TRIPS,
    TRIPS,
    VALID_TRIPS,
)
from farelens.sources.tables import TRIP_FIELDS

TRIP_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, count(*) FILTER (raw IS NULL) AS n_null,
        count(*) FILTER (NOT isfinite(number)) AS n_not_finite,
        count(DISTINCT raw) FILTER (coalesce(isfinite(number), true)) AS n_distinct,
        min(number) FILTER (isfinite(number)) AS min_value,
        max(number) FILTER (isfinite(number)) AS max_value,
        avg(number) FILTER (isfinite(number)) AS mean_value
    FROM (SELECT {name} AS raw, {"NULL" if data_type == "string" else name}::DOUBLE AS number
          FROM trips)""" for name, data_type in TRIP_FIELDS.items())

HIGH_FARE_RATE_BY_TIME = f"""
SELECT pickup_dayofweek, pickup_hour, count(label) AS n, count(*) FILTER (label = 1) AS positives,
    avg(label) AS positive_rate, avg(trip_distance) AS mean_distance
FROM (SELECT (i // 24 + 1)::INT AS pickup_dayofweek, (i % 24)::INT AS pickup_hour
      FROM range(168) AS hours(i))
LEFT JOIN {VALID_TRIPS} USING (pickup_dayofweek, pickup_hour)
GROUP BY ALL"""

HIGH_FARE_RATE_BY_ZONE = f"""
SELECT if(located, floor(100 * pickup_longitude), NULL)::INT AS zone_x,
    if(located, floor(100 * pickup_latitude), NULL)::INT AS zone_y,
    count(*) AS n, count(*) FILTER (label = 1) AS positives, avg(label) AS positive_rate,
    median(trip_distance) AS median_distance
FROM (
    SELECT *, pickup_longitude BETWEEN -180 AND 180 AND pickup_latitude BETWEEN -90 AND 90
        AND pickup_longitude != 0 AND pickup_latitude != 0 AS located
    FROM {VALID_TRIPS})
GROUP BY ALL"""

_MEAN_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS {name}_rank"
    for name in (*FEATURES, "label")
)

_CORRELATED_PAIRS = " UNION ALL ".join(f"""
    SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n,
        nullif(corr({col_a}, {col_b}), 'NaN') AS pearson,
        nullif(corr({col_a}_rank, {col_b}_rank), 'NaN') AS spearman
    FROM ranked""" for col_a, col_b in combinations((*FEATURES, "label"), 2))

FEATURE_CORRELATIONS = f"""
WITH ranked AS MATERIALIZED (SELECT *, {_MEAN_RANKS} FROM {VALID_TRIPS}) {_CORRELATED_PAIRS}"""

FEATURE_BIN_EDGES = f"""
SELECT feature, generate_subscripts(edges, 1)::INT AS edge_no, unnest(edges) AS edge
FROM (
    SELECT feature, quantile_disc(amount, {[edge_no / 32 for edge_no in range(1, 32)]}) AS edges
    FROM (UNPIVOT {VALID_TRIPS} ON {FEATURE_LIST} INTO NAME feature VALUE amount)
    GROUP BY feature)"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT 1 AS is_old, {FEATURE_LIST} FROM {TRIPS} WHERE scorable
    UNION ALL SELECT 0, {FEATURE_LIST} FROM {MESSAGES} WHERE scorable
), shares AS (
    SELECT *, sum(is_old) OVER up_to / nullif(sum(is_old) OVER whole, 0) AS old_share,
        sum(1 - is_old) OVER up_to / nullif(sum(1 - is_old) OVER whole, 0) AS new_share
    FROM (UNPIVOT sides ON {FEATURE_LIST} INTO NAME feature VALUE amount)
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY amount)
)
SELECT feature, count(*) FILTER (is_old = 1) AS n_old, count(*) FILTER (is_old = 0) AS n_new,
    avg(amount) FILTER (is_old = 1) AS mean_old, avg(amount) FILTER (is_old = 0) AS mean_new,
    max(abs(old_share - new_share)) AS max_gap
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature"""

DISTANCE_RULE_BASELINE = f"""
WITH best AS (
    SELECT trip_distance AS cutoff,
        (sum(1 - 2 * label) OVER (ORDER BY trip_distance) + sum(label) OVER ()) / count(*) OVER ()
            AS train_accuracy
    FROM {VALID_TRIPS} WHERE split = 'train' ORDER BY train_accuracy DESC, cutoff LIMIT 1
)
SELECT cutoff, train_accuracy, {CONFUSION_CELLS}, avg((prediction = label)::INT) AS test_accuracy
FROM (
    SELECT *, (trip_distance > cutoff)::INT AS prediction FROM best LEFT JOIN {TEST_TRIPS} ON true)
GROUP BY ALL"""
