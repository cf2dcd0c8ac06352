"""Reference SQL for the results of the ``live`` queries after all input has been processed."""

from farelens.plans.inputs_sql import CONFUSION_CELLS, LINEAR_MARGIN, LINES, MESSAGES

STREAM_CSV_FEATURES = f"""
SELECT if(valid, pickup::DATE, NULL) AS pickup_date, count(*) AS n,
    (sum(label) FILTER (valid))::BIGINT AS positives,
    (sum(passenger_count) FILTER (valid))::BIGINT AS with_passenger,
    avg(trip_distance) FILTER (valid) AS mean_distance
FROM {LINES} WHERE NOT blank GROUP BY ALL"""

STREAM_TRIP_SCORING = f"""
SELECT model, message_id, trip_id, if(scorable, {LINEAR_MARGIN}, NULL) AS margin,
    if(kind = 'logistic', 1 / (1 + exp(-margin)), NULL) AS probability,
    (margin > 0)::INT AS prediction
FROM {MESSAGES}, linear_models"""

STREAM_CLEANING_AUDIT = f"""
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS loaded,
    count(*) FILTER (valid) AS kept,
    count(*) FILTER (scorable AND fare_amount IS NULL) AS awaiting_fare,
    count(*) FILTER (NOT scorable OR (fare_amount IS NOT NULL AND NOT valid)) AS removed,
    count(*) FILTER (scorable AND received_at - pickup > INTERVAL 24 HOURS) AS late
FROM {MESSAGES} GROUP BY ALL"""

STREAM_HOURLY_LABELS = f"""
SELECT date_trunc('hour', pickup) AS window_start, count(*) AS n,
    count(*) FILTER (label = 1) AS positives, 100 * positives / n AS pct
FROM (
    SELECT * FROM {MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC, message_id DESC) = 1)
WHERE valid GROUP BY window_start"""

STREAM_LATE_FARE_OUTCOMES = f"""
WITH messages AS MATERIALIZED {MESSAGES}, outcomes AS (
    SELECT unpaid.* REPLACE (paid.label AS label)
    FROM messages AS unpaid LEFT JOIN (
        SELECT * FROM messages WHERE fare_amount > 0 AND fare_amount < 200) AS paid
        ON paid.trip_id = unpaid.trip_id
        AND paid.received_at BETWEEN unpaid.received_at AND unpaid.received_at + INTERVAL 24 HOURS
    WHERE unpaid.scorable AND unpaid.fare_amount IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY unpaid.message_id ORDER BY paid.received_at, paid.message_id) = 1
)
SELECT model, received_at::DATE AS arrival_date, {CONFUSION_CELLS},
    count(*) FILTER (label IS NULL) AS unresolved
FROM (SELECT *, ({LINEAR_MARGIN} > 0)::INT AS prediction FROM outcomes, linear_models)
GROUP BY ALL"""
