"""Reference SQL for the ``scoring`` queries."""

from farelens.functions.trips import FEATURES
from farelens.plans.inputs_sql import (
    FEATURE_LIST,
    LINEAR_MARGIN,
    MESSAGES,
    TEST_TRIPS,
    VALID_TRIPS,
    auc_sql,
)

PREDICT_LINEAR = f"""
SELECT model, trip_id, label, {LINEAR_MARGIN} AS margin,
    if(kind = 'logistic', 1 / (1 + exp(-margin)), NULL) AS probability,
    (margin > 0)::INT AS prediction
FROM {TEST_TRIPS}, linear_models"""

_TREE_VALUES = f"""(
    WITH RECURSIVE walk AS (
        SELECT model, tree_no, trip_id, label, [{FEATURE_LIST}] AS features,
            1::BIGINT AS next_node, 0 AS depth, 0::DOUBLE AS reached
        FROM {TEST_TRIPS}, (SELECT DISTINCT model, tree_no FROM tree_nodes)
        UNION ALL
        SELECT walk.model, walk.tree_no, trip_id, label, features,
            2 * next_node + (features[list_position({list(FEATURES)}, feature)]
                > nullif(threshold, 'NaN'))::INT,
            depth + 1, node_value
        FROM walk JOIN tree_nodes AS node
            ON node.model = walk.model AND node.tree_no = walk.tree_no AND node_no = next_node
    )
    SELECT model, tree_no, trip_id, label, arg_max(reached, depth) AS tree_value
    FROM walk GROUP BY ALL)"""

PREDICT_TREES = f"""
SELECT model, trip_id, label, sum(tree_value ORDER BY tree_no) AS margin,
    1 / (1 + exp(-2 * margin)) AS probability, (margin > 0)::INT AS prediction
FROM {_TREE_VALUES} GROUP BY model, trip_id, label"""

QUALITY_BY_TREE = f"""
SELECT model, tree_no, count(label) AS n, avg(((margin > 0) = (label = 1))::INT) AS accuracy,
    avg(ln(1 + exp(-2 * (2 * label - 1) * margin))) AS log_loss
FROM (SELECT DISTINCT model, tree_no FROM tree_nodes) LEFT JOIN (
    SELECT *, sum(tree_value) OVER (PARTITION BY model, trip_id ORDER BY tree_no) AS margin
    FROM {_TREE_VALUES}) USING (model, tree_no)
GROUP BY ALL"""

SAVED_MODEL_BACKTEST = f"""
WITH scored AS (
    SELECT model, pickup::DATE AS pickup_date, label, {LINEAR_MARGIN} AS margin
    FROM {VALID_TRIPS}, linear_models
)
SELECT model, pickup_date, count(*) AS n, positives,
    avg(((margin > 0) = (label = 1))::INT) AS accuracy, auc
FROM scored JOIN {auc_sql("scored", "model, pickup_date")} USING (model, pickup_date)
GROUP BY ALL"""

DAILY_BATCH_SCORING = f"""
SELECT model, received_at::DATE AS arrival_date, count(*) FILTER (scorable) AS scored,
    count(*) FILTER (NOT scorable) AS unscorable,
    count(*) FILTER (scorable AND {LINEAR_MARGIN} > 0) AS predicted_high,
    avg({LINEAR_MARGIN}) FILTER (scorable) AS mean_margin
FROM {MESSAGES}, linear_models GROUP BY ALL"""
