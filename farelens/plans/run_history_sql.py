"""Reference SQL for the ``run_history`` queries."""

RESULTS_CSV_SINK = "SELECT run_id, model, auc, accuracy, training_time FROM run_results"

METRIC_COMPARISON = """
SELECT run_id, model_order, model, unnest(['AUC', 'Accuracy', 'Training Time (s)']) AS metric,
    unnest([auc, accuracy, training_time]) AS value
FROM (SELECT DISTINCT * FROM run_results)"""

_MODEL_RANKINGS = f"""(
    SELECT *, row_number() OVER (PARTITION BY run_id, metric
        ORDER BY if(metric = 'Training Time (s)', value, -value), model_order) AS place
    FROM ({METRIC_COMPARISON}) WHERE isfinite(value))"""

BEST_MODELS = f"SELECT run_id, metric, model_order, model, value FROM {_MODEL_RANKINGS} WHERE place = 1"

RUN_STABILITY = f"""
SELECT model, metric, count(*) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
    min(value) AS min_value, max(value) AS max_value, count(*) FILTER (place = 1) AS wins
FROM {_MODEL_RANKINGS} GROUP BY ALL"""

SPEED_QUALITY_TRADEOFF = """
WITH entries AS (
    SELECT DISTINCT * FROM run_results
    WHERE isfinite(auc) AND isfinite(training_time) AND training_time > 0
)
SELECT run_id, own.model_order, own.model,
    max(own.training_time / rival.training_time) AS slowdown, max(rival.auc - own.auc) AS auc_gap,
    bool_or(rival.auc >= own.auc AND rival.training_time <= own.training_time
        AND (rival.auc > own.auc OR rival.training_time < own.training_time)) AS dominated
FROM entries AS own JOIN entries AS rival USING (run_id) GROUP BY ALL"""
