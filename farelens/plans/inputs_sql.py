"""SQL subqueries for the inputs shared by several queries."""

from farelens.functions.trips import FEATURES
from farelens.sources.tables import TRIP_FIELDS

FEATURE_LIST = ", ".join(FEATURES)

LINEAR_MARGIN = """(intercept + trip_distance * w_distance + passenger_count * w_passenger
    + pickup_hour * w_hour + pickup_dayofweek * w_dayofweek)"""

CONFUSION_CELLS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp"""


def with_features_sql(relation: str) -> str:
    """Build a subquery that adds pickup time, features, label and validity flags to trips."""
    return rf"""(
    SELECT *, hour(pickup)::INT AS pickup_hour, (dayofweek(pickup) + 1)::INT AS pickup_dayofweek,
        coalesce(trip_time_in_secs > 0, false)::INT AS passenger_count,
        coalesce(fare_amount > 30, false)::INT AS label,
        coalesce(trip_distance > 0 AND trip_distance < 100 AND pickup IS NOT NULL, false)
            AS scorable,
        scorable AND coalesce(fare_amount > 0 AND fare_amount < 200, false) AS valid
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(pickup_datetime, ' *\d\d\d\d-\d\d-\d\d \d\d:\d\d:[0-5]\d *')
                AND trim(pickup_datetime) >= '0001'
            THEN try_strptime(trim(pickup_datetime), '%Y-%m-%d %H:%M:%S') END AS pickup
        FROM {relation}))"""


def split_sql(key_expr: str) -> str:
    """Build an expression that hashes a string key into the 80/20 train/test split."""
    return f"if(('0x' || md5('42:' || {key_expr})[:8])::BIGINT % 10000 < 8000, 'train', 'test')"


def auc_sql(relation: str, group_by: str) -> str:
    """Build a subquery with ``positives``, ``negatives`` and rank-sum ``auc`` per group."""
    return f"""(
    SELECT {group_by}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        (sum(mean_rank * label) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY margin)
            + (count(*) OVER (PARTITION BY {group_by}, margin) - 1) / 2 AS mean_rank
        FROM {relation})
    GROUP BY {group_by})"""


def _csv_field_sql(position: int, name: str, data_type: str) -> str:
    raw_value = f"nullif(fields[{position}], '')"
    patterns = {
        "int": r"[+-]?\d+",
        "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN",
    }
    if data_type not in patterns:
        return f"{raw_value} AS {name}"
    is_number = f"regexp_full_match({raw_value}, ' *({patterns[data_type]}) *')"
    return (
        f"CASE WHEN {is_number} THEN try_cast({raw_value} AS {data_type}) END AS {name}"
    )


_CSV_FIELDS = ", ".join(
    _csv_field_sql(position, *field)
    for position, field in enumerate(TRIP_FIELDS.items(), start=1)
)

PARSED_LINES = f"""(
    SELECT file_name, trim(line, ' ') = '' AS blank, len(fields) AS n_fields, {_CSV_FIELDS}
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
        FROM trip_lines))"""

TRIPS = f"(SELECT *, {split_sql('trip_id')} AS split FROM {with_features_sql('trips')})"
VALID_TRIPS = f"(SELECT * FROM {TRIPS} WHERE valid)"
TEST_TRIPS = f"(SELECT * FROM {TRIPS} WHERE valid AND split = 'test')"
LINES = with_features_sql(PARSED_LINES)
MESSAGES = with_features_sql("(SELECT DISTINCT * FROM trip_feed)")

SCORES = """(
    SELECT model, trip_id, label, prediction,
        raw_prediction[least(len(raw_prediction), 2)] AS margin,
        probability[least(len(probability), 2)] AS p,
        if(probability IS NULL, 'raw_prediction', 'probability') AS source,
        if(probability IS NULL, margin, p) AS score,
        coalesce(label IN (0, 1) AND prediction IN (0, 1), false) AS classified,
        coalesce(label IN (0, 1) AND isfinite(margin), false) AS ranked
    FROM prediction_log)"""
