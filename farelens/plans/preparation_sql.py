"""Reference SQL for the ``preparation`` queries."""

from farelens.plans.inputs_sql import (
    FEATURE_LIST,
    LINES,
    PARSED_LINES,
    TRIPS,
    VALID_TRIPS,
    with_features_sql,
    split_sql,
)
from farelens.sources.tables import TRIP_FIELDS

_FIELD_LIST = ", ".join(TRIP_FIELDS)

TRIPS_CSV_SCAN = f"SELECT {_FIELD_LIST} FROM {PARSED_LINES} WHERE NOT blank"

CSV_FILE_AUDIT = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND n_fields < 17) AS short_lines,
    count(*) FILTER (n_fields > 17) AS long_lines, count(*) FILTER (valid) AS kept,
    count(*) FILTER (NOT blank AND NOT valid) AS removed
FROM {LINES} GROUP BY file_name"""

FEATURE_TABLE = f"SELECT {FEATURE_LIST}, label FROM {LINES} WHERE valid"

_VECTOR = """trip_distance AS f0, passenger_count::DOUBLE AS f1, pickup_hour::DOUBLE AS f2,
    pickup_dayofweek::DOUBLE AS f3"""

TRAIN_TEST_SETS = f"""
SELECT medallion, hack_license, pickup_datetime, {_VECTOR}, label,
    {split_sql("concat(medallion, '|', hack_license, '|', pickup_datetime)")} AS split
FROM {LINES} WHERE valid"""

CLEAN_TRIPS = f"SELECT trip_id, {_FIELD_LIST} FROM {VALID_TRIPS}"

CLEANING_AUDIT = f"""
SELECT count(*) AS loaded, count(*) FILTER (valid) AS kept, count(*) FILTER (NOT valid) AS removed
FROM {TRIPS}"""

REJECTED_TRIPS = f"""
SELECT trip_id,
    CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'missing'
        WHEN trip_distance <= 0 THEN 'too_low' WHEN trip_distance >= 100 THEN 'too_high'
        END AS distance_fault,
    CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'missing'
        WHEN fare_amount <= 0 THEN 'too_low' WHEN fare_amount >= 200 THEN 'too_high'
        END AS fare_fault,
    CASE WHEN pickup_datetime IS NULL THEN 'missing' WHEN pickup IS NULL THEN 'unreadable'
        END AS time_fault
FROM {TRIPS} WHERE coalesce(distance_fault, fare_fault, time_fault) IS NOT NULL"""

PICKUP_TIMESTAMP = f"""
SELECT trip_id, pickup AS pickup_timestamp, pickup_hour, pickup_dayofweek FROM {TRIPS}"""

PICKUP_HOUR = f"SELECT trip_id, pickup_hour FROM {VALID_TRIPS}"

PICKUP_DAYOFWEEK = f"SELECT trip_id, pickup_dayofweek FROM {VALID_TRIPS}"

PASSENGER_FLAG = f"SELECT trip_id, passenger_count FROM {VALID_TRIPS}"

HIGH_FARE_LABEL = f"SELECT trip_id, label FROM {VALID_TRIPS}"

LABEL_DISTRIBUTION = f"""
SELECT label, if(label = 1, 'High Fare (>$30)', 'Normal Fare (≤$30)') AS label_name,
    count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM {VALID_TRIPS} GROUP BY label"""

ASSEMBLE_FEATURES = f"SELECT trip_id, {_VECTOR}, label FROM {VALID_TRIPS}"

TRAIN_TEST_SPLIT = f"SELECT trip_id, label, split FROM {VALID_TRIPS}"

STRATIFIED_SPLIT = f"""
SELECT trip_id, label,
    if(row_number() OVER (PARTITION BY label ORDER BY md5('42:' || trip_id), trip_id)
        <= 4 * count(*) OVER (PARTITION BY label) // 5, 'train', 'test') AS split
FROM {VALID_TRIPS}"""

SPLIT_SIZES = f"""
SELECT split, count(label) AS n, count(*) FILTER (label = 1) AS positives,
    count(label) / nullif(sum(count(label)) OVER (), 0) AS share, avg(label) AS positive_rate
FROM (VALUES ('train'), ('test')) AS sides(split) LEFT JOIN {VALID_TRIPS} USING (split)
GROUP BY split"""

_CURRENT_VERSIONS = """(
    SELECT * FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trip_feed)
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY revision DESC NULLS LAST, message_id DESC) = 1)"""

FEATURE_TABLE_UPSERT = f"""
SELECT trip_id, {FEATURE_LIST}, label, message_id FROM {with_features_sql(_CURRENT_VERSIONS)} WHERE valid"""


def _zone_sql(prefix: str) -> str:
    lon = f"{prefix}_longitude"
    lat = f"{prefix}_latitude"
    return f"""CASE WHEN abs({lon}) <= 180 AND abs({lat}) <= 90 AND {lon} != 0 AND {lat} != 0
        THEN floor(20 * {lon}) * 10000 + floor(20 * {lat}) END"""


TRAFFIC_FEATURES = f"""
WITH asking AS (SELECT *, epoch(pickup) AS began, {_zone_sql("pickup")} AS area FROM {VALID_TRIPS}),
seen AS (
    SELECT began + trip_time_in_secs AS ended, {_zone_sql("dropoff")} AS reached,
        trip_distance AS miles, trip_time_in_secs AS duration
    FROM asking WHERE trip_time_in_secs BETWEEN 1 AND 86400)
SELECT trip_id, {FEATURE_LIST}, label,
    count(ended) AS city_trips, 3600 * sum(miles) / sum(duration) AS city_mph,
    if(area IS NULL, NULL, count(*) FILTER (reached = area)) AS zone_trips,
    3600 * sum(miles) FILTER (reached = area) / sum(duration) FILTER (reached = area) AS zone_mph
FROM asking LEFT JOIN seen ON ended BETWEEN began - 3600 AND began - 1
GROUP BY trip_id, {FEATURE_LIST}, label, area"""
