"""Point-in-time traffic features: count and speed of trips that ended in the hour before pickup.

To avoid a self-join, trips are aggregated per area and second. The trailing hour spans the start of
one clock hour and the end of the previous one, so it can be computed from two running sums
partitioned by clock hour. Each window partition has at most 3,600 rows, however busy the area is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.trips import is_valid, unchecked_pickup_time, zone_columns
from farelens.operators.features import Kept, build_examples
from farelens.runtime import checkpoint, union_all

ZONES_PER_DEGREE = 20
MAX_TRIP_SECONDS = 86_400

_SECONDS_PER_HOUR = 3_600
_CITY, _NO_ZONE = "city", ""
_MEASURES = {
    "trips": "1L",
    "miles": "trip_distance",
    "seconds": "bigint(trip_time_in_secs)",
}


def with_traffic_features(trips: DataFrame, keep: Kept = ()) -> DataFrame:
    """Build examples from valid trips and add ``city_trips, city_mph, zone_trips, zone_mph``.

    The features aggregate valid trips of plausible duration that ended 1 to 3,600 seconds before
    the pickup, both citywide and in the pickup zone. A speed is null if there are no such trips,
    and both zone features are null if the pickup has no valid coordinates.
    """
    pickup_keys = [
        _zone_key("pickup").alias("area"),
        _pickup_epoch_seconds().alias("second"),
    ]
    traffic = checkpoint(_aggregate_trailing_hour(trips.filter(is_valid())))

    def select_features(prefix: str, df: DataFrame, *keys: str) -> DataFrame:
        return df.selectExpr(*keys, f"trips AS {prefix}_trips", f"mph AS {prefix}_mph")

    is_citywide = F.col("area") == _CITY
    city_features = select_features("city", traffic.filter(is_citywide), "second")
    features = city_features.join(
        select_features("zone", traffic.filter(~is_citywide), "area", "second"),
        "second",
    )
    return (
        build_examples(trips, [*pickup_keys, *keep])
        .join(features, ["area", "second"])
        .drop("area", "second")
    )


def _aggregate_trailing_hour(valid_trips: DataFrame) -> DataFrame:
    """Return trailing-hour ``area, second, trips, mph`` at each pickup, citywide and by zone."""

    def explode_areas(endpoint: str) -> Column:
        return F.explode(F.array(F.lit(_CITY), _zone_key(endpoint))).alias("area")

    pickups = valid_trips.select(
        explode_areas("pickup"), _pickup_epoch_seconds().alias("second")
    )
    dropoffs = valid_trips.filter(
        F.col("trip_time_in_secs").between(1, MAX_TRIP_SECONDS)
    ).select(
        explode_areas("dropoff"),
        (_pickup_epoch_seconds() + F.col("trip_time_in_secs")).alias("end"),
        *(F.expr(expression).alias(name) for name, expression in _MEASURES.items()),
    )
    # A trip is counted from one second to one hour after its dropoff. If that interval aligns
    # with a clock hour, emit only the 'from' event to avoid double counting.
    boundary_events = (
        dropoffs.filter(F.col("area") != _NO_ZONE)
        .selectExpr(
            "*",
            f"stack(2, 'from', end + 1, 'until', end + {_SECONDS_PER_HOUR}) AS (role, second)",
        )
        .filter(f"role = 'from' OR pmod(end + 1, {_SECONDS_PER_HOUR}) != 0")
    )
    events = union_all([boundary_events, pickups.withColumn("role", F.lit("pickup"))])
    per_second = events.groupBy("area", "second").agg(
        F.expr("bool_or(role = 'pickup') AS asked"),
        *(
            F.expr(f"sum(if(role = '{role}', {name}, 0)) AS {name}_{role}")
            for name in _MEASURES
            for role in ("from", "until")
        ),
    )

    hour_window = Window.partitionBy("area", "hour")
    asc_window = hour_window.orderBy("second")
    desc_window = hour_window.orderBy(F.desc("second"))
    totals = {
        name: F.sum(f"{name}_from").over(asc_window)
        + F.sum(f"{name}_until").over(desc_window)
        for name in _MEASURES
    }
    with_totals = per_second.withColumn(
        "hour", F.floor(F.col("second") / _SECONDS_PER_HOUR)
    ).withColumns(totals)
    return with_totals.filter("asked").select(
        "area",
        "second",
        F.when(F.col("area") != _NO_ZONE, F.col("trips")).alias("trips"),
        F.expr(f"try_divide({_SECONDS_PER_HOUR} * miles, seconds) AS mph"),
    )


def _zone_key(endpoint: str) -> Column:
    return F.concat_ws(",", *zone_columns(ZONES_PER_DEGREE, endpoint))


def _pickup_epoch_seconds() -> Column:
    """Return the pickup time as wall-clock seconds since 1970, independent of time zone."""
    timestamp = unchecked_pickup_time()
    epoch_hours = F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(
        timestamp
    )
    return (
        epoch_hours * _SECONDS_PER_HOUR + F.minute(timestamp) * 60 + F.second(timestamp)
    )
