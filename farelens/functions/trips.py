"""Trip validation rules and column expressions for features, labels and zones."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model input columns, in feature vector order.
FEATURES = ("trip_distance", "passenger_count", "pickup_hour", "pickup_dayofweek")

# Linear model coefficient columns, in the same order as FEATURES.
FEATURE_WEIGHTS = ("w_distance", "w_passenger", "w_hour", "w_dayofweek")

# yyyy-MM-dd HH:mm:ss, optionally padded with spaces. A plain cast would accept many other formats.
_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *\z"


@dataclass(frozen=True)
class TripRules:
    """Exclusive upper bounds for a valid trip, and the threshold for the high-fare label."""

    max_distance: float = 100.0
    max_fare: float = 200.0
    high_fare: float = 30.0


DEFAULT_RULES = TripRules()


def pickup_time() -> Column:
    """Parse the pickup time as ``timestamp_ntz``; null if invalid or not in the expected format."""
    return F.when(
        F.col("pickup_datetime").rlike(_TIMESTAMP_PATTERN), unchecked_pickup_time()
    )


def unchecked_pickup_time() -> Column:
    """Parse the pickup time without format validation, for rows already known to be scorable."""
    return F.trim("pickup_datetime").try_cast("timestamp_ntz")


def pickup_date() -> Column:
    """Return the pickup date of a scorable trip."""
    return unchecked_pickup_time().cast("date").alias("pickup_date")


def arrival_date() -> Column:
    """Return the date on which a message was received."""
    return F.to_date("received_at").alias("arrival_date")


def start_of_hour(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would use the session time zone."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def start_of_week(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def is_scorable(rules: TripRules = DEFAULT_RULES) -> Column:
    """Check that features can be derived: the distance is in range and the pickup time parses."""
    return (
        _is_positive_below("trip_distance", rules.max_distance)
        & pickup_time().isNotNull()
    )


def has_valid_fare(rules: TripRules = DEFAULT_RULES) -> Column:
    """Check that the fare is positive and below ``rules.max_fare``."""
    return _is_positive_below("fare_amount", rules.max_fare)


def is_valid(rules: TripRules = DEFAULT_RULES) -> Column:
    """Check that the trip is usable for training.

    Like ``has_valid_fare`` and ``is_scorable``, this may evaluate to null instead of false.
    """
    return has_valid_fare(rules) & is_scorable(rules)


def feature_columns() -> list[Column]:
    """Return the feature columns of a scorable trip, named and ordered as in ``FEATURES``.

    Trip records have no passenger count, so ``passenger_count`` is only a flag for a
    positive duration.
    """
    pickup_ts = unchecked_pickup_time()
    return [
        F.col("trip_distance"),
        F.when(F.col("trip_time_in_secs") > 0, 1).otherwise(0).alias("passenger_count"),
        F.hour(pickup_ts).alias("pickup_hour"),
        F.dayofweek(pickup_ts).alias("pickup_dayofweek"),
    ]


def high_fare_label(rules: TripRules = DEFAULT_RULES) -> Column:
    """Return 1 for a fare strictly above the high-fare threshold, otherwise 0."""
    return F.when(F.col("fare_amount") > rules.high_fare, 1).otherwise(0).alias("label")


def zone_columns(cells_per_degree: int, prefix: str = "pickup") -> list[Column]:
    """Return the pickup or dropoff grid cell (``zone_x``, ``zone_y``); null for bad coordinates."""
    longitude = F.col(f"{prefix}_longitude")
    latitude = F.col(f"{prefix}_latitude")
    in_bounds = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    has_valid_coords = in_bounds & (longitude != 0) & (latitude != 0)
    return [
        F.when(has_valid_coords, F.floor(degrees * cells_per_degree).cast("int")).alias(
            col_name
        )
        for col_name, degrees in (("zone_x", longitude), ("zone_y", latitude))
    ]


def _is_positive_below(col_name: str, upper_bound: float) -> Column:
    """Check ``0 < value < upper_bound``. NaN fails because Spark orders it above every number."""
    value = F.col(col_name)
    return (value > 0) & (value < upper_bound)
