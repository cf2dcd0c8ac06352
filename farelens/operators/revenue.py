"""Forecast daily fare revenue per taxi.

A forecast is the taxi's share of fleet revenue times the fleet's mean revenue on that weekday.
Both are estimated from the full history, exponentially weighted with a four-week half-life.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.trips import is_valid, pickup_date
from farelens.runtime import checkpoint

HORIZON_DAYS = 7
BASELINE_DAYS = 28
HALF_LIFE_DAYS = 28


def forecast_revenue(trips: DataFrame, start_date: date) -> DataFrame:
    """Forecast one week of daily revenue for each taxi with valid trips before ``start_date``.

    Returns one row per taxi and ``forecast_date`` with the ``forecast``, ``history_trips``, a
    ``baseline`` (mean daily revenue over the last four weeks) and the ``actual`` revenue, which is
    never used in the forecast. Trips without a medallion are grouped as a single taxi.
    """
    valid_trips = trips.filter(is_valid()).select(
        "medallion", "fare_amount", pickup_date()
    )
    daily_revenue = checkpoint(
        valid_trips.withColumn(
            "day_no", F.expr(f"datediff(pickup_date, DATE '{start_date}')")
        )
        .filter(f"day_no < {HORIZON_DAYS}")
        .groupBy("medallion", "day_no")
        .agg(F.sum("fare_amount").alias("revenue"), F.count("*").alias("trips"))
    ).withColumn(
        "weight", F.expr(f"if(day_no < 0, pow(2, day_no / {HALF_LIFE_DAYS}), 0D)")
    )

    taxi_stats = daily_revenue.groupBy("medallion").agg(
        F.expr("sum(if(day_no < 0, trips, 0)) AS history_trips"),
        F.expr(
            f"sum(if(day_no BETWEEN -{BASELINE_DAYS} AND -1, revenue, 0)) AS recent"
        ),
        F.expr("sum(weight * revenue) AS level"),
        *(
            F.expr(f"sum(if(day_no = {n}, revenue, 0)) AS actual_{n}")
            for n in range(HORIZON_DAYS)
        ),
    )
    fleet_level, fleet_daily_means = _compute_fleet_profile(daily_revenue)
    daily_forecasts = (
        F.struct(
            F.expr(f"DATE '{start_date}' + {n} AS forecast_date"),
            "history_trips",
            (F.col("recent") / BASELINE_DAYS).alias("baseline"),
            F.col(f"actual_{n}").alias("actual"),
            F.nvl(
                F.try_divide("level", F.lit(fleet_level)) * fleet_mean, F.lit(0.0)
            ).alias("forecast"),
        )
        for n, fleet_mean in enumerate(fleet_daily_means)
    )
    return taxi_stats.filter("history_trips > 0").select(
        "medallion", F.inline(F.array(*daily_forecasts))
    )


def _compute_fleet_profile(daily_revenue: DataFrame) -> tuple[float, list[float]]:
    """Return the fleet's total weighted revenue and its weekday mean for each forecast date.

    Days with no trips are treated as missing data. A weekday with no data falls back to the
    overall weighted mean.
    """
    history = daily_revenue.filter("weight > 0")
    per_day = history.groupBy("day_no", "weight").agg(F.sum("revenue").alias("revenue"))
    per_weekday = per_day.groupBy(F.expr("pmod(day_no, 7)"))
    weekday_sums = per_weekday.agg(
        F.expr("sum(weight * revenue)"), F.sum("weight")
    ).collect()
    fleet_level = sum(row[1] for row in weekday_sums)
    total_weight = sum(row[2] for row in weekday_sums)
    weekday_means = {
        weekday: revenue / weight for weekday, revenue, weight in weekday_sums
    }
    overall_mean = fleet_level / total_weight if weekday_sums else 0.0
    return float(fleet_level), [
        weekday_means.get(n % 7, overall_mean) for n in range(HORIZON_DAYS)
    ]
