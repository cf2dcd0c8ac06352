"""Read the trip feed by arrival date.

Feeds partitioned by ``arrival_date`` benefit from partition pruning, and row counts only need the
Parquet footers. Other feeds require a full scan each time, because Spark does not push down
``timestamp_ntz`` predicates.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from farelens.functions.trips import arrival_date


def count_rows_per_day(
    feed: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> dict[date, int]:
    """Count rows, including duplicates, for each non-empty day in an inclusive date range."""
    filtered_df = _with_arrival_date(feed).filter(
        f"arrival_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    return dict(filtered_df.groupBy("arrival_date").count().collect())


def filter_by_arrival_date(feed: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return the messages for one or more dates, including the ``arrival_date`` column."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return _with_arrival_date(feed).filter(f"arrival_date IN ({date_literals})")


def _with_arrival_date(feed: DataFrame) -> DataFrame:
    return feed if "arrival_date" in feed.columns else feed.select("*", arrival_date())
