"""Match predictions on unpaid trips with the fares that arrive later."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.running import sort_within_groups, with_running_aggregates


def with_fare_outcomes(
    events: DataFrame, max_wait_hours: int, by: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Return the unlabelled events, backfilling each label from the first fare at or after it.

    Events have ``message_id`` and ``received_at``; fare events also have a ``label``. Ties between
    fares with the same timestamp are broken by the lowest message ID. The label stays null unless
    the fare arrives within ``max_wait_hours``, inclusive. This forward as-of match uses one pass in
    descending time order; a join would pair every unlabelled event of a hot key with all its fares.
    """
    age = F.expr("timestampdiff(MICROSECOND, received_at, TIMESTAMP_NTZ '1970-01-01')")
    tie_breakers = [
        F.isnull("label"),
        *events.drop(*by, "received_at").columns,
    ]  # Fares sort first.
    sorted_events = sort_within_groups(
        events.withColumn("age", age), by, "age", *tie_breakers
    ).selectExpr(
        "*", "if(label IS NULL, NULL, struct(received_at, message_id, label)) AS fare"
    )
    is_on_time = (
        f"fare_before.received_at <= received_at + INTERVAL {max_wait_hours} HOURS"
    )
    return (
        with_running_aggregates(sorted_events, by, {"fare": F.min})
        .filter("label IS NULL")
        .withColumn("label", F.expr(f"if({is_on_time}, fare_before.label, NULL)"))
        .select(*events.columns)
    )
