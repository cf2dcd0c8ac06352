"""Running aggregates that scale to large or skewed groups.

A window function processes each group in one task, and a single model or taxi can account for a
third of the data. To handle this skew, rows are globally sorted and split into chunks of at most
``CHUNK_ROWS``. Windows run within each chunk, and across chunks only on one summary row per chunk.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelens.runtime import checkpoint

CHUNK_ROWS = 65_536
POSITION, CHUNK = "_position", "_chunk"

Aggregate = Callable[[str], Column]


def sort_within_groups(
    rows: DataFrame, by: Sequence[str], value: str, *then: Column | str
) -> DataFrame:
    """Sort each group by the numeric ``value`` column and assign row positions and chunk IDs.

    ``value`` and the tie-breakers in ``then`` must uniquely order the rows of a group. This lets
    the sort spread a hot key across tasks and keeps positions deterministic on task retries.
    """
    # Spark sorts about twice as fast when a numeric prefix resolves most comparisons. This prefix
    # hashes each group to a range, within which it is non-decreasing in the value.
    group_offset = F.hash(F.lit(0), *by).bitwiseAND(0xFFFF) * 4
    with_sort_prefix = rows.withColumn("_lead", group_offset + F.atan(value))
    sorted_rows = with_sort_prefix.orderBy("_lead", *by, value, *then).drop("_lead")
    numbered = sorted_rows.withColumn(POSITION, F.monotonically_increasing_id())
    return numbered.withColumn(CHUNK, F.expr(f"{POSITION} div {CHUNK_ROWS}"))


def with_running_aggregates(
    sorted_rows: DataFrame, by: Sequence[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each column in ``aggregates``.

    These aggregate the group's preceding rows and all its rows, respectively, using ``F.sum``,
    ``F.min`` or ``F.max``. On a group's first row, ``<name>_before`` is 0 for sums and null
    otherwise. ``sorted_rows`` must be the output of ``sort_within_groups``, optionally filtered.
    """
    rows = checkpoint(sorted_rows)
    chunk_totals = rows.groupBy(*by, CHUNK).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )
    prior_chunks_window = preceding_rows_window(by, CHUNK)
    all_chunks_window = prior_chunks_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_rows_window = preceding_rows_window([CHUNK, *by], POSITION)

    # Prepend a seed row to each chunk with the aggregate of the group's preceding chunks. This
    # avoids a join or broadcast, regardless of the number of groups.
    seed_cols, result_cols = {POSITION: F.lit(-1)}, {}
    for name, agg_func in aggregates.items():
        seed_value = agg_func(name).over(prior_chunks_window)
        seed_cols[name] = (
            F.coalesce(seed_value, F.lit(0)) if agg_func is F.sum else seed_value
        )
        seed_cols[f"{name}_total"] = agg_func(name).over(all_chunks_window)
        result_cols[f"{name}_before"] = agg_func(name).over(prior_rows_window)
        result_cols[f"{name}_total"] = F.first(f"{name}_total").over(prior_rows_window)

    with_seed_rows = rows.unionByName(
        chunk_totals.withColumns(seed_cols), allowMissingColumns=True
    )
    return with_seed_rows.withColumns(result_cols).filter(f"{POSITION} >= 0")


def preceding_rows_window(by: Sequence[str], order: str) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
