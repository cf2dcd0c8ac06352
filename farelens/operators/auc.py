"""Area under the ROC curve (AUC), computed exactly or from quantile sketches in a single pass.

AUC is the fraction of (high fare, normal fare) pairs that are concordant, i.e. the high fare scores
higher, with ties counting half. Pairs are counted with cumulative sums and never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.numeric import sum_weights_where
from farelens.operators.confusion import (
    BY_MODEL,
    CELLS,
    accuracy_from_cells,
    cell_counts,
)
from farelens.operators.features import label_counts, row_weight
from farelens.operators.predictions import is_rankable, is_evaluable
from farelens.operators.running import (
    CHUNK,
    POSITION,
    sort_within_groups,
    preceding_rows_window,
)

SKETCH_BINS = 1000
SKETCH_SHARDS = 64

SLICE_COLUMNS = ("slice_kind", "slice_value")


def count_labels_by_score(
    scored: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score`` over rankable rows."""
    rankable = scored.filter(is_rankable(score_col))
    return rankable.groupBy(*by, F.col(score_col).alias("score")).agg(
        *label_counts(scored)
    )


def auc_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    slice_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate the output of ``count_labels_by_score`` into an ``auc`` per group.

    The AUC is null unless both labels are present. ``positives``, ``negatives`` and any other count
    columns are summed. See ``evaluate`` for ``slice_by`` and ``tasks``.
    """
    sorted_counts = sort_within_groups(_with_tied_pairs(counts), by, "score", *slice_by)
    if tasks:
        sorted_counts = sorted_counts.repartition(tasks, CHUNK, *by)
    if slice_by:
        runs = _runs_per_slice(sorted_counts, by, slice_by)
        return _with_auc(_merge_adjacent_runs(runs, [*by, *SLICE_COLUMNS], "place"))
    chunk_totals = _merge_adjacent_runs(
        sorted_counts.drop("score"), [CHUNK, *by], POSITION
    )
    return _with_auc(_merge_adjacent_runs(chunk_totals, by, CHUNK))


def roc_auc(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, score_col: str = "margin"
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` for each group."""
    return auc_from_counts(count_labels_by_score(scored, by, score_col), by)


def evaluate(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    slice_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Compute the main evaluation metrics for each group in a single scan.

    Returns ``n``, ``positives``, ``negatives``, the confusion matrix, ``accuracy`` and the exact
    ``auc`` of the margins. Rows missing a label, margin or prediction are counted as ``skipped``.

    ``slice_by`` lists columns to slice each group by, one at a time, using a single sort. They must
    have the same type; ``slice_kind`` holds the column name and ``slice_value`` its value.

    ``tasks`` sets the number of partitions used to count pairs. By default Spark sizes partitions
    by compressed bytes, and sorted counts compress so well that each task gets too many rows.
    """
    has_score = F.col("score").isNotNull()
    weight = row_weight(scored)
    group_keys = [*by, *slice_by, "score"]
    counts = (
        scored.withColumn("score", F.when(is_evaluable(), F.col("margin")))
        .groupBy(*group_keys)
        .agg(
            *cell_counts(F.when(has_score, weight)),
            sum_weights_where(~has_score, weight).alias("skipped"),
        )
        .selectExpr(
            *group_keys,
            "fn + tp AS positives",
            "tn + fp AS negatives",
            "tp",
            "fp",
            "skipped",
        )
    )
    totals = auc_from_counts(counts, by, slice_by, tasks).selectExpr(
        "*",
        "positives + negatives AS n",
        "negatives - fp AS tn",
        "positives - tp AS fn",
    )
    accuracy = accuracy_from_cells().alias("accuracy")
    output_keys = [*by, *SLICE_COLUMNS] if slice_by else by
    return totals.select(
        *output_keys, "n", "skipped", "positives", "negatives", *CELLS, "auc", accuracy
    )


def build_margin_sketches(
    rankable: DataFrame,
    by: Sequence[str],
    tallies: Sequence[Column] = (),
    bins: int = SKETCH_BINS,
) -> DataFrame:
    """Summarize each label's margins as equal-frequency bins, each represented by its median.

    The underlying quantile sketches have a fixed size and a bounded rank error regardless of the
    scale or order of the margins, so they also work as streaming state. Each group is sharded so
    that no task has to merge the sketches of every input partition. Rows are unweighted.
    """
    bin_midpoints = ", ".join(f"{(index + 0.5) / bins!r}D" for index in range(bins))
    sketches = [
        F.expr(
            f"percentile_approx(CASE WHEN label = {label} THEN margin END, array({bin_midpoints}), "
            f"{5 * bins}) AS {name}"
        )
        for label, name in ((1, "positive_bins"), (0, "negative_bins"))
    ]
    sharded = rankable.withColumn("shard", F.spark_partition_id() % SKETCH_SHARDS)
    return sharded.groupBy(*by, "shard").agg(
        *label_counts(rankable), *sketches, *tallies
    )


def auc_from_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``build_margin_sketches`` into total counts and an ``auc``.

    The AUC is within ``1.4 / bins`` of the exact value.
    """
    count_cols = sketches.drop(*by, "shard", "positive_bins", "negative_bins").columns
    bins = F.expr(
        """concat(
        transform(nvl(positive_bins, array()), score ->
            struct(score, positives / size(positive_bins) AS positives, 0D AS negatives)),
        transform(nvl(negative_bins, array()), score ->
            struct(score, 0D AS positives, negatives / size(negative_bins) AS negatives)))"""
    )
    exploded = sketches.select(
        *by, *count_cols, F.posexplode(bins).alias("bin_no", "bin")
    )

    # Take each sketch's exact counts from its first bin only, to avoid double counting. The number
    # of bins per group is bounded, so a group fits in a single window partition.
    binned = exploded.groupBy(*by, "bin.score").agg(
        F.sum("bin.positives").alias("positives"),
        F.sum("bin.negatives").alias("negatives"),
        *(
            sum_weights_where(F.expr("bin_no = 0"), F.col(name)).alias(f"exact_{name}")
            for name in count_cols
        ),
    )
    merged = _with_auc(_merge_adjacent_runs(_with_tied_pairs(binned), by, "score"))
    exact_count_exprs = (f"exact_{name} AS {name}" for name in count_cols)
    return merged.selectExpr(
        *by, *exact_count_exprs, "CASE WHEN auc > 1 THEN 1D ELSE auc END AS auc"
    )


def binned_auc(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, bins: int = SKETCH_BINS
) -> DataFrame:
    """Approximate ``roc_auc`` with ``bins`` quantile bins, without shuffling individual scores."""
    return auc_from_sketches(
        build_margin_sketches(scored.filter(is_rankable()), by, bins=bins), by
    )


def _with_tied_pairs(counts: DataFrame) -> DataFrame:
    """Add ``won_pairs``, counting each tied pair as half.

    Uses doubles because the pair count overflows a long at a few billion rows.
    """
    return counts.selectExpr("*", "0.5D * positives * negatives AS won_pairs")


def _runs_per_slice(
    sorted_counts: DataFrame, by: Sequence[str], slice_by: Sequence[str]
) -> DataFrame:
    """Aggregate sorted counts into runs of consecutive scores per slice, with sort key ``place``.

    A slice can have tied scores that span chunks. Its minimum and maximum scores in each chunk
    therefore get separate runs, and the scores in between form a third.
    """
    stack_args = [column for name in slice_by for column in (F.lit(name), F.col(name))]
    sliced = sorted_counts.select(
        "*", F.stack(F.lit(len(slice_by)), *stack_args).alias(*SLICE_COLUMNS)
    )

    score_window = Window.partitionBy(CHUNK, *by, *SLICE_COLUMNS).orderBy("score")
    unbounded_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_bounds = sliced.withColumns(
        {
            "lowest": F.min("score").over(unbounded_window),
            "highest": F.max("score").over(unbounded_window),
        }
    ).withColumn("inside", F.expr("score > lowest AND score < highest"))

    negatives = F.sum(F.expr("if(inside, negatives, 0)"))
    ties_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    concordant_pairs = F.col("positives") * (
        negatives.over(score_window) - negatives.over(ties_window) / 2
    )
    count_cols = sorted_counts.drop(
        *by, *slice_by, "score", "won_pairs", CHUNK, POSITION
    ).columns
    runs = (
        with_bounds.withColumn("won_inside", concordant_pairs)
        .groupBy(
            *by, *SLICE_COLUMNS, F.expr("if(inside, lowest, score) AS start"), "inside"
        )
        .agg(*(F.sum(name).alias(name) for name in (*count_cols, "won_inside")))
    )
    return _with_tied_pairs(runs).select(
        *by,
        *SLICE_COLUMNS,
        *count_cols,
        F.expr("if(inside, won_inside, won_pairs) AS won_pairs"),
        F.struct("start", "inside").alias("place"),
    )


def _merge_adjacent_runs(
    runs: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge adjacent score runs, pairing each run's positives with all lower runs' negatives."""
    negatives_before = F.coalesce(
        F.sum("negatives").over(preceding_rows_window(by, order_col)), F.lit(0)
    )
    concordant_pairs = (
        F.col("won_pairs") + F.col("positives").cast("double") * negatives_before
    )
    count_cols = [name for name in runs.columns if name not in (*by, order_col)]
    grouped = runs.withColumn("won_pairs", concordant_pairs).groupBy(*by)
    return grouped.agg(*(F.expr(f"sum(`{name}`) AS `{name}`") for name in count_cols))


def _with_auc(totals: DataFrame) -> DataFrame:
    auc = F.expr("try_divide(won_pairs, double(positives) * negatives)")
    return totals.withColumn("auc", auc).drop("won_pairs")
