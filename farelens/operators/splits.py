"""Deterministic training, validation and test splits.

Each row is assigned to a split by a seeded hash of its key. Unlike ``randomSplit``, the assignment
is stable across file layout changes, newly added trips and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.hashing import SEED, key_bucket, key_digest, hex_prefix_to_int
from farelens.functions.numeric import sum_weights_where
from farelens.operators.features import row_weight
from farelens.runtime import broadcast_if_small

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_SHARE = 0.8
BUCKETS = 10_000

# The primary key of a loaded trip, and the natural key used for trip files, which have no ID.
TRIP_KEY = ("trip_id",)
FILE_KEY = ("medallion", "hack_license", "pickup_datetime")


def split_bucket(key: Sequence[str] = TRIP_KEY, seed: int = SEED) -> Column:
    """Return a row's hash bucket in ``[0, BUCKETS)``; the lowest buckets form the training set."""
    return key_bucket(key, BUCKETS, seed)


def train_test_split(
    key: Sequence[str] = TRIP_KEY, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Return a ``split`` column: 'train' for about ``train_share`` of the keys, else 'test'."""
    return _split_column(split_bucket(key, seed) < share_to_buckets(train_share))


def train_validation_test_split(
    key: Sequence[str] = TRIP_KEY, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Return a three-way ``split`` column with the same test set as ``train_test_split``.

    The remaining rows are split again into 'train' and 'validation'.
    """
    bucket = split_bucket(key, seed)
    boundaries = (share_to_buckets(train_share**2), share_to_buckets(train_share))
    split_index = sum((bucket >= boundary).cast("int") for boundary in boundaries)
    return F.get(F.lit([TRAIN, VALIDATION, TEST]), split_index).alias("split")


def fold_number(
    num_folds: int, key: Sequence[str] = TRIP_KEY, seed: int = SEED
) -> Column:
    """Return a ``fold`` column for cross-validation, from 0 to ``num_folds - 1``."""
    return key_bucket(key, num_folds, seed).alias("fold")


def side(df: DataFrame, split_name: str) -> DataFrame:
    """Filter to the given split and drop the ``split`` column."""
    return df.filter(F.col("split") == split_name).drop("split")


def stratified_split(
    df: DataFrame,
    key: Sequence[str] = TRIP_KEY,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column with exactly ``floor(train_share * n)`` training rows per label.

    The training rows are those with the lowest hashes of ``key``, which must be unique. To avoid a
    global sort, a histogram over 65,536 hash ranges locates the range containing each label's
    cutoff, and only the rows in that range are ranked.
    """
    digest = key_digest(key, seed)
    hashed = df.withColumn("_range", hex_prefix_to_int(digest, 4))

    label_window = Window.partitionBy("label")
    histogram = (
        hashed.groupBy("label", "_range")
        .count()
        .select(
            "*",
            F.sum("count").over(label_window.orderBy("_range")).alias("through"),
            F.sum("count").over(label_window).alias("n"),
        )
    )
    train_size = f"n * {share_to_buckets(train_share)} div {BUCKETS}"
    boundaries = histogram.filter(
        f"{train_size} BETWEEN through - count AND through - 1"
    ).selectExpr(
        "label", "_range AS _border", f"{train_size} - (through - count) AS _room"
    )

    joined = hashed.join(broadcast_if_small(boundaries), "label")
    rank = F.row_number().over(label_window.orderBy(digest, *key))
    non_boundary_rows = joined.filter("_range != _border").select(
        "*", _split_column(F.expr("_range < _border"))
    )
    boundary_rows = joined.filter("_range = _border").select(
        "*", _split_column(rank <= F.col("_room"))
    )
    return non_boundary_rows.unionByName(boundary_rows).select(*df.columns, "split")


def split_sizes(df: DataFrame) -> DataFrame:
    """Return the size and class balance of the training and test splits, including empty ones."""
    weight = row_weight(df)
    is_train = F.col("split") == TRAIN
    is_positive = F.col("label") == 1
    counts = df.agg(
        sum_weights_where(is_train, weight).alias("n_train"),
        sum_weights_where(is_train & is_positive, weight).alias("high_train"),
        sum_weights_where(~is_train, weight).alias("n_test"),
        sum_weights_where(~is_train & is_positive, weight).alias("high_test"),
    )
    per_split = counts.selectExpr(
        f"""stack(2, '{TRAIN}', n_train, high_train, '{TEST}', n_test, high_test)
            AS (split, n, positives)""",
        "n_train + n_test AS total",
    )
    return per_split.selectExpr(
        "split",
        "n",
        "positives",
        "try_divide(n, total) AS share",
        "try_divide(positives, n) AS positive_rate",
    )


def share_to_buckets(share: float) -> int:
    """Convert a fraction of the rows to a number of hash buckets."""
    if not 0 < share < 1:
        raise ValueError(
            f"A training share must lie strictly between 0 and 1, not {share}."
        )
    return min(round(share * BUCKETS), BUCKETS - 1)


def _split_column(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST).alias("split")
