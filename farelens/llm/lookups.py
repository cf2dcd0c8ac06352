"""Many-to-one lookup joins for skewed data, where one key may account for a large share of rows.

These use only DataFrame functions and do not rely on adaptive query execution to split hot keys.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.columns import Derive, unique_column_name
from farelens.runtime import checkpoint, fits_broadcast

# Maximum rows in a Bloom filter, each holding one 64-bit word; this bounds its broadcast size.
SIEVE_WORDS = 1 << 21


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join ``lookup`` if its measured size allows, otherwise use ``salted_join``."""
    checkpointed = checkpoint(lookup)
    if fits_broadcast(checkpointed):
        return rows.join(F.broadcast(checkpointed), list(on), how)
    return salted_join(rows, checkpointed, on, how)


def sparse_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], hot_keys: bool = False
) -> DataFrame:
    """Run an inner join in which few rows match, avoiding a shuffle of the unmatched rows.

    If ``lookup`` is too large to broadcast, ``rows`` is first reduced with ``bloom_prefilter``,
    and the join is salted if ``hot_keys`` is true.
    """
    checkpointed = checkpoint(lookup)
    if fits_broadcast(checkpointed):
        return rows.join(F.broadcast(checkpointed), list(on))
    prefiltered = bloom_prefilter(rows, checkpointed, on)
    if hot_keys:
        return salted_join(checkpoint(prefiltered), checkpointed, on)
    return prefiltered.join(checkpointed, list(on))


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep all rows matching ``lookup``, plus false positives, using a bounded-size Bloom filter.

    The join keys must have the same types on both sides. The false positive rate is about 1% with
    ten million lookup keys; with billions, every row passes.
    """
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    key_hash = F.xxhash64(*on)

    def hash_to_bit(shift: int) -> Column:
        position = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    key_bits = reduce(Column.bitwiseOR, map(hash_to_bit, (40, 46, 52, 58)))
    bloom_filter = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_bits).alias(bits_col)
    )
    might_contain = (F.col(word_col) == word_index) & (
        F.col(bits_col).bitwiseAND(key_bits) == key_bits
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting keys that exceed one partition's share of rows.

    The keys of ``rows`` are counted first, so they should be cheap to read. A row's salt is derived
    from its source partition id. This also splits fully identical rows, and a retried task assigns
    the same salts.
    """
    hash_col, num_salts_col, salt_col = (
        unique_column_name(rows, name) for name in ("digest", "parts", "salt")
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = max(1, math.ceil(rows.count() / num_partitions))
    # Fewer than ``num_partitions`` keys can exceed this threshold, which bounds the broadcast size.
    hot_keys = checkpoint(
        rows.groupBy(F.xxhash64(*on).alias(hash_col))
        .agg(F.ceil(F.count("*") / rows_per_partition).cast("int").alias(num_salts_col))
        .filter(F.col(num_salts_col) > 1)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn(hash_col, F.xxhash64(*on)).join(
            F.broadcast(hot_keys), hash_col, "left"
        )
        return joined.withColumn(salt_col, salt).drop(hash_col, num_salts_col)

    num_salts = F.coalesce(num_salts_col, F.lit(1))
    row_salt = F.pmod(F.spark_partition_id(), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(rows, row_salt)
        .join(add_salt(lookup, all_salts), [*on, salt_col], how)
        .drop(salt_col)
    )


def with_skewed_lookup_columns(
    rows: DataFrame, key: Column, lookup: DataFrame, derive: Derive
) -> DataFrame:
    """Add columns like ``columns.with_lookup_columns``, for a ``key`` that may be heavily skewed."""
    key_col = unique_column_name(rows, "key")
    lookup_col = unique_column_name(rows, "facts")
    values = F.struct(*(name for name in lookup.columns if name != "key"))
    packed = lookup.select(F.col("key").alias(key_col), values.alias(lookup_col))
    joined = lookup_join(rows.withColumn(key_col, key), packed, [key_col], "left")
    return joined.withColumns(dict(derive(F.col(lookup_col)))).drop(key_col, lookup_col)
