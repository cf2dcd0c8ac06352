"""Deterministic seeded key hashes, independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def key_digest(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Return the hex MD5 of ``<seed>:<part>|<part>...``, treating nulls as empty strings."""
    parts = ", '|', ".join(f"nvl(string(`{col_name}`), '')" for col_name in key_cols)
    return F.expr(f"md5(concat('{seed:d}:', {parts}))")


def hex_prefix_to_int(digest: Column, num_digits: int) -> Column:
    """Convert the first ``num_digits`` hex digits of a digest to an integer."""
    return F.conv(F.substring(digest, 1, num_digits), 16, 10).cast("bigint")


def key_bucket(key_cols: Sequence[str], num_buckets: int, seed: int = SEED) -> Column:
    """Hash the key to a uniformly distributed bucket from 0 to ``num_buckets - 1``."""
    return (hex_prefix_to_int(key_digest(key_cols, seed), 8) % num_buckets).cast("int")
