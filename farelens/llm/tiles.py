"""Partition buckets of any size into task-sized tiles for finding connected components.

Each entry has a ``bucket``, a ``node`` and a ``load``, the fraction of a tile's capacity it uses.
An oversized bucket is split into parts of half a tile each, and each tile pairs two parts.

A bucket is usually oversized because of one large cluster, which can be connected without comparing
all pairs of parts. ``ring_tiles`` first pairs each part with its two neighbours, connecting the
cluster at linear cost. ``assign_cross_group_tiles`` then co-locates any pairs still unconnected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.lookups import lookup_join
from farelens.runtime import checkpoint

# Largest ring in which every pair of parts is adjacent.
COMPLETE_RING = 3


def find_oversized_buckets(entries: DataFrame) -> DataFrame:
    """Return ``bucket, parts`` for each bucket that exceeds the capacity of one tile."""
    sizes = entries.groupBy("bucket").agg(_parts(F.lit(True)).alias("parts"))
    return checkpoint(sizes.filter("parts > 2"))


def ring_tiles(entries: DataFrame, crowded: DataFrame) -> DataFrame:
    """Add ``tile``: one per regular bucket, or two per entry of an oversized (``crowded``) bucket."""
    part = F.pmod(F.hash("bucket", "node"), "parts")
    ring_edges = F.when(
        F.isnotnull("parts"), F.array(part, (part + 1) % F.col("parts"))
    )
    return (
        lookup_join(entries, crowded, ["bucket"], "left")
        .withColumn("side", F.explode_outer(ring_edges))
        .select(*entries.columns, F.xxhash64("bucket", "side").alias("tile"))
    )


def assign_cross_group_tiles(entries: DataFrame) -> DataFrame:
    """Add ``tile`` so that any two entries in a bucket with different ``root`` values share a tile.

    Parts of a bucket's largest group are never paired with each other, and single-group buckets
    are dropped. The cost is the bucket size times the number of entries outside the largest group.
    """
    group_sizes = entries.groupBy("bucket", "root").count()
    largest_groups = group_sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, root)).root AS largest")
    )
    joined_df = lookup_join(entries, largest_groups, ["bucket"])
    in_largest = F.expr("root = largest")
    part_counts = joined_df.groupBy("bucket").agg(
        _parts(~in_largest).alias("outer_parts"),
        _parts(in_largest).alias("inner_parts"),
    )

    outer_parts = F.col("outer_parts")
    inner_parts = F.col("inner_parts")
    node_hash = F.hash("node")
    part = F.when(in_largest, outer_parts + F.pmod(node_hash, inner_parts)).otherwise(
        F.pmod(node_hash, outer_parts)
    )
    paired_parts = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_parts).otherwise(outer_parts + inner_parts) - 1,
    )
    tile = F.xxhash64("bucket", F.least(part, "other"), F.greatest(part, "other"))
    return (
        lookup_join(joined_df, part_counts.filter(outer_parts > 0), ["bucket"])
        .withColumn("other", F.explode(F.array_remove(paired_parts, part)))
        .select(*entries.columns, tile.alias("tile"))
    )


def _parts(condition: Column) -> Column:
    return F.ceil(2 * F.sum(F.when(condition, F.col("load")).otherwise(0))).cast("int")
