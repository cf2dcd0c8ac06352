"""Prune high-frequency anchors without losing candidate pairs.

Near-duplicate lines, or lines with a common passage, share dozens of buckets. One unrelated line
in each bucket would cause all of them to be searched dozens of times. To avoid this, each line gets
a ``home`` bucket, that of its most frequent anchor. Lines with the same home form a redundant group
(``kin``) in another bucket if they need no comparison there: either they are already connected, or
they have the same offset (``way``) from that anchor to the home anchor and so align in the home
bucket too. A redundant group that dominates a bucket is pruned from it, and the remaining lines
are replicated to the group's home bucket as probe rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.line_anchors import ANY_POSITION, SCALE_MODULUS
from farelens.llm.lookups import lookup_join
from farelens.runtime import checkpoint, union_all

# Probes are compared with the whole home bucket, so only prune groups above this fraction of it.
_MIN_HOME_SHARE = 1 / 8
# Probes are already paired in their original buckets. A shared lead avoids pairing them again.
_VISITOR_LEAD = -1


def find_unresolved_anchors(anchors: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``node, root, scale, bucket, at, lead`` rows for ``line_anchors.likely_pairs``.

    ``anchors`` has ``node, root, length, bucket, at`` and the bucket's ``size``. Any two lines with
    different ``root`` values that align in an input bucket also align in an output bucket.
    """
    columns = ["node", "root", "scale", "bucket", "at", "lead"]
    anchors_with_home = checkpoint(_with_home_bucket(anchors))
    retained_df = checkpoint(
        lookup_join(
            anchors_with_home, _find_multi_group_buckets(anchors_with_home), ["bucket"]
        ).filter("NOT (home <=> kin.home AND (root <=> kin.root OR way <=> kin.way))")
    )
    length_in_range = F.col("length").between(
        F.floor(F.col("kin.shortest") * min_similarity),
        F.ceil(F.col("kin.longest") / min_similarity),
    )
    home_position = F.when(F.col("at") != ANY_POSITION, F.col("at") + F.col("kin.way"))
    probe_columns = {
        "bucket": F.col("kin.home"),
        "at": F.coalesce(home_position, F.lit(ANY_POSITION)),
        "lead": F.lit(_VISITOR_LEAD),
    }
    probe_df = retained_df.filter(
        length_in_range & ~F.expr("root <=> kin.root")
    ).withColumns(probe_columns)
    probed_buckets = probe_df.select("bucket").distinct()
    home_df = lookup_join(
        anchors_with_home.filter("bucket = home"),
        probed_buckets,
        ["bucket"],
        "left_semi",
    )
    return checkpoint(
        union_all(
            df.select(columns) for df in (retained_df, probe_df, home_df)
        ).distinct()
    )


def _with_home_bucket(anchors: DataFrame) -> DataFrame:
    """Add ``scale, home, home_size, way`` and ``lead``, a hash of the home bucket and offset.

    In the home bucket, ``lead`` is the line's node id. Positionless anchors get a separate home.
    """
    line_window = Window.partitionBy("node", "scale", F.col("at") == ANY_POSITION)
    home = F.max(F.struct("size", "bucket", "at")).over(line_window)
    return (
        anchors.withColumn("scale", F.col("bucket") % SCALE_MODULUS)
        .withColumns(
            {
                "home": home["bucket"],
                "home_size": home["size"],
                "way": home["at"] - F.col("at"),
            }
        )
        .withColumn("lead", F.expr("if(bucket = home, node, xxhash64(home, way))"))
    )


def _find_multi_group_buckets(anchors: DataFrame) -> DataFrame:
    """Return each ``bucket`` with multiple roots and its group to prune (``kin``, null if none).

    ``kin`` holds ``home``, either ``root`` or ``way``, and the ``shortest`` and ``longest`` length.
    """
    keys = ["bucket", "size", "home", "home_size"]
    group_stats = anchors.groupingSets(
        [[*keys, "root"], [*keys, "way"]], *keys, "root", "way"
    ).agg(
        F.count("*").alias("lines"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    prune_threshold = F.greatest(
        F.col("size") / 2, F.col("home_size") * _MIN_HOME_SHARE
    )
    is_prunable = F.expr("bucket != home") & (F.col("lines") > prune_threshold)
    prunable_group = F.when(
        is_prunable, F.struct("lines", "home", "way", "root", "shortest", "longest")
    )
    return (
        group_stats.groupBy("bucket")
        .agg(
            F.max(prunable_group).alias("kin"), F.expr("min(root) < max(root) AS mixed")
        )
        .filter("mixed")
        .drop("mixed")
    )
