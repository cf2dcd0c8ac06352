"""Score rows with models stored as tables of linear weights or boosted tree nodes.

Small model tables (the usual case) are inlined into the query, so scoring is a single scan with no
shuffle. Tables that exceed the inline limit are joined instead.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farelens.functions.numeric import log_loss, sigmoid, weighted_mean
from farelens.functions.scores import linear_margin, predicted_class
from farelens.functions.trips import FEATURES
from farelens.operators.features import deduplicate_with_weights
from farelens.runtime import broadcast_if_small, checkpoint

MAX_INLINE_MODELS = 1_000
MAX_INLINE_NODES = 5_000


def cross_join_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``models``, using a salted join if there are too many to inline."""
    model_rows = models.take(MAX_INLINE_MODELS + 1)
    if len(model_rows) <= MAX_INLINE_MODELS:
        models_json = json.dumps([model.asDict() for model in model_rows])
        models_array = F.from_json(
            F.lit(models_json), f"array<{models.schema.simpleString()}>"
        )
        return rows.select("*", F.inline(models_array))

    num_salts = rows.sparkSession.sparkContext.defaultParallelism * 4
    replicated_models = models.withColumn(
        "_lane", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    salted_rows = rows.withColumn(
        "_lane", F.pmod(F.hash(*rows.columns), F.lit(num_salts))
    )
    return salted_rows.join(replicated_models, "_lane").drop("_lane")


def predict_linear(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``model``, ``margin``, ``probability`` and ``prediction`` for every linear model.

    Only models of kind 'logistic' have a probability. Null features give null results.
    """
    margin = F.col("margin")
    margins = cross_join_models(rows, models).withColumn("margin", linear_margin())
    return _with_prediction(
        margins, rows, F.when(F.col("kind") == "logistic", sigmoid(margin))
    )


def predict_trees(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``model``, ``margin``, ``probability`` and ``prediction`` for every boosted model."""
    margins = with_tree_outputs(rows, nodes).withColumn(
        "margin", _sum_tree_values("tree_values")
    )
    return _with_prediction(margins, rows, sigmoid(2 * F.col("margin")))


def quality_by_tree(examples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each boosted model's accuracy and log loss after every boosting iteration."""
    deduped = deduplicate_with_weights(examples.select(*FEATURES, "label"))
    staged_margins = (
        with_tree_outputs(deduped, nodes)
        .selectExpr("*", "posexplode(tree_numbers) AS (index, tree_no)")
        .select(
            "model",
            "tree_no",
            "label",
            "weight",
            _sum_tree_values("slice(tree_values, 1, index + 1)"),
        )
    )
    all_trees = nodes.selectExpr("model", "tree_no", "0L AS weight")
    margin = F.col("margin")
    label = F.col("label")
    weight = F.col("weight")
    return (
        staged_margins.unionByName(all_trees, allowMissingColumns=True)
        .groupBy("model", "tree_no")
        .agg(
            F.sum(weight).alias("n"),
            weighted_mean((predicted_class(margin) == label).cast("int"), weight).alias(
                "accuracy"
            ),
            weighted_mean(log_loss(2 * margin, label), weight).alias("log_loss"),
        )
    )


def with_tree_outputs(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ascending ``tree_numbers`` and their outputs, ``tree_values``, per row and ``model``.

    Traversal starts at node 1 and moves from n to 2n if the feature is at most the threshold, else
    to 2n + 1. It stops when a node has no valid split or the selected child is missing. A tree
    without a root outputs 0.
    """
    has_valid_split = F.col("feature").isin(*FEATURES) & F.expr(
        "NOT isnan(nvl(threshold, double('NaN')))"
    )
    nodes = nodes.withColumn("feature", F.when(has_valid_split, F.col("feature")))
    node_rows = nodes.take(MAX_INLINE_NODES + 1)
    if 0 < len(node_rows) <= MAX_INLINE_NODES:
        return rows.select("*", _tree_traversal_expr(node_rows))
    return _traverse_trees_with_joins(rows, nodes)


def _tree_traversal_expr(nodes: list[Row]) -> Column:
    models = defaultdict(lambda: defaultdict(dict))
    for node in nodes:
        models[node.model][node.tree_no][node.node_no] = node

    outputs = []
    for model, trees in models.items():
        tree_numbers = sorted(trees)
        values_sql = ", ".join(
            _subtree_sql(trees[tree_no], 1, 0.0) for tree_no in tree_numbers
        )
        # The identity ``transform`` keeps the trees out of codegen. Otherwise they would generate
        # a method too large for the JVM to JIT-compile, which runs four times slower.
        outputs.append(
            F.struct(
                F.lit(model).alias("model"),
                F.expr(f"array({', '.join(map(str, tree_numbers))}) AS tree_numbers"),
                F.expr(
                    f"transform(array({values_sql}), value -> value) AS tree_values"
                ),
            )
        )
    return F.inline(F.array(*outputs))


def _subtree_sql(tree: dict[int, Row], node_no: int, default_value: float) -> str:
    node = tree.get(node_no)
    if node is None:
        return f"{default_value!r}D"
    if node.feature is None:
        return f"{node.node_value!r}D"
    left, right = (
        _subtree_sql(tree, 2 * node_no + offset, node.node_value) for offset in (0, 1)
    )
    return f"if({node.feature} <= double('{node.threshold!r}'), {left}, {right})"


def _traverse_trees_with_joins(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Traverse all trees level by level, with one join per level."""
    num_levels = (nodes.agg(F.max("node_no")).first()[0] or 1).bit_length()
    join_keys = ["model", "tree_no", "node_no"]
    lookup = broadcast_if_small(
        nodes.withColumn("node_no", F.col("node_no").cast("bigint"))
    )
    feature_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)

    # Row IDs distinguish duplicate rows. They are nondeterministic, so checkpoint them.
    rows_with_id = checkpoint(rows.withColumn("_row", F.monotonically_increasing_id()))
    row_tree_pairs = cross_join_models(
        rows_with_id, nodes.select("model", "tree_no").distinct()
    )
    traversals = row_tree_pairs.selectExpr("*", "1L AS node_no", "0D AS reached")
    for _ in range(num_levels):
        traversals = traversals.join(lookup, join_keys, "left").selectExpr(
            *(f"`{name}`" for name in row_tree_pairs.columns),
            f"2 * node_no + int(CASE feature {feature_cases} END > threshold) AS node_no",
            "nvl(node_value, reached) AS reached",
        )
    leaf_values = traversals.groupBy(*rows_with_id.columns, "model").agg(
        F.expr("sort_array(collect_list(struct(tree_no, reached))) AS ends")
    )
    outputs = [
        F.expr("ends.tree_no AS tree_numbers"),
        F.expr("ends.reached AS tree_values"),
    ]
    return leaf_values.select(*rows.columns, "model", *outputs)


def _sum_tree_values(values_sql: str) -> Column:
    return F.expr(
        f"aggregate({values_sql}, 0D, (total, value) -> total + value) AS margin"
    )


def _with_prediction(
    margins: DataFrame, rows: DataFrame, probability: Column
) -> DataFrame:
    prediction = predicted_class(F.col("margin")).alias("prediction")
    return margins.select(
        *rows.columns, "model", "margin", probability.alias("probability"), prediction
    )
