"""Unregularised logistic regression per group, such as per zone, week or logged classifier.

MLlib fits one model per call, which is too slow for thousands of groups, while one task per
group fails on skewed data. Groups are therefore split by size. Each small group is fitted in a
single task; large groups stay distributed and are fitted together, sharing each pass over the data.
"""

from collections.abc import Sequence
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.functions.numeric import sigmoid, softplus, weighted_mean
from farelens.functions.scores import linear_margin, predicted_class
from farelens.functions.trips import FEATURE_WEIGHTS, FEATURES, start_of_week
from farelens.learning import newton
from farelens.learning.experiments import aggregate_examples
from farelens.operators.confusion import BY_MODEL
from farelens.operators.features import WEIGHT_COL, label_counts
from farelens.operators.predictions import is_rankable
from farelens.runtime import (
    broadcast_if_small,
    checkpoint,
    create_local_dataframe,
    union_all,
)

MAX_ROWS_IN_TASK = 250_000
LARGE_GROUPS_AT_ONCE = 2_000

# Serialise the module with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)


def fit_logistic_by_group(
    examples: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = FEATURES,
    weights: Sequence[str] = FEATURE_WEIGHTS,
    min_per_label: int = 10,
) -> DataFrame:
    """Fit one logistic regression per group.

    Each row has the group's ``n``, ``positives``, ``intercept``, the coefficient columns named by
    ``weights``, and ``log_loss``. The model columns are null for groups with fewer than
    ``min_per_label`` examples of either class.
    """
    feature_cols = [F.col(name).cast("double").alias(name) for name in features]
    cells = examples.groupBy(*by, *feature_cols).agg(*label_counts(examples))
    # Wrap the join key in a struct to make the joins below null-safe.
    cells = checkpoint(cells.withColumn("key", F.struct(*by)).drop(*by))
    schema = StructType([cells.schema["key"]]).add("n", "long").add("positives", "long")
    for name in ("intercept", *weights, "log_loss"):
        schema.add(name, "double")

    group_sizes_df = cells.groupBy("key").agg(
        F.expr("count(*) AS cells"),
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
    )
    large_groups_df = broadcast_if_small(
        group_sizes_df.where(F.col("cells") > MAX_ROWS_IN_TASK)
    )
    is_trainable = F.least("positives", "negatives") >= min_per_label

    result_dfs = [
        _fit_groups_in_memory(
            cells.join(large_groups_df, "key", "left_anti"),
            features,
            min_per_label,
            schema,
        ),
        large_groups_df.where(~is_trainable).selectExpr(
            "key", "positives + negatives AS n", "positives"
        ),
    ]
    for groups in batched(
        large_groups_df.where(is_trainable).toLocalIterator(), LARGE_GROUPS_AT_ONCE
    ):
        result_dfs.append(_fit_groups_distributed(cells, groups, features, schema))
    return union_all(result_dfs).select("key.*", *schema.names[1:])


def zone_models(
    examples: DataFrame, zone_cols: Sequence[str] = ("zone_x", "zone_y")
) -> DataFrame:
    """Fit a high-fare model for each pickup zone, excluding trips with a null zone."""
    return fit_logistic_by_group(examples.dropna(subset=list(zone_cols)), zone_cols)


def fit_platt_scaling(scored_df: DataFrame) -> DataFrame:
    """Fit Platt scaling per model: the ``slope`` and ``intercept`` that map margins to log odds.

    Predictions are deduplicated before fitting.
    """
    deduped_df = (
        scored_df.where(is_rankable())
        .select("model", "trip_id", "label", "margin")
        .distinct()
    )
    return fit_logistic_by_group(
        deduped_df, BY_MODEL, ["margin"], ["slope"], min_per_label=1
    )


def backtest_weekly_retraining(examples: DataFrame, window_weeks: int = 4) -> DataFrame:
    """For each ``pickup_date`` week, train on the preceding weeks and test on that week."""
    week_start = F.col("week_start")
    weekly_df = examples.withColumn("week_start", start_of_week(F.col("pickup_date")))
    weighted_df = aggregate_examples(weekly_df, "week_start")
    test_weeks = F.array(
        *(F.date_add(week_start, 7 * offset) for offset in range(1, window_weeks + 1))
    )
    weeks_df = broadcast_if_small(weighted_df.select("week_start").distinct())
    train_df = weighted_df.withColumn("week_start", F.explode(test_weeks)).join(
        weeks_df, "week_start"
    )
    models_df = broadcast_if_small(fit_logistic_by_group(train_df, ["week_start"]))

    coef_cols = ["intercept", *FEATURE_WEIGHTS]
    is_correct = (predicted_class(linear_margin()) == F.col("label")).cast("int")
    metrics_df = (
        weighted_df.join(models_df, "week_start", "left")
        .groupBy("week_start", F.expr("nvl(n, 0) AS train_rows"), *coef_cols)
        .agg(
            F.sum(WEIGHT_COL).alias("test_rows"),
            weighted_mean(is_correct, F.col(WEIGHT_COL)).alias("accuracy"),
        )
    )
    return metrics_df.select(
        "week_start", "train_rows", "test_rows", *coef_cols, "accuracy"
    )


def _fit_groups_in_memory(
    cells: DataFrame, features: Sequence[str], min_per_label: int, schema: StructType
) -> DataFrame:
    output_cols = schema.names
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        positives = group["positives"].to_numpy()
        negatives = group["negatives"].to_numpy()
        values = [
            group["key"][0].as_py(),
            positives.sum() + negatives.sum(),
            positives.sum(),
        ]
        if min(positives.sum(), negatives.sum()) >= min_per_label:
            feature_matrix = np.column_stack(
                [group[name].to_numpy() for name in features]
            )
            coefs, loss = newton.fit_in_memory(feature_matrix, positives, negatives)
            values += [*coefs, loss]
        return pa.Table.from_pylist([dict(zip(output_cols, values))], arrow_schema)

    return cells.groupBy("key").applyInArrow(fit_group, schema)


def _fit_groups_distributed(
    cells: DataFrame, groups: Sequence[Row], features: Sequence[str], schema: StructType
) -> DataFrame:
    """Fit a batch of large groups together.

    Each pass broadcasts one row of coefficients per group and collects one row of sums per group.
    """
    spark = cells.sparkSession
    keys_df = create_local_dataframe(
        spark,
        (
            {"key": group.key.asDict(), "index": index}
            for index, group in enumerate(groups)
        ),
        StructType([schema["key"]]).add("index", "integer"),
    )
    positives = np.array([group.positives for group in groups])
    group_sizes = positives + [group.negatives for group in groups]

    batch_df = cells.join(F.broadcast(keys_df), "key").drop("key").persist()
    try:
        quantiles = F.array(
            [F.percentile_approx(name, newton.QUANTILES, 100) for name in features]
        )
        scaling = newton.fit_robust_scaling(
            _collect_group_aggregates(batch_df, quantiles)
        )
        objective = _make_distributed_objective(
            batch_df, features, scaling, group_sizes
        )
        coefs, losses = newton.minimise(
            objective, scaling, np.log(positives / (group_sizes - positives))
        )
    finally:
        batch_df.unpersist()

    records = zip(
        (group.key.asDict() for group in groups),
        group_sizes,
        positives,
        *coefs.T,
        losses,
    )
    return create_local_dataframe(
        spark, (dict(zip(schema.names, values)) for values in records), schema
    )


def _make_distributed_objective(
    rows: DataFrame, features: Sequence[str], scaling: newton.Scaling, sizes: np.ndarray
) -> newton.Objective:
    num_coefs = len(features) + 1
    triu_indices = list(combinations_with_replacement(range(num_coefs), 2))
    scaled_exprs = [
        f"({x} - centre[{i}]) / spread[{i}] AS x{i + 1}" for i, x in enumerate(features)
    ]
    margin_sql = " + ".join(f"x{i} * terms[{i}]" for i in range(num_coefs))

    margin = F.col("fitted")
    positives = F.col("positives")
    negatives = F.col("negatives")
    loss_and_derivatives = {
        "loss": positives * softplus(-margin) + negatives * softplus(margin),
        "slope": negatives * sigmoid(margin) - positives * sigmoid(-margin),
        "bend": (positives + negatives) * sigmoid(margin) * sigmoid(-margin),
    }
    summands = ["loss", *(f"slope * x{i}" for i in range(num_coefs))]
    summands += [f"bend * x{i} * x{j}" for i, j in triu_indices]
    sums = F.expr(f"array({', '.join(f'sum({summand})' for summand in summands)})")

    def objective(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        models_df = create_local_dataframe(
            rows.sparkSession,
            (
                {"index": index, "centre": centre, "spread": spread, "terms": values}
                for index, (centre, spread, values) in enumerate(zip(*scaling, coefs))
            ),
            "index int, centre array<double>, spread array<double>, terms array<double>",
        )
        design_df = rows.join(F.broadcast(models_df), "index").selectExpr(
            "*", "1D AS x0", *scaled_exprs
        )
        loss_df = design_df.selectExpr("*", f"{margin_sql} AS fitted").withColumns(
            loss_and_derivatives
        )
        means = _collect_group_aggregates(loss_df, sums) / sizes[:, None]

        hessian = np.empty((len(coefs), num_coefs, num_coefs))
        for (i, j), values in zip(triu_indices, means[:, num_coefs + 1 :].T):
            hessian[:, i, j] = hessian[:, j, i] = values
        return means[:, 0], means[:, 1 : num_coefs + 1], hessian

    return objective


def _collect_group_aggregates(rows: DataFrame, agg_expr: Column) -> np.ndarray:
    return np.array(
        [value for _, value in sorted(rows.groupBy("index").agg(agg_expr).collect())]
    )
