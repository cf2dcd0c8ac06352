"""Regression model that estimates a trip's fare in dollars from the four features."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.trips import FEATURES
from farelens.operators.features import VECTOR_COL, WEIGHT_COL, deduplicate_with_weights
from farelens.runtime import checkpoint

# Interaction terms: a mile takes longer, and so costs more, at certain hours and on weekdays.
_DERIVED_FEATURES = {
    "_miles_by_day": "trip_distance * cos(pickup_hour * pi() / 12)",
    "_miles_by_evening": "trip_distance * sin(pickup_hour * pi() / 12)",
    "_weekend_miles": "if(pickup_dayofweek IN (1, 7), trip_distance, 0D)",
}


def fit_fare_model(trips: DataFrame) -> PipelineModel | None:
    """Fit a linear regression of ``fare_amount`` on the features. Return None for empty input.

    The model adds a non-negative ``estimate`` to any DataFrame with the feature columns. Huber
    loss makes it robust to outliers such as negotiated fares and odometer errors. Identical trips
    are deduplicated into weighted rows first, and the solver iterates over those.
    """
    weighted_df = checkpoint(
        deduplicate_with_weights(trips.select(*FEATURES, "fare_amount"))
    )
    min_fare, max_fare = weighted_df.agg(
        F.min("fare_amount"), F.max("fare_amount")
    ).first()
    if min_fare is None:
        return None
    if min_fare == max_fare:
        return PipelineModel([_sql_projection(f"*, {min_fare!r}D AS estimate")])

    derived_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in _DERIVED_FEATURES.items()
    )
    feature_stages = [
        _sql_projection(f"*, {derived_sql}"),
        VectorAssembler(
            inputCols=[*FEATURES, *_DERIVED_FEATURES], outputCol=VECTOR_COL
        ),
    ]
    regression = LinearRegression(
        loss="huber",
        featuresCol=VECTOR_COL,
        labelCol="fare_amount",
        weightCol=WEIGHT_COL,
        predictionCol="_fitted",
    )
    model = regression.fit(PipelineModel(feature_stages).transform(weighted_df))
    temp_cols = ", ".join([*_DERIVED_FEATURES, VECTOR_COL, "_fitted"])
    output_stage = _sql_projection(
        f"* EXCEPT ({temp_cols}), greatest(_fitted, 0D) AS estimate"
    )
    return PipelineModel([*feature_stages, model, output_stage])


def _sql_projection(select_list: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__")
