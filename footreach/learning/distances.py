"""Predict walking distances from geometry alone, for what-if analyses that skip routing."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from footreach.functions.geodesy import METRES_PER_DEGREE, metres, wrap_longitude
from footreach.functions.sql import double
from footreach.learning.evaluation import FitResult, evaluate, is_held_out
from footreach.operators.routing import Catchments
from footreach.operators.spatial import radius_join

_EAST_OFFSET = f"abs({wrap_longitude('(destination.lon - origin.lon)')}) * cos(radians(origin.lat))"
_NORTH_OFFSET = "abs(destination.lat - origin.lat)"
_SNAP_DISTANCE = f"coalesce({metres('origin.snap_mm + destination.snap_mm')}, 0D)"

# The label is the log ratio of the walking distance to this base distance: the straight-line
# distance plus both snap distances.
_BASE_DISTANCE = f"(straight_m + {_SNAP_DISTANCE} + 10D)"
_FEATURES = {
    "log_base": f"ln({_BASE_DISTANCE})",
    "shortness": f"100D / {_BASE_DISTANCE}",
    "leg_share": f"{_SNAP_DISTANCE} / {_BASE_DISTANCE}",
    "corner_share": f"least({_EAST_OFFSET}, {_NORTH_OFFSET}) * {double(METRES_PER_DEGREE)} / {_BASE_DISTANCE}",
    "same_way": "double(origin.way_id <=> destination.way_id)",
    "same_way_shortness": f"if(origin.way_id <=> destination.way_id, 100D / {_BASE_DISTANCE}, 0D)",
}
_PAIR_COLUMNS = [
    "origin.stop_id",
    "destination.house_id",
    "straight_m",
    *(f"float({expr}) AS {name}" for name, expr in _FEATURES.items()),
]


def train_walk_distance_model(catchments: Catchments) -> FitResult:
    """Route the pairs from ``pair_catchments`` and fit a model of their ``distance``.

    Pairs of held-out houses are scored but not trained on. The baseline is the straight-line
    distance. The features cannot capture detours around rivers, so Huber loss is used to keep
    those outliers from biasing the fit.
    """
    pairs_df = catchments.walks(*_PAIR_COLUMNS, f"{metres('distance_mm')} AS distance")
    pairs_df = pairs_df.where("distance IS NOT NULL").selectExpr(
        "*", f"{is_held_out('house_id')} held_out"
    )
    label_expr = "ln(distance + 10D) - log_base"
    train_df = pairs_df.where("NOT held_out").selectExpr(
        *_FEATURES, f"{label_expr} AS label"
    )
    model = None
    if not train_df.isEmpty():
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        regression = LinearRegression(loss="huber", regParam=1e-6, maxIter=30, tol=1e-4)
        model = Pipeline(stages=[assembler, regression]).fit(train_df)
    scored_df = _with_prediction(model, pairs_df).selectExpr(
        "stop_id",
        "house_id",
        "held_out",
        "distance",
        "predicted",
        "straight_m AS baseline",
    )
    return evaluate(model, scored_df, "held_out", "distance", "predicted")


def predict_walk_distance(
    model: PipelineModel | None, catchments: Catchments
) -> DataFrame:
    """Return the ``predicted`` distance of each ``pair_catchments`` pair, without routing."""
    if catchments.shape.is_on_sphere:
        raise ValueError("the model's features need a network on a plane")
    pairs_df = radius_join(
        catchments.origins, catchments.destinations, catchments.shape.radius
    )
    features_df = pairs_df.toDF("origin", "destination", "straight_m").selectExpr(
        *_PAIR_COLUMNS
    )
    return _with_prediction(model, features_df).select(
        "stop_id", "house_id", "predicted"
    )


def _with_prediction(model: PipelineModel | None, pairs_df: DataFrame) -> DataFrame:
    if model is None:
        return pairs_df.selectExpr("*", "straight_m AS predicted")
    predicted_expr = "greatest(exp(log_base + prediction) - 10D, 0D) AS predicted"
    return model.transform(pairs_df).selectExpr("*", predicted_expr)
