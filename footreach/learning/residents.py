"""Estimate the number of residents per house from its building type, levels and footprint."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Interaction, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from footreach.functions.sql import clamp, double
from footreach.learning.evaluation import FitResult, evaluate, split
from footreach.sources.scratch import stage

# The largest integer exponent for which exp() does not overflow a double.
_MAX_EXPONENT = "709D"
_SIZE_FEATURES = (
    "one",
    "log_levels",
    "log_footprint",
    "lacks_levels",
    "lacks_footprint",
)


def learn_residents(houses: DataFrame, num_hash_buckets: int = 128) -> FitResult:
    """Train a model and predict ``residents`` for every house, with a training-median baseline.

    Resident counts grow with floor area at a rate that depends on the building type, so the model
    is a log-log regression with separate coefficients per type. Every type, however rare, is
    hashed to two of ``num_hash_buckets`` coefficient sets, so two types rarely collide on both.
    """
    building_type = "coalesce(lower(trim(building)), '')"
    examples_df = houses.selectExpr(
        "house_id",
        split("house_id", "residents >= 0"),
        "residents",
        "log1p(residents) AS label",
        f"array('any', 'first=' || {building_type}, 'second=' || {building_type}) AS tokens",
        "1D AS one",
        "coalesce(ln(levels), 0D) AS log_levels",
        "coalesce(ln(footprint_m2), 0D) AS log_footprint",
        "double(ln(levels) IS NULL) AS lacks_levels",
        "double(ln(footprint_m2) IS NULL) AS lacks_footprint",
    )
    examples_df = stage(examples_df, "examples")
    train_df = examples_df.where("split = 'train'")
    (median,) = train_df.selectExpr("median(residents)").first()
    model = None
    scored_df = examples_df.selectExpr("*", "0D AS prediction")
    if median is not None:
        stages = [
            HashingTF(
                inputCol="tokens", outputCol="slots", numFeatures=num_hash_buckets
            ),
            # VectorAssembler adds the ML attribute metadata that Interaction requires.
            VectorAssembler(inputCols=["slots"], outputCol="kinds"),
            VectorAssembler(inputCols=list(_SIZE_FEATURES), outputCol="sizes"),
            Interaction(inputCols=["kinds", "sizes"], outputCol="features"),
            LinearRegression(solver="normal", regParam=1e-4),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        scored_df = model.transform(examples_df)
    scored_df = scored_df.selectExpr(
        "house_id",
        "split",
        "residents",
        f"expm1({clamp('prediction', '0D', _MAX_EXPONENT)}) AS predicted",
        f"{double(median or 0)} AS baseline",
    )
    return evaluate(model, scored_df, "split = 'test'", "residents", "predicted")
