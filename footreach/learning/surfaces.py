"""Predict which ways without a surface tag have a surface that reduces walking speed."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from footreach.functions.sql import double, null_safe_in
from footreach.functions.tags import coalesce_tags
from footreach.learning.evaluation import FitResult, evaluate, split
from footreach.operators import rules
from footreach.operators.profile import SURFACE_SPEED_FACTORS
from footreach.sources.scratch import stage

# Values of these keys (e.g. street names) do not generalize, so only the key is used as a feature.
_LABEL_KEYS = ("name", "ref", "name:pronunciation", "destination", "note")


def train_slow_surface_model(
    ways: DataFrame, num_hash_buckets: int = 1 << 15
) -> FitResult:
    """Train a classifier and predict the ``probability`` that each walkable way is ``slow``.

    The features are the way's other tags and its node count. Every tag, however rare, is hashed to
    one of ``num_hash_buckets`` coefficients. The baseline is the training set's positive rate.
    """
    other_tags = (
        "filter(map_entries(tags), e -> e.key != 'surface' AND e.value IS NOT NULL)"
    )
    tag_token = (
        f"if({null_safe_in('e.key', _LABEL_KEYS)}, e.key, e.key || '=' || e.value)"
    )
    size_token = "'nodes~' || floor(log2(size(node_ids) + 1))"
    examples_df = rules.walkable_ways(ways).selectExpr(
        "way_id",
        split("way_id", f"{coalesce_tags('surface')} IS NOT NULL"),
        f"if({coalesce_tags('surface')} IS NULL, NULL, {null_safe_in(coalesce_tags('surface'), SURFACE_SPEED_FACTORS)}) AS slow",
        f"array_append(transform({other_tags}, e -> {tag_token}), {size_token}) AS tokens",
    )
    examples_df = stage(examples_df, "examples")
    train_df = examples_df.where("split = 'train'").selectExpr(
        "tokens", "double(slow) AS label"
    )
    positive_rate, train_count = train_df.selectExpr(
        "coalesce(avg(label), 0D)", "count(*)"
    ).first()
    model = None
    scored_df = examples_df.selectExpr("*", f"{double(positive_rate)} AS probability")
    if 0 < positive_rate < 1:
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=num_hash_buckets
        )
        # Many ways have identical tags, so train on deduplicated examples weighted by count.
        patterns_df = train_df.selectExpr("sort_array(tokens) AS tokens", "label")
        patterns_df = stage(patterns_df.groupBy("tokens", "label").count(), "patterns")
        classifier = LogisticRegression(
            weightCol="count",
            regParam=1 / train_count,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        )
        model = Pipeline(stages=[hashing_tf, classifier]).fit(patterns_df)
        scored_df = model.transform(examples_df)
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    scored_df = scored_df.selectExpr(
        "way_id", "split", "slow", "probability", f"{double(positive_rate)} baseline"
    )
    return evaluate(
        model, scored_df, "split = 'test'", "double(slow)", "probability", squared=True
    )
