"""Tests that models beat their baselines on held-out rows without data leakage."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from footreach.learning.distances import (
    train_walk_distance_model,
    predict_walk_distance,
)
from footreach.learning.residents import learn_residents
from footreach.learning.surfaces import train_slow_surface_model
from footreach.operators.walks import pair_catchments
from footreach.plans.training import publish_fit
from footreach.queries.inputs import load_points_and_network
from footreach.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_folder):
    return Tables(spark, f"{data_folder}/sf0.01")


def compute_error_ratio(fit):
    report = fit.report.first()
    assert report.n_test >= 500
    return report.model_error / report.baseline_error


def test_residents_model_uses_only_training_labels(tables):
    fit = learn_residents(tables["houses"])
    assert compute_error_ratio(fit) <= 0.5
    corrupted_df = tables["houses"].withColumn(
        "residents", F.expr("if(house_id % 5 = 0, 9999, residents)")
    )
    expected, actual = (
        dict(f.predictions.select("house_id", "predicted").collect())
        for f in (fit, learn_residents(corrupted_df))
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_constant_labels_give_constant_predictions(tables):
    fit = learn_residents(tables["houses"].limit(20).withColumn("residents", F.lit(4)))
    assert [row.predicted for row in fit.predictions.collect()] == pytest.approx(
        [4] * 20
    )


def test_slow_surface_model_beats_constant_baseline(tables):
    assert compute_error_ratio(train_slow_surface_model(tables["osm_ways"])) <= 0.92


def test_saved_distance_model_scores_pairs_without_routing(spark, tables, tmp_path):
    catchments = pair_catchments(*load_points_and_network(spark, tables.folder))
    fit = train_walk_distance_model(catchments)
    assert compute_error_ratio(fit) <= 0.75
    fit_predictions = {
        row[:2]: row.predicted for row in publish_fit(fit, str(tmp_path)).collect()
    }
    scored_df = predict_walk_distance(
        PipelineModel.load(f"{tmp_path}/model"), catchments
    )
    assert (
        fit_predictions.items()
        <= {row[:2]: row.predicted for row in scored_df.collect()}.items()
    )
