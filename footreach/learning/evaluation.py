"""Train/test splitting and model evaluation against a baseline."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from footreach.sources.scratch import stage


@dataclass(frozen=True)
class FitResult:
    """A trained model (None if there was nothing to train on), its predictions and its report.

    The report is one row: ``metric``, ``n_test``, ``model_error`` and ``baseline_error``.
    """

    model: PipelineModel | None
    predictions: DataFrame
    report: DataFrame


def is_held_out(id_column: str) -> str:
    """Return a SQL predicate that holds out every fifth id for evaluation."""
    return f"{id_column} % 5 = 0"


def split(id_column: str, has_label: str) -> str:
    """Return SQL for the ``split`` column: 'unknown' if unlabelled, else 'test' or 'train'."""
    return f"if({has_label}, if({is_held_out(id_column)}, 'test', 'train'), 'unknown') AS split"


def evaluate(
    model: PipelineModel | None,
    scored_df: DataFrame,
    test_filter: str,
    label: str,
    prediction: str,
    squared: bool = False,
) -> FitResult:
    """Compute the test-set MAE (MSE if ``squared``) of ``prediction`` and column ``baseline``."""
    scored_df = stage(scored_df, "predictions")
    exponent = 2 if squared else 1
    report_df = scored_df.where(test_filter).selectExpr(
        f"'mean_{'squared' if squared else 'absolute'}_error' AS metric",
        "count(*) AS n_test",
        f"avg(pow(abs({prediction} - {label}), {exponent})) AS model_error",
        f"avg(pow(abs(baseline - {label}), {exponent})) AS baseline_error",
    )
    return FitResult(model, scored_df.drop("baseline"), report_df)
