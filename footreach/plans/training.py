"""Save a trained model together with its evaluation report."""

import logging

from pyspark.sql import DataFrame

from footreach.learning.evaluation import FitResult
from footreach.sources.tables import write_table

_log = logging.getLogger(__name__)


def publish_fit(fit_result: FitResult, output: str) -> DataFrame:
    """Write ``report`` and, if present, ``model`` for ``PipelineModel.load``; return the predictions."""
    report = write_table(fit_result.report, f"{output}/report").first()
    _log.info("%s on %s held-out rows: %s, against %s for the baseline", *report)
    if fit_result.model is not None:
        fit_result.model.write().overwrite().save(f"{output}/model")
    return fit_result.predictions
