"""Persist each fitted model's evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame

from gradedesk.operators.evaluation import Evaluation
from gradedesk.sources.stored_table import StoredTable

_log = logging.getLogger(__name__)


def report_metrics(evaluation: Evaluation, location: str) -> DataFrame:
    """Log the held-out metrics, append them to the JSON table at `location`, and return the predictions."""
    metrics = evaluation.measures
    stored = StoredTable.open(
        metrics.sparkSession, location, metrics.schema, file_format="json"
    ).append(metrics)
    _log.info("held-out measures %s, kept in %s", stored.first().asDict(), location)
    return evaluation.predictions
