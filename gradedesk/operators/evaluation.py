"""The result of fitting a model and evaluating it on held-out data."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Evaluation(NamedTuple):
    """A model's `predictions` and one row of holdout metrics (`measures`) for the model and a naive baseline."""

    predictions: DataFrame
    measures: DataFrame
