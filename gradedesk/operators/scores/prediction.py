"""Models that predict a person's score in a course and the probability of a low score.

Every record with an in-bounds score gets a prediction. Records whose id is a multiple of five form the
holdout set: they are excluded from training and used to evaluate the model.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    try_divide,
)

from gradedesk.functions.score_rules import (
    LOW_SCORE,
    MAX_SCORE,
    MIN_SCORE,
    in_bounds,
    person_key,
)
from gradedesk.operators.evaluation import Evaluation
from gradedesk.operators.joins import MaterializedAggregate
from gradedesk.operators.ordering import add_row_number
from gradedesk.workspace import materialize_checkpoint

_HOLD_OUT_EVERY = 5
# Pseudo-count for shrinkage: each group is treated as having this many extra rows with zero effect.
_PRIOR_ROWS = 2
# Effects are fixed-point integers (thousandths of a point), so their sums don't depend on summation order.
_SCALE = 1000
_MIN_RISK = 1e-6


@dataclass(frozen=True)
class ScoreModel:
    """Additive model: `score = mean + faculty effect + course effect + person effect`. Unseen keys have effect 0."""

    mean: float
    effects: dict[str, MaterializedAggregate]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ScoreModel":
        """Fit the model to score records. Each effect is fitted to the residuals of the coarser effects before it."""
        mean = train_df.agg(F.sum("score") / count("*")).first()[0]
        model = cls((MIN_SCORE + MAX_SCORE) / 2 if mean is None else mean, {})
        effect = rint(F.sum(_residual()) / (count("*") + _PRIOR_ROWS)).cast("long")
        for factor, key_cols in {
            "faculty": ["faculty"],
            "course": ["course"],
            "person": list(person_key()),
        }.items():
            groups = model.predict(train_df).groupBy(key_cols)
            effects = groups.agg(
                effect.alias(f"{factor}_effect"), count("*").alias(f"{factor}_rows")
            )
            model = cls(
                model.mean,
                model.effects | {factor: MaterializedAggregate(effects, key_cols)},
            )
        return model

    def predict(self, records: DataFrame) -> DataFrame:
        """Add `predicted_score` and its component effects. Requires the id, name, faculty and course columns."""
        records = records.withColumns(person_key()).withColumn(
            "fitted", lit(round(self.mean * _SCALE))
        )
        for factor, effects in self.effects.items():
            records = effects.attach_to(records, spread_by=["id"], how="left")
            records = records.withColumn(
                "fitted", col("fitted") + coalesce(f"{factor}_effect", lit(0))
            )
        return records.withColumn("predicted_score", _to_clamped_score(col("fitted")))


def _residual() -> Column:
    return col("score") * _SCALE - col("fitted")


def _to_clamped_score(fitted: Column) -> Column:
    return least(greatest(fitted / _SCALE, lit(MIN_SCORE)), lit(MAX_SCORE))


def _leave_one_out_prediction() -> Column:
    """Return a training record's prediction, excluding its own contribution to the person effect."""
    return _to_clamped_score(
        col("fitted") - _residual() / (col("person_rows") - 1 + _PRIOR_ROWS)
    )


def _build_labeled_examples(students: DataFrame) -> DataFrame:
    labels = {
        "held_out": col("id") % _HOLD_OUT_EVERY == 0,
        "is_low": col("score") < LOW_SCORE,
    }
    return students.filter(in_bounds("score")).withColumns(labels)


def predict_scores(students: DataFrame) -> Evaluation:
    """Predict each record's score and report the holdout RMSE, using the training mean as the baseline."""
    examples = _build_labeled_examples(students)
    model = ScoreModel.fit(examples.filter(~col("held_out")))
    predictions = materialize_checkpoint(
        model.predict(examples).select("id", "held_out", "score", "predicted_score")
    )

    def root_mean_square_error(predicted: Column) -> Column:
        return sqrt(avg((col("score") - predicted) ** 2))

    metrics = predictions.filter("held_out").agg(
        count("*").alias("held_out_rows"),
        root_mean_square_error(col("predicted_score")).alias("rmse"),
        root_mean_square_error(lit(model.mean)).alias("baseline_rmse"),
    )
    return Evaluation(predictions, metrics)


def _fit_risk_curve(
    bin_scores: np.ndarray, row_counts: np.ndarray, low_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of the low-score label on the predicted score; return the intercept and slope.

    The input is a histogram with at most one bin per possible score. A weak prior assumes even odds at
    the threshold, falling by a factor of e every ten points. Each update uses a fixed upper bound on
    the Hessian, so the fit improves monotonically even on perfectly separable data.
    """
    design = np.column_stack([np.ones_like(bin_scores), (bin_scores - LOW_SCORE) / 10])
    prior = np.array([0.0, -1.0])
    inverse_hessian_bound = np.linalg.inv(
        design.T @ (design * row_counts[:, None]) / 4 + np.eye(2)
    )
    weights = prior
    for _iteration in range(500):
        risk = (1 + np.tanh(design @ weights / 2)) / 2
        weights = weights + inverse_hessian_bound @ (
            design.T @ (low_counts - row_counts * risk) + prior - weights
        )
    slope = weights[1] / 10
    return float(weights[0] - slope * LOW_SCORE), float(slope)


def _compute_risk_metrics(holdout_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute ROC AUC (ties count as half), log loss, and the baseline log loss of always predicting `base_rate`."""
    class_counts = count_if("is_low").alias("low"), count_if(~col("is_low")).alias(
        "fine"
    )
    counts_by_risk = materialize_checkpoint(
        holdout_df.groupBy("risk").agg(*class_counts)
    )
    ranked = add_row_number(
        counts_by_risk, "fine_below", ["risk"], first=0, weight="fine"
    )
    positives, negatives = col("low"), col("fine")
    concordant_pairs = F.sum(positives * (col("fine_below") + negatives / 2))

    def log_loss(risk: Column) -> Column:
        return -F.sum(positives * log(risk) + negatives * log1p(-risk)) / F.sum(
            positives + negatives
        )

    return ranked.agg(
        coalesce(F.sum(positives + negatives), lit(0)).alias("held_out_rows"),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_area"),
        log_loss(col("risk")).alias("log_loss"),
        log_loss(_clamp_probability(lit(base_rate))).alias("baseline_log_loss"),
    )


def _clamp_probability(probability: Column) -> Column:
    return least(greatest(probability, lit(_MIN_RISK)), lit(1 - _MIN_RISK))


def predict_low_score_risk(students: DataFrame) -> Evaluation:
    """Predict each record's probability of a low score by applying a fitted logistic curve to its predicted score."""
    examples = _build_labeled_examples(students)
    model = ScoreModel.fit(examples.filter(~col("held_out")))
    # Fit the curve to leave-one-out predictions, which are as uncertain as predictions for unseen records.
    score_bin = rint(_leave_one_out_prediction()).alias("score_bin")
    scored = materialize_checkpoint(
        model.predict(examples).select(
            "id", "held_out", "is_low", "predicted_score", score_bin
        )
    )
    histogram = (
        scored.filter(~col("held_out"))
        .groupBy("score_bin")
        .agg(count("*"), count_if("is_low"))
    )
    bin_scores, row_counts, low_counts = (
        np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 3).T
    )
    intercept, slope = _fit_risk_curve(bin_scores, row_counts, low_counts)
    risk = _clamp_probability(
        1 / (1 + exp(-intercept - slope * col("predicted_score")))
    )
    predictions = scored.select("id", "held_out", "is_low", risk.alias("risk"))
    base_rate = float(low_counts.sum() / max(row_counts.sum(), 1))
    return Evaluation(
        predictions, _compute_risk_metrics(predictions.filter("held_out"), base_rate)
    )
