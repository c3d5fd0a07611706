"""A quality classifier learned from trusted good documents and unlabelled text, without any bad examples.

Unlabelled text is a mixture of good documents, whose share is the class prior, and bad ones. So the loss on
bad documents can be estimated as the loss on unlabelled ones less the prior times the loss on good ones.
That estimate is kept from going negative, which would be overfitting (Kiryo, Niu, du Plessis and Sugiyama,
2017). The prior comes from best-bin estimation (Garg, Wu, Smola, Balakrishnan and Lipton, 2021).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    col,
    exp,
    floor,
    lit,
    tanh,
    transform,
    zip_with,
)

from gradedesk.llm.sampling import sample_ids
from gradedesk.llm.text_statistics import FEATURES, feature_vector
from gradedesk.workspace import materialize_parquet

_STEPS = 600
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-4
_PRIOR_RANGE = (0.01, 0.99)
_BOUND_FAILURE_PROBABILITY = 1e-4
_CONFIDENT_POSITIVE_THRESHOLD = 0.9

# From parameters and n rising cuts to the numbers of unlabelled margins in the n + 1 bins. A cut starts its bin.
Histogram = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Logistic weights for the text `FEATURES`, and the estimated share of good documents."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0
    prior: float = 0.5

    def score(self, text: Column) -> Column:
        """The chance, from 0 to 1, that a whole text is good. A null text is scored as an empty one."""
        terms = zip_with(
            _scaled_features(text),
            lit(list(self.weights)),
            lambda value, weight: value * weight,
        )
        return 1 / (
            1 + exp(-aggregate(terms, lit(self.bias), lambda total, term: total + term))
        )


def _scaled_features(text: Column) -> Column:
    """The features squashed into 0 to 1, so that no extreme document outweighs the others."""
    return transform(feature_vector(text), lambda value: tanh(2 * value))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _run_gradient_descent(
    gradient: Callable[[np.ndarray], np.ndarray], parameters: np.ndarray
) -> np.ndarray:
    """Gradient descent with momentum. The last parameter is the bias, which doesn't decay."""
    velocity = np.zeros_like(parameters)
    for _step in range(_STEPS):
        velocity = (
            0.9 * velocity
            + gradient(parameters)
            + _WEIGHT_DECAY * np.r_[parameters[:-1], 0]
        )
        parameters = parameters - _LEARNING_RATE * velocity
    return parameters


def _margins(rows: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Added up term by term as in `_corpus_histogram`, so that equal inputs tie exactly on both sides."""
    return sum(rows[:, at] * weight for at, weight in enumerate(parameters))


def _matrix_histogram(
    rows: np.ndarray, parameters: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    return np.bincount(
        np.searchsorted(cuts, _margins(rows, parameters), "right"),
        minlength=len(cuts) + 1,
    )


def _corpus_histogram(
    corpus: DataFrame, parameters: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    margin = sum(
        col("inputs")[at] * weight for at, weight in enumerate(parameters.tolist())
    )
    bins = Bucketizer(
        splits=[-math.inf, *cuts.tolist(), math.inf], inputCol="margin", outputCol="bin"
    )
    counts = dict(
        bins.transform(corpus.select(margin.alias("margin")))
        .groupBy(floor("bin"))
        .count()
        .collect()
    )
    return np.array([counts.get(number, 0) for number in range(len(cuts) + 1)])


def _best_bin_estimate(
    positive: np.ndarray,
    histogram: Histogram,
    parameters: np.ndarray,
    highest_cut: float,
) -> float:
    """The share of unlabelled rows above a cut over the share of positives there, where its upper bound is lowest."""
    cuts, below = np.unique(
        np.sort(np.minimum(_margins(positive, parameters), highest_cut)),
        return_index=True,
    )
    counts = histogram(parameters, cuts)
    positive_share = 1 - below / len(positive)
    unlabelled_share = 1 - np.cumsum(counts)[:-1] / counts.sum()
    sizes = len(positive), counts.sum()
    sampling_error = sum(
        math.sqrt(math.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * size))
        for size in sizes
    )
    best = np.argmin((unlabelled_share + sampling_error) / positive_share)
    return float(np.clip(unlabelled_share[best] / positive_share[best], *_PRIOR_RANGE))


def estimate_prior(
    positive: np.ndarray, unlabelled: np.ndarray, histogram: Histogram | None = None
) -> float:
    """The share of good documents among all that `histogram` counts, by default the `unlabelled` ones.

    Above a high enough score there are only good documents, so the two samples' shares there differ by the
    prior. A model that tells the samples apart gives a first estimate. The classifier for that estimate gives
    a steadier one, as documents that it finds surely good count as tied and no cut can chase noise among them.
    """

    def gradient(parameters: np.ndarray) -> np.ndarray:
        pull = _sigmoid(-positive @ parameters) @ positive / len(positive)
        return _sigmoid(unlabelled @ parameters) @ unlabelled / len(unlabelled) - pull

    histogram = histogram or partial(_matrix_histogram, unlabelled)
    ranking = _run_gradient_descent(gradient, np.zeros(positive.shape[1]))
    draft = minimize_risk(
        positive, unlabelled, _best_bin_estimate(positive, histogram, ranking, math.inf)
    )
    return _best_bin_estimate(
        positive,
        histogram,
        draft,
        math.log(_CONFIDENT_POSITIVE_THRESHOLD / (1 - _CONFIDENT_POSITIVE_THRESHOLD)),
    )


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, margins), _sigmoid(margins)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chance = _sigmoid(margins)
    return chance, chance * (1 - chance)


def minimize_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """The parameters that minimize the non-negative risk.

    While the estimated loss on bad documents is negative, a step undoes that instead of lowering the risk. The
    convex logistic loss finds the direction; the bounded sigmoid loss, which a slightly wrong prior misleads
    less, then settles the boundary. Both give the loss of a bad document at a margin, and its slope.
    """

    def gradient(loss: Callable, parameters: np.ndarray) -> np.ndarray:
        def mean_loss(rows: np.ndarray) -> np.ndarray:
            values, slopes = loss(rows @ parameters)
            return np.r_[values.sum(), slopes @ rows] / len(rows)

        on_good = prior * mean_loss(-positive)
        on_bad = mean_loss(unlabelled) - prior * mean_loss(positive)
        return (on_good + on_bad if on_bad[0] >= 0 else -on_bad)[1:]

    start = _run_gradient_descent(
        partial(gradient, _logistic_loss), np.zeros(positive.shape[1])
    )
    return _run_gradient_descent(partial(gradient, _sigmoid_loss), start)


def _extract_corpus_features(docs: DataFrame) -> DataFrame:
    """The `inputs`, ending in a constant 1, of every `doc_id`."""
    rows = docs.dropna(subset="doc_id").select(
        "doc_id", array_append(_scaled_features(col("text")), 1.0).alias("inputs")
    )
    return (
        materialize_parquet(rows).groupBy("doc_id").agg(F.min("inputs").alias("inputs"))
    )


def _sample_matrices(
    corpus: DataFrame, trusted: DataFrame, limit: int, seed: int
) -> list[np.ndarray]:
    """The inputs of at most `limit` trusted and as many unlabelled documents."""
    positive, unlabelled = (
        sample_ids(
            ids.select("doc_id").dropna().distinct(), limit, seed=seed + side
        ).withColumn("side", lit(side))
        for side, ids in enumerate((trusted, corpus))
    )
    sample = corpus.join(broadcast(positive.union(unlabelled)), "doc_id")
    rows = sorted(sample.select("side", "doc_id", "inputs").collect())
    return [
        np.array([row.inputs for row in rows if row.side == side]) for side in range(2)
    ]


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    max_examples: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Fit on the `docs` whose `doc_id` is in `trusted` as positives, and on all `docs` as unlabelled text.

    The weights are fitted on at most `max_examples` of each. The prior, unless given, is estimated from the scores
    of all `docs`. Only texts are inputs of a score. Null ids take no part, and a repeated id counts once. Without
    positives every score is 0.5.
    """
    corpus = _extract_corpus_features(docs)
    positive, unlabelled = _sample_matrices(corpus, trusted, max_examples, seed)
    if not len(positive):
        return QualityModel()
    prior = (
        estimate_prior(positive, unlabelled, partial(_corpus_histogram, corpus))
        if prior is None
        else prior
    )
    *weights, bias = minimize_risk(positive, unlabelled, prior).tolist()
    return QualityModel(tuple(weights), bias, prior)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """The rows of `docs`, repeats included and with all their columns, that score at least `threshold`."""
    return docs.filter(model.score(col("text")) >= threshold)
