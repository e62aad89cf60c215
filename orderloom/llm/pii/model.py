"""Train a PII classifier from labeler votes alone (Ratner et al., 2016).

Spark counts all candidates in the corpus by kind, votes and shape features. Fitting needs only these
counts, and the number of groups is bounded by the kinds, labelers and shapes regardless of corpus
size. Expectation-maximisation then estimates each labeler's accuracy, and a logistic regression is
trained on the resulting soft labels.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, concat, exp, explode, lit, zip_with

from orderloom.llm.columns import null_to_empty
from orderloom.llm.pii import labelers, matching
from orderloom.llm.pii.kinds import AMBIGUOUS_KINDS
from orderloom.llm.pii.labelers import LABELERS, SHAPE_PATTERNS

# Strength of a labeler's prior accuracy, as a pseudo-count of votes.
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.55, 0.995)
# Sample weight for augmented examples in which one labeler family is masked.
_DROPOUT_SAMPLE_WEIGHT = 0.05
_RIDGE = 0.05
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and the weights of the classifier trained from them."""

    accuracies: dict[str, float]
    kind_weights: list[float]
    #: Vote weights followed by shape feature weights.
    feature_weights: list[float]

    def confidence(self, match: Column) -> Column:
        """Return the probability that a candidate is PII."""
        features = concat(labelers.labeler_votes(match), labelers.shape_features(match))
        terms = zip_with(
            features, lit(self.feature_weights), lambda x, weight: x * weight
        )
        intercept = lit(self.kind_weights)[match["kind"]]
        return 1 / (1 + exp(-aggregate(terms, intercept, lambda acc, term: acc + term)))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on all candidates in the ``text`` column, in one pass.

    If there are no candidates, the classifier falls back to the labelers' prior accuracies.
    """
    match = col("match")
    candidate_counts = (
        docs.select(explode(matching.candidates(null_to_empty("text"))).alias("match"))
        .select(
            match["kind"], labelers.labeler_votes(match), labelers.shape_features(match)
        )
        .toDF("kind", "votes", "shapes")
        .groupBy("kind", "votes", "shapes")
        .count()
    )
    rows = sorted(candidate_counts.collect())
    votes = np.array([row["votes"] for row in rows], float).reshape(-1, len(LABELERS))
    shapes = np.array([row["shapes"] for row in rows], float).reshape(
        -1, len(SHAPE_PATTERNS)
    )
    kinds = np.eye(len(AMBIGUOUS_KINDS))[[row["kind"] for row in rows]]
    counts = np.array([row["count"] for row in rows], float)

    priors = np.array([labeler.prior_accuracy for labeler in LABELERS])
    accuracies = estimate_accuracies(votes, counts, priors)
    weights = _fit_logistic_regression(
        kinds, votes, shapes, counts, _logit(accuracies)
    ).tolist()
    accuracy_by_name = {
        labeler.name: float(accuracy) for labeler, accuracy in zip(LABELERS, accuracies)
    }
    return SpanClassifier(
        accuracy_by_name,
        weights[: len(AMBIGUOUS_KINDS)],
        weights[len(AMBIGUOUS_KINDS) :],
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy with EM, weighting the rows of ``votes`` by ``counts``.

    Assumes independent labeler errors and a uniform class prior.
    """
    accuracies = priors
    num_votes = counts @ np.abs(votes)
    for _ in range(_MAX_STEPS):
        pii_probs = _sigmoid(votes @ _logit(accuracies))[:, None]
        num_correct = counts @ ((votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs))
        updated = (
            (num_correct + _PRIOR_VOTES * priors) / (num_votes + _PRIOR_VOTES)
        ).clip(*_ACCURACY_RANGE)
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            break
        accuracies = updated
    return accuracies


def _fit_logistic_regression(
    kinds: np.ndarray,
    votes: np.ndarray,
    shapes: np.ndarray,
    counts: np.ndarray,
    accuracy_logits: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to the soft labels using Newton's method with step halving.

    Each example is repeated once per labeler family with that family masked. The classifier thus
    learns which kinds and shapes predict a label, and can score spans whose usual labelers abstain.
    """
    families = np.array([labeler.family for labeler in LABELERS])
    views = [votes, *(votes * (families != family) for family in np.unique(families))]
    features = np.vstack([np.hstack([kinds, view, shapes]) for view in views])
    labels = np.tile(_sigmoid(votes @ accuracy_logits), len(views))
    sample_weights = np.concatenate(
        [counts, *[counts * _DROPOUT_SAMPLE_WEIGHT] * (len(views) - 1)]
    )
    prior = np.concatenate(
        [np.zeros(kinds.shape[1]), accuracy_logits, np.zeros(shapes.shape[1])]
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = _RIDGE / 2 * np.sum((weights - prior) ** 2)
        return sample_weights @ (np.logaddexp(0, logits) - labels * logits) + penalty

    weights = prior
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + _RIDGE * (
            weights - prior
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            break
        weights = weights - step
    return weights


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
