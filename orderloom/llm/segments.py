"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Assumed label error rate, which keeps a single mislabelled example from skewing the calibration.
_LABEL_NOISE = 0.01


class Segment(NamedTuple):
    """A half-open range of items, ``[start, end)``, and the sum of their scores."""

    start: int
    end: int
    score: float


def maximal_segments(
    positive_scores: Iterable[tuple[int, float]], drift: float
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``positive_scores`` holds the (index, score) pairs of items that score above zero, in ascending
    index order. Every other item scores ``drift``, which is negative.
    """
    # Each candidate holds its start, its end, the cumulative score before and after it, and the
    # index of the nearest earlier candidate that starts at a lower cumulative score. Following
    # these back pointers keeps the search linear.
    candidates, total, end = [], 0.0, 0
    for start, score in positive_scores:
        low = total + (start - end) * drift
        total, end = low + score, start + 1
        prev_idx = len(candidates) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = candidates[prev_idx]
            if prev_low < low:
                if prev_high >= total:
                    break
                start, low = prev_start, prev_low
                del candidates[prev_idx:]
            prev_idx = back_pointer
        candidates.append((start, end, low, total, prev_idx))
    return [Segment(start, end, high - low) for start, end, low, high, _ in candidates]


class ExtremeValueLaw(NamedTuple):
    """Null distribution of segment scores (Karlin and Altschul, 1990).

    In n background items, the expected number of segments scoring at least s is
    ``K * n * exp(-rate * s)``.
    """

    rate: float = 1.0
    log_k: float = -4.0

    def p_value(self, score: float, n_items: int) -> float:
        """Return the probability that a segment reaches ``score`` in ``n_items`` background items."""
        return -math.expm1(-n_items * math.exp(self.log_k - self.rate * score))

    @classmethod
    def fitted(
        cls,
        scores: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray | int = 1,
    ) -> "ExtremeValueLaw":
        """Fit the parameters so that one minus the top segment's p-value best predicts the labels.

        ``counts`` is the frequency of each (top score, sequence length, label) observation. Uses a
        grid search with a weak prior centered on the theoretical values for log-odds scores.
        """
        defaults, log_lengths = cls(), np.log(lengths)
        log_ks = defaults.log_k + np.arange(-10, 30, 0.5)

        def fit_log_k(rate: float) -> tuple[float, float, float]:
            prob = np.exp(-np.exp(log_ks[:, None] + log_lengths - rate * scores))
            likelihood = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * np.where(
                labels, prob, 1 - prob
            )
            log_prior = (
                -(
                    math.log(rate / defaults.rate) ** 2
                    + ((log_ks - defaults.log_k) / 6) ** 2
                )
                / 2
            )
            log_posterior = (np.log(likelihood) * counts).sum(axis=1) + log_prior
            return log_posterior.max(), rate, float(log_ks[log_posterior.argmax()])

        return cls(*max(map(fit_log_k, np.geomspace(0.5, 8, 17).tolist()))[1:])
