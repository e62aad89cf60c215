"""Estimate a lexicon of toxic words and prefixes using log-odds with a Dirichlet prior.

The estimate follows Monroe, Colaresi and Quinn (2008). A term is either a whole word, marked by a
trailing space, or a prefix, which matches forms of a stem that are absent from the training data.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, array_distinct, concat, lit, substring

WORD = re.compile(r"\w+")

# Minimum count in toxic text and minimum log-odds ratio (natural log) for a term to be selected.
MIN_COUNT = 3
MIN_LOG_ODDS = 2.0

_SHORTEST_STEM, _LONGEST_STEM = 3, 12
# Dirichlet prior pseudocount per term, split between the classes in proportion to their size.
_PRIOR_COUNT = 4.0
# Minimum likelihood-ratio statistic, to filter out false positives from testing many terms.
_MIN_EVIDENCE = 16.0
_WEAKEST_DRIFT = -0.01


@dataclass(frozen=True)
class Lexicon:
    """The log-odds of toxic terms, and ``drift``, the negative score of all other words."""

    log_odds: dict[str, float]
    drift: float

    def gains(self, words: Sequence[str]) -> Iterator[tuple[int, float]]:
        """Yield the index and highest matching log-odds of each word that matches a toxic term."""
        prefixes = self._beginnings
        for idx in [
            i for i, w in enumerate(words) if w[:_SHORTEST_STEM].lower() in prefixes
        ]:
            word = words[idx].lower() + " "
            terms = [
                word,
                *(word[:n] for n in range(_SHORTEST_STEM, _LONGEST_STEM + 1)),
            ]
            if score := max(self.log_odds.get(term, 0.0) for term in terms):
                yield idx, score

    @cached_property
    def _beginnings(self) -> frozenset[str]:
        return frozenset(term[:_SHORTEST_STEM].rstrip() for term in self.log_odds)


def extract_terms(word: Column) -> Column:
    """Return the distinct terms of a lowercase word: the whole word and its prefixes."""
    word = concat(word, lit(" "))
    prefixes = [substring(word, 1, n) for n in range(_SHORTEST_STEM, _LONGEST_STEM + 1)]
    return array_distinct(array(word, *prefixes))


def estimate_lexicon(
    terms: Sequence[str], counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Estimate a lexicon from per-term (clean, toxic) ``counts`` and per-class word ``totals``.

    A prefix is scored without the extension that is most frequent in toxic text, so that one toxic
    word doesn't cause every word with the same prefix to be flagged.
    """
    if not len(terms) or not totals.all():
        return Lexicon({}, _WEAKEST_DRIFT)
    term_to_idx = {term: idx for idx, term in enumerate(terms)}
    extension_counts = np.zeros_like(counts)
    for term, term_counts in zip(terms, counts):
        prefix_idx = term_to_idx.get(term[:-1][:_LONGEST_STEM])
        if prefix_idx is not None and term_counts[1] > extension_counts[prefix_idx, 1]:
            extension_counts[prefix_idx] = term_counts
    counts = counts - extension_counts
    class_fractions = totals / totals.sum()

    prior = _PRIOR_COUNT * class_fractions
    odds = (counts + prior) / (totals - counts + prior)
    log_odds = np.log(odds[:, 1] / odds[:, 0])
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_fractions
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    is_toxic = (
        (counts[:, 1] >= MIN_COUNT)
        & (log_odds >= MIN_LOG_ODDS)
        & (g_statistic >= _MIN_EVIDENCE)
    )

    is_word = np.array([term.endswith(" ") for term in terms])
    background_rates = (totals - counts[is_toxic & is_word].sum(axis=0) + prior) / (
        totals + prior
    )
    drift = min(
        float(np.log(background_rates[1] / background_rates[0])), _WEAKEST_DRIFT
    )
    return Lexicon(
        {terms[idx]: float(log_odds[idx]) for idx in np.flatnonzero(is_toxic)}, drift
    )
