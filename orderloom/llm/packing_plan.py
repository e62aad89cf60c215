"""Bin packing on a length histogram: exact fits first, then best-fit decreasing.

The plan lists which lengths share a sequence and how many sequences use each pattern. Planning cost
depends only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A sequence's ``contents`` as (length, count) pairs, and how many ``sequences`` share them."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly ``counts[length]`` pieces of each length up to the capacity.

    Gaps are filled with single pieces, then pairs, then triples. On small inputs, pairs can exhaust
    the short pieces and leave medium ones unmatched. The remainder is therefore packed with best
    fit after every stage, and a stage is discarded if it increases the number of sequences.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    exact_patterns = list(_fill_exactly(histogram, partners=0))
    plans = []
    for partners in (1, 2, 3):
        exact_patterns += _fill_exactly(histogram, partners)
        plans.append(exact_patterns + _best_fit_decreasing(histogram))
    return min(
        reversed(plans), key=lambda plan: sum(pattern.sequences for pattern in plan)
    )


class _SumIndex:
    """A lazily built index of length combinations, keyed by their sum."""

    def __init__(self, histogram: np.ndarray):
        self._stock = histogram
        self._lengths = np.flatnonzero(histogram)
        self._shorter_halves: dict[int, np.ndarray] = {}

    def complements(self, gap: int, partners: int) -> Iterator[tuple[int, ...]]:
        """Yield available combinations of ``partners`` lengths that sum to ``gap``.

        The most balanced combinations come first, to conserve short pieces.
        """
        if partners == 0:
            yield from [()] * (gap == 0)
        elif partners == 1:
            yield from [(gap,)] * bool(self._stock[gap])
        elif partners == 2:
            yield from (
                (shorter, gap - shorter) for shorter in self._pairs(gap).tolist()
            )
        else:
            for shortest in self._up_to(gap // partners).tolist():
                for others in self.complements(gap - shortest, partners - 1):
                    if not self._stock[shortest] or others[0] < shortest:
                        break
                    yield shortest, *others

    def _pairs(self, total: int) -> np.ndarray:
        shorter = self._shorter_halves.get(total)
        shorter = self._up_to(total // 2) if shorter is None else shorter
        if len(shorter):
            shorter = shorter[
                (self._stock[shorter] > 0) & (self._stock[total - shorter] > 0)
            ]
        self._shorter_halves[total] = shorter
        return shorter

    def _up_to(self, max_length: int) -> np.ndarray:
        lengths = self._lengths[: self._lengths.searchsorted(max_length, "right")][::-1]
        return lengths[self._stock[lengths] > 0]


def _fill_exactly(histogram: np.ndarray, partners: int) -> Iterator[Pattern]:
    """Greedily yield exact fits of one piece plus ``partners`` others, longest piece first.

    Packed pieces are subtracted from ``histogram`` in place.
    """
    index = _SumIndex(histogram)
    capacity = len(histogram) - 1
    for first_length in np.flatnonzero(histogram)[::-1].tolist():
        for others in (
            index.complements(capacity - first_length, partners)
            if histogram[first_length]
            else ()
        ):
            required = Counter((first_length, *others))
            if num_sequences := min(
                int(histogram[length]) // n for length, n in required.items()
            ):
                histogram[list(required)] -= [
                    num_sequences * n for n in required.values()
                ]
                yield Pattern(tuple(required.items()), num_sequences)
            if not histogram[first_length]:
                break


def _best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack with best-fit decreasing, filling all sequences with the same contents in one step."""
    capacity, bins = len(histogram) - 1, []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            bin_idx = bisect_left(bins, (length,))
            has_fit = bin_idx < len(bins)
            free_space, (contents, num_sequences) = (
                bins.pop(bin_idx) if has_fit else (capacity, ((), remaining))
            )
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    Pattern((*contents, (length, per_sequence)), num_used),
                ),
            )
            if has_fit and num_used < num_sequences:
                insort(bins, (free_space, Pattern(contents, num_sequences - num_used)))
            remaining -= num_used * per_sequence
    return [pattern for _, pattern in bins]
