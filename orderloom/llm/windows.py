"""Vectorized candidate generation and exact matching for fixed-length byte windows of text.

Texts are concatenated in one byte array, with their offsets in another. A window is identified by
the position of its first byte.
"""

from typing import NamedTuple

import numpy as np

from orderloom.llm.batches import concat_ranges

DIGIT_BYTES = 8

# Windows hashed per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    #: Whether the anchor repeats within the run, so the run may contain duplicate windows.
    recurs: np.ndarray


def split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> AnchorRuns:
    """Group windows into runs by anchor: the ``anchor_size``-byte substring with the lowest hash.

    The anchor depends only on a window's bytes, so equal windows have equal anchors, and adjacent
    windows usually share one (minimizers: Roberts et al., 2004).
    """
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    for pos in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        starts, *rest = _block_anchor_runs(
            data[pos : pos + _BLOCK_SIZE + window_size - 1], window_size, anchor_size
        )
        runs.append((starts + pos, *rest))
    run_starts, anchors, anchor_repeats = map(np.concatenate, zip(*runs))

    # Exclude windows that cross a text boundary.
    limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    split_points = np.sort(np.concatenate([run_starts, offsets, limits]))
    starts = split_points[:-1]
    counts = np.diff(split_points)
    text_ids = offsets[:-1].searchsorted(starts, "right") - 1
    is_valid = (counts > 0) & (starts < limits[text_ids])
    starts = starts[is_valid]
    counts = counts[is_valid]
    text_ids = text_ids[is_valid]
    run_ids = run_starts.searchsorted(starts, "right") - 1
    return AnchorRuns(
        text_ids,
        starts - offsets[text_ids],
        counts,
        anchors[run_ids],
        anchor_repeats[run_ids],
    )


def radix_sort(
    data: np.ndarray, suffixes: np.ndarray, bucket_starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of suffixes by their first ``depth`` bytes, most significant digit first.

    Returns the stably sorted suffixes and the n + 1 boundaries of the groups with equal prefixes.
    A digit is eight bytes, and each pass reorders only the groups that differ on its digit.
    """
    digits = _digit_view(data, ">u8").astype(np.uint64)
    suffixes = suffixes.copy()
    is_boundary = np.zeros(len(suffixes) + 1, bool)
    is_boundary[bucket_starts] = is_boundary[-1] = True
    for offset in range(0, depth, DIGIT_BYTES):
        digit = digits[min(offset, depth - DIGIT_BYTES) :].take(suffixes)
        mismatches = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_boundary[1:-1])
        if not len(mismatches):
            continue
        boundaries = np.flatnonzero(is_boundary)
        groups = boundaries.searchsorted(mismatches, "right") - 1
        groups = groups[_run_starts(groups)]
        sizes = boundaries[groups + 1] - boundaries[groups]
        indices = concat_ranges(boundaries[groups], sizes)
        sorted_indices = indices[np.lexsort((digit[indices], np.repeat(groups, sizes)))]
        suffixes[indices] = suffixes[sorted_indices]
        is_boundary[indices[_run_starts(digit[sorted_indices])]] = True
    return suffixes, np.flatnonzero(is_boundary)


def consecutive_runs(
    positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of consecutive runs among unordered positions below ``length``."""
    mask = np.zeros(length + 2, bool)
    mask[positions + 1] = True
    edges = np.flatnonzero(mask[1:] != mask[:-1])
    return edges[::2], edges[1::2]


def _block_anchor_runs(
    block: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    hashes = _digit_view(block, "<u8") * _ODD_MULTIPLIER
    span = DIGIT_BYTES
    while span < anchor_size:
        step = min(span, anchor_size - span)
        mixed = hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
        hashes = (mixed + hashes[step:]) * _ODD_MULTIPLIER
        span = span + step

    # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
    min_hashes = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span <= window_size - anchor_size:
        step = min(span, window_size - anchor_size + 1 - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    starts = _run_starts(min_hashes)
    anchors = hashes[min_hashes[starts] & _POSITION_MASK].view(np.int64)
    first_indices = _run_starts(anchors)
    return (
        starts[first_indices],
        anchors[first_indices],
        np.diff(first_indices, append=len(anchors)) > 1,
    )


def _digit_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the eight bytes starting at each position."""
    return np.ndarray(len(data) - DIGIT_BYTES + 1, dtype, data, strides=1)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
