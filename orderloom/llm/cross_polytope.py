"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash rotates a vector and returns the nearest vertex +-e_i. The rotation is three rounds of
random sign flips and a fast Hadamard transform. Each table concatenates several hashes into one
bucket code, and a vector is assigned to its own bucket and the next most likely ones.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_SMALLEST_WIDTH = 32
_BUCKETS_PER_VECTOR = 128
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class CrossPolytope:
    """An LSH family of ``tables`` tables, each with ``hashes`` hashes and ``probes`` buckets per vector."""

    hashes: int
    tables: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        dimensions: int,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> "CrossPolytope":
        """Choose enough hashes to keep random collisions rare and enough tables to reach ``recall``.

        The recall applies to pairs with a similarity of exactly ``cosine``; closer pairs are missed
        far less often. It is estimated on random pairs, since the rotations make the collision
        probability depend only on the angle.
        """
        num_buckets = num_vectors * _BUCKETS_PER_VECTOR
        single_table = cls(
            math.ceil(math.log(num_buckets, 2 * _padded_width(dimensions))),
            tables=1,
            seed=seed,
        )
        pairs = _sample_pairs_at_cosine(
            cosine, _padded_width(dimensions), np.random.default_rng(seed)
        )
        left_codes, right_codes = map(single_table.codes, pairs)
        collisions = (
            (left_codes[:, :, None] == right_codes[:, None, :]).any(axis=(1, 2)).sum()
        )
        miss_rate = 1 - max(collisions, 1) / (_TRIAL_PAIRS + 1)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket codes by table, most likely first. Tables share no codes."""
        count = len(vectors)
        width = _padded_width(vectors.shape[1])
        padded = np.zeros((width, count), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        shape = (self.tables, self.hashes, 3, width, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)

        table_codes = []
        for table, rotations in enumerate(signs):
            codes, costs = np.full((count, 1), table), np.zeros((count, 1), np.float32)
            for rotation in rotations:
                vertices, probe_costs = _nearest_vertices(
                    rotate(padded, rotation).T, self.probes
                )
                codes = (codes[:, :, None] * 2 * width + vertices[:, None, :]).reshape(
                    count, -1
                )
                costs = (costs[:, :, None] + probe_costs[:, None, :]).reshape(count, -1)
                best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
                codes, costs = (
                    np.take_along_axis(array, best_probes, axis=1)
                    for array in (codes, costs)
                )
            table_codes.append(codes)
        return np.hstack(table_codes)


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by applying sign flips and a Hadamard transform for each row of ``signs``.

    Angles are preserved, and all norms are scaled by the same factor.
    """
    width, count = columns.shape
    for flips in signs:
        columns, buffer = columns * flips, np.empty(columns.shape, columns.dtype)
        for level in range(width.bit_length() - 1):
            src, dst = (
                array.reshape(-1, 2, count << level) for array in (columns, buffer)
            )
            np.add(src[:, 0], src[:, 1], out=dst[:, 0])
            np.subtract(src[:, 0], src[:, 1], out=dst[:, 1])
            columns, buffer = buffer, columns
    return columns


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_vertices(
    rotated: np.ndarray, num_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest vertices and the squared shift needed to make each one the nearest."""
    rows = np.arange(len(rotated))
    magnitudes = np.abs(rotated, order="C")
    axes = np.empty((len(rotated), num_probes), np.int64)
    for rank in range(num_probes):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[rows, axes[:, rank]] = -1
    values = np.take_along_axis(rotated, axes, axis=1)
    return 2 * axes + (values < 0), (np.abs(values[:, :1]) - np.abs(values)) ** 2


def _sample_pairs_at_cosine(
    cosine: float, width: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    base, noise = (
        unit_vectors(rng.normal(size=(_TRIAL_PAIRS, width))) for _ in range(2)
    )
    orthogonal = unit_vectors(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def _padded_width(dimensions: int) -> int:
    return max(1 << (dimensions - 1).bit_length(), _SMALLEST_WIDTH)
