"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, CVPR 2011)."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from chargelake.llm.crowds import find_first_near_duplicate

_ROTATION_BITS = 64
_SKETCH_BITS = 128
_ITERATIONS = 20
_MIN_FIT_ROWS = 2048
# Each rotation is fitted on its own subsample so they do not all converge to the same solution.
_FIT_ROWS_PER_DIMENSION = 32
_BUCKET_ROWS = 8
_TABLE_FACTORS = (1, 1.1, 1.25, 1.5, 2, 3, 5, 8)
_SUBSTRING_WIDTHS = (8, 28)
# Centring balances the bits but widens the angle between neighbours, so the shift is capped.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """A learned code, split into ``n_tables`` substrings of ``width`` bits for multi-index hashing.

    Neighbours are expected to match on at least one substring, and their sketches (the first 128
    bits of the code) to be within Hamming distance ``radius``.
    """

    centre: np.ndarray
    rotation: np.ndarray
    n_tables: int
    width: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_rows: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "Quantiser":
        """Fit a quantiser on a sample of unit vectors, sized for an index of ``n_rows`` vectors.

        Substring width grows with the row count to keep buckets small. The table count starts at
        what independent bits would need to reach ``recall`` on pairs at exactly ``min_cosine``, and
        increases while the measured recall on such pairs is below that. Near-duplicates are removed
        from the sample, and a small sample is padded with random unit vectors, so that neither
        biases the fit.
        """
        # Spawn a child generator so it is independent of any data generated with the same seed.
        (rng,) = np.random.default_rng(seed).spawn(1)
        sample = sample[
            find_first_near_duplicate(sample, min_cosine) == np.arange(len(sample))
        ]
        padding = rng.normal(
            size=(max(_MIN_FIT_ROWS - len(sample), 0), sample.shape[1])
        )
        points = np.vstack((sample, normalize_rows(padding)))
        centre = points.mean(axis=0)
        centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)

        neighbours = _sample_neighbours_at_cosine(points, min_cosine, rng)
        centred_cosines = np.vecdot(
            normalize_rows(points - centre), normalize_rows(neighbours - centre)
        )
        bit_flip_probs = np.arccos(np.clip(centred_cosines, -1, 1)) / np.pi
        expected_distance = _SKETCH_BITS * np.quantile(bit_flip_probs, 0.99)
        radius = math.ceil(expected_distance + 4 * math.sqrt(expected_distance))
        width = int(
            np.clip(
                math.ceil(math.log2(max(n_rows, 1) / _BUCKET_ROWS)), *_SUBSTRING_WIDTHS
            )
        )
        miss_probs = 1 - (1 - bit_flip_probs) ** width
        min_tables = next(n for n in count(1) if np.mean(miss_probs**n) <= 1 - recall)

        rotation = np.empty((len(centre), 0))
        for n_tables in (math.ceil(min_tables * factor) for factor in _TABLE_FACTORS):
            while rotation.shape[1] < max(n_tables * width, _SKETCH_BITS):
                subsample = rng.permutation(points)[
                    : _FIT_ROWS_PER_DIMENSION * len(centre)
                ]
                rotation = np.hstack(
                    (rotation, learn_rotation(subsample - centre, rng))
                )
            quantiser = cls(centre, rotation, n_tables, width, radius)
            if (quantiser.encode(points)[0] == quantiser.encode(neighbours)[0]).any(
                axis=1
            ).mean() >= recall:
                break
        return quantiser

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's substrings, and its sketch packed into two 64-bit integers."""
        bits = (unit_vectors - self.centre) @ self.rotation > 0
        table_bits = bits[:, : self.n_tables * self.width].reshape(
            -1, self.n_tables, self.width
        )
        substrings = table_bits @ (1 << np.arange(self.width, dtype=np.int32))
        return substrings, np.packbits(bits[:, :_SKETCH_BITS], axis=1).view(np.int64)


def learn_rotation(
    centred_points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation by alternating binarisation and Procrustes updates from a random start.

    Produces at most one bit per dimension, since additional bits would be redundant.
    """
    n_dims = centred_points.shape[1]
    rotation = _nearest_orthogonal(
        rng.normal(size=(n_dims, min(n_dims, _ROTATION_BITS)))
    )
    for _ in range(iterations):
        rotation = _nearest_orthogonal(
            centred_points.T @ np.sign(centred_points @ rotation)
        )
    return rotation


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows, avoiding overflow and underflow for extreme components."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def _sample_neighbours_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random neighbour of each unit vector at exactly the given cosine similarity."""
    noise = rng.normal(size=points.shape)
    orthogonal = normalize_rows(noise - np.vecdot(noise, points)[:, None] * points)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal
