"""Large clusters of near-duplicate vectors that can be linked without pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within the full threshold angle
of each other. All vectors that close to a centroid therefore form a clique, and their link counts
follow from its size. Centroids are fitted on a sample and affect only performance: a vector outside
every clique is compared with its candidates as usual.
"""

import math
from dataclasses import dataclass

import numpy as np

from chargelake.llm.buckets import NO_CLIQUE

_MIN_SAMPLED_ROWS = 16
_COMPARISON_BATCH_SIZE = 128
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Unit-length centroids, largest cluster first, and the cosine threshold for membership."""

    centres: np.ndarray
    member_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, min_cosine: float) -> "Crowds":
        """Fit a centroid to each group of at least 16 near-duplicates in a unit vector sample."""
        representatives = find_first_near_duplicate(sample, min_cosine)
        sizes = np.bincount(representatives)
        sums = np.zeros(sample.shape)
        np.add.at(sums, representatives, sample)
        top_sums = sums[
            np.argsort(-sizes, kind="stable")[: (sizes >= _MIN_SAMPLED_ROWS).sum()]
        ]
        centroids = top_sums / np.linalg.norm(top_sums, axis=1, keepdims=True)
        return cls(centroids, math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN)

    def cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's first centroid within threshold, or ``NO_CLIQUE``."""
        clique_ids = np.full(len(unit_vectors), NO_CLIQUE, dtype=np.int32)
        within_threshold = unit_vectors @ self.centres.T >= self.member_cosine
        if (is_member := within_threshold.any(axis=1)).any():
            clique_ids[is_member] = within_threshold[is_member].argmax(axis=1)
        return clique_ids


def find_first_near_duplicate(
    unit_vectors: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the index of each vector's first near-duplicate, which may be the vector itself."""
    representatives = np.arange(len(unit_vectors))
    for start in range(0, len(unit_vectors), _COMPARISON_BATCH_SIZE):
        end = start + _COMPARISON_BATCH_SIZE
        is_similar = unit_vectors[start:end] @ unit_vectors[:end].T >= min_cosine
        np.fill_diagonal(is_similar[:, start:], True)
        representatives[start:end] = is_similar.argmax(axis=1)
    return representatives
