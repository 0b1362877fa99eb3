"""Small numpy building blocks for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed one-to-one map of 64-bit integers: the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes begin, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + count)``, one range after another."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin, followed by the number of rows."""
    size = len(columns[0])
    edge = np.ones(size + 1, dtype=bool)
    edge[1:size] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(edge)


def isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ascending):
        return np.zeros(len(values), dtype=bool)
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``; a heavier item is a slice by itself."""
    bounds = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end
