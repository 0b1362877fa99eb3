"""Near-duplicate detection with SimHash and the pigeonring principle (Qin and Xiao, 2018).

Each fingerprint is split into ``m`` segments arranged in a ring. If two fingerprints differ in at
most ``t`` bits, there is a starting segment from which every chain of ``l`` consecutive segments
differs in at most ``l * t / m`` bits. The chain prefix whose distance threshold is zero or one is
used as an index key: 8 segments and 3 bits give 24 keys of 32 bits, which stay selective across
billions of texts. The rest of the chain prunes each bucket's candidate pairs before the full
Hamming distance is computed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.arrays import counts_to_offsets, concat_ranges
from chargelake.llm.buckets import compare_in_tiles, assign_tiles, pairs_in
from chargelake.llm.graph import LINK_SCHEMA, UnionFind, assign_component_ids
from chargelake.llm.tables import with_row_key, row_key
from chargelake.llm.words import Words, map_text_batches
from chargelake.sources.scratch import materialize


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate matching parameters. ``slice_rows`` only limits the work per task."""

    shingle_words: int = 3
    max_distance: int = 3
    n_segments: int = 8
    seed: int = 42
    slice_rows: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.n_segments <= 64:
            raise ValueError(
                "need shingle_words >= 1 and 0 <= max_distance < n_segments <= 64"
            )


def cluster_by_simhash(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    Shingles are ASCII-lowercased word n-grams and are not deduplicated. A text shorter than one
    shingle forms a single shingle, and long texts are never truncated. Null and empty texts have
    fingerprint zero and are matched like any other. ``component_id`` is the smallest id in the
    connected component. Duplicate rows get identical results. Rows with a null id are linked too,
    but never supply the component id.
    """
    fingerprints = _materialize_fingerprints(docs.select("doc_id", "text"), settings)
    clustered = assign_component_ids(
        fingerprints, find_near_duplicate_links(fingerprints, settings), "doc_id"
    )
    return clustered.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a content
    hash, and exact duplicates are reduced to one row.
    """
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), row_key(docs)).alias("rank")
    fingerprints = _materialize_fingerprints(docs.select(rank, "text"), settings)
    clustered = assign_component_ids(
        fingerprints, find_near_duplicate_links(fingerprints, settings), "rank"
    )
    canonical_keys = (
        clustered.where("rank = component_id").select("rank.key").distinct()
    )
    unique_docs = with_row_key(docs).dropDuplicates(["key"])
    return unique_docs.join(canonical_keys, "key", "left_semi").select("row.*")


def find_near_duplicate_links(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return materialized ``(node, parent)`` edges connecting near-duplicate ``node`` fingerprints.

    Identical fingerprints are indexed once. Each task reduces its matching pairs to a spanning
    forest, which preserves the connected components.
    """
    ring = PigeonringFilter(settings.n_segments, settings.max_distance)
    bucket_keys = [
        F.struct(
            F.lit(start).alias("start"),
            F.xxhash64(F.lit(key_index), F.col("node").bitwiseAND(mask)).alias(
                "bucket"
            ),
        )
        for key_index, (start, mask) in enumerate(ring.index_keys())
    ]
    index_entries = (
        fingerprints.select("node")
        .distinct()
        .select("node", F.inline(F.array(*bucket_keys)))
    )
    tiled = assign_tiles(index_entries, settings.slice_rows)
    return materialize(
        compare_in_tiles(tiled, partial(_link_candidates, ring), LINK_SCHEMA), "links"
    )


class PigeonringFilter:
    """Segment chains over a 64-bit fingerprint, with a Hamming distance threshold per chain."""

    def __init__(self, n_segments: int, max_distance: int):
        boundaries = [64 * i // n_segments for i in range(n_segments + 1)]
        segments = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        self.max_distance = max_distance
        self._budgets = [
            length * max_distance // n_segments for length in range(1, n_segments + 1)
        ]
        self._turns = [
            segments[start:] + segments[:start] for start in range(n_segments)
        ]
        self._chains = np.array(
            [list(accumulate(rotation)) for rotation in self._turns], np.uint64
        ).T

    def index_keys(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` index keys.

        Two fingerprints with a viable chain from ``start`` match on at least one of its masks.
        """
        keys = []
        for start, rotation in enumerate(self._turns):
            exact_segments, fuzzy_segments = (
                self._with_budget(rotation, budget) for budget in (0, 1)
            )
            for excluded_segment in fuzzy_segments or [0]:
                mask = np.uint64(
                    sum(exact_segments) + sum(fuzzy_segments) - excluded_segment
                )
                keys.append((start, int(mask.view(np.int64))))
        return keys

    def viable(self, xor_diffs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return indices of the pairs within every chain threshold, excluding the full ring's."""
        indices = np.arange(len(xor_diffs))
        for masks, budget, next_budget in zip(
            self._chains, self._budgets, self._budgets[1:]
        ):
            if next_budget > budget:
                distances = np.bitwise_count(
                    xor_diffs[indices] & masks[starts[indices]]
                )
                indices = indices[distances <= budget]
        return indices

    def _with_budget(self, rotation: Sequence[int], target_budget: int) -> list[int]:
        return [
            segment
            for segment, budget in zip(rotation, self._budgets)
            if budget == target_budget
        ]


def _link_candidates(ring: PigeonringFilter, rows: pa.RecordBatch) -> pa.RecordBatch:
    nodes = rows["node"].to_numpy()
    starts = rows["start"].to_numpy()
    union_find = UnionFind(nodes)
    for left, right in pairs_in(rows):
        xor_diffs = (nodes[left] ^ nodes[right]).view(np.uint64)
        candidates = ring.viable(xor_diffs, starts[left])
        matches = candidates[
            np.bitwise_count(xor_diffs[candidates]) <= ring.max_distance
        ]
        union_find.unite(left[matches], right[matches])
    return union_find.links()


def _materialize_fingerprints(texts: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprints = map_text_batches(
        texts, partial(_compute_fingerprints, settings), "node long"
    )
    return materialize(fingerprints, "fingerprints")


def _compute_fingerprints(
    settings: SimHashSettings, rows: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Compute the bitwise majority of each text's shingle hashes, using one histogram per byte."""
    hashes, n_shingles = _hash_shingles(
        Words.of(pc.ascii_lower(rows["text"])), settings
    )
    bin_offsets = np.repeat(np.arange(len(rows)) * 256, n_shingles)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(rows)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {"node": np.packbits(majority_bits, axis=1).view(np.int64).ravel()}


def _hash_shingles(
    words: Words, settings: SimHashSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    lengths = words.ends - words.starts + 1
    offsets = counts_to_offsets(lengths)
    normalized = words.data[concat_ranges(words.starts, lengths)]
    normalized[offsets[1:] - 1] = ord(" ")

    n_shingles = np.maximum(words.counts - settings.shingle_words + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingle_ends = np.minimum(
        shingle_starts + settings.shingle_words, np.repeat(words.bounds[1:], n_shingles)
    )
    text = normalized.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    seed = settings.seed
    byte_ranges = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    hashes = (hash_fn(text[start:end], seed) for start, end in byte_ranges)
    return np.fromiter(hashes, np.uint64, len(shingle_starts)), n_shingles
