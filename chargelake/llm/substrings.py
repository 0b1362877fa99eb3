"""Exact substring deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so the first occurrence of any
window contains a complete block. The job alternates between *bins* of documents and *shards* of the
hash space, each a few megabytes regardless of corpus size:

1. Each bin emits its fixed blocks as anchors and every rolling block of that length as a probe.
2. Each shard indexes its anchors, probes them, and sends the hits to the bins on both sides.
3. Each bin extends its hits left and right to all full windows that contain them.
4. Each shard groups the extensions by digest and marks the first occurrence as the source.
5. Each bin merges extensions that are contiguous in the source into maximal repeats and removes them.

Hits are never expanded into pairs, and a bin emits each hash at most twice, so even a passage shared
by a third of the corpus causes no skew. Messages are packed arrays, with four bytes per probe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.arrays import (
    counts_to_offsets,
    isin_sorted,
    concat_ranges,
    find_run_boundaries,
    splitmix64,
)
from chargelake.llm.words import Words, slice_byte_ranges, hash_xxh3_128

_MESSAGE_SCHEMA = "bin long, shard long, records binary"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " repeats array<struct<start: long, end: long, source_id: long, source_start: long>>"
)

# ``place`` is a word's position within its bin; ``start`` is its position within its document.
_SOURCE_DTYPE = [("place", "<u4"), ("doc_id", "<i8"), ("start", "<u4")]
_EXTENSION_DTYPE = [("digest", "<u8"), ("more_digest", "<u4"), *_SOURCE_DTYPE]
_LOCAL_REPEAT_DTYPE = [("place", "<u4"), ("first_place", "<u4")]


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = 20, bin_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from each ``(doc_id, text)`` row every word window that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts earlier in the same
    document. Windows are matched against the original input. Each output row has ``doc_id``, the
    remaining ``text``, ``n_words``, ``n_removed`` and ``repeats``: end-exclusive word ranges, each
    with the location of an earlier occurrence. Whitespace following a removed word is also removed.
    Word sequences are compared by digests of at least 96 bits.

    Null and empty texts are unchanged, and long texts are never truncated. Rows with the same id
    are ordered by text, so a duplicate row counts as a later occurrence. Rows with a null id cannot
    be ordered, so they are unchanged and never used as a source. ``bin_bytes`` only limits the work
    per task.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    n_bins = max(
        math.ceil(total_bytes / bin_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    search = _AnchorSearch(window_words, n_shards=n_bins)

    partition_hash = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    # All three passes over the bins reuse the same shuffle of the texts.
    bins = texts.withColumn("bin", F.pmod(partition_hash, F.lit(n_bins))).groupBy("bin")
    probes = bins.applyInArrow(lambda rows: search.send_probes(rows), _MESSAGE_SCHEMA)
    hits = probes.groupBy("shard").applyInArrow(_probe_anchors, _MESSAGE_SCHEMA)
    extensions = bins.cogroup(hits.groupBy("bin")).applyInArrow(
        lambda rows, bin_hits: search.extend_hits(rows, bin_hits), _MESSAGE_SCHEMA
    )
    sources = extensions.groupBy("shard").applyInArrow(
        _find_first_occurrences, _MESSAGE_SCHEMA
    )
    return bins.cogroup(sources.groupBy("bin")).applyInArrow(
        lambda rows, bin_sources: search.cut_repeats(rows, bin_sources), _RESULT_SCHEMA
    )


class _DocumentBin:
    """A bin's documents, sorted deterministically so word positions are stable across passes."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["bin"][0].as_py()
        self.words = Words.of(self.rows["text"].combine_chunks())
        counts = self.words.counts
        self.doc_ids = np.repeat(self.rows["doc_id"].fill_null(0).to_numpy(), counts)
        self.starts = np.arange(counts.sum()) - np.repeat(
            self.words.bounds[:-1], counts
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start positions of all ``length``-word windows in documents with an id."""
        positions = self.words.windows(length)
        has_id = np.repeat(self.rows["doc_id"].is_valid().to_numpy(), self.words.counts)
        return positions[has_id[positions]]

    def word_hashes(self) -> list[np.ndarray]:
        """Return two independent 64-bit hashes for each word."""
        codes, vocabulary = self.words.encoded()
        return [half[codes] for half in hash_xxh3_128(vocabulary).T]

    def repeated_windows(
        self, sources: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position of each repeated window, with the id and start of its source.

        The source is the previous occurrence in the same text, so a phrase repeated back to back
        merges into a single repeat. If there is none, it is the first occurrence in the corpus.
        """
        *_, remote_repeats = _unpack_messages(
            sources.filter(pc.greater_equal(sources["shard"], 0)), _SOURCE_DTYPE
        )
        *_, local_repeats = _unpack_messages(
            sources.filter(pc.less(sources["shard"], 0)), _LOCAL_REPEAT_DTYPE
        )
        local_pos = local_repeats["place"]
        first_pos = local_repeats["first_place"]
        text_indices = self.words.owners
        previous_pos = np.roll(local_pos, 1)
        run_starts = find_run_boundaries(first_pos)[:-1]
        previous_pos[run_starts] = first_pos[run_starts]
        in_same_text = text_indices[previous_pos] == text_indices[local_pos]
        positions = np.sort(
            np.concatenate((remote_repeats["place"], local_pos))
        ).astype(np.int64)

        def resolve_source(word_values: np.ndarray, field: str) -> np.ndarray:
            values = word_values.copy()
            values[remote_repeats["place"]] = remote_repeats[field]
            values[local_pos] = np.where(
                in_same_text, word_values[previous_pos], values[first_pos]
            )
            return values[positions]

        return (
            positions,
            resolve_source(self.doc_ids, "doc_id"),
            resolve_source(self.starts, "start"),
        )


@dataclass(frozen=True)
class _AnchorSearch:
    """The per-bin stages of the anchor search."""

    window_words: int
    n_shards: int

    @property
    def block_words(self) -> int:
        """The largest block size for which every window contains a full block at any alignment."""
        return (self.window_words + 1) // 2

    def send_probes(self, rows: pa.Table) -> pa.Table:
        """Emit the key of each rolling block, with the lowest bit set for anchors."""
        doc_bin = _DocumentBin(rows)
        positions, keys = self._block_keys(doc_bin, doc_bin.word_hashes()[0])
        keys = np.sort(keys | (doc_bin.starts[positions] % self.block_words == 0))
        keys = np.concatenate((keys[:2], keys[2:][keys[2:] != keys[:-2]]))
        return _pack_messages(doc_bin.number, keys >> 32, keys.astype("<u4"))

    def extend_hits(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit the bin's first occurrence of each distinct window that contains a hit.

        Later occurrences are emitted as local repeats that reference the first. They are routed
        back to the same bin through a negative shard number unique to that bin.
        """
        doc_bin = _DocumentBin(rows)
        hashes = doc_bin.word_hashes()
        block_positions, keys = self._block_keys(doc_bin, hashes[0])
        _, shards, hit_keys = _unpack_messages(hits, "<u4")
        is_hit = np.zeros(len(doc_bin.starts), dtype=bool)
        is_hit[block_positions] = isin_sorted(keys, np.sort(shards << 32 | hit_keys))
        cumulative_hits, positions = counts_to_offsets(is_hit), doc_bin.windows(
            self.window_words
        )
        positions = positions[
            cumulative_hits[positions + self.block_words] > cumulative_hits[positions]
        ]

        digest, extra_digest = (
            _rolling_hash(half, self.window_words)[positions] for half in hashes
        )
        order = np.lexsort((extra_digest, digest))
        digest, extra_digest, positions = (
            digest[order],
            extra_digest[order],
            positions[order],
        )
        runs = find_run_boundaries(digest, extra_digest)
        local_repeats = np.rec.fromarrays(
            [positions, np.repeat(positions[runs[:-1]], np.diff(runs))],
            _LOCAL_REPEAT_DTYPE,
        )
        first_idx = runs[np.argsort(positions[runs[:-1]])]
        first_pos = positions[first_idx]
        columns = [
            digest[first_idx],
            extra_digest[first_idx],
            first_pos,
            doc_bin.doc_ids[first_pos],
            doc_bin.starts[first_pos],
        ]
        messages = [
            _pack_messages(
                doc_bin.number,
                self._shard(extra_digest[first_idx]),
                np.rec.fromarrays(columns, _EXTENSION_DTYPE),
            ),
            _pack_messages(
                doc_bin.number, -1 - doc_bin.number, np.delete(local_repeats, first_idx)
            ),
        ]
        return pa.concat_tables(messages)

    def cut_repeats(self, rows: pa.Table, sources: pa.Table) -> pa.Table:
        """Return the bin's documents with repeated windows removed and listed in ``repeats``."""
        doc_bin = _DocumentBin(rows)
        words, (positions, source_id, source_start) = (
            doc_bin.words,
            doc_bin.repeated_windows(sources),
        )
        indices = np.arange(len(positions))
        runs = find_run_boundaries(
            words.owners[positions],
            positions - indices,
            source_id,
            source_start - indices,
        )
        first_pos = positions[runs[:-1]]
        last_pos = positions[runs[1:] - 1]
        fields = {
            "start": doc_bin.starts[first_pos],
            "end": doc_bin.starts[last_pos] + self.window_words,
            "source_id": source_id[runs[:-1]],
            "source_start": source_start[runs[:-1]],
        }
        repeats = pa.StructArray.from_arrays(list(fields.values()), list(fields))

        coverage_deltas = np.zeros(len(doc_bin.starts) + 1, dtype=np.int32)
        coverage_deltas[first_pos] += 1
        coverage_deltas[last_pos + self.window_words] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        result = {
            "doc_id": doc_bin.rows["doc_id"],
            "text": pc.if_else(
                doc_bin.rows["text"].is_valid(), _remove_words(words, is_removed), None
            ),
            "n_words": words.counts,
            "n_removed": words.per_text(is_removed),
            "repeats": pa.ListArray.from_arrays(
                np.searchsorted(first_pos, words.bounds), repeats
            ),
        }
        return pa.table(result)

    def _block_keys(
        self, doc_bin: _DocumentBin, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and key of each rolling block.

        From high to low, a key holds the shard number, 31 hash bits and a bit reserved for the
        anchor flag. Occasional hash collisions are harmless, as their extensions match no source.
        """
        positions = doc_bin.windows(self.block_words)
        hashes = _rolling_hash(word_hashes, self.block_words)[positions]
        return positions, self._shard(hashes) << 32 | hashes.view(np.int64) & 0xFFFFFFFE

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) * self.n_shards >> 32


def _probe_anchors(messages: pa.Table) -> pa.Table:
    """Return the keys that occur as an anchor and in at least one other position."""
    bins, shards, flagged_keys = _unpack_messages(messages, "<u4")
    keys = flagged_keys & np.uint32(0xFFFFFFFE)
    sorted_keys = np.sort(flagged_keys)
    matched_anchors = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1] | 1]
    is_hit = isin_sorted(keys, matched_anchors - 1)
    return _pack_messages(bins[is_hit], shards[is_hit], keys[is_hit])


def _find_first_occurrences(messages: pa.Table) -> pa.Table:
    """Map each duplicate extension to the location of the first occurrence of its digest."""
    if messages["shard"][0].as_py() < 0:
        return messages
    bins, shards, extensions = _unpack_messages(messages, _EXTENSION_DTYPE)
    order = np.lexsort(
        (extensions["doc_id"], extensions["more_digest"], extensions["digest"])
    )
    runs = find_run_boundaries(
        extensions["digest"][order], extensions["more_digest"][order]
    )
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(order[runs[:-1]], np.diff(runs))
    source = extensions.take(first_idx)
    source_records = np.rec.fromarrays(
        [extensions["place"], source["doc_id"], source["start"]], _SOURCE_DTYPE
    )
    is_duplicate = source["doc_id"] != extensions["doc_id"]
    return _pack_messages(
        bins[is_duplicate], shards[is_duplicate], source_records[is_duplicate]
    )


def _rolling_hash(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each ``length``-word window, weighting each position by a distinct odd multiplier."""
    weighted_sum = np.zeros(max(len(word_hashes) - length + 1, 0), dtype=np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(np.arange(1, length + 1)) | np.uint64(1)
    ):
        weighted_sum += word_hashes[offset : offset + len(weighted_sum)] * multiplier
    return splitmix64(weighted_sum)


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the texts without the flagged words and their trailing whitespace."""
    text_starts = words.text_bounds[:-1]
    text_ends = words.text_bounds[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[1:]
    removal_ends = np.minimum(next_word_starts, np.repeat(text_ends, words.counts))[
        is_removed
    ]
    starts = np.sort(np.concatenate((text_starts, removal_ends)))
    ends = np.sort(np.concatenate((words.starts[is_removed], text_ends)))
    parts = pa.ListArray.from_arrays(
        counts_to_offsets(words.per_text(is_removed) + 1),
        slice_byte_ranges(words.data, starts, ends),
    )
    return pc.binary_join(parts, b"").view(pa.string())


def _pack_messages(
    bins: np.ndarray | int, shards: np.ndarray | int, records: np.ndarray
) -> pa.Table:
    """Serialize records into one message per bin and shard, preserving their order."""
    bins, shards = (np.broadcast_to(ids, len(records)) for ids in (bins, shards))
    order = np.argsort((bins << 32) + shards, kind="stable")
    bins, shards, width = bins[order], shards[order], records.itemsize
    runs = find_run_boundaries(bins, shards)
    record_bytes = np.asarray(records.take(order)).view(np.uint8)
    data = np.empty_like(record_bytes)
    for byte_index, positions in _iter_byte_planes(runs, width):
        data[positions] = record_bytes[byte_index::width]
    packed = slice_byte_ranges(data, runs[:-1] * width, runs[1:] * width)
    return pa.table(
        {"bin": bins[runs[:-1]], "shard": shards[runs[:-1]], "records": packed}
    )


def _unpack_messages(
    messages: pa.Table, dtype: object
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize messages, returning the bin, shard and value of each record."""
    data = np.frombuffer(b"".join(messages["records"].to_numpy()), np.uint8)
    width = np.dtype(dtype).itemsize
    record_bytes = np.empty_like(data)
    counts = pc.binary_length(messages["records"]).to_numpy() // width
    for byte_index, positions in _iter_byte_planes(counts_to_offsets(counts), width):
        record_bytes[byte_index::width] = data[positions]
    bins, shards = (
        np.repeat(messages[name].to_numpy(), counts) for name in ("bin", "shard")
    )
    return bins, shards, record_bytes.view(dtype)


def _iter_byte_planes(
    offsets: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each byte index of a record with its positions in the packed messages.

    A message stores the first byte of every record, then every second byte, and so on. This makes
    the high bytes of ascending numbers contiguous, so they compress well in the shuffle.
    """
    counts = np.diff(offsets)
    positions = concat_ranges(offsets[:-1] * width, counts)
    stride = np.repeat(counts, counts)
    for byte_index in range(width):
        yield byte_index, positions
        positions = positions + stride
