"""Split batches of text into words, stored as byte offsets to avoid a Python object per word."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chargelake.llm.arrays import counts_to_offsets, chunk_by_weight, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are tens of times larger than the input text.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts, stored in ``data`` as newline-terminated UTF-8.

    Text ``i`` starts at byte ``text_bounds[i]`` and at word ``bounds[i]``. Word ``j`` is
    ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split on runs of ``separators``, which must include newline. Null texts have no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        _, offsets, values = terminated.buffers()
        text_bounds = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(
            np.int64
        )
        data = np.frombuffer(values, np.uint8, text_bounds[-1])
        is_word_byte = np.ones(256, dtype=bool)
        is_word_byte[list(separators)] = False
        boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_bounds, np.searchsorted(starts, text_bounds), starts, ends
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans within each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of each n-gram of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning an index per word and the distinct words."""
        dict_array = slice_byte_ranges(
            self.data, self.starts, self.ends
        ).dictionary_encode()
        return dict_array.indices.to_numpy().astype(np.int64), dict_array.dictionary


def slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract sorted, non-overlapping byte ranges of ``data`` as a binary array."""
    offsets = np.append(np.column_stack((starts, ends)), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.binary(), 2 * len(starts), buffers)
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def hash_xxh3_128(values: pa.Array) -> np.ndarray:
    """Return the 128-bit XXH3 digest of each value as a row of two unsigned integers."""
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, byte_strings)), "<u8"
    ).reshape(-1, 2)


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, object]],
    added_ddl: str,
) -> DataFrame:
    """Replace the ``text`` column with the ``added_ddl`` columns, computed by ``batch_fn``.

    Rows are passed in chunks of about half a megabyte of text. A longer text gets its own chunk
    and is never split, so task memory scales with the longest text rather than the partition size.
    """
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for chunk_slice in chunk_by_weight(sizes + 1, _CHUNK_BYTES):
                chunk = batch[chunk_slice]
                columns = {
                    name: chunk[name] for name in passthrough_schema.names
                } | batch_fn(chunk)
                yield pa.record_batch({name: columns[name] for name in schema.names})

    return df.mapInArrow(process_partition, schema)
