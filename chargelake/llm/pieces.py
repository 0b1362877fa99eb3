"""SentencePiece encoding with seeded BPE-dropout, and lossless decoding back to text."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.agenda import BpeMerger
from chargelake.llm.arrays import (
    counts_to_offsets,
    chunk_by_weight,
    concat_ranges,
    splitmix64,
)
from chargelake.llm.vocabulary import NO_PIECE, Vocabulary
from chargelake.llm.words import map_text_batches

_CHARACTERS_AT_ONCE = 1 << 18
_SPLIT_SEARCH_WINDOW = 256
_TOKEN_BATCH_SIZE = 1 << 20


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each ``(doc_id, text)`` row as ``(doc_id, token_ids, lossless)``.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed,
    ``doc_id``, position and piece. Results therefore do not depend on partitioning or retries; use
    a different seed for each epoch. Without dropout, the token IDs match the model's standard
    encoding. ``lossless`` indicates whether they decode to the original text, and is false only
    when the input is not valid UTF-8.

    Null text produces null ``token_ids`` and empty text produces an empty array. Long texts are not
    truncated. A null ``doc_id`` is treated like any other key, and duplicate rows get identical
    token IDs.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    salted_df = docs_df.select(
        "doc_id", F.xxhash64(F.lit(seed), "doc_id").alias("salt"), "text"
    )
    encode = partial(_encode_and_verify, vocabulary, dropout)
    return map_text_batches(
        salted_df, encode, "token_ids array<int>, lossless boolean"
    ).drop("salt")


def decode_tokens(tokens_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, token_ids)`` row to ``(doc_id, text)``.

    Null ``token_ids`` produce null text. Control pieces, null elements and out-of-vocabulary IDs
    are skipped, and byte pieces that are not valid UTF-8 become replacement characters.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for rows in (
                batch[chunk]
                for chunk in chunk_by_weight(token_counts, _TOKEN_BATCH_SIZE)
            ):
                raw_texts = detokenize(vocabulary, rows["token_ids"]).to_pylist()
                texts = [
                    None if raw is None else raw.decode(errors="replace")
                    for raw in raw_texts
                ]
                yield rows.select(["doc_id"]).append_column(
                    "text", pa.array(texts, pa.string())
                )

    schema = tokens_df.select("doc_id", F.lit(None).cast("string").alias("text")).schema
    return tokens_df.select("doc_id", "token_ids").mapInArrow(decode_batches, schema)


def tokenize(
    vocabulary: Vocabulary, texts: pa.Array, salts: np.ndarray, dropout: float
) -> pa.Array:
    """Return the token IDs for each text, seeding dropout with one 64-bit salt per text."""
    segments, segment_salts, segment_counts = [], [], []
    for raw, salt in zip(texts.cast(pa.binary()).to_pylist(), salts.tolist()):
        text = " " + raw.decode(errors="replace") if raw else ""
        split_points = _find_split_points(vocabulary, text)
        segments += (text[start:end] for start, end in pairwise(split_points))
        segment_salts += ((salt + start) % 2**64 for start in split_points[:-1])
        segment_counts.append(len(split_points) - 1)

    encoded_chunks = (
        _merge(
            vocabulary,
            segments[chunk],
            np.array(segment_salts[chunk], np.uint64),
            dropout,
        )
        for chunk in chunk_by_weight(
            [len(segment) for segment in segments], _CHARACTERS_AT_ONCE
        )
    )
    token_ids, token_counts = map(np.concatenate, zip(*encoded_chunks))
    offsets = counts_to_offsets(token_counts)[counts_to_offsets(segment_counts)]
    return pa.ListArray.from_arrays(offsets, token_ids, mask=texts.is_null())


def detokenize(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    """Convert lists of token IDs to bytes, stripping the leading space added during encoding."""
    flat_ids = token_ids.flatten()
    in_vocab = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.spellings))
    )
    piece_bytes = vocabulary.spellings.take(
        pc.if_else(in_vocab, flat_ids, None)
    ).fill_null(b"")
    offsets = counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    piece_lists = pa.ListArray.from_arrays(
        offsets, piece_bytes, mask=token_ids.is_null()
    )
    decoded = pc.binary_join(piece_lists, b"")
    stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
    return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


def _encode_and_verify(
    vocabulary: Vocabulary, dropout: float, rows: pa.RecordBatch
) -> dict[str, pa.Array]:
    token_ids = tokenize(vocabulary, rows["text"], rows["salt"].to_numpy(), dropout)
    is_lossless = pc.equal(
        detokenize(vocabulary, token_ids), rows["text"].cast(pa.binary())
    )
    return {"token_ids": token_ids, "lossless": is_lossless.fill_null(True)}


def _find_split_points(vocabulary: Vocabulary, text: str) -> list[int]:
    """Return segment boundaries that no piece spans, so segments can be encoded independently."""
    split_points, pos = [0], _CHARACTERS_AT_ONCE
    while pos < len(text):
        symbols = vocabulary.symbols(text[pos - 1 : pos + _SPLIT_SEARCH_WINDOW])
        candidates = np.flatnonzero(
            vocabulary.neighbours.get(symbols[:-1], symbols[1:]) == NO_PIECE
        )
        if len(candidates):
            split_points.append(pos + int(candidates[0]))
        pos = (
            split_points[-1] + _CHARACTERS_AT_ONCE
            if len(candidates)
            else pos + _SPLIT_SEARCH_WINDOW
        )
    return [*split_points, len(text)]


def _merge(
    vocabulary: Vocabulary, segments: list[str], salts: np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to text segments and return the flat token IDs and per-segment counts."""
    # Append a one-character sentinel segment to mark the end; it is excluded from the result.
    joined = "".join([*segments, " "])
    lengths = np.array([*map(len, segments), 1])
    starts = counts_to_offsets(lengths[:-1])
    positions = concat_ranges(np.append(salts.view(np.int64), 0), lengths)
    merger = BpeMerger(
        vocabulary, vocabulary.symbols(joined), splitmix64(positions), dropout
    )
    merger.run(starts)

    # Index tokens by UTF-8 byte offset: a known piece is emitted at its first byte, while byte
    # fallback emits one token per byte.
    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    char_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)
    in_vocab = merger.symbols != NO_PIECE
    token_ids = vocabulary.byte_pieces[utf8_bytes]
    emit_mask = np.repeat(~in_vocab, np.diff(char_offsets, append=len(utf8_bytes)))
    piece_starts = np.flatnonzero(in_vocab & (merger.sizes > 0))
    token_ids[char_offsets[piece_starts]], emit_mask[char_offsets[piece_starts]] = (
        merger.symbols[piece_starts],
        True,
    )
    emit_indices = np.flatnonzero(emit_mask)
    offsets = np.searchsorted(emit_indices, char_offsets[starts])
    return token_ids[emit_indices[: offsets[-1]]], np.diff(offsets)
