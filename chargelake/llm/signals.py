"""Text quality signals, computed in a single pass over each document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chargelake.llm.words import WHITE_SPACE, Words, map_text_batches

_CONTINUATION_BYTES = range(0x80, 0xC0)
_BYTE_CLASSES = {
    "word_chars": [
        b for b in range(256) if b not in WHITE_SPACE and b not in _CONTINUATION_BYTES
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_digits": list(b"0123456789"),
    "n_exclamations": list(b"!"),
}
_WORD_CLASSES = {
    "n_plain_words": r"""^[("'«“‘¿¡]?\pL[\pL\pM'’-]*[)"'»”’]?[.,;:?!]?[)"'»”’]?$""",
    "n_short_words": r"^\p{Ll}{1,3}$",
    "n_capital_words": r"^\PL*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "n_sentence_ends": r"""[\pL\pN)"'»”’][.?!。？！][)"'»”’]?$""",
}
SIGNAL_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES,
    *_WORD_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``SIGNAL_COLUMNS`` computed over each full ``text``.

    All signals are zero for null or empty text. ``n_lines`` counts lines with at least one word,
    and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    in any trigram that occurs more than once.
    """
    schema = ", ".join(f"{name} long" for name in SIGNAL_COLUMNS)
    return map_text_batches(
        docs.select("doc_id", "text"), _compute_batch_signals, schema
    )


def _compute_batch_signals(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    words = Words.of(rows["text"])
    codes, vocabulary = words.encoded()
    bin_indices = (
        np.repeat(np.arange(len(rows)) * 256, np.diff(words.text_bounds)) + words.data
    )
    byte_counts = np.bincount(bin_indices, minlength=256 * len(rows)).reshape(-1, 256)

    signals = {
        name: byte_counts[:, byte_values].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    for name, pattern in _WORD_CLASSES.items():
        matches = pc.match_substring_regex(vocabulary.view(pa.string()), pattern)
        signals[name] = words.per_text(matches.to_numpy(zero_copy_only=False)[codes])
    signals["n_words"] = words.counts
    signals["n_repeat_words"] = words.per_text(
        _flag_repeated_trigrams(words, codes, len(vocabulary))
    )
    return signals | _count_lines(Words.of(rows["text"], separators=b"\n"), words)


def _flag_repeated_trigrams(
    words: Words, codes: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    starts = words.windows(3)
    bigram_keys = (
        words.owners[starts] * vocab_size + codes[starts]
    ) * vocab_size + codes[starts + 1]
    trigram_ids = _dictionary_encode(
        _dictionary_encode(bigram_keys) * vocab_size + codes[starts + 2]
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(codes), dtype=bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask


def _count_lines(lines: Words, words: Words) -> dict[str, np.ndarray]:
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    codes, distinct_lines = lines.encoded()
    is_duplicate = np.ones(len(codes), dtype=bool)
    is_duplicate[
        np.unique(lines.owners * len(distinct_lines) + codes, return_index=True)[1]
    ] = False
    return {
        "n_lines": lines.per_text(has_words),
        "n_dup_lines": lines.per_text(has_words & is_duplicate),
    }


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
