"""A convolutional text classifier in NumPy (Kim, 2014) over hashed word embeddings.

A word's vector is the sum of several embedding table rows, selected by hashing the word and its
prefixes. Related word forms therefore share rows, and a single hash collision has little effect.
Filters of several widths are convolved over the vectors, max-pooled over the whole text, and fed to
a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargelake.llm.arrays import (
    counts_to_offsets,
    chunk_by_weight,
    concat_ranges,
    splitmix64,
)
from chargelake.llm.words import Words, hash_xxh3_128

_STEM_LENGTHS = (4, 5, 6, 7)
ROWS_PER_WORD = 2 + len(_STEM_LENGTHS)

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Non-ASCII punctuation, symbols and emoji.
_UNICODE_SEPARATOR_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)
_WORD_BATCH_SIZE = 1 << 16
_TRAIN_BATCH_SIZE = 32
_ATTRIBUTION_PASSES = 3
_ATTRIBUTION_SMOOTHING = 5


@dataclass(frozen=True)
class ConvNetSettings:
    """Network architecture and training hyperparameters."""

    table_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 2
    min_steps: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class HashedTexts:
    """Dictionary-encoded texts: concatenated word ``codes`` and the word ``counts`` per text.

    ``rows[code]`` holds the embedding table rows that are summed to form a word's vector.
    """

    codes: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table_bits: int) -> "HashedTexts":
        """Tokenise valid UTF-8 texts into lower-case alphanumeric words and hash them."""
        cleaned = pc.replace_substring_regex(texts, _UNICODE_SEPARATOR_PATTERN, " ")
        words = Words.of(cleaned, _ASCII_SEPARATORS)
        codes, vocab = words.encoded()
        vocab = pc.utf8_lower(vocab.view(pa.string()))
        hashes = list(hash_xxh3_128(vocab).T)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(vocab, 0, length).dictionary_encode()
            hashes.append(
                splitmix64(hash_xxh3_128(stems.dictionary)[:, 0] + length)[
                    stems.indices
                ]
            )
        rows = np.column_stack(hashes) >> np.uint64(64 - table_bits)
        return cls(codes.astype(np.int32), words.counts, rows.astype(np.int32))

    @classmethod
    def joined(cls, parts: Sequence["HashedTexts"]) -> "HashedTexts":
        """Concatenate the texts of one or more parts, in order."""
        offsets = counts_to_offsets([len(part.rows) for part in parts]).tolist()
        return cls(
            np.concatenate(
                [part.codes + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.counts for part in parts]),
            np.concatenate([part.rows for part in parts]),
        )

    def take(self, indices: np.ndarray) -> "HashedTexts":
        """Select texts by index, keeping only the table rows of the words they contain."""
        positions = concat_ranges(
            counts_to_offsets(self.counts)[indices], self.counts[indices]
        )
        encoded = pa.array(self.codes[positions]).dictionary_encode()
        rows = self.rows[encoded.dictionary.to_numpy()]
        return HashedTexts(encoded.indices.to_numpy(), self.counts[indices], rows)


class ConvNet:
    """The network's weights and its forward and backward passes."""

    def __init__(self, settings: ConvNetSettings, weights: dict[str, np.ndarray]):
        self.settings, self.weights = settings, weights
        self._span = max(settings.widths)

    @classmethod
    def train(
        cls, texts: HashedTexts, labels: np.ndarray, settings: ConvNetSettings
    ) -> "ConvNet":
        """Minimise the log loss with Adam on the dense layers and Adagrad on the embeddings."""
        rng = np.random.default_rng(settings.seed)
        model = cls(settings, _init_weights(texts, labels, settings, rng))
        if labels.all() or not labels.any():
            model.weights["readout"][:] = 0
            model.weights["intercept"][:] = np.log(
                (labels.sum() + 0.1) / ((1 - labels).sum() + 0.9)
            )
            return model

        n_batches = -(-len(labels) // _TRAIN_BATCH_SIZE)
        epochs = max(settings.epochs, -(-settings.min_steps // n_batches))
        optimiser = _Optimiser(
            model.weights, settings.learning_rate, epochs * n_batches
        )
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                optimiser.step(*model.gradients(texts.take(batch), labels[batch]))
        return model

    def scores(self, texts: HashedTexts) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self._probabilities(self._pool(*self._lay_out(texts))[0])

    def gradients(
        self, texts: HashedTexts, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the summed log loss and the sparse table gradient's row indices.

        Max pooling backpropagates only through the window with each filter's highest response.
        """
        vectors, sequence, starts, text_ids = self._lay_out(texts)
        pooled, positions = self._pool(vectors, sequence, starts, text_ids, locate=True)
        errors = self._probabilities(pooled) - labels
        activations = np.maximum(pooled + self.weights["biases"], 0)
        grad_pooled = errors[:, None] * self.weights["readout"] * (activations > 0)

        codes = sequence[positions[:, :, None] + np.arange(self._span)]
        grad_words = grad_pooled[:, :, None, None] * self.weights["filters"]
        is_word = codes < len(texts.rows)
        rows, inverse = np.unique(texts.rows[codes[is_word]], return_inverse=True)
        grad_table = np.zeros((len(rows), self.settings.dimensions))
        np.add.at(
            grad_table, inverse.reshape(-1, ROWS_PER_WORD), grad_words[is_word][:, None]
        )
        gradients = {
            "table": grad_table,
            "filters": np.einsum("tf,tfwd->fwd", grad_pooled, vectors[codes])
            * _build_filter_masks(self.settings),
            "biases": grad_pooled.sum(axis=0),
            "readout": errors @ activations,
            "intercept": errors.sum(keepdims=True),
        }
        return gradients, rows

    def _lay_out(self, texts: HashedTexts) -> tuple[np.ndarray, ...]:
        """Return word vectors, the padded code sequence, and each window's start and text index.

        Each text is padded with a full window of zero vectors, so even an empty text has a window.
        """
        table = self.weights["table"]
        vectors = np.zeros((len(texts.rows) + 1, table.shape[1]), table.dtype)
        for rows in texts.rows.T:
            vectors[:-1] += table.take(rows, axis=0)
        offsets = counts_to_offsets(texts.counts + self._span)
        sequence = np.full(offsets[-1], len(texts.rows))
        sequence[concat_ranges(offsets[:-1], texts.counts)] = texts.codes
        text_ids = np.repeat(np.arange(len(texts.counts)), texts.counts + 1)
        return (
            vectors,
            sequence,
            concat_ranges(offsets[:-1], texts.counts + 1),
            text_ids,
        )

    def _pool(
        self,
        vectors: np.ndarray,
        sequence: np.ndarray,
        starts: np.ndarray,
        text_ids: np.ndarray,
        locate: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum per text and, if ``locate``, its position in the sequence."""
        filters = self.weights["filters"].reshape(len(self.weights["filters"]), -1)
        pooled = np.full((text_ids[-1] + 1, len(filters)), -np.inf)
        positions = np.zeros(pooled.shape, dtype=np.int64)
        for offset in range(0, len(starts), _WORD_BATCH_SIZE):
            batch_starts, ids = (
                values[offset : offset + _WORD_BATCH_SIZE]
                for values in (starts, text_ids)
            )
            windows = vectors.take(
                sequence[batch_starts[:, None] + np.arange(self._span)], axis=0
            )
            responses = filters @ windows.reshape(len(batch_starts), -1).T
            bounds = np.flatnonzero(np.diff(ids, prepend=-1))
            batch_max = np.maximum.reduceat(responses, bounds, axis=1).T
            if locate:
                parts = np.split(responses, bounds[1:], axis=1)
                argmax = batch_starts[
                    bounds[:, None] + [part.argmax(axis=1) for part in parts]
                ]
                positions[ids[bounds]] = np.where(
                    batch_max > pooled[ids[bounds]], argmax, positions[ids[bounds]]
                )
            pooled[ids[bounds]] = np.maximum(pooled[ids[bounds]], batch_max)
        return pooled, positions

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        activations = np.maximum(pooled + self.weights["biases"], 0)
        logits = activations @ self.weights["readout"] + self.weights["intercept"]
        return (1 + np.tanh(logits / 2)) / 2


class _Optimiser:
    """Updates weights in place, decaying the learning rate linearly to zero over ``n_steps``."""

    def __init__(
        self, weights: dict[str, np.ndarray], learning_rate: float, n_steps: int
    ):
        self._weights = weights
        self._rate = learning_rate
        self._n_steps = n_steps
        self._done = 0
        self._moments = {name: [0.0, 0.0] for name in weights if name != "table"}
        self._row_squares = np.ones(len(weights["table"]), dtype=np.float32)

    def step(self, gradients: dict[str, np.ndarray], rows: np.ndarray) -> None:
        learning_rate = self._rate * (1 - self._done / self._n_steps)
        self._done += 1
        for name, moments in self._moments.items():
            moments[0] = 0.9 * moments[0] + 0.1 * gradients[name]
            moments[1] = 0.99 * moments[1] + 0.01 * gradients[name] ** 2
            m_hat = moments[0] / (1 - 0.9**self._done)
            v_hat = moments[1] / (1 - 0.99**self._done)
            self._weights[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 0.1)
        self._row_squares[rows] += (gradients["table"] ** 2).sum(axis=1)
        scale = learning_rate / np.sqrt(self._row_squares[rows])
        self._weights["table"][rows] -= scale[:, None] * gradients["table"]


def _build_filter_masks(settings: ConvNetSettings) -> np.ndarray:
    """Return a mask of the window positions that each filter covers."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    return (np.arange(max(settings.widths)) < widths[:, None])[:, :, None]


def _init_weights(
    texts: HashedTexts,
    labels: np.ndarray,
    settings: ConvNetSettings,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Initialise small random weights, with each row's label attribution in embedding dimension 0.

    Max pooling trains only one window per text and filter, so a purely random initialisation is
    very slow to find the one predictive word in a long text. Half the filters are initialised to
    read the attribution dimension.
    """
    masks = _build_filter_masks(settings)
    table = rng.standard_normal(
        (1 << settings.table_bits, settings.dimensions), np.float32
    )
    seen = np.zeros((len(table), 1), dtype=np.float32)
    for chunk in np.array_split(texts.rows, len(texts.rows) // _WORD_BATCH_SIZE + 1):
        seen[chunk] = 1
    table *= 0.01 * seen
    table[:, 0] = _estimate_label_attribution(texts, labels, len(table))
    filters = rng.normal(0, 0.1, (*masks.shape[:2], settings.dimensions)) * masks
    filters[::2, 0, 0] = 1
    readout = rng.normal(0, 0.1, len(filters))
    readout[::2] = 8 / len(filters)
    return {
        "table": table,
        "filters": filters.astype(np.float32),
        "biases": np.zeros(len(filters)),
        "readout": readout,
        "intercept": np.array([-4.0]),
    }


def _estimate_label_attribution(
    texts: HashedTexts, labels: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return, for each table row, the smoothed rate of label 1 among the texts that contain it.

    A text is down-weighted for a row when another of its rows explains the label better, and a
    single text is never sufficient, so rare words that merely co-occur get no attribution.
    """
    doc_freq, positive_pairs = np.zeros(n_rows), []
    for chunk in chunk_by_weight(texts.counts, _WORD_BATCH_SIZE):
        batch = texts.take(np.arange(chunk.start, chunk.stop))
        word_text_ids = np.repeat(np.arange(chunk.start, chunk.stop), batch.counts)
        text_ids, row_ids = np.divmod(
            np.unique(word_text_ids[:, None] * n_rows + batch.rows[batch.codes]), n_rows
        )
        np.add.at(doc_freq, row_ids, 1)
        positive_pairs.append(
            (text_ids[labels[text_ids] == 1], row_ids[labels[text_ids] == 1])
        )
    if not positive_pairs:
        return doc_freq
    text_ids, row_ids = map(np.concatenate, zip(*positive_pairs))
    pair_weights = np.ones(len(row_ids))
    for _ in range(_ATTRIBUTION_PASSES):
        rates = np.maximum(np.bincount(row_ids, pair_weights, n_rows) - 1, 0) / (
            doc_freq + _ATTRIBUTION_SMOOTHING
        )
        max_rates = np.full(len(labels), 1e-9)
        np.maximum.at(max_rates, text_ids, rates[row_ids])
        pair_weights = rates[row_ids] / max_rates[text_ids]
    return rates
