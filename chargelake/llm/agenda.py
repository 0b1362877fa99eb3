"""Priority-queue BPE merging with seeded BPE-dropout (Provilkov et al., 2020).

The queue holds every pair of adjacent symbols that forms a vocabulary piece, ordered by rank and
then by position. Each popped pair is merged and the resulting adjacent pairs are enqueued, unless a
hash of its key, position and piece drops the merge permanently.

A piece cannot span two characters that are never adjacent in the vocabulary, so a text splits into
short, independent segments. Short segments are vectorised, with their queues stored in one matrix;
the rare long segment falls back to a heap. Both paths produce the same pieces.
"""

import heapq

import numpy as np

from chargelake.llm.arrays import concat_ranges, splitmix64
from chargelake.llm.vocabulary import NO_PIECE, Vocabulary

_WIDTHS = (4, 8, 16, 64)
_COLUMN_BITS = 6
_EMPTY = np.iinfo(np.int32).max


class BpeMerger:
    """Applies BPE merges in place to a symbol sequence indexed by first-character position.

    ``symbols`` holds the piece ids and ``sizes`` the symbol lengths, which are zero at positions
    inside a symbol. ``salts`` holds a random 64-bit value per position, used to sample dropout.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self.symbols = symbols
        self.sizes = np.ones(len(symbols), dtype=np.int8)
        self._previous_sizes = np.ones(len(symbols) + 1, dtype=np.int8)
        self._vocabulary, self._salts = vocabulary, salts
        self._factors = splitmix64(np.arange(1, len(vocabulary.ranks) + 1)) | np.uint64(
            1
        )
        self._skip_below = int(dropout * 2**64)

    def run(self, text_starts: np.ndarray) -> None:
        """Apply merges to all segments. Merges never cross a text boundary."""
        left, right = self.symbols[:-1], self.symbols[1:]
        is_start = np.append(
            True, self._vocabulary.neighbours.get(left, right) == NO_PIECE
        )
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(self.symbols))
        candidates = np.append(self._vocabulary.merges.get(left, right), NO_PIECE)

        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            in_range = (lengths > prev_width) & (lengths <= width)
            self._run_in_step(starts[in_range], lengths[in_range], width, candidates)
        for start, length in zip(
            starts[lengths > _WIDTHS[-1]], lengths[lengths > _WIDTHS[-1]]
        ):
            self._run_heap(slice(start, start + length), candidates)

    def _run_in_step(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        width: int,
        candidates: np.ndarray,
    ) -> None:
        """Merge segments in lockstep, popping the best pair from every queue until all are empty.

        ``candidates`` holds, per position, the piece formed by merging that symbol with the next.
        """
        n = len(starts)
        queues = np.full((width, n), _EMPTY, dtype=np.int32)
        cells = queues.reshape(-1)
        priorities = np.append(self._vocabulary.ranks << _COLUMN_BITS, _EMPTY)

        def enqueue(
            segment: np.ndarray, positions: np.ndarray, pieces: np.ndarray
        ) -> None:
            column = positions - starts[segment]
            cells[column * n + segment] = priorities[pieces] | column
            candidates[positions] = pieces

        def enqueue_pairs(
            segment: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            pieces = self._vocabulary.merges.get(
                self.symbols[left], self.symbols[right]
            )
            enqueue(segment, left, pieces)

        pair_starts = concat_ranges(starts, lengths - 1)
        enqueue(
            np.repeat(np.arange(n), lengths - 1), pair_starts, candidates[pair_starts]
        )
        while len(segment := np.flatnonzero((heads := queues.min(axis=0)) != _EMPTY)):
            column = heads[segment].astype(np.int64) & (1 << _COLUMN_BITS) - 1
            cells[column * n + segment] = _EMPTY
            left = starts[segment] + column
            accepted = (
                self._salts[left] * self._factors[candidates[left]] >= self._skip_below
            )
            segment, column, left = segment[accepted], column[accepted], left[accepted]

            right = left + self.sizes[left]
            cells[(column + right - left) * n + segment] = _EMPTY
            size = self.sizes[left] + self.sizes[right]
            self.symbols[left], self.sizes[left], self.sizes[right] = (
                candidates[left],
                size,
                0,
            )
            self._previous_sizes[left + size] = size
            inner = np.flatnonzero(column > 0)
            enqueue_pairs(
                segment[inner], (left - self._previous_sizes[left])[inner], left[inner]
            )
            inner = np.flatnonzero(column + size < lengths[segment])
            enqueue_pairs(segment[inner], left[inner], (left + size)[inner])

    def _run_heap(self, segment: slice, candidates: np.ndarray) -> None:
        """Merge one segment using a heap, skipping entries made stale by earlier merges."""
        merges = self._vocabulary.merges
        ranks = self._vocabulary.ranks
        symbols = self.symbols[segment].tolist()
        salts = self._salts[segment].tolist()
        sizes = [1] * len(symbols) + [0]
        previous_sizes = [1] * (len(symbols) + 1)
        pieces = enumerate(candidates[segment][:-1].tolist())
        heap = [
            (int(ranks[piece]), pos, piece, 2)
            for pos, piece in pieces
            if piece != NO_PIECE
        ]
        heapq.heapify(heap)
        while heap:
            _, left, piece, size = heapq.heappop(heap)
            right = left + sizes[left]
            if right == left or not sizes[right] or sizes[left] + sizes[right] != size:
                continue
            if salts[left] * int(self._factors[piece]) % 2**64 < self._skip_below:
                continue
            symbols[left], sizes[left], sizes[right] = piece, size, 0
            previous_sizes[left + size] = size
            for a, b in ((left - previous_sizes[left], left), (left, left + size)):
                if a >= 0 and b < len(symbols):
                    piece = merges.get_one(symbols[a], symbols[b])
                    if piece != NO_PIECE:
                        heapq.heappush(
                            heap, (int(ranks[piece]), a, piece, sizes[a] + sizes[b])
                        )
        self.symbols[segment], self.sizes[segment] = symbols, sizes[:-1]
