"""A SentencePiece BPE model represented as lookup tables that can be serialised to executors."""

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
NO_PIECE = -1

_SPACE_MARKER = "▁"
# A model that leaves this text unchanged neither normalises characters nor trims whitespace.
_NORMALIZATION_PROBE = " Ａ  ﬁ\t"


@dataclass(frozen=True)
class PairTable:
    """A mapping from piece id pairs to integers that supports vectorised lookups."""

    keys: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, pairs: dict[tuple[int, int], int]) -> "PairTable":
        """Build a table from a dictionary."""
        keys = pd.Index([left << 32 | right for left, right in pairs], dtype=np.int64)
        return cls(keys, np.array([*pairs.values(), NO_PIECE]))

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``NO_PIECE`` where the pair is missing."""
        return self.values[self.keys.get_indexer(left << 32 | right)]

    def get_one(self, left: int, right: int) -> int:
        """Return the value for a single pair, or ``NO_PIECE`` if it is missing."""
        key = left << 32 | right
        return (
            int(self.values[self.keys.get_loc(key)]) if key in self.keys else NO_PIECE
        )


@dataclass(frozen=True)
class Vocabulary:
    """The lookup tables needed to encode and decode text with a model.

    ``spellings`` holds each piece's bytes, ``ranks`` its merge priority and ``merges`` the result
    of merging two pieces. ``neighbours`` holds the character pairs that are adjacent in some piece.
    ``characters`` maps code points to piece ids, and ``byte_pieces`` provides the byte fallback
    for all other characters.
    """

    spellings: pa.Array
    ranks: np.ndarray
    merges: PairTable
    neighbours: PairTable
    characters: np.ndarray
    byte_pieces: np.ndarray

    @classmethod
    def load(cls, model_path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        The model must support lossless encoding: byte fallback and no normalisation. Its space
        marker is replaced with a real space on load, so that a literal marker in the input text
        is encoded as bytes and survives the round trip.
        """
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        preserves_text = model.normalize(
            _NORMALIZATION_PROBE
        ) == f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARKER)
        if not (preserves_text and all(map(model.is_byte, byte_pieces))):
            raise ValueError(f"{path} normalises text or lacks byte fallback")

        piece_ids = range(model.vocab_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_pieces)
        }

        merges, neighbours = {}, {}
        for piece, piece_id in piece_to_id.items():
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    merges[piece_to_id[piece[:split]], piece_to_id[piece[split:]]] = (
                        piece_id
                    )
                    neighbours[
                        piece_to_id.get(piece[split - 1], 0),
                        piece_to_id.get(piece[split], 0),
                    ] = 1

        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        characters = np.full(max(code_point_to_id) + 2, NO_PIECE)
        characters[list(code_point_to_id)] = list(code_point_to_id.values())
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids], pa.binary()
            ),
            ranks=np.unique(
                [-model.get_score(i) for i in piece_ids], return_inverse=True
            )[1],
            merges=PairTable.of(merges),
            neighbours=PairTable.of(neighbours),
            characters=characters,
            byte_pieces=np.array(byte_pieces, dtype=np.int32),
        )

    def symbols(self, text: str) -> np.ndarray:
        """Return each character's piece id, or ``NO_PIECE`` where byte fallback is needed."""
        return self.characters.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
