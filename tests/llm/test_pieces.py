"""Tests for BPE-dropout against SentencePiece and a reference encoder, and for round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from chargelake.llm.arrays import splitmix64
from chargelake.llm.pieces import decode_tokens, encode_texts, tokenize, detokenize
from chargelake.llm.reports import build_bpe_dropout_report
from chargelake.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.llm.corpus import generate_text, read_sample_rows, create_texts_df
from tests.support import assert_rows_equal, frame, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces   ",
    "line\r\nbreak\t",
    "ﬁ 123 梦😀\x00",
    "<s> <0x41> <unk>",
    " " * 150,
    "international" * 12,
    "a" * 64,
    "a" * 65,
    "The theatre's thermometer; });\r",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def reference_bpe_encode(processor, text: str, salt: int, dropout: float) -> list[int]:
    """Encode text by repeatedly merging the highest-scoring pair not skipped by dropout."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece = processor.piece_to_id(left + right)
            offset_hash, piece_hash = splitmix64(
                np.array([salt + offset, piece + 1])
            ).tolist()
            if piece > 258 and offset_hash * (piece_hash | 1) % 2**64 >= int(
                dropout * 2**64
            ):
                candidates.append(
                    (-processor.get_score(piece), index, (offset, left + right))
                )
        if not candidates:
            break
        _, index, merged = min(candidates)
        symbols[index : index + 2] = [merged]
    pieces = (
        (
            [symbol]
            if processor.piece_to_id(symbol)
            else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
        for _, symbol in symbols
    )
    return [processor.piece_to_id(piece) for group in pieces for piece in group]


def test_ids_match_sentencepiece_without_dropout(vocabulary, library, sample):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for (text,) in read_sample_rows(sample, "documents", "text")[::5]),
    ]
    ids = tokenize(vocabulary, pa.array(texts), np.arange(len(texts)), dropout=0)
    assert ids.to_pylist() == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_reference_encoder(vocabulary, library, dropout):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 25)]
    salts = np.arange(len(texts)) * 1_000_003
    expected = [
        reference_bpe_encode(library, *pair, dropout)
        for pair in zip(texts, salts.tolist())
    ]
    assert tokenize(vocabulary, pa.array(texts), salts, dropout).to_pylist() == expected


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.none() | st.text() | st.text("▁ the\n"), min_size=1), st.floats(0, 1)
)
def test_arbitrary_text_round_trips(vocabulary, texts, dropout):
    text_array = pa.array(texts, pa.string())
    ids = tokenize(vocabulary, text_array, np.arange(len(texts)), dropout)
    assert detokenize(vocabulary, ids).cast(pa.string()).to_pylist() == texts


def test_chunking_does_not_change_token_ids(vocabulary, monkeypatch):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            None,
            generate_text(random.Random(0), 300),
            "the" * 300 + " end",
        ]
    )
    salts = np.arange(len(texts)) - 20
    expected = tokenize(vocabulary, texts, salts, dropout=0.2)
    monkeypatch.setattr("chargelake.llm.pieces._CHARACTERS_AT_ONCE", 7)
    assert tokenize(vocabulary, texts, salts, dropout=0.2) == expected


def test_single_merge_is_skipped_at_dropout_rate(vocabulary):
    ids = tokenize(
        vocabulary, pa.array(["a " * 20_000 + "a"]), np.array([5]), dropout=0.1
    )
    assert len(ids[0]) / 20_001 == pytest.approx(1.1, abs=0.01)


def test_sentencepiece_decodes_encoded_sample(spark, sample, library):
    texts = dict(read_sample_rows(sample, "documents", "doc_id", "text"))
    encoded = build_bpe_dropout_report(spark, sample).collect()
    assert {row.doc_id: library.decode(row.token_ids) for row in encoded} == texts
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in encoded)


def test_segmentations_vary_by_seed_and_id_but_not_by_partitioning(spark, vocabulary):
    docs = create_texts_df(
        spark, [(n, generate_text(random.Random(0), 80)) for n in range(6)]
    )
    baseline = collect_sorted_rows(encode_texts(docs, vocabulary))
    assert baseline == collect_sorted_rows(
        encode_texts(docs.repartition(5), vocabulary)
    )
    reseeded = collect_sorted_rows(encode_texts(docs, vocabulary, seed=1))
    assert len({tuple(ids) for _, ids, _ in baseline + reseeded}) == 12


def test_edge_case_rows_round_trip(spark, vocabulary):
    long_text = generate_text(random.Random(0), 120_000) + "ab" * 20_000
    rows = [(1, None), (2, ""), (3, long_text), (4, "a▁b"), (4, "a▁b"), (None, " x ")]
    tokens = encode_texts(create_texts_df(spark, rows), vocabulary)
    assert_rows_equal(decode_tokens(tokens, vocabulary), rows)
    assert tokens.where("NOT lossless").isEmpty()


def test_unknown_ids_and_invalid_utf8_do_not_fail_job(spark, vocabulary):
    tokens = frame(
        spark, "doc_id int, token_ids array<int>", [(1, [1, 264, None, -5, 10**6, 258])]
    )
    assert_rows_equal(decode_tokens(tokens, vocabulary), [(1, "a\ufffd")])
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert_rows_equal(
        encode_texts(invalid_utf8_df, vocabulary).select("lossless"), [(False,)]
    )


def test_handles_empty_input(spark, vocabulary):
    tokens = encode_texts(create_texts_df(spark, []), vocabulary)
    assert decode_tokens(tokens, vocabulary).collect() == []
