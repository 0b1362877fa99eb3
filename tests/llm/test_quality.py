"""Test text quality signals against Python counts and the label model against ground truth."""

import random
from collections import Counter

import numpy as np
import pytest

from chargelake.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    LabelingRule,
    score_quality,
)
from chargelake.llm.reports import build_quality_report
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    create_texts_df,
    split_words,
)
from tests.support import assert_rows_equal, frame

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_sample_report_matches_reference_counts_and_labels(spark, sample):
    report_df = build_quality_report(spark, sample)
    documents = read_sample_rows(sample, "documents", "doc_id", "text")
    assert_rows_equal(
        report_df.select(COUNT_COLUMNS),
        [compute_expected_counts(*row) for row in documents],
    )

    labeled_pdf = report_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    ).toPandas()
    assert not labeled_pdf.kept[labeled_pdf.base_failed].any()
    base_passed_pdf = labeled_pdf[~labeled_pdf.base_failed]
    assert base_passed_pdf.kept[base_passed_pdf.quality == 1].mean() > 0.99
    assert base_passed_pdf.kept[base_passed_pdf.quality == 0].mean() < 0.1


def test_accepts_all_documents_in_high_quality_corpus(spark, sample):
    good_labels_df = spark.read.parquet(f"{sample}/labels.parquet").where("quality = 1")
    scored_df, _ = score_quality(
        spark.read.parquet(f"{sample}/documents.parquet").join(good_labels_df, "doc_id")
    )
    assert scored_df.where("n_words >= 50 AND NOT accepted").isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.7, 0.55, 0.55, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((40_000, 7)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.shares[1] == pytest.approx(0.7, abs=0.02)

    weighted_vote = (
        model.prior_log_odds + model.evidence[np.arange(7), votes].sum(axis=1) > 0
    )
    majority_vote = (votes - ABSTAIN).sum(axis=1) >= 0
    assert (weighted_vote == is_good[:, 0]).mean() > (
        majority_vote == is_good[:, 0]
    ).mean() + 0.04


def test_single_negative_vote_does_not_reject_document(spark):
    rules = [
        LabelingRule(str(n), f"n_symbols > {n}", f"n_symbols <= {n}") for n in range(3)
    ]
    rules.append(LabelingRule("fickle", "n_words % 2 = 0", "true"))
    texts = ["one", "one two"] * 40 + ["####", "## ##"] * 10
    scored_df, model = score_quality(
        frame(spark, "doc_id int, text string", enumerate(texts)), rules
    )
    assert_rows_equal(
        scored_df.select("doc_id", "accepted"), [(n, n < 80) for n in range(100)]
    )
    assert model.accuracies[3] < 0.7 < model.accuracies[0]


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(0), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n \n"),
        (4, "a a a a"),
        (4, "a a a a"),
        (None, "😀 <é>"),
    ]
    rows += [
        (5, "x\n\nx\nx \nx\r\n\t\n\t"),
        (6, "a\u00a0b\x0cc"),
        (7, f"{long_text}\n{long_text[:99]}"),
    ]
    scored_df, _ = score_quality(create_texts_df(spark, rows))
    assert_rows_equal(
        scored_df.select(COUNT_COLUMNS), [compute_expected_counts(*row) for row in rows]
    )
    assert_rows_equal(
        scored_df.where("n_words = 0").select("p_good", "accepted"), [(0.0, False)] * 3
    )


def test_empty_input(spark):
    scored_df, _ = score_quality(create_texts_df(spark, []))
    assert scored_df.collect() == []
