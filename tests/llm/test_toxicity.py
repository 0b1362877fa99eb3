"""Test the toxicity classifier's gradients, held-out accuracy and per-language thresholds."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chargelake.llm.convnet import ConvNet, HashedTexts, ConvNetSettings
from chargelake.llm.reports import is_held_out, build_toxicity_report
from chargelake.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    tune_language_thresholds,
    score_toxicity,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, frame, get_sample_dir

LANG_TEXT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up word that stands in for an insult in the tests.
TOXIC_WORD = "zorblax"


def test_gradients_match_finite_differences():
    settings = ConvNetSettings(table_bits=8, min_steps=1)
    rng = np.random.default_rng(0)
    texts = HashedTexts.of(
        pa.array(["one two three four", "five", "", "two six one"]), 8
    )
    labels = np.array([1, 0, 0, 1])
    template_weights = ConvNet.train(texts, labels, settings).weights
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in template_weights.items()
    }
    weights["filters"] *= template_weights["filters"] != 0
    gradients, embedding_rows = ConvNet(settings, weights).gradients(texts, labels)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = ConvNet(settings, weights | {name: weights[name] + delta}).scores(
            texts
        )
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for name, gradient in gradients.items():
        delta = 1e-7 * rng.normal(size=weights[name].shape) * (weights[name] != 0)
        expected = (
            gradient * (delta[embedding_rows] if name == "table" else delta)
        ).sum()
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx(expected, rel=1e-4)


def test_wide_filters_learn_word_order():
    rng, labels = random.Random(0), np.arange(600) % 2
    phrases = ("nice not bad", "bad not nice")
    texts = [
        f"{generate_text(rng, 3)} {phrases[label]} {generate_text(rng, 3)}"
        for label in labels
    ]
    hashed_texts = HashedTexts.of(pa.array(texts), 16)
    settings = ConvNetSettings(table_bits=16, min_steps=300)
    model = ConvNet.train(hashed_texts.take(np.arange(400)), labels[:400], settings)
    assert (
        (model.scores(hashed_texts.take(np.arange(400, 600))) > 0.5) == labels[400:]
    ).mean() > 0.95


def test_held_out_recall_and_false_positive_rate(spark):
    sample_dir = get_sample_dir("sf0.1")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_pdf = (
        build_toxicity_report(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    is_toxic = held_out_pdf.toxic == 1
    assert held_out_pdf.score.between(0, 1).all()
    for is_flagged in (held_out_pdf.predicted == 1, held_out_pdf.rejected):
        assert is_flagged[is_toxic].mean() > 0.85
        assert is_flagged[~is_toxic].mean() < 0.02


def test_scores_ignore_held_out_labels_language_and_source(spark, sample, tmp_path):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = spark.read.parquet(f"{sample}/documents.parquet")
    masked_df = documents_df.withColumns({"lang": F.lit("xx"), "source": F.lit("")})
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    modified_df, baseline_df = (
        build_toxicity_report(spark, data_dir) for data_dir in (str(tmp_path), sample)
    )
    assert_rows_equal(
        modified_df.select("doc_id", "score"), baseline_df.select("doc_id", "score")
    )


def test_tunes_threshold_per_language_from_labels(spark):
    rows = [
        ("shy", 0.105, 1),
        ("shy", 0.02, 0),
        ("loud", 0.605, 0),
        ("loud", 0.9, 1),
    ] * 20
    rows += [(None, 0.01, 0), (None, 0.99, 1)] * 20 + [("rare", 0.9, 0)]
    scored_df = frame(spark, "lang string, score double, toxic int", rows)
    expected = [("shy", 0.1), ("loud", 0.61), (None, 0.3), ("rare", 0.3)]
    assert_rows_equal(tune_language_thresholds(scored_df, ToxicitySettings()), expected)


def test_edge_case_rows(spark):
    rng = random.Random(0)
    texts = (
        f"{generate_text(rng, 9)} {TOXIC_WORD * (n % 4 == 0)} {generate_text(rng, 9)}"
        for n in range(400)
    )
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    long_text = generate_text(rng, 150_000)
    clean_rows = [
        (500, None, None),
        (501, "", "x"),
        (502, long_text, "x"),
        (503, "ba", "x"),
        (None, "", "y"),
    ]
    toxic_rows = [
        (504, f"{long_text} “{TOXIC_WORD.upper()}!”", "x"),
        (None, TOXIC_WORD, None),
    ]
    toxic_rows += [(503, TOXIC_WORD, "x")] * 2
    docs_df = with_conflicting_columns(
        frame(spark, LANG_TEXT_SCHEMA, rows + clean_rows + toxic_rows)
    )
    filtered_df = drop_toxic(
        docs_df, frame(spark, LABEL_SCHEMA, label_rows), ToxicitySettings(fit_rows=300)
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang"),
        [r for r in rows if r[0] % 4] + clean_rows,
    )


@pytest.mark.parametrize("rows", [[], [(1, TOXIC_WORD, "x"), (2, None, None)]])
def test_rejects_nothing_without_labels(spark, rows):
    scored_df = score_toxicity(
        frame(spark, LANG_TEXT_SCHEMA, rows), frame(spark, LABEL_SCHEMA, [])
    )
    assert_rows_equal(scored_df, [(doc_id, 0.1, 0.3, False) for doc_id, *_ in rows])
