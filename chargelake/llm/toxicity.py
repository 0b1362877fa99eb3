"""Toxicity scoring with a convolutional classifier, and filtering with per-language thresholds.

The model is trained on a bounded sample and broadcast to score each partition in place. Scores
depend only on the text. Model quality varies by language, so each language gets its own threshold,
tuned on all labelled texts held out from training.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chargelake.llm.convnet import ConvNet, HashedTexts, ConvNetSettings
from chargelake.llm.tables import with_row_key, row_key
from chargelake.llm.words import map_text_batches
from chargelake.operators.joins import anti_join_keys, join_on
from chargelake.sources.scratch import materialize

# Candidate thresholds are multiples of 1 / _GRID_STEPS.
_GRID_STEPS = 100
_HASH_BATCH_SIZE = 256


@dataclass(frozen=True)
class ToxicitySettings:
    """Training sample limits and threshold tuning parameters.

    Training uses at most ``fit_rows`` distinct labelled texts, totalling at most ``fit_bytes``.
    One in every ``calibration_fold`` texts is always held out for threshold tuning. A false
    positive costs ``threshold`` and a false negative ``1 - threshold``, which makes ``threshold``
    optimal for a calibrated score. A language uses a different threshold only if that reduces the
    cost by more than ``inertia`` times the distance between the two.
    """

    fit_rows: int = 10_000
    fit_bytes: int = 32 << 20
    calibration_fold: int = 8
    threshold: float = 0.3
    inertia: float = 3.0
    net: ConvNetSettings = ConvNetSettings()


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return ``(doc_id, score, threshold, rejected)`` for each ``(doc_id, text, lang)`` row.

    ``labels`` has columns ``(doc_id, toxic)``. Rows with a null label or id are ignored, and a text
    with conflicting labels counts as toxic. Texts are never truncated, and null text is scored as
    empty. A null ``lang`` is treated as its own language, and duplicate rows get identical results.
    Unless both classes are present, every text scores the smoothed toxic rate, which is 0.1 when
    there are no labels.
    """
    scored = _rate(docs.select("doc_id", "text", "lang"), labels, settings)
    return scored.select("key.doc_id", "score", "threshold", "rejected")


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` rejects, preserving all columns."""
    rejected_keys = (
        _rate(docs, labels, settings).where("rejected").select("key").distinct()
    )
    return anti_join_keys(
        with_row_key(docs), materialize(rejected_keys, "toxic"), "key"
    ).select("row.*")


def tune_language_thresholds(
    scored: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return the lowest-cost ``threshold`` per ``lang``, from a histogram of ``(score, toxic)`` rows."""
    score_bin = F.least(F.floor(F.col("score") * _GRID_STEPS) + 1, F.lit(_GRID_STEPS))
    accept_cost = F.col("toxic") - settings.threshold
    bin_costs = scored.groupBy("lang", score_bin.alias("step")).agg(
        F.sum(accept_cost).alias("cost")
    )
    grid = F.explode(F.sequence(F.lit(1), F.lit(_GRID_STEPS - 1)))
    cumulative_cost = F.sum(
        F.when(F.col("step") <= F.col("cut"), F.col("cost")).otherwise(0.0)
    )
    cutoff_costs = (
        bin_costs.withColumn("cut", grid)
        .groupBy("lang", "cut")
        .agg(cumulative_cost.alias("cost"))
    )

    threshold = (F.col("cut") / _GRID_STEPS).alias("threshold")
    regularized_cost = F.col("cost") + settings.inertia * F.abs(
        threshold - settings.threshold
    )
    best = F.min(F.struct(F.round(regularized_cost, 6), threshold))
    return cutoff_costs.groupBy("lang").agg(best["threshold"].alias("threshold"))


def _rate(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings) -> DataFrame:
    doc_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(row_key(docs), "lang", _sanitized_text().alias("text"))
    texts = texts.withColumns(
        {"doc_id": F.col("key.doc_id"), "digest": F.xxhash64("text")}
    )

    training_set = _sample_training_set(texts, doc_labels, settings)
    weights = docs.sparkSession.sparkContext.broadcast(
        _train(texts, training_set, settings.net)
    )
    scored = materialize(
        map_text_batches(
            texts, partial(_score_batch, settings.net, weights), "score double"
        ),
        "scores",
    )

    holdout = join_on(
        anti_join_keys(scored, training_set, "digest"), doc_labels, "doc_id", "inner"
    )
    deduped_holdout = holdout.groupBy("lang", "digest").agg(
        F.max("score").alias("score"), F.max("toxic").alias("toxic")
    )
    thresholds = materialize(
        tune_language_thresholds(deduped_holdout, settings), "thresholds"
    )
    return (
        join_on(scored, thresholds, "lang", nulls_match=True)
        .fillna(settings.threshold, "threshold")
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def _sanitized_text() -> Column:
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def _sample_training_set(
    texts: DataFrame, doc_labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample ``(digest, toxic)`` from the labelled texts by lowest digest, up to the row and byte limits."""
    text_sizes = texts.select(
        "doc_id", "digest", F.octet_length("text").alias("n_bytes")
    )
    candidates = (
        join_on(text_sizes, doc_labels, "doc_id", "inner")
        .groupBy("digest", "n_bytes")
        .agg(F.max("toxic").alias("toxic"))
        .where(F.pmod("digest", F.lit(settings.calibration_fold)) > 0)
        .where(F.col("n_bytes") <= settings.fit_bytes)
        .orderBy("digest")
        .limit(settings.fit_rows)
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy(F.lit(0)).orderBy("digest")
    )
    sample = candidates.withColumn("so_far", cumulative_bytes).where(
        F.col("so_far") <= settings.fit_bytes
    )
    return F.broadcast(materialize(sample.select("digest", "toxic"), "sample"))


def _train(
    texts: DataFrame, training_set: DataFrame, settings: ConvNetSettings
) -> dict[str, np.ndarray]:
    """Train the model on the bounded sample in a single task and return its weights."""
    sample = texts.select("digest", "text").join(training_set, "digest").distinct()
    schema = to_arrow_schema(sample.schema)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training_data = _hash_sorted_sample(
            pa.Table.from_batches(batches, schema), settings.table_bits
        )
        np.savez(buffer := BytesIO(), **ConvNet.train(*training_data, settings).weights)
        yield pa.record_batch({"weights": [buffer.getvalue()]})

    weights_table = (
        sample.repartition(1).mapInArrow(train_partition, "weights binary").toArrow()
    )
    # Spark launches no task for an empty sample, so fall back to training on the driver.
    return dict(
        np.load(
            BytesIO((weights_table or next(train_partition([])))["weights"][0].as_py())
        )
    )


def _hash_sorted_sample(
    sample: pa.Table, table_bits: int
) -> tuple[HashedTexts, np.ndarray]:
    """Return hashed texts and labels, sorted by digest so training is independent of partitioning."""
    order = np.argsort(sample["digest"].to_numpy())
    index_batches = np.array_split(order, len(order) // _HASH_BATCH_SIZE + 1)
    text_batches = (
        pa.array([sample["text"][int(i)] for i in indices], pa.string())
        for indices in index_batches
    )
    hashed = HashedTexts.joined(
        [HashedTexts.of(batch, table_bits) for batch in text_batches]
    )
    return hashed, sample["toxic"].to_numpy()[order]


def _score_batch(
    net: ConvNetSettings, weights: Broadcast, rows: pa.RecordBatch
) -> dict[str, np.ndarray]:
    hashed = HashedTexts.of(rows["text"], net.table_bits)
    return {"score": ConvNet(net, weights.value).scores(hashed)}
