"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All but the
last return only the ``documents`` columns; extra columns are dropped regardless of name. Empty input
produces empty output, texts are processed in full, and nulls and duplicate rows are handled as
documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.llm.mixing import mix_documents
from chargelake.llm.pieces import encode_texts
from chargelake.llm.reports import MIX_SETTINGS, MIX_WEIGHTS, read_training_labels
from chargelake.llm.secret_scan import redact_secrets
from chargelake.llm.simhash import drop_near_duplicates
from chargelake.llm.tables import read_table
from chargelake.llm.toxicity import drop_toxic
from chargelake.llm.vocabulary import Vocabulary
from chargelake.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score at or above their language's toxicity threshold.

    Null text is scored as an empty string. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(
        docs.select(DOCUMENT_COLUMNS), read_training_labels(spark, sf_dir)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls last) per SimHash cluster.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped.

    Rows without secrets, including those with null text, are unchanged.
    """
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("before"))
    )
    n_chars = F.expr("if(xxhash64(text) = before, n_chars, length(text))")
    return redacted.withColumn("n_chars", n_chars).drop("before")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, at most twice each, into shuffled shards.

    Null is treated as a separate source. Documents with no words are never sampled.
    """
    return mix_documents(docs.select(DOCUMENT_COLUMNS), MIX_WEIGHTS, MIX_SETTINGS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row with BPE-dropout, preserving the mix order. Null text yields null ids."""
    return encode_texts(docs, Vocabulary.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
