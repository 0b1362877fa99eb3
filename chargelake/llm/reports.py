"""Reports that run each corpus operator on a full table in a folder, using production settings.

Each report has one row per input row and stores digests instead of text, so it is small enough to
retain and compare between runs.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.llm.embeddings import cluster_by_embedding
from chargelake.llm.mixing import MixSettings, plan_mix
from chargelake.llm.pieces import encode_texts
from chargelake.llm.quality import score_quality
from chargelake.llm.secret_scan import KNOWN_SHAPES, RANDOM_KIND, find_secrets
from chargelake.llm.simhash import cluster_by_simhash
from chargelake.llm.substrings import remove_duplicate_substrings
from chargelake.llm.tables import read_table
from chargelake.llm.toxicity import ToxicitySettings, score_toxicity
from chargelake.llm.urls import UrlRule, classify_urls, url_path
from chargelake.llm.vocabulary import Vocabulary
from chargelake.llm.warc import WarcArchive
from chargelake.operators.joins import join_on
from chargelake.sources.scratch import materialize, new_scratch_path

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
MIX_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(volume=1.5, max_epochs=2)

# Equivalent DuckDB queries for the two reports that can be fully expressed in SQL.
REMAINING_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeated AS (
    SELECT doc_id, place FROM passages
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed
    ANTI JOIN (SELECT doc_id, place + unnest(range(20)) AS place FROM repeated)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
ARCHIVED_PAYLOADS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def build_url_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    A page's URL path ends with the id of the document extracted from it. If that document is
    labelled, the page's outcome is bad when the document is toxic or low quality.
    """
    pages = read_table(spark, folder, "pages")
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(\.\w+|/)?$", 1).try_cast("long")
    labels = read_table(spark, folder, "labels")
    doc_outcomes = labels.select(
        "doc_id", F.expr("toxic = 1 OR quality = 0").alias("bad")
    )
    url_outcomes = join_on(
        pages.select("url", doc_id.alias("doc_id")), doc_outcomes, "doc_id", "inner"
    )
    return classify_urls(pages, url_outcomes, URL_RULES)


def build_secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's count per known secret type, a digest of those spans and all spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    known_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(s.kind)).cast("long").alias(f"n_{s.kind}")
            for s in KNOWN_SHAPES
        ),
        F.sha2(serialize_spans(known_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def build_simhash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's count of words removed as duplicates and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(read_table(spark, folder, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def build_embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's near-duplicate count, cluster and whether it is the representative."""
    return cluster_by_embedding(read_table(spark, folder, "embeddings"))


def build_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main signals and result. Very short or repetitive ones always fail."""
    scored, _ = score_quality(read_table(spark, folder, "documents"))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("accepted")).alias("kept"),
        "p_good",
    )


def build_source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count in the training mix and its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, MIX_WEIGHTS, MIX_SETTINGS).usage()


def build_bpe_dropout_report(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's token ids under BPE-dropout and whether they decode losslessly."""
    tokens = encode_texts(
        read_table(spark, folder, "documents"), Vocabulary.load(model_path)
    )
    return tokens.withColumn("n_tokens", F.array_size("token_ids").cast("long"))


def build_toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's score and predictions at the global and per-language thresholds."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), read_training_labels(spark, folder)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= ToxicitySettings.threshold).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "rejected",
    )


def build_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back and report each record's metadata.

    Revisit records report the payload size and digest of the record they refer to.
    """
    archive = WarcArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, folder, "pages"), datetime.now(timezone.utc))
    payload_stats = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    records = archive.read(archive.index)
    record_stats = materialize(
        records.select(
            "page_id", "record_type", "refers_to", "digest", payload_stats.alias("own")
        ),
        "records",
    )
    responses = record_stats.where("record_type = 'response'").selectExpr(
        "digest", "own AS referred"
    )
    resolved = join_on(record_stats, responses.distinct(), "digest")
    payload = F.when(F.isnull("refers_to"), F.col("own")).otherwise(F.col("referred"))
    return resolved.withColumn("payload", payload).select(
        "page_id", "payload.*", "record_type", "refers_to"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% of documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels table, excluding held-out documents."""
    return read_table(spark, folder, "labels").where(~is_held_out())
