"""Exact edit-distance self-join that avoids all-pairs comparisons within a block.

Candidates come from the segment filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2012): if a text
is split into ``k + 1`` segments, ``k`` edits leave at least one intact and close to its original
position. A frequent segment, such as a company's legal form, would pair all texts that contain it.
Those texts are matched by deletion variants instead (Bocek, Hunt and Stiller, 2007), which only
similar texts share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.operators.joins import join_on
from chargelake.sources.scratch import materialize, materialize_with_metrics

_SLICE_ROWS = 32


def similar_pairs(df: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(id_a, id_b, block, n_edits)`` for ``(id, block, text)`` rows within ``max_edits``.

    Only rows in the same block are paired. Each pair appears once, with the smaller id first.

    Duplicates of a frequent text cause a join explosion that adaptive query execution does not
    anticipate, so the join is salted. Of two matching texts, the more frequent one is split into
    slices, the other's rows are replicated per slice, and the slices are spread over all partitions.
    """
    records = df.dropna().select("id", "block", "text")
    n_slices = F.ceil(F.count("*") / _SLICE_ROWS).alias("n_slices")
    text_counts = records.groupBy("block", "text").agg(
        F.count("*").alias("copies"), n_slices
    )
    text_counts = materialize(text_counts, "texts")
    exact_matches = text_counts.where("copies > 1").selectExpr(
        "block", "text", "text AS other", "0 AS n_edits"
    )
    fuzzy_matches = _find_similar_texts(text_counts.select("block", "text"), max_edits)
    symmetric_expr = "inline(array((text, other), (other AS text, text AS other)))"
    matches = exact_matches.unionByName(
        fuzzy_matches.selectExpr("block", symmetric_expr, "n_edits")
    )
    oriented_matches = join_on(
        join_on(
            matches,
            text_counts.selectExpr("block", "text", "copies AS own"),
            ["block", "text"],
        ),
        text_counts,
        {"block": "block", "other": "text"},
    ).where("own < copies OR own = copies AND text <= other")

    replicated = join_on(
        records, oriented_matches, ["block", "text"], "inner"
    ).selectExpr(
        "id", "block", "other", "n_edits", "explode(sequence(0, n_slices - 1)) AS slice"
    )
    salted = join_on(records, text_counts, ["block", "text"]).selectExpr(
        "id AS other_id",
        "block",
        "text AS other",
        "pmod(xxhash64(id), n_slices) AS slice",
    )
    join_keys = ["block", "other", "slice"]
    n_partitions = _get_shuffle_partitions(df)
    return (
        replicated.repartition(n_partitions, *join_keys)
        .join(salted.repartition(n_partitions, *join_keys), join_keys)
        .where("n_edits > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            "block",
            "n_edits",
        )
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_similar_texts(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the unique pairs of distinct texts in the same block within ``max_edits`` edits."""
    multi_text_blocks = texts.groupBy("block").count().where("count > 1")
    texts = materialize(
        join_on(texts, multi_text_blocks, "block", "left_semi"), "texts"
    )
    index = _segment_signatures(texts, max_edits, as_probe=False)
    signature_counts = index.groupBy("block", "signature").agg(
        F.count("*").alias("n_sharing")
    )
    probes = join_on(
        _segment_signatures(texts, max_edits, as_probe=True),
        signature_counts,
        ["block", "signature"],
        "inner",
    )

    # Use the cheaper strategy for each probe: joining on the segment or on deletion variants.
    is_frequent = F.col("n_sharing") > F.pow(F.length("text") + 1, max_edits) / max(
        max_edits, 1
    )
    probes, metrics = materialize_with_metrics(
        probes, "probes", n_crowded=F.count_if(is_frequent)
    )
    candidates = _join_on_signature(probes.where(~is_frequent), index)
    if metrics["n_crowded"]:
        frequent_probes = probes.where(is_frequent)
        frequent_segments = frequent_probes.select("block", "signature").distinct()
        matched_index = join_on(
            index, frequent_segments, ["block", "signature"], "left_semi"
        )
        variants = (
            _deletion_signatures(side, max_edits)
            for side in (frequent_probes, matched_index)
        )
        candidates = candidates.union(_join_on_signature(*variants))

    return (
        candidates.withColumn("n_edits", F.levenshtein("text", "other", max_edits))
        .where("n_edits > 0")
        .distinct()
    )


def _join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Pair texts sharing a signature where the probe is longer, or equally long and sorts later."""
    indexed_texts = index.selectExpr("block", "signature", "text AS other")
    return (
        join_on(probes, indexed_texts, ["signature", "block"], "inner")
        .where(
            "length(text) > length(other) OR length(text) = length(other) AND text > other"
        )
        .select("block", "text", "other")
    )


def _segment_signatures(texts: DataFrame, max_edits: int, as_probe: bool) -> DataFrame:
    """Hash each text's segments.

    With ``as_probe``, hash the substrings that could match a segment of a text of equal or shorter
    length instead.
    """
    n_segments = max_edits + 1
    max_length_diff = max_edits if as_probe else 0
    length_diff = "(length(text) - size)"
    min_shift = (
        f"greatest(-part, {length_diff} - ({max_edits} - part))" if as_probe else "0"
    )
    max_shift = (
        f"least(part, {length_diff} + ({max_edits} - part))" if as_probe else "0"
    )
    start = f"size * part DIV {n_segments}"
    end = f"size * (part + 1) DIV {n_segments}"
    segment = f"substr(text, int({start} + shift + 1), int({end} - {start}))"
    return (
        texts.selectExpr(
            "*",
            f"explode(sequence(greatest(length(text) - {max_length_diff}, 0), length(text))) AS size",
        )
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS part")
        .selectExpr("*", f"explode(sequence({min_shift}, {max_shift})) AS shift")
        .selectExpr("block", "text", f"xxhash64(size, part, {segment}) AS signature")
    )


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant of each text obtained by deleting up to ``max_edits`` characters.

    Each text expands to hundreds of variants, which Spark's size estimates do not account for. The
    input is therefore repartitioned first, and a merge hint keeps the result from being broadcast.
    """
    partitioned = texts.select("block", "text").repartition(
        _get_shuffle_partitions(texts), "block", "text"
    )
    variants = partitioned.distinct().selectExpr(
        "*", "text AS rest", "length(text) + 1 AS cut"
    )
    for _ in range(max_edits):
        # Delete right to left to generate each combination once; position 0 means no deletion.
        positions_expr = "explode(sequence(0, greatest(cut - 1, 0))) AS cut"
        deletion_expr = "if(cut = 0, rest, substr(rest, 1, cut - 1) || substr(rest, cut + 1)) AS rest"
        variants = variants.selectExpr("block", "text", "rest", positions_expr)
        variants = variants.selectExpr("block", "text", deletion_expr, "cut")
    signatures = variants.selectExpr("block", "text", "xxhash64(rest) AS signature")
    return signatures.distinct().hint("merge")
