"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order, for as many epochs as its target needs.
That stream is split into blocks, and the block count is the source's exact quota. A binary tree
over the output shards distributes the quotas: each node splits its blocks between its two children
by sampling without replacement. The leaves therefore have the same source distribution as after a
global shuffle, and no quota is rounded. Each shard takes a disjoint range of every source's
permuted blocks and shuffles their documents locally.

Only built-in Spark functions are used, and all randomness comes from seeded hashes, so results are
deterministic across reruns and task retries. Each tree node is one row with a count per source,
which scales to thousands of sources but not millions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelake.llm.tables import with_row_key, let, row_key
from chargelake.llm.words import WORD_PATTERN
from chargelake.operators.joins import join_on
from chargelake.sources.scratch import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_PRIME = 2**61 - 1
_HASH_RANGES_PER_TASK = 8
# Outcomes further from the mean have a probability below double-precision epsilon.
_MAX_STD_DEVIATIONS = 9


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the input word count, up to ``max_epochs`` per source.

    At least ``min_shards`` shards are used, and more if a shard would exceed ``shard_blocks``.
    """

    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 4096
    shard_blocks: int = 256
    min_shards: int = 8
    seed: int = 0

    def __post_init__(self):
        sizes = (self.max_epochs, self.block_words, self.shard_blocks, self.min_shards)
        if self.volume < 0 or min(sizes) <= 0:
            raise ValueError(
                "volume must not be negative, and the other sizes must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Contains metadata only, no document text.

    ``sources`` has each source's ``source_size``, ``target`` and ``n_blocks``. ``documents`` has
    the ``key``, ``row_no``, ``source`` and ``size`` of each input row. ``draws`` has one row each
    time a document is sampled, with its ``epoch``, ``block``, ``shard`` and in-shard ``position``.
    """

    sources: DataFrame
    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row and the shards they go to."""
        draw_totals = self.draws.groupBy("row_no").agg(
            F.sum("size").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        docs_with_targets = join_on(
            self.documents, self.sources, "source", nulls_match=True
        )
        return join_on(docs_with_targets, draw_totals, "row_no").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.coalesce("shards", F.array()).alias("shards"),
        )


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` rows, with sizes measured in words.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    list that is cycled over the sources in code point order, nulls last. If a source cannot meet
    its share, the shortfall is redistributed by weight. Documents are never truncated, so a source
    deviates from its target by at most half a document.

    A null source is treated as a regular source. Null and empty texts have size zero and are never
    sampled. Each row counts as a separate document, even if it is a duplicate or its id is null or
    not unique.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    row_no = F.monotonically_increasing_id()
    documents = materialize(
        docs.select(
            row_key(docs), row_no.alias("row_no"), "source", word_count.alias("size")
        ),
        "sizes",
    )
    sources, metrics = materialize_with_metrics(
        _compute_quotas(documents, weights, settings),
        "quotas",
        n_blocks=F.sum("n_blocks"),
    )
    n_blocks = metrics["n_blocks"] or 0
    n_shards = max(settings.min_shards, math.ceil(n_blocks / settings.shard_blocks))

    slot = F.explode(
        F.sequence("first_slot", F.expr("first_slot + n_slots - 1"))
    ).alias("slot")
    shard_quotas = allocate_quotas_to_shards(sources, n_blocks, n_shards, settings.seed)
    slots = shard_quotas.repartition("shard", "source_no").select(
        "shard", "source_no", slot
    )
    sharded = join_on(
        _assign_blocks(documents, sources, settings),
        slots,
        ["source_no", "slot"],
        "inner",
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(settings.seed), "key", "epoch"), "key", "offset"
    )
    position = F.row_number().over(shuffle_window).alias("position")
    draws = sharded.select(
        "key", "row_no", "source", "size", "epoch", "block", "shard", position
    )
    return MixPlan(sources, documents, draws)


def mix_documents(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, once per draw and with all their columns.

    Each partition contains complete shards, in their shuffled order.
    """
    draws = plan_mix(docs, weights, settings).draws.select("key", "shard", "position")
    sampled = draws.join(with_row_key(docs).dropDuplicates(["key"]), "key")
    return (
        sampled.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )


def allocate_quotas_to_shards(
    sources: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Allocate ``(source_no, n_blocks)`` quotas, numbered from zero, to equally sized shards.

    Returns a ``(shard, source_no, first_slot, n_slots)`` row for each shard and source with at
    least one block. A source's slot ranges are disjoint and together cover its quota.
    """

    def block_offset(shard: Column) -> Column:
        return shard * (n_blocks // n_shards) + F.least(
            shard, F.lit(n_blocks % n_shards)
        )

    def make_node(
        low: Column, high: Column, counts: Column, first_slots: Column
    ) -> Column:
        fields = {"low": low, "high": high, "counts": counts, "firsts": first_slots}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    low, high, counts, first_slots = map(F.col, ("low", "high", "counts", "firsts"))
    mid = F.shiftright(low + high, 1)

    def split_node(left_counts: Column) -> Column:
        right_counts = F.zip_with(
            counts, left_counts, lambda count, left_count: count - left_count
        )
        right_first_slots = F.zip_with(
            first_slots, left_counts, lambda first, left_count: first + left_count
        )
        return F.array(
            make_node(low, mid, left_counts, first_slots),
            make_node(mid, high, right_counts, right_first_slots),
        )

    left_capacity = block_offset(mid) - block_offset(low)
    children = let(
        _sample_multivariate_hypergeometric(
            counts, left_capacity, F.xxhash64(F.lit(seed), low, high)
        ),
        split_node,
    )

    quotas = F.sort_array(F.collect_list(F.struct("source_no", "n_blocks")))["n_blocks"]
    root = make_node(
        _lit_long(0),
        _lit_long(n_shards),
        counts,
        F.array_repeat(_lit_long(0), F.size(counts)),
    )
    nodes = sources.agg(quotas.alias("counts")).select(F.inline(F.array(root)))
    for level in range((n_shards - 1).bit_length()):
        if level and level % _HASH_RANGES_PER_TASK == 0:
            nodes = nodes.repartition("low")
        nodes = nodes.select(F.inline(children)).where(low < high)
    return (
        nodes.select(low, F.posexplode(F.arrays_zip(first_slots, counts)))
        .select("low", "pos", "col.*")
        .toDF("shard", "source_no", "first_slot", "n_slots")
        .where("n_slots > 0")
    )


def _compute_quotas(
    documents: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Compute each source's target word count and number of blocks by water-filling.

    Sources are exhausted in order of their cap-to-weight ratio. Assuming that all earlier sources
    are exhausted gives each source a candidate level, in words per unit of weight. The true level
    is the maximum of these.
    """
    global_window = Window.partitionBy(F.lit(0))
    name_window = global_window.orderBy(F.asc_nulls_last("source"))
    sources = (
        documents.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(name_window) - 1)
        .withColumn("weight", _source_weight(weights))
        .withColumn("cap", F.col("source_size") * float(settings.max_epochs))
    )
    ratio_asc_window = global_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    budget = F.sum("source_size").over(global_window) * float(settings.volume)
    preceding_caps = F.sum("cap").over(ratio_asc_window) - F.col("cap")
    ratio_desc_window = global_window.orderBy(
        F.try_divide("cap", "weight").desc_nulls_first(), F.desc("source_no")
    )
    level = F.try_divide(
        budget - preceding_caps, F.sum("weight").over(ratio_desc_window)
    )
    uncapped_target = F.coalesce(
        F.max("level").over(global_window), F.lit(0.0)
    ) * F.col("weight")
    return (
        sources.withColumn("level", level)
        .select(
            "source",
            "source_no",
            "source_size",
            F.least("cap", uncapped_target).alias("target"),
        )
        .withColumn("n_blocks", F.ceil(F.col("target") / settings.block_words))
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("weights must be given, finite and not negative")
    if not isinstance(weights, Mapping):
        return F.lit(values)[F.col("source_no") % len(values)]
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), w) for name, w in zip(weights, values)
    )
    return F.coalesce(*weight_cases, F.lit(0.0))


def _assign_blocks(
    documents: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign each document, once per epoch within the target, to the block containing its midpoint.

    Offsets use a two-level prefix sum, first within buckets of the seeded hash and then across
    them, so a large source is spread over all tasks. The bucket count does not affect the result.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (
        documents.where("size > 0")
        .withColumn("order", F.xxhash64(F.lit(settings.seed), "key"))
        .withColumn("cell", F.shiftright("order", 62 - n_partitions.bit_length()))
    )
    source_window = Window.partitionBy("source").orderBy("cell")
    bucket_offsets = (
        bucketed.groupBy("source", "cell")
        .agg(F.sum("size").alias("words"))
        .select(
            "source",
            "cell",
            (F.sum("words").over(source_window) - F.col("words")).alias("before"),
        )
    )
    bucket_window = Window.partitionBy("source", "cell").orderBy(
        "order", "key", "row_no"
    )
    running_totals = bucketed.withColumn("upto", F.sum("size").over(bucket_window))
    bucket_offsets = join_on(bucket_offsets, sources, "source", nulls_match=True)

    epochs = F.sequence(F.lit(0), F.lit(math.ceil(settings.max_epochs) - 1))
    scaled_block = F.col("block").cast("decimal(18,0)") * _PRIME
    slot = F.pmod(
        scaled_block + F.xxhash64(F.lit(settings.seed), "source"), F.col("n_blocks")
    )
    return (
        join_on(running_totals, bucket_offsets, ["source", "cell"], nulls_match=True)
        .withColumn("epoch", F.explode(epochs))
        .withColumn("offset", F.expr("epoch * source_size + before + upto - size / 2"))
        .where("offset < target")
        .withColumn("block", F.floor(F.col("offset") / settings.block_words))
        .withColumn("slot", F.when(F.col("n_blocks") > 0, slot).cast("long"))
    )


def _sample_multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample without replacement, one category at a time, and return the count per category."""

    def make_state(drawn: Column, population: Column, remaining: Column) -> Column:
        return F.struct(
            drawn.alias("drawn"), population.alias("pool"), remaining.alias("wanted")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        drawn = acc["drawn"]
        population = acc["pool"]
        remaining = acc["wanted"]
        sample = _sample_hypergeometric(
            population, count, remaining, F.xxhash64(seed, F.size(drawn))
        )
        return let(
            sample,
            lambda k: make_state(
                F.array_append(drawn, k), population - count, remaining - k
            ),
        )

    population = F.aggregate(counts, _lit_long(0), lambda total, count: total + count)
    initial_state = make_state(F.array().cast("array<long>"), population, n_draws)
    return F.aggregate(counts, initial_state, sample_category, lambda acc: acc["drawn"])


def _sample_hypergeometric(
    population: Column, n_successes: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``n_draws`` draws without replacement.

    Uses the Gumbel-max trick: each outcome's log probability is computed from the previous one,
    and the argmax after adding Gumbel noise is an exact sample.
    """
    mean = n_draws * (n_successes / population)
    margin = _MAX_STD_DEVIATIONS * (
        F.sqrt(mean * (1 - n_successes / population) * (1 - n_draws / population)) + 1
    )
    min_k = F.greatest(
        _lit_long(0), n_draws + n_successes - population, F.floor(mean - margin)
    )
    max_k = F.least(n_successes, n_draws, F.ceil(mean + margin))

    def make_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        best = F.struct(score.alias("score"), outcome.alias("outcome"))
        return F.struct(log_prob.alias("log_chance"), best.alias("best"))

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2.0**52
        pmf_ratio = (
            (n_successes - k)
            / (k + 1)
            * (n_draws - k)
            / (population - n_successes - n_draws + k + 1)
        )
        next_log_prob = acc["log_chance"] + F.log(pmf_ratio)
        candidate = make_state(
            next_log_prob, acc["log_chance"] - F.log(-F.log(uniform)), k
        )
        return F.greatest(
            candidate,
            make_state(next_log_prob, acc["best"]["score"], acc["best"]["outcome"]),
        )

    initial_state = make_state(F.lit(0.0), F.lit(-math.inf), min_k)
    sample = F.aggregate(
        F.sequence(min_k, max_k),
        initial_state,
        update_argmax,
        lambda acc: acc["best"]["outcome"],
    )
    return F.when((n_successes > 0) & (n_draws > 0), sample).otherwise(_lit_long(0))


def _lit_long(value: int) -> Column:
    return F.lit(value).cast("long")
