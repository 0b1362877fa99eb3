"""Tests for mix targets against iterative redistribution, and for shard allocation statistics."""

import random
import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargelake.llm.mixing import (
    MixSettings,
    mix_documents,
    plan_mix,
    allocate_quotas_to_shards,
)
from chargelake.llm.reports import MIX_SETTINGS, MIX_WEIGHTS, build_source_mix_report
from tests.llm.corpus import (
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, frame, collect_sorted_rows

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"
QUOTA_SCHEMA = "source_no int, n_blocks long"


def compute_capped_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle(MIX_WEIGHTS)))
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            name for name, weight in weights.items() if weight * scale > 2 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: weight * scale for name, weight in weights.items()}
        for name in over_cap:
            capped[name] = 2.0 * sizes[name]
            del weights[name]


def assert_meets_targets(usage, rows: list[tuple]) -> None:
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_capped_targets(sizes)
    expected = [
        (i, len(split_words(text)), sizes[name], targets[name])
        for i, text, name in rows
    ]
    assert_rows_equal(usage.select("doc_id", "size", "source_size", "target"), expected)
    for row in usage.collect():
        assert row.taken == len(row.shards) * row.size <= 2 * row.size
        sampled_words[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    assert all(
        abs(sampled_words[name] - target) <= max_doc_size[name] / 2
        for name, target in targets.items()
    )


def test_sample_meets_targets_without_python_udfs(spark, sample):
    usage = build_source_mix_report(spark, sample)
    assert_meets_targets(
        usage, read_sample_rows(sample, "documents", "doc_id", "text", "source")
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(usage))


@pytest.mark.parametrize("n_shards", [1, 5, 300])
def test_allocates_exact_quotas_to_balanced_shards_with_disjoint_ranges(
    spark, n_shards
):
    quotas = [0, 150, 1, 0, 37, 12]
    allocations = allocate_quotas_to_shards(
        frame(spark, QUOTA_SCHEMA, enumerate(quotas)), 200, n_shards, 0
    ).collect()
    slots = [
        (r.source_no, r.first_slot + n, r.shard)
        for r in allocations
        for n in range(r.n_slots)
    ]
    expected = [
        (source, slot) for source, quota in enumerate(quotas) for slot in range(quota)
    ]
    assert sorted(slot[:2] for slot in slots) == expected
    sizes = Counter(shard for *_, shard in slots)
    assert {sizes[shard] for shard in range(n_shards)} <= {
        200 // n_shards,
        200 // n_shards + 1,
    }


@pytest.mark.parametrize("shard_blocks", [20, 100_000])
def test_shard_covariance_matches_sampling_without_replacement(spark, shard_blocks):
    shares = np.array([0.1, 0.6, 0.3])
    total = 500 * shard_blocks
    quotas = frame(
        spark, QUOTA_SCHEMA, enumerate(np.round(shares * total).astype(int).tolist())
    )
    counts = np.zeros((500, 3))
    for allocation in allocate_quotas_to_shards(quotas, total, 500, seed=1).collect():
        counts[allocation.shard, allocation.source_no] = allocation.n_slots
    expected = shard_blocks * (np.diag(shares) - np.outer(shares, shares))
    variances = np.diag(expected)
    standard_errors = np.sqrt((np.outer(variances, variances) + expected**2) / 500)
    assert (np.abs(np.cov(counts.T) - expected) < 4 * standard_errors).all()


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randrange(40), rng.choice("aaabcd")) for n in range(600)]

    def collect_draws(seed: int, n_partitions: int) -> list[tuple]:
        configure("spark.sql.shuffle.partitions", str(n_partitions))
        settings = MixSettings(volume=0.8, max_epochs=1.5, block_words=64, seed=seed)
        docs = frame(spark, SOURCE_TEXT_SCHEMA, rows).repartition(n_partitions)
        draws_df = plan_mix(docs, {"a": 1, "b": 1, "c": 2}, settings).draws
        return collect_sorted_rows(
            draws_df.select("shard", "position", "key.doc_id", "epoch", "source")
        )

    baseline = collect_draws(0, 2)
    assert baseline == collect_draws(0, 7) != collect_draws(1, 2)
    assert (
        len({row[:2] for row in baseline})
        == len({row[2:4] for row in baseline})
        == len(baseline)
    )
    assert {(row[0], row[4]) for row in baseline} == {
        (n, name) for n in range(8) for name in "abc"
    }


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "empty"),
    (3, "x y", None),
    (3, "x y", None),
    (3, "z", "É"),
    (None, "no id", "Z"),
    (4, "long " * 100_000, "a"),
    *((n, "w " * 900, "b") for n in range(5, 80)),
]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(frame(spark, SOURCE_TEXT_SCHEMA, EDGE_CASE_ROWS))
    usage = plan_mix(docs, MIX_WEIGHTS, MIX_SETTINGS).usage()
    assert_meets_targets(usage, EDGE_CASE_ROWS)
    mixed_df = mix_documents(docs, MIX_WEIGHTS, MIX_SETTINGS)
    assert mixed_df.columns == docs.columns
    expected_df = usage.select("doc_id", "source", F.explode("shards")).drop("col")
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected_df)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    usage = plan_mix(
        frame(spark, SOURCE_TEXT_SCHEMA, rows), MIX_WEIGHTS, MIX_SETTINGS
    ).usage()
    assert_rows_equal(usage.select("target", "taken"), [(0.0, 0)] * len(rows))
