"""Test SimHash clustering against a brute-force all-pairs comparison."""

import random
from itertools import chain, combinations

import numpy as np
import pytest
import xxhash

from chargelake.llm.graph import assign_component_ids
from chargelake.llm.reports import build_simhash_report
from chargelake.llm.simhash import (
    PigeonringFilter,
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_links,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    get_component_min_ids,
    create_texts_df,
    split_words,
)
from tests.support import assert_rows_equal, frame


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_components(ids: list, fingerprints: list[int]) -> list:
    pairs = combinations(range(len(ids)), 2)
    edges = (
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return get_component_min_ids(ids, edges)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "n_segments, max_distance", [(8, 3), (4, 3), (7, 3), (5, 2), (2, 0)]
)
def test_filter_keeps_all_pairs_within_max_distance(n_segments, max_distance):
    bit_combinations = chain.from_iterable(
        combinations(range(64), n) for n in range(max_distance + 1)
    )
    xor_diffs = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    ring_filter = PigeonringFilter(n_segments, max_distance)
    found = np.zeros(len(xor_diffs), dtype=bool)
    for start, mask in ring_filter.index_keys():
        candidates = np.flatnonzero(xor_diffs.view(np.int64) & mask == 0)
        found[
            candidates[
                ring_filter.viable(
                    xor_diffs[candidates], np.full(len(candidates), start)
                )
            ]
        ] = True
    assert found.all()


def test_filter_prunes_most_random_bucket_collisions():
    ring_filter = PigeonringFilter(8, 3)
    start, mask = ring_filter.index_keys()[0]
    random_diffs = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000) & ~mask
    assert (
        len(
            ring_filter.viable(
                random_diffs.view(np.uint64), np.full(len(random_diffs), start)
            )
        )
        < 10
    )


def test_sample_report_matches_all_pairs_reference(spark, sample):
    ids, texts = zip(*read_sample_rows(sample, "documents", "doc_id", "text"))
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        compute_expected_components(ids, fingerprints),
    )
    assert_rows_equal(build_simhash_report(spark, sample), expected)


def test_tiling_dense_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(400))
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    nodes_df = frame(spark, "id long, node long", enumerate(map(signed, fingerprints)))
    components_df = assign_component_ids(
        nodes_df,
        find_near_duplicate_links(nodes_df, SimHashSettings(slice_rows=16)),
        "id",
    )
    expected = compute_expected_components(list(range(400)), fingerprints)
    assert 1 < len(set(expected)) < 300
    assert_rows_equal(components_df.select("id", "component_id"), enumerate(expected))


LONG_TEXT = generate_text(random.Random(1), 120_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "oNE"),
    (6, "É two"),
    (7, "é two"),
    (8, "a\u00a0b c\x0bd"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + " end"),
    (11, "a b c"),
    (11, "a b c"),
    (11, "another text here"),
    (None, "A  B\nC"),
    (None, "no id at all"),
    (None, "no id at all"),
]


def test_edge_case_rows(spark):
    ids = [row[0] for row in EDGE_CASE_ROWS]
    fingerprints = [reference_simhash(text) for _, text in EDGE_CASE_ROWS]
    expected = zip(
        ids, map(signed, fingerprints), compute_expected_components(ids, fingerprints)
    )
    assert_rows_equal(
        cluster_by_simhash(create_texts_df(spark, EDGE_CASE_ROWS)), expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = create_texts_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 7, 8, 10, 12, 14)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert cluster_by_simhash(create_texts_df(spark, [])).collect() == []
