"""Tests for connected components and pairwise comparisons within buckets."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from chargelake.llm.buckets import (
    NO_CLIQUE,
    iter_pair_blocks,
    compare_in_tiles,
    assign_tiles_by_clique,
    assign_tiles,
    pairs_in,
)
from chargelake.llm.graph import LINK_SCHEMA, assign_component_ids
from tests.llm.corpus import get_component_min_ids
from tests.support import assert_rows_equal, frame

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_finds_components_of_shuffled_chain_two_stars_and_isolated_nodes(
    spark, configure
):
    configure(ARROW_BATCH_SIZE_KEY, "7")
    chain = random.Random(0).sample(range(100), 100)
    edges = [*pairwise(chain), *((n, 100) for n in range(101, 150))]
    edges += [(199, n) for n in range(150, 199)]
    edges_df = frame(spark, LINK_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    ids = [-node for node in range(203)]
    nodes_df = frame(spark, "node long, id long", enumerate(ids))
    expected = zip(range(203), ids, get_component_min_ids(ids, edges))
    assert_rows_equal(assign_component_ids(nodes_df, edges_df, "id"), expected)


def cells_in(batch: pa.RecordBatch):
    for left, right, mask in iter_pair_blocks(batch):
        rows, columns = np.nonzero(mask)
        yield left.start + rows, right.start + columns


def get_compared_pairs(tiled_df: DataFrame, pair_fn) -> DataFrame:
    def build_pair_batch(batch):
        left, right = map(np.concatenate, zip(*pair_fn(batch)))
        bucket = batch["bucket"].to_numpy()
        node = batch["node"].to_numpy()
        endpoints = np.sort([node[left], node[right]], axis=0)
        return pa.record_batch(
            {"bucket": bucket[left], "a": endpoints[0], "b": endpoints[1]}
        )

    return compare_in_tiles(tiled_df, build_pair_batch, "bucket long, a long, b long")


@pytest.mark.parametrize("pairs", [pairs_in, cells_in])
def test_compares_each_pair_in_skewed_bucket_once_with_bounded_tile_size(
    spark, configure, pairs
):
    configure(ARROW_BATCH_SIZE_KEY, "7")
    sizes = {0: 60, 1: 9, 2: 8, 3: 1}
    rows = [(bucket, node) for bucket, size in sizes.items() for node in range(size)]
    tiled_df = assign_tiles(frame(spark, "bucket long, node long", rows), slice_rows=8)
    expected = [
        (b, *pair) for b, size in sizes.items() for pair in combinations(range(size), 2)
    ]
    assert_rows_equal(get_compared_pairs(tiled_df, pairs), expected)
    assert (
        max(
            row["count"] for row in tiled_df.groupBy("bucket", "tile").count().collect()
        )
        < 30
    )


@pytest.mark.parametrize("pairs", [pairs_in, cells_in])
def test_skips_only_pairs_within_largest_clique_of_skewed_bucket(spark, pairs):
    mixed_cliques = [7] * 30 + [3] * 10 + [NO_CLIQUE] * 35
    buckets = {0: mixed_cliques, 1: [7] * 40, 2: [NO_CLIQUE] * 20, 3: [3, 3]}
    rows = [
        (b, node, clique)
        for b, cliques in buckets.items()
        for node, clique in enumerate(cliques)
    ]
    tiled_df = assign_tiles_by_clique(
        frame(spark, "bucket long, node long, clique int", rows), 8
    )
    expected = [
        (bucket, a, b)
        for bucket, cliques in buckets.items()
        for a, b in combinations(range(len(cliques)), 2)
        if not cliques[a] == cliques[b] == 7
    ]
    assert_rows_equal(get_compared_pairs(tiled_df, pairs), expected)


def test_tiled_row_count_scales_linearly_with_clique_size(spark):
    clique_expr = f"if(id < 5, {NO_CLIQUE}, 0) AS clique"
    entries = spark.range(100_000).selectExpr(
        "id div 100000 AS bucket", "id AS node", clique_expr
    )
    assert assign_tiles_by_clique(entries, slice_rows=100).count() < 110_000
