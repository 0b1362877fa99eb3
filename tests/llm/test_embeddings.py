"""Tests for embedding clustering against brute-force cosine similarity, and for LSH retrieval."""

import math

import numpy as np
import pytest

from chargelake.llm.buckets import NO_CLIQUE
from chargelake.llm.crowds import Crowds
from chargelake.llm.embeddings import EmbeddingSettings, cluster_by_embedding
from chargelake.llm.quantiser import Quantiser, learn_rotation, normalize_rows
from chargelake.llm.reports import build_embedding_report
from tests.llm.corpus import (
    read_sample_rows,
    get_component_min_ids,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_vectors_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=points.shape)
    orthogonal = normalize_rows(noise - np.vecdot(noise, points)[:, None] * points)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_cosine_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    unit_vectors = normalize_rows(np.array(vectors))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    min_ids = get_component_min_ids(ids, np.argwhere(adjacency))
    return [
        (i, int(n) - 1, min_id, i == min_id)
        for i, n, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    ]


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    points = np.random.default_rng(0).normal(size=(2000, 64)) * np.geomspace(
        1, 0.05, 64
    )
    baseline, learned = (
        learn_rotation(points, np.random.default_rng(1), n) for n in (0, 20)
    )
    assert np.allclose(learned.T @ learned, np.eye(64))
    assert np.abs(points @ learned).sum() > 1.02 * np.abs(points @ baseline).sum()
    assert np.abs((points @ learned > 0).mean(axis=0) - 0.5).max() < 0.06


@pytest.mark.parametrize("length, lean", [(3, 0), (64, 0), (64, 1.0), (256, 0.3)])
@pytest.mark.parametrize("n_rows", [1_000, 100_000_000])
def test_retrieves_pairs_at_threshold_for_any_corpus_size(length, lean, n_rows):
    rng = np.random.default_rng(0)
    sample, points = (
        normalize_rows(rng.normal(lean, size=(n, length))) for n in (2048, 1000)
    )
    quantizer = Quantiser.fit(sample, n_rows, min_cosine=0.93, recall=0.995, seed=0)
    buckets, sketches = quantizer.encode(points)
    neighbor_buckets, neighbor_sketches = quantizer.encode(
        generate_vectors_at_cosine(points, 0.93, rng)
    )
    in_radius = (
        np.bitwise_count((sketches ^ neighbor_sketches).view(np.uint64)).sum(axis=1)
        <= quantizer.radius
    )
    assert ((buckets == neighbor_buckets).any(axis=1) & in_radius).mean() > 0.97


def test_dense_near_duplicate_cluster_does_not_increase_hash_table_count():
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.normal(size=(2048, 64)))
    skewed_points = np.vstack(
        (points, generate_vectors_at_cosine(points[[0] * 2048], 0.99, rng))
    )
    baseline, skewed = (
        Quantiser.fit(sample, 10_000, 0.93, 0.995, 0)
        for sample in (points, skewed_points)
    )
    assert skewed.n_tables == baseline.n_tables


def test_min_similarity_within_cliques_is_just_above_threshold():
    angles = np.linspace(0, 2 * math.pi, 2000, endpoint=False)
    circle = np.column_stack((np.cos(angles), np.sin(angles)))
    cliques = Crowds.fit(circle, 0.93).cliques(circle)
    same_clique = np.equal.outer(cliques, cliques) & (cliques != NO_CLIQUE)
    assert 0.93 <= (circle @ circle.T)[same_clique].min() < 0.935


def test_sample_matches_brute_force(spark, sample):
    rows = read_sample_rows(sample, "embeddings", "vec_id", "embedding", "label")
    assert_rows_equal(
        build_embedding_report(spark, sample), brute_force_cosine_dedup(rows)
    )


def test_dense_cluster_chain_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.normal(size=(200, 64)))
    dense_cluster = generate_vectors_at_cosine(points[[0] * 150], 0.99, rng)
    angles = np.arange(1, 12)[:, None] * 0.25
    chain = np.cos(angles) * points[1] + np.sin(angles) * generate_vectors_at_cosine(
        points[[1]], 0, rng
    )
    vectors = np.vstack(
        (points, dense_cluster, 3 * chain, dense_cluster[[0] * 30], points[[2] * 4])
    )
    rows = [
        (-n, vector.tolist(), int(n % 50 == 49)) for n, vector in enumerate(vectors)
    ]
    clusters = cluster_by_embedding(
        frame(spark, EMBEDDING_SCHEMA, rows), EmbeddingSettings(slice_rows=32)
    )
    assert_rows_equal(clusters, brute_force_cosine_dedup(rows))


def test_counts_core_and_border_edges_of_dense_cluster_once(spark):
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.normal(size=(100, 64)))
    shells = [
        generate_vectors_at_cosine(points[[0] * 200], cosine, rng)
        for cosine in (0.995, 0.975, 0.95)
    ]
    vectors = np.vstack((*shells, points, shells[0][:20], shells[1][:20]))
    rows = [(n, vector.tolist(), int(n % 10 == 9)) for n, vector in enumerate(vectors)]
    clusters = cluster_by_embedding(
        frame(spark, EMBEDDING_SCHEMA, rows), EmbeddingSettings(recall=1 - 1e-9)
    )
    assert_rows_equal(clusters, brute_force_cosine_dedup(rows))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.normal(size=(2000, 64)))
    above = generate_vectors_at_cosine(points[:1000], 0.9301, rng)
    below = generate_vectors_at_cosine(points[1000:], 0.9299, rng)
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(np.vstack((points, above, below)))
    ]
    actual = (
        cluster_by_embedding(frame(spark, EMBEDDING_SCHEMA, rows))
        .orderBy("vec_id")
        .toPandas()
    )
    expected_n_links = np.array(
        [n_links for _, n_links, *_ in brute_force_cosine_dedup(rows)]
    )
    assert (actual.n_links <= expected_n_links).all()
    assert actual.n_links.sum() > 0.97 * expected_n_links.sum()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (None, [1.0, 0.0], 0)]
    rows += [(22, [1.0, 0.0], 1), (23, [1.0, 0.0, 0.0], 0), (24, [1.0], 0)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1e300, 0.0], 0), (31, [1e-300, -0.0], 0), *[(32, [1.0, 0.1], 0)] * 2]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id in (30, 31, 32, 32)]
    assert_rows_equal(
        cluster_by_embedding(
            with_conflicting_columns(frame(spark, EMBEDDING_SCHEMA, rows))
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert cluster_by_embedding(frame(spark, EMBEDDING_SCHEMA, [])).collect() == []
