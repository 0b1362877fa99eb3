"""Near-duplicate vector detection using multi-index Hamming tables over learnt binary codes.

Identical vectors are counted and indexed once. The hash tables store only codes; a full vector is
fetched only for buckets that contain another code within the Hamming radius, and those candidate
pairs are reranked by exact cosine similarity. Each pair is counted only in the first table where it
collides, so tasks can emit link counts and a spanning forest instead of the pairs. The core of a
large near-duplicate cluster is a clique, whose members are counted and compared only with vectors
outside it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.arrays import find_run_boundaries
from chargelake.llm.buckets import (
    NO_CLIQUE,
    iter_pair_blocks,
    compare_in_tiles,
    assign_tiles_by_clique,
    pairs_in,
)
from chargelake.llm.crowds import Crowds
from chargelake.llm.graph import UnionFind, assign_component_ids
from chargelake.llm.quantiser import Quantiser, normalize_rows
from chargelake.operators.joins import join_on
from chargelake.sources.scratch import materialize

_CODES_SCHEMA = (
    "node long, space long, copies long, clique int,"
    " substrings array<int>, sketch_low long, sketch_high long"
)
_CANDIDATES_SCHEMA = (
    "bucket long, tile long, side int, table_no int, node long, clique int"
)
_DENSE_TILE_THRESHOLD = 64


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold and index parameters for near-duplicate detection.

    ``recall`` is the target for pairs at exactly ``min_cosine``; closer pairs have higher recall.
    The quantiser and cluster centroids are fitted on at most ``fit_rows`` distinct vectors, but
    every vector is indexed. ``slice_rows`` only bounds the work per task.
    """

    min_cosine: float = 0.93
    recall: float = 0.995
    fit_rows: int = 8192
    seed: int = 0
    slice_rows: int = 512

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.recall < 1):
            raise ValueError("need 0 < min_cosine <= 1 and 0 < recall < 1")


def cluster_by_embedding(
    vectors_df: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Vectors are linked only if they have the same label and length and a double-precision cosine
    similarity of at least ``min_cosine``. ``component_id`` is the smallest id in the connected
    component, and that row is kept. A row has no links, and is kept, if its id or label is null or
    if its vector is null, empty, zero or has a null or non-finite element. Exact duplicates are
    linked to each other.
    """
    space_key = F.xxhash64("label", F.size("embedding"))
    content_hash = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2))
    )
    keyed_df = vectors_df.select(
        "vec_id",
        "embedding",
        space_key.alias("space"),
        F.when(_is_valid_embedding(), content_hash).alias("content"),
    )
    distinct_df = materialize(
        keyed_df.where("content IS NOT NULL")
        .groupBy("content", "space", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    neighbours_df = materialize(
        _find_near_duplicate_links(distinct_df, settings), "neighbours"
    )

    nodes_df = distinct_df.select("content", "node", "copies", "first_id")
    links_df = neighbours_df.where("node <> parent").select("node", "parent")
    degrees_df = neighbours_df.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    with_degrees_df = join_on(nodes_df, degrees_df, "node", skewed=False)
    components_df = assign_component_ids(with_degrees_df, links_df, "first_id")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("n_near", F.lit(0))
    component_id = F.coalesce("component_id", "vec_id")
    return join_on(
        keyed_df.select("vec_id", "content"), components_df, "content"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return F.isnotnull("vec_id") & F.isnotnull("label") & is_finite & is_nonzero


def _fit_index(
    distinct_df: DataFrame, settings: EmbeddingSettings
) -> tuple[Quantiser, Crowds]:
    """Fit the quantiser and centroids at the maximum vector length, zero-padding shorter vectors."""
    space_counts_df = distinct_df.groupBy(
        "space", F.size("embedding").alias("length")
    ).count()
    max_rows, max_length = space_counts_df.agg(F.max("count"), F.max("length")).first()
    sample = (
        distinct_df.orderBy("content")
        .limit(settings.fit_rows)
        .select("embedding")
        .toArrow()
    )
    unit_vectors = _to_unit_vectors(
        sample["embedding"].combine_chunks(), max(max_length or 0, 2)
    )
    quantiser = Quantiser.fit(
        unit_vectors, max_rows or 0, settings.min_cosine, settings.recall, settings.seed
    )
    return quantiser, Crowds.fit(unit_vectors, settings.min_cosine)


def _find_near_duplicate_links(
    distinct_df: DataFrame, settings: EmbeddingSettings
) -> DataFrame:
    """Return ``(node, parent, n_near)`` per vector and per tile or clique in which it has links."""
    quantiser, clusters = _fit_index(distinct_df, settings)
    vectors_df = distinct_df.select("node", "space", "copies", "embedding")
    codes_df = materialize(
        vectors_df.mapInArrow(
            partial(_encode_batches, quantiser, clusters), _CODES_SCHEMA
        ),
        "codes",
    )
    entries_df = (
        codes_df.select("*", F.posexplode("substrings").alias("table_no", "substring"))
        .withColumn("bucket", F.xxhash64("space", "table_no", "substring"))
        .drop("space", "copies", "substrings", "substring")
    )
    tiled_df = assign_tiles_by_clique(entries_df, settings.slice_rows)
    candidates_df = compare_in_tiles(
        tiled_df, partial(_retrieve_candidates, quantiser.radius), _CANDIDATES_SCHEMA
    )
    with_vectors_df = join_on(
        candidates_df,
        distinct_df.select("node", "embedding", "copies"),
        "node",
        "inner",
    )
    rerank = partial(_rerank_candidates, quantiser, settings.min_cosine)
    reranked_df = compare_in_tiles(
        with_vectors_df, rerank, "node long, parent long, n_near long"
    )
    return reranked_df.unionByName(_link_clique_members(codes_df))


def _link_clique_members(codes_df: DataFrame) -> DataFrame:
    """Link each member to its clique's smallest node and count the other members' rows."""
    members_df = codes_df.where(F.col("clique") != NO_CLIQUE)
    totals_df = members_df.groupBy("space", "clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("n_rows")
    )
    joined_df = join_on(members_df, totals_df, ["space", "clique"], "inner")
    return joined_df.selectExpr("node", "parent", "n_rows - copies AS n_near")


def _encode_batches(
    code: Quantiser, crowds: Crowds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = _to_unit_vectors(batch["embedding"], len(code.centre))
        substrings, sketch = code.encode(unit_vectors)
        offsets = np.arange(len(batch) + 1) * code.n_tables
        columns = {
            "node": batch["node"],
            "space": batch["space"],
            "copies": batch["copies"],
            "clique": crowds.cliques(unit_vectors),
            "substrings": pa.ListArray.from_arrays(offsets, substrings.ravel()),
            "sketch_low": sketch[:, 0],
            "sketch_high": sketch[:, 1],
        }
        yield pa.record_batch(columns)


def _retrieve_candidates(radius: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return entries within ``radius`` of another entry in their tile that shares no clique.

    A tile whose sides are all too large to result from random collisions holds near-duplicates, so
    it is passed through unfiltered.
    """
    bucket, tile, side = (rows[name].to_numpy() for name in ("bucket", "tile", "side"))
    tile_size, side_size = (
        np.repeat(sizes, sizes)
        for sizes in map(
            np.diff,
            (
                find_run_boundaries(bucket, tile),
                find_run_boundaries(bucket, tile, side),
            ),
        )
    )
    other_side_size = np.where(side == 0, tile_size, tile_size - side_size)
    is_candidate = np.minimum(side_size, other_side_size) > _DENSE_TILE_THRESHOLD
    sparse_rows = rows.filter(~is_candidate)
    indices = np.flatnonzero(~is_candidate)
    cliques = sparse_rows["clique"].to_numpy()
    sketch = [sparse_rows[name].to_numpy() for name in ("sketch_low", "sketch_high")]
    for left, right in pairs_in(sparse_rows):
        is_match = (
            _hamming_distance(half[left] ^ half[right] for half in sketch) <= radius
        )
        is_match &= _share_no_clique(cliques[left], cliques[right])
        is_candidate[indices[left[is_match]]] = is_candidate[
            indices[right[is_match]]
        ] = True
    return rows.select(["bucket", "tile", "side", "table_no", "node", "clique"]).filter(
        is_candidate
    )


def _rerank_candidates(
    code: Quantiser, min_cosine: float, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Link pairs within the radius and cosine threshold that share no clique or earlier bucket."""
    nodes, copies, tables, cliques = (
        rows[name].to_numpy() for name in ("node", "copies", "table_no", "clique")
    )
    unit_vectors = _to_unit_vectors(rows["embedding"], len(code.centre))
    substrings, sketch = (
        np.ascontiguousarray(part.T) for part in code.encode(unit_vectors)
    )
    parents = nodes.copy()
    n_near = np.zeros(len(rows), dtype=np.int64)
    for left, right, is_linked in iter_pair_blocks(rows):
        is_linked &= _share_no_clique(cliques[left, None], cliques[right])
        for earlier_keys in substrings[: tables[left.start]]:
            is_linked &= earlier_keys[left, None] != earlier_keys[right]
        if not is_linked.any():
            continue
        is_linked &= (
            _hamming_distance(half[left, None] ^ half[right] for half in sketch)
            <= code.radius
        )
        is_linked &= unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        n_near[left] += is_linked @ copies[right]
        n_near[right] += copies[left] @ is_linked
        union_find, (i, j) = UnionFind(nodes[left.start : right.stop]), np.nonzero(
            is_linked
        )
        union_find.unite(i, j + right.start - left.start)
        parents[left.start : right.stop] = union_find.parents()
    return pa.record_batch({"node": nodes, "parent": parents, "n_near": n_near}).filter(
        n_near > 0
    )


def _share_no_clique(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right) | (left == NO_CLIQUE)


def _hamming_distance(xor_halves: Iterator[np.ndarray]) -> np.ndarray:
    return sum(np.bitwise_count(half.view(np.uint64)) for half in xor_halves)


def _to_unit_vectors(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), n_dims))
    has_value = np.arange(n_dims) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    return normalize_rows(matrix)
