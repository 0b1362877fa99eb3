"""Pairwise comparison within index buckets in bounded memory, regardless of bucket skew.

An oversized bucket is split into slices, and each pair of slices forms a tile that any task can
process. Every pair of entries in a bucket occurs in exactly one tile, so no bucket is truncated.
Pairs exist only as temporary arrays inside a task, which outputs at most one row per entry.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.arrays import chunk_by_weight, concat_ranges, find_run_boundaries
from chargelake.operators.joins import join_on
from chargelake.sources.scratch import materialize

NO_CLIQUE = -1

_PAIR_BATCH_SIZE = 1 << 15


def assign_tiles(entries_df: DataFrame, slice_rows: int) -> DataFrame:
    """Add ``tile`` and ``side`` to entries that have a ``bucket`` and a ``node`` unique within it.

    A tile holds either one slice on side 0 or two slices on sides -1 and 1. Slices have about
    ``slice_rows`` entries, shrinking to as little as a quarter of that to provide one tile per
    shuffle partition.
    """
    count_slices = _make_slice_counter(entries_df, slice_rows)
    slices_df = entries_df.groupBy("bucket").agg(
        count_slices(F.count("*")).alias("n_slices")
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    return _replicate_to_tiles(
        entries_df,
        slices_df.where("n_slices > 1"),
        _hash_to_slice(n_slices),
        n_slices,
        n_slices,
    )


def assign_tiles_by_clique(entries_df: DataFrame, slice_rows: int) -> DataFrame:
    """Assign tiles like ``assign_tiles`` when pairs that share a ``clique`` need no comparison.

    The largest clique in an oversized bucket gets dedicated slices, which are paired only with
    slices of non-members. Its tile count therefore grows linearly rather than quadratically.
    """
    count_slices = _make_slice_counter(entries_df, slice_rows)
    largest_clique = F.max(
        F.when(F.col("clique") != NO_CLIQUE, F.struct("count", "clique"))
    )
    n_members = F.coalesce("largest.count", F.lit(0))
    oversized_df = (
        entries_df.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("n_entries"), largest_clique.alias("largest"))
        .where(count_slices(F.col("n_entries")) > 1)
        .select(
            "bucket",
            F.col("largest.clique").alias("inner_clique"),
            count_slices(n_members).alias("n_inner"),
            count_slices(F.col("n_entries") - n_members).alias("n_outer"),
        )
    )
    n_inner = F.coalesce("n_inner", F.lit(0))
    n_outer = F.coalesce("n_outer", F.lit(1))
    is_member = F.col("clique") == F.col("inner_clique")
    n_slices = n_outer + n_inner
    slice_id = F.when(is_member, n_outer + _hash_to_slice(n_inner)).otherwise(
        _hash_to_slice(n_outer)
    )
    return _replicate_to_tiles(
        entries_df,
        oversized_df,
        slice_id,
        F.when(is_member, n_outer).otherwise(n_slices),
        n_slices,
    )


def compare_in_tiles(
    tiled_df: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to batches of whole tiles, as ``pairs_in`` and ``iter_pair_blocks`` need."""
    sorted_df = tiled_df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side"
    )
    return sorted_df.mapInArrow(
        lambda batches: map(compare_fn, _align_batches_to_tiles(batches)), schema
    )


def pairs_in(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare, in chunks. Best suited to many small tiles.

    Rows on side 0 pair with the rest of their tile, and rows on side -1 pair with side 1.
    """
    bucket, tile, side = (rows[name].to_numpy() for name in ("bucket", "tile", "side"))
    tile_end, side_end = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            find_run_boundaries(bucket, tile),
            find_run_boundaries(bucket, tile, side),
        )
    )
    indices = np.arange(len(rows))
    right_starts = np.where(side == 0, indices + 1, side_end)
    counts = tile_end - right_starts
    for chunk in chunk_by_weight(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(indices[chunk], counts[chunk]), concat_ranges(
            right_starts[chunk], counts[chunk]
        )


def iter_pair_blocks(rows: pa.RecordBatch) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the same pairs as ``pairs_in``, one tile at a time, as two row slices and a mask."""
    bucket, tile, side = (rows[name].to_numpy() for name in ("bucket", "tile", "side"))
    for start, end in pairwise(find_run_boundaries(bucket, tile)):
        if side[start] == 0:
            yield slice(start, end), slice(start, end), np.tri(
                end - start, k=-1, dtype=bool
            )
        else:
            split = start + np.searchsorted(side[start:end], 0)
            yield slice(start, split), slice(split, end), np.ones(
                (split - start, end - split), bool
            )


def _make_slice_counter(
    entries_df: DataFrame, slice_rows: int
) -> Callable[[Column], Column]:
    """Return a function that maps an entry count to the number of slices to split it into."""
    n_partitions = int(entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = F.lit(math.isqrt(2 * n_partitions))
    return lambda n: F.ceil(
        F.greatest(n / slice_rows, F.least(4 * n / slice_rows, target_slices))
    )


def _hash_to_slice(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_slices)


def _replicate_to_tiles(
    entries_df: DataFrame,
    oversized_df: DataFrame,
    slice_id: Column,
    n_paired: Column,
    n_slices: Column,
) -> DataFrame:
    """Replicate each entry to the tiles that pair its slice with the first ``n_paired`` slices."""
    other_id = F.col("other")
    return (
        join_on(entries_df, materialize(oversized_df, "crowded"), "bucket")
        .withColumn(
            "other", F.explode(F.when(n_paired > 0, F.sequence(F.lit(0), n_paired - 1)))
        )
        .select(
            *entries_df.columns,
            (
                F.least(slice_id, other_id) * n_slices + F.greatest(slice_id, other_id)
            ).alias("tile"),
            F.signum(slice_id - other_id).cast("int").alias("side"),
        )
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows on tile boundaries, buffering each batch's last tile until it is complete."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(
            find_run_boundaries(rows["bucket"].to_numpy(), rows["tile"].to_numpy())[-2]
        )
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending
