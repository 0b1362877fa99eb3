"""Equi-joins and dimension lookups.

A join side is broadcast only if its measured size is small, and shuffled otherwise. Every join goes
through ``join_on``, which keeps shuffle joins eligible for skew join optimization.
"""

import zlib
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions.names import get_existing_columns, has_column, quoted
from chargelake.operators.columns import fill_defaults
from chargelake.operators.filters import keys_not_null
from chargelake.operators.ranking import SortOrder, first_per_key, latest_per_key

JoinKeys = str | Sequence[str] | Mapping[str, str]

_MAX_BROADCAST_ROWS = 1_000_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
    skewed: bool = True,
) -> DataFrame:
    """Join on shared key names or a ``{left key: right key}`` mapping, dropping the right keys.

    Put the potentially skewed side on the left. Adaptive query execution (AQE) splits a skewed
    partition only if both sides come directly from a shuffle and nothing downstream relies on the
    output partitioning. That fails when an adjacent aggregate, window or join on the same key
    shares the partitioning. To prevent this, the condition includes a constant tag specific to this
    join, which forces dedicated shuffles without changing the result. If no key can be skewed, pass
    ``skewed=False`` to omit the tag and reuse the inputs' existing bucketing or partitioning.
    """
    key_map = _normalize_join_keys(on)
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(key_map.values())}
    key_pairs = [
        (quoted(left_key), right_aliases[right_key])
        for left_key, right_key in key_map.items()
    ]
    if skewed:
        join_tag = zlib.crc32(repr((how, right.columns)).encode())
        # A join key must reference each side's columns; Spark optimizes a bare literal away.
        key_pairs.append(
            tuple(f"pmod(hash({key}), 1) + {join_tag}" for key in key_pairs[0])
        )
    eq_op = "<=>" if nulls_match else "="
    condition = F.expr(" AND ".join(f"{lhs} {eq_op} {rhs}" for lhs, rhs in key_pairs))
    if how in ("left_semi", "left_anti"):
        keys_df = right.selectExpr(
            *(f"{quoted(key)} AS {alias}" for key, alias in right_aliases.items())
        )
        return left.join(keys_df, condition, how)
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return rows whose key is in ``keys_df``, which should have no heavily duplicated keys."""
    return join_on(df, keys_df, on, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return rows whose key is not in ``keys_df``. Rows with a null key are always returned."""
    return join_on(df, keys_df, on, "left_anti")


def join_batch(
    table: DataFrame,
    batch: DataFrame,
    batch_row_count: int,
    on: JoinKeys,
    how: str = "left_semi",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a large table with a narrow batch that has a known row count and unique keys.

    A batch of up to one million rows is broadcast to avoid shuffling the table.
    """
    batch = F.broadcast(batch) if batch_row_count <= _MAX_BROADCAST_ROWS else batch
    return join_on(table, batch, on, how, nulls_match)


def repartition_to_buckets(
    df: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Repartition by ``keys`` to match a bucketed table. Does nothing if ``n_buckets`` is 0.

    A join adopts the partitioning of the side with more partitions. Without this step, joining even
    a few aggregated or ranked rows makes Spark shuffle the whole bucketed table.
    """
    return df.repartition(n_buckets, *map(quoted, keys)) if n_buckets else df


def dedupe_labels(dimension: DataFrame) -> DataFrame:
    """Deduplicate an ``(id, name)`` dimension by id, keeping the minimum name."""
    return (
        dimension.dropna(subset=["id", "name"])
        .groupBy("id")
        .agg(F.min("name").alias("name"))
    )


def lookup_label(
    fact: DataFrame,
    key: str,
    dimension: DataFrame,
    output_col: str,
    default: str | None = None,
) -> DataFrame:
    """Look up a foreign key's name in an ``(id, name)`` dimension with unique ids.

    ``default`` is used if the name is null, the key is unmatched, or the key or name column is
    missing.
    """
    if not (has_column(fact, key) and has_column(dimension, "name")):
        return fact.withColumn(output_col, F.lit(default).cast("string"))
    labeled = join_on(
        fact, dimension.selectExpr("id", f"name AS {quoted(output_col)}"), {key: "id"}
    )
    return labeled if default is None else fill_defaults(labeled, {output_col: default})


def lookup_roles(
    fact: DataFrame,
    roles: Mapping[str, str],
    dimension: DataFrame,
    default: str | None = None,
) -> DataFrame:
    """Resolve foreign keys, given as ``{key: output column}``, against a role-playing dimension."""
    for key, output_col in roles.items():
        fact = lookup_label(fact, key, dimension, output_col, default)
    return fact


def lookup_polymorphic(
    fact: DataFrame,
    key: str,
    dimensions: Sequence[DataFrame],
    output_col: str,
    default: str | None = None,
) -> DataFrame:
    """Resolve a polymorphic foreign key. Earlier dimensions take precedence when ids collide."""
    ranked = (
        d.selectExpr("id", "name", f"{rank} AS rank")
        for rank, d in enumerate(dimensions)
    )
    labels = (
        reduce(DataFrame.union, ranked)
        .dropna()
        .groupBy("id")
        .agg(F.min(F.struct("rank", "name"))["name"].alias("name"))
    )
    return lookup_label(fact, key, labels, output_col, default)


def filter_by_label(
    fact: DataFrame, key: str, dimension: DataFrame, output_col: str, label: str
) -> DataFrame:
    """Keep the rows whose key resolves to ``label``, and add the label as ``output_col``.

    As with all other filters, no rows are dropped if the source column is missing.
    """
    if not has_column(fact, key):
        return fact.withColumn(output_col, F.lit(None).cast("string"))
    filtered = semi_join_keys(
        fact, dimension.where(F.col("name") == label), {key: "id"}
    )
    return filtered.withColumn(output_col, F.lit(label))


def join_suffixed(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, suffixes: tuple[str, str]
) -> DataFrame:
    """Join two DataFrames, adding a per-side suffix to overlapping column names."""
    key_map = _normalize_join_keys(on)
    overlapping = get_existing_columns(
        left, [name for name in right.columns if name not in key_map.values()]
    )
    left_renames, right_renames = (
        {name: name + suffix for name in overlapping} for suffix in suffixes
    )
    renamed_keys = {
        left_renames.get(key, key): right_key for key, right_key in key_map.items()
    }
    return join_on(
        left.withColumnsRenamed(left_renames),
        right.withColumnsRenamed(right_renames),
        renamed_keys,
        how,
    )


def join_parent(children: DataFrame, parent_key: str, parents: DataFrame) -> DataFrame:
    """Left join each row to its parent, suffixing overlapping parent columns with ``_parent``."""
    return join_suffixed(children, parents, {parent_key: "id"}, "left", ("", "_parent"))


def join_ancestor_keys(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    ancestor_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add the parent's ancestor key columns to each child row."""
    return join_on(children, parents.select(key, *ancestor_keys), key, how)


def join_bridge(
    bridge: DataFrame,
    dimension: DataFrame,
    details: DataFrame,
    key: str,
    detail_order: SortOrder,
) -> DataFrame:
    """Join a many-to-many bridge table to its dimension and the first detail row per key."""
    enriched = join_on(
        dimension, first_per_key(details, [key], detail_order), key, skewed=False
    )
    return join_on(bridge, enriched, key)


def join_latest_child(
    parents: DataFrame,
    children: DataFrame,
    on: Mapping[str, str],
    time: str,
    ties: SortOrder,
    columns: Sequence[str],
    n_buckets: int = 0,
) -> DataFrame:
    """Left join each parent, unique per key, to the given columns of its latest child.

    Parents bucketed by the join key into ``n_buckets`` buckets are not shuffled. Otherwise, a
    shuffle hash join builds on the narrow child side, so wide parent rows avoid a sort and spill.
    """
    keys = list(on.values())
    latest = latest_per_key(children.where(keys_not_null(keys)), keys, time, ties)
    latest = repartition_to_buckets(latest.select(*keys, *columns), keys, n_buckets)
    return join_on(
        parents, latest if n_buckets else latest.hint("shuffle_hash"), on, skewed=False
    )


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    if isinstance(on, Mapping):
        return on
    return {key: key for key in ([on] if isinstance(on, str) else on)}
