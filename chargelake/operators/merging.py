"""Append, upsert and replace rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.names import column, get_existing_columns, quoted
from chargelake.operators.casting import align_to_schema
from chargelake.operators.filters import keys_not_null
from chargelake.operators.joins import anti_join_keys, repartition_to_buckets, join_on
from chargelake.operators.ranking import SortOrder, first_per_key


class DuplicateKeyError(ValueError):
    """Raised when source rows share a key and no sort order is given to deduplicate them."""


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def distinct_keys(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Return the distinct non-null values of ``columns`` as strings, ignoring missing columns."""
    keys = F.array(
        *(column(name).cast("string") for name in get_existing_columns(df, columns))
    )
    return (
        df.select(F.explode(keys.cast("array<string>")).alias(output_col))
        .dropna()
        .distinct()
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their counts in ``n_rows``. Nulls are treated as equal."""
    return (
        df.groupBy(*map(quoted, keys))
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if two rows share a key that contains no nulls."""
    duplicate = find_duplicate_keys(source.where(keys_not_null(keys)), keys).first()
    if duplicate:
        raise DuplicateKeyError(
            f"repeated key {duplicate.asDict()}; pass an order to choose a row"
        )


def dedupe_non_null_keys(
    source: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Keep the first row per non-null key, plus all rows with a null in any key column."""
    has_key = keys_not_null(keys)
    return first_per_key(source.where(has_key), keys, order).union(
        source.where(~has_key)
    )


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: SortOrder = ()
) -> DataFrame:
    """Upsert like SQL ``MERGE``, returning the target schema plus an ``outcome`` column.

    Matched target rows are fully replaced (``updated``), unmatched source rows are ``inserted`` and
    unmatched target rows are ``kept``. Keys containing a null never match. Duplicate source keys
    raise an error unless ``order`` is given to deduplicate them.
    """
    if order:
        source = dedupe_non_null_keys(source, keys, order)
    else:
        require_unique_keys(source, keys)
    source = align_to_schema(source, target.schema)
    row_struct = F.struct(*map(quoted, target.columns))
    existing = join_on(
        target, source.select(*keys, row_struct.alias("_new")), keys
    ).select(
        F.coalesce("_new", row_struct).alias("_row"),
        F.when(F.col("_new").isNull(), "kept").otherwise("updated").alias("outcome"),
    )
    inserts = anti_join_keys(source, target.select(*keys).distinct(), keys)
    return existing.select("_row.*", "outcome").union(
        inserts.withColumn("outcome", F.lit("inserted"))
    )


def filter_newer_than_stored(
    source: DataFrame, target: DataFrame, key: str, version: Column, n_buckets: int = 0
) -> DataFrame:
    """Return the row with the highest non-null version per key, unless the target is up to date.

    Upserting the result is idempotent and independent of delivery order. ``target`` must be unique
    per key, and is not shuffled if it is bucketed by that key into ``n_buckets`` buckets.
    """
    latest = first_per_key(source, [key], [version.desc()])
    latest = repartition_to_buckets(latest, [key], n_buckets).hint("shuffle_hash")
    return (
        join_on(latest, target.select(key, version.alias("_stored")), key, skewed=False)
        .where(F.col("_stored").isNull() | (version > F.col("_stored")))
        .drop("_stored")
    )


def replace_groups(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    listed: DataFrame | None = None,
) -> DataFrame:
    """Delete all target rows whose key is in ``listed``, then append ``source``.

    ``listed`` defaults to the keys of ``source``, which is an upsert if the table has unique keys.
    A listed key with no source rows is deleted without replacement.
    """
    listed = source if listed is None else listed
    return anti_join_keys(target, listed, keys).unionByName(source)
