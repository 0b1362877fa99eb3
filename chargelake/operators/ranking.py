"""Rank and deduplicate rows by key. Sort orders are total, so results are deterministic."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelake.functions.names import column, get_existing_columns, quoted
from chargelake.functions.parsing import read_time
from chargelake.functions.values import row_null_count

log = logging.getLogger(__name__)

SortOrder = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans a filtered rank as a window group limit both before and after the shuffle, so each
    input partition shuffles at most ``n`` rows per key, regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*map(quoted, keys)).orderBy(*order))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreakers: SortOrder
) -> DataFrame:
    """Return the latest row per key. Unparseable timestamps rank last."""
    return first_per_key(
        df, keys, [read_time(time_col).desc_nulls_last(), *tiebreakers]
    )


def most_complete_per_key(
    df: DataFrame, keys: Sequence[str], tiebreakers: SortOrder
) -> DataFrame:
    """Return the row with the fewest nulls per key, adding the null count as ``n_nulls``."""
    with_null_count = df.withColumn("n_nulls", row_null_count(df.schema))
    return first_per_key(with_null_count, keys, ["n_nulls", *tiebreakers])


def dedupe_by_preferred_source(
    df: DataFrame, key: str, source: str, preferred_source: str, tiebreakers: SortOrder
) -> DataFrame:
    """Keep one row per non-null key, ranking by preferred source and then by fewest nulls."""
    order = [
        column(source).eqNullSafe(preferred_source).desc(),
        row_null_count(df.schema),
        *tiebreakers,
    ]
    return first_per_key(df.where(column(key).isNotNull()), [key], order)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str] = (), order: SortOrder = ()
) -> DataFrame:
    """Deduplicate on the key columns that exist, or on all columns if none do.

    Ties in ``order`` are broken by the remaining columns, with nulls last.
    """
    existing_keys = get_existing_columns(df, keys)
    missing_keys = [key for key in keys if not get_existing_columns(df, [key])]
    if missing_keys:
        log.warning(
            "key columns %s are absent; using %s",
            missing_keys,
            existing_keys or "whole rows",
        )
    non_key_cols = [name for name in df.columns if name not in existing_keys]
    if not existing_keys or not non_key_cols:
        return df.distinct()
    return first_per_key(
        df,
        existing_keys,
        [*order, *(F.asc_nulls_last(quoted(c)) for c in non_key_cols)],
    )
