"""Resolve conflicts between an owner's candidate rows when their public ids differ."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions.names import has_column
from chargelake.operators.joins import join_on, join_suffixed


def resolve_by_embedded_id(
    candidates: DataFrame,
    owners: DataFrame,
    key: str,
    row_id: str,
    public_id: str,
    embedded_id: str,
    suffixes: tuple[str, str] = ("", "_owner"),
) -> DataFrame:
    """Join candidates to ``owners`` (unique per ``key``) and flag the rows to retain in ``kept``.

    An owner's only candidate is always kept. If several candidates have a single distinct public
    id, the one with the smallest ``row_id`` is kept. Otherwise only those whose public id equals
    the owner's ``embedded_id`` are kept, which may be none. If the public id column is missing,
    there are no conflicts and all rows are kept.
    """
    if not has_column(candidates, public_id):
        joined = join_suffixed(candidates, owners, key, "inner", suffixes)
        return joined.withColumn("kept", F.lit(True))

    has_no_conflict = (F.count("*") == 1) | (F.min(public_id) == F.max(public_id))
    winners = candidates.groupBy(key).agg(
        F.when(has_no_conflict, F.min(row_id)).alias("_winner")
    )
    owners_with_winner = join_on(owners, winners, key, skewed=False)
    joined = join_suffixed(candidates, owners_with_winner, key, "inner", suffixes)
    is_kept = F.coalesce(
        F.col(row_id) == F.col("_winner"),
        F.col(public_id) == F.col(embedded_id),
        F.lit(False),
    )
    return joined.withColumn("kept", is_kept).drop("_winner")
