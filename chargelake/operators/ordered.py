"""Skew-tolerant window functions.

A standard window sorts each group in a single task. This module checks the group sizes first. If a
group is too large, the rows are range partitioned into consecutive slices, windows run within each
slice, and the value carried across each slice boundary is computed from per-slice aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chargelake.operators.joins import join_on
from chargelake.sources.scratch import materialize, materialize_with_metrics

# Groups up to this size never trigger slicing, regardless of the average partition size.
SMALL_GROUP_SETTING = "spark.chargelake.smallGroupRows"
_SMALL_GROUP_ROWS = 100_000

_SLICE_COLUMN = "_slice"

_WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique per group.

    Create instances with ``balanced`` unless group sizes are known to be bounded.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Check for skew, and slice the rows if any group exceeds the average partition size.

        The input is materialized first so that counting and slicing do not recompute it.
        """
        conf = df.sparkSession.conf
        n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        materialized, metrics = materialize_with_metrics(
            df, "groups", n_rows=F.count("*")
        )
        min_threshold = int(conf.get(SMALL_GROUP_SETTING, str(_SMALL_GROUP_ROWS)))
        skew_threshold = max(min_threshold, metrics["n_rows"] // n_partitions)
        skewed_groups = (
            materialized.groupBy(*keys).count().where(F.col("count") > skew_threshold)
        )
        if metrics["n_rows"] <= skew_threshold or skewed_groups.isEmpty():
            return cls(materialized, keys, order)
        return cls.in_slices(materialized, keys, order, n_partitions)

    @classmethod
    def in_slices(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], n_slices: int
    ) -> "OrderedGroups":
        """Range partition the rows into slices, materialized because the boundaries are sampled."""
        partitioned = df.repartitionByRange(n_slices, *keys, *order)
        materialized = materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
        )
        return cls(materialized, keys, order, sliced=True)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slice column."""
        return self.frame.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Subsequent window functions see only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def previous(self, output_col: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the previous row's columns (lag), null for a group's first row."""
        value = F.struct(*columns)
        last = F.max_by(value, F.struct(*self.order))
        return self._add(
            output_col, value, last, lambda v, window: F.lag(v).over(window), F.coalesce
        )

    def following(self, output_col: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the next row's columns (lead), null for a group's last row."""
        value = F.struct(*columns)
        first = F.min_by(value, F.struct(*self.order))
        return self._add(
            output_col,
            value,
            first,
            lambda v, window: F.lead(v).over(window),
            F.coalesce,
        )

    def max_before(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the maximum value over the group's preceding rows, or null if there is none."""

        def max_preceding(v: Column, window: WindowSpec) -> Column:
            return F.max(v).over(window.rowsBetween(Window.unboundedPreceding, -1))

        return self._add(output_col, value, F.max(value), max_preceding, F.greatest)

    def running_sum(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null value per group, including the current row."""

        def sum_preceding(v: Column, window: WindowSpec) -> Column:
            return F.sum(v).over(window.rowsBetween(Window.unboundedPreceding, -1))

        def add_partial_sums(*partial_sums: Column) -> Column:
            return sum(
                (F.coalesce(partial_sum, F.lit(0)) for partial_sum in partial_sums),
                value,
            )

        return self._add(
            output_col, value, F.sum(value), sum_preceding, add_partial_sums
        )

    def islands(self, output_col: str, start: Column, end: Column) -> "OrderedGroups":
        """Number the islands of overlapping or touching intervals.

        Rows must be ordered by ``start``.
        """
        is_new_island = F.coalesce(start > F.col("_reach"), F.lit(True)).cast("int")
        numbered = self.max_before("_reach", end).running_sum(output_col, is_new_island)
        return replace(numbered, frame=numbered.frame.drop("_reach"))

    def _add(
        self,
        output_col: str,
        value: Column,
        slice_agg: Column,
        window_fn: _WindowFunction,
        combine: Callable[..., Column],
    ) -> "OrderedGroups":
        partition_cols = [_SLICE_COLUMN, *self.keys] if self.sliced else self.keys
        within_slice = window_fn(
            value, Window.partitionBy(*partition_cols).orderBy(*self.order)
        )
        if not self.sliced:
            return replace(
                self,
                frame=self.frame.withColumn(
                    output_col, combine(within_slice, F.lit(None))
                ),
            )

        across_slices = window_fn(
            F.col("_summary"), Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        )
        carryover = (
            self.frame.groupBy(*partition_cols)
            .agg(slice_agg.alias("_summary"))
            .select(*partition_cols, across_slices.alias("_carried"))
            .where(F.col("_carried").isNotNull())
        )
        # Safe to broadcast: at most one group spans each boundary, so there are fewer carryover
        # rows than slices.
        joined = join_on(
            self.frame, F.broadcast(carryover), partition_cols, nulls_match=True
        )
        result = joined.withColumn(output_col, combine(within_slice, F.col("_carried")))
        return replace(self, frame=result.drop("_carried"))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles per key, given as ``{output column: fraction}``.

    Uses ranking because Spark's ``percentile`` holds all values of a group in one task's memory.
    """
    counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count(value_col).alias("_copies"))
        .where("_copies > 0")
    )
    groups = OrderedGroups.balanced(counts, keys, [value_col])
    ranked = groups.running_sum("_upto", F.col("_copies"))
    group_sizes = groups.rows.groupBy(*keys).agg(F.sum("_copies").alias("_size"))

    def percentile(fraction: float) -> Column:
        rank = fraction * (F.col("_size") - 1)
        lower, upper = (
            F.min(F.when(F.col("_upto") > rounded_rank, F.col(value_col)))
            for rounded_rank in (F.floor(rank), F.ceil(rank))
        )
        return lower + (rank - F.floor(rank)) * (upper - lower)

    return (
        join_on(ranked.rows, group_sizes, keys, nulls_match=True)
        .groupBy(*keys, "_size")
        .agg(
            *(
                percentile(fraction).alias(output_col)
                for output_col, fraction in fractions.items()
            )
        )
        .drop("_size")
    )
