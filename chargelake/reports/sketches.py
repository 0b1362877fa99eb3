"""Approximate metrics from mergeable sketches, using a single scan and shuffling only sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.entities.cases import hours_to_close, with_case_timestamps
from chargelake.functions.parsing import read_time
from chargelake.functions.times import utc_month
from chargelake.sources.extracts import Extracts

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of approximate percentiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_SKETCH_MERGE_BUCKETS = 512

CASE_FOREIGN_KEYS = (
    "assetid",
    "accountid",
    "parentid",
    "ownerid",
    "external_service_provider__c",
)


def count_affected_assets(cases: DataFrame) -> DataFrame:
    """Count cases per month and estimate distinct stations per month and trailing 12 months."""
    monthly_sketches = (
        cases.dropna(subset="assetid")
        .groupBy(utc_month(read_time("createddate")).alias("month"))
        .agg(
            F.count("*").alias("n_cases"),
            F.hll_sketch_agg(F.xxhash64("assetid"), _HLL_PRECISION).alias("assets"),
        )
    )
    is_same_month = F.col("age") == 0
    return (
        monthly_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(F.add_months("month", "age").alias("month_start"))
        .agg(
            F.max(F.when(is_same_month, F.col("n_cases"))).alias("n_cases"),
            F.max(F.when(is_same_month, F.hll_sketch_estimate("assets"))).alias(
                "assets_month"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("assets")).alias("assets_12_months"),
        )
        .dropna()
    )


def approx_affected_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the approximate number of stations with cases per month and trailing 12 months."""
    return count_affected_assets(Extracts(spark, source_dir)["service_cases"])


def resolution_percentiles(cases: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 hours to close by case type and priority."""
    return (
        with_case_timestamps(cases)
        .select("type", "priority", hours_to_close().alias("hours"))
        .groupBy("type", "priority")
        .agg(
            F.count("hours").alias("n_cases"),
            F.percentile_approx("hours", [0.5, 0.9, 0.99], _RANK_ACCURACY).alias(
                "hours"
            ),
        )
        .where("n_cases > 0")
        .selectExpr(
            "type",
            "priority",
            "n_cases",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def approx_resolution_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approximate time-to-close percentiles by case type and priority."""
    return resolution_percentiles(Extracts(spark, source_dir)["service_cases"])


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values of each string column that occur in at least ``min_share`` of the rows.

    A frequent-items sketch tracking ``m`` values has a count error below ``2.7 / m`` of all rows,
    which here is under 10% of ``min_share``. The threshold is lowered by 10% to avoid false
    negatives, so a few values just below ``min_share`` may also be returned. Sketches are merged
    in two stages so that no single task receives one from every input partition.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1.5 / min_share)
    max_items_tracked = math.ceil(30 / min_share)
    buckets = df.withColumn(
        "_lane", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS
    ).groupBy("_lane")
    sketch_exprs = (
        F.expr(f"approx_top_k_accumulate({c}, {max_items_tracked}) AS {c}")
        for c in columns
    )
    bucket_sketches = buckets.agg(F.count("*").alias("n_rows"), *sketch_exprs)

    def merge_sketches(name: str) -> Column:
        top_items = F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k})"
        )
        return F.struct(F.lit(name).alias("column_name"), top_items.alias("top"))

    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    return (
        bucket_sketches.groupBy(F.lit(True))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.array(*map(merge_sketches, columns)).alias("tops"),
        )
        .select("n_rows", F.inline("tops"))
        .select("n_rows", "column_name", F.inline("top"))
        .where(
            F.col("item").isNotNull() & (F.col("count") >= threshold * F.col("n_rows"))
        )
        .selectExpr("column_name", "item AS key_value", "count AS n_estimate")
    )


def approx_frequent_keys(
    spark: SparkSession, source_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Report heavy hitters among the station, customer, parent, owner and provider keys of cases."""
    cases = Extracts(spark, source_dir)["service_cases"]
    return frequent_values(cases, CASE_FOREIGN_KEYS, min_share)
