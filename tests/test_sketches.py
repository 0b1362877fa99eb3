"""Check that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from chargelake.crosscheck import statement
from chargelake.reports import sketches
from tests.support import collect_sorted_rows, run_sql, get_sample_dir


@pytest.fixture(params=["large", "rough"])
def folder(request, rough) -> str:
    return rough if request.param == "rough" else get_sample_dir("sf0.1")


def compute_exact_rows(query_name: str, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(statement(query_name), data_dir))


def test_approx_distinct_station_counts_are_within_five_percent(spark, folder):
    expected = compute_exact_rows("exact_affected_assets", folder)
    actual = collect_sorted_rows(sketches.approx_affected_assets(spark, folder))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder):
    expected = compute_exact_rows("sorted_closing_hours", folder)
    actual = collect_sorted_rows(sketches.approx_resolution_percentiles(spark, folder))
    assert [row[:3] for row in actual] == [(*row[:2], len(row[2])) for row in expected]
    for (*_, p50, p90, p99), (*_, hours) in zip(actual, expected):
        assert p50 <= p90 <= p99
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = max(math.floor((quantile - 0.005) * len(hours)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(hours)) + 1, len(hours))
            assert hours[min_rank - 1] - 1e-9 <= estimate <= hours[max_rank - 1] + 1e-9


def test_approx_frequent_keys_includes_all_frequent_keys_and_excludes_rare_keys(
    spark, folder
):
    exact_counts = {
        (name, key): counts
        for name, key, *counts in compute_exact_rows("exact_key_counts", folder)
    }
    estimates = collect_sorted_rows(sketches.approx_frequent_keys(spark, folder))
    frequent_keys = {
        key for key, (count, n_rows) in exact_counts.items() if count >= 0.005 * n_rows
    }
    assert {row[:2] for row in estimates} >= frequent_keys
    for name, key, estimate in estimates:
        count, n_rows = exact_counts[name, key]
        assert count >= 0.004 * n_rows
        assert abs(estimate - count) <= 0.001 * n_rows


def test_borderline_keys_are_classified_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    key = (
        F.when(bucket < 50, "frequent")
        .when(bucket < 89, "rare")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(500_000, numPartitions=5).select(key.alias("key"))
    [(_, value, estimate)] = collect_sorted_rows(
        sketches.frequent_values(df, ["key"], 0.005)
    )
    assert (value, estimate) == ("frequent", pytest.approx(2500, abs=500))
