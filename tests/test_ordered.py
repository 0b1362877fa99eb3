"""Compare sliced windows, percentiles and global sorting with unsliced reference results."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chargelake.operators.ordered import (
    SMALL_GROUP_SETTING,
    OrderedGroups,
    exact_percentiles,
)
from chargelake.operators.sorting import export_sorted
from tests.support import assert_rows_equal, frame


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", None, None, "", *"abcd"]
    return [
        (
            rng.choice(keys),
            rng.choice([None, 1, 1, 2, 3]),
            row_id,
            rng.choice([None, rng.randrange(999)]),
        )
        for row_id in range(300)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return frame(spark, "k string, t int, id int, v int", rows)


@pytest.mark.parametrize("n_slices", [1, 7, 40])
def test_sliced_windows_match_native_window_functions(table, n_slices):
    sliced_groups = (
        OrderedGroups.in_slices(table, ["k"], ["t", "id"], n_slices)
        .previous("previous", "v")
        .max_before("highest", F.col("v"))
        .where(F.col("id") < 40)
        .following("following", "v")
        .running_sum("total", F.col("id"))
    )
    window = Window.partitionBy("k").orderBy("t", "id")
    expected_df = (
        table.withColumn("previous", F.lag(F.struct("v")).over(window))
        .withColumn(
            "highest",
            F.max("v").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .where(F.col("id") < 40)
        .withColumn("following", F.lead(F.struct("v")).over(window))
        .withColumn("total", F.sum("id").over(window))
    )
    assert_rows_equal(sliced_groups.rows, expected_df)


def test_only_skewed_groups_are_sliced(table, configure):
    assert not OrderedGroups.balanced(table, ["k"], ["t", "id"]).sliced
    configure(SMALL_GROUP_SETTING, "10")
    assert not OrderedGroups.balanced(table, ["id"], ["t"]).sliced
    assert not OrderedGroups.balanced(table.limit(0), ["k"], ["t", "id"]).sliced
    groups = OrderedGroups.balanced(table, ["k"], ["t", "id"])
    assert groups.sliced
    assert groups.frame.groupBy("_slice").count().agg(F.max("count")).first()[0] < 60


@pytest.mark.parametrize("n_slices", [1, 5])
def test_adjacent_and_nested_intervals_form_one_island(spark, n_slices):
    intervals = [(0, 10, 1), (1, 2, 1), (3, 4, 1), (10, 11, 1), (12, 13, 2)]
    intervals_df = frame(
        spark, "k int, a int, b int", [(0, start, end) for start, end, _ in intervals]
    )
    groups = OrderedGroups.in_slices(intervals_df, ["k"], ["a"], n_slices)
    assert_rows_equal(
        groups.islands("island", F.col("a"), F.col("b")).rows.drop("k"), intervals
    )


@pytest.mark.parametrize("small_group", ["1", "1000"])
def test_exact_percentiles_match_numpy(table, rows, configure, small_group):
    configure(SMALL_GROUP_SETTING, small_group)
    quantiles = {"lowest": 0.0, "median": 0.5, "tail": 0.9, "highest": 1.0}
    expected = [
        (
            key,
            *np.quantile(
                [v for k, _, _, v in rows if k == key and v is not None],
                [*quantiles.values()],
            ).tolist(),
        )
        for key in {row[0] for row in rows}
    ]
    assert_rows_equal(exact_percentiles(table, ["k"], "v", quantiles), expected)


def test_export_sorted_file_name_order_matches_row_numbers(
    table, rows, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = str(tmp_path / "export")
    numbered_df = export_sorted(
        table, [F.asc_nulls_first("k"), F.desc_nulls_last("t"), "id"], output_dir
    )

    expected = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], -(row[1] or 0), row[2])
    )
    assert_rows_equal(
        numbered_df, [(row_number, *row) for row_number, row in enumerate(expected, 1)]
    )
    files = sorted(Path(output_dir).glob("*.parquet"))
    assert len(files) > 1
    exported_ids = [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ]
    assert exported_ids == [row[2] for row in expected]
