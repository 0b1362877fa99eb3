"""Tests for table inspection: lookup by name, previews, descriptions, quality checks and diffs."""

import json

import pytest

from chargelake.crosscheck import statement
from chargelake.plans.medallion import TABLE_KEYS, run_medallion
from chargelake.quality.gold import (
    find_gold_check_failures,
    find_failing_keys,
    read_gold_tables,
)
from chargelake.rules import REPORTING_DATE
from chargelake.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, frame


@pytest.fixture(scope="module")
def loaded(spark, rough) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_medallion(rough, warehouse, REPORTING_DATE)
    return warehouse


def format_row_key(row: dict, table: str) -> str:
    return "/".join(row[key] for key in TABLE_KEYS[table])


def test_finds_failing_keys_in_externally_written_gold_tables(spark, warehouse):
    stations = [
        ("a", "first"),
        ("a", "second"),
        ("b", "only"),
        (None, "x"),
        (None, "y"),
    ]
    warehouse.overwrite(
        "gold.ativos", frame(spark, "asset_id string, name string", stations)
    )
    incidents = frame(
        spark, "case_id string, asset_id string", [("1", None), ("2", "b")]
    )
    warehouse.overwrite("gold.eventos", incidents)
    assert_rows_equal(
        find_failing_keys(warehouse),
        [
            ("asset_duplicates", "ativos", "a", 2, None, None),
            ("asset_duplicates", "ativos", None, 2, None, None),
            ("incident_null_asset", "eventos", "1", 1, None, None),
            ("incident_orphans", "eventos", "1", 1, None, None),
        ],
    )
    duplicates = find_gold_check_failures(read_gold_tables(warehouse))[
        "asset_duplicates"
    ].rows
    assert_rows_equal(
        duplicates.select("name"), [("first",), ("second",), ("x",), ("y",)]
    )
