"""Tests for warehouse tables and the bronze, silver and gold layer jobs."""

import random
import shutil

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from chargelake.operators.merging import DuplicateKeyError
from chargelake.plans.layers import (
    conform_silver,
    publish_gold,
    snapshot_bronze,
    upsert_bronze,
)
from chargelake.session import run_concurrently
from chargelake.sources.tables import LakehouseTable, TableNameConflictError
from chargelake.sources.warehouse import MissingTableError, Warehouse
from tests.support import assert_rows_equal, frame, parse_utc

TABLE = "bronze.things"
KEY_VALUE_SCHEMA = "k int, v string"
MONDAY = parse_utc("2026-06-01T00:00")
TUESDAY = parse_utc("2026-06-02T00:00")


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_catalog_table_returns_merged_rows_after_each_batch(
    spark, warehouse, table_format
):
    rng, expected = random.Random(0), {}
    for step in range(5):
        rows = {key: f"step {step}" for key in rng.sample(range(12), 4)}
        delete_keys = rng.sample(range(12), 2)
        expected = {k: v for k, v in expected.items() if k not in delete_keys} | rows
        reopened = Warehouse(
            spark, warehouse.root, table_format=table_format, n_buckets=step + 2
        )
        delete_keys_df = frame(spark, "k int", [(key,) for key in delete_keys])
        reopened.replace(
            TABLE, frame(spark, KEY_VALUE_SCHEMA, rows.items()), ["k"], delete_keys_df
        )
        catalog_df = spark.table("bronze.sf_things")
        assert_rows_equal(catalog_df, expected.items())
        assert_rows_equal(
            spark.read.load(catalog_df.inputFiles(), table_format), expected.items()
        )

    assert len(warehouse.superseded()) == 4
    for version_dir in warehouse.superseded():
        shutil.rmtree(version_dir.removeprefix("file:"))
    assert_rows_equal(warehouse.read(TABLE), expected.items())


def test_database_names_and_bronze_prefix_are_configurable(spark, tmp_path):
    root = str(tmp_path / "a folder's name")
    warehouse = Warehouse(spark, root, databases={"bronze": "raw"}, bronze_prefix="")
    warehouse.overwrite(TABLE, frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    assert_rows_equal(spark.sql("SELECT * FROM raw.things"), [(1, "a")])


def test_attach_and_read_reregister_tables_missing_from_catalog(spark, warehouse):
    warehouse.upsert(TABLE, frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]), ["k"])
    spark.sql("DROP TABLE bronze.sf_things")
    assert Warehouse(spark, warehouse.root).attach() == [TABLE]
    assert_rows_equal(spark.table("bronze.sf_things"), [(1, "a")])
    spark.sql("DROP TABLE bronze.sf_things")
    assert (
        run_concurrently(spark, [lambda: warehouse.read(TABLE).count()] * 6) == [1] * 6
    )


def test_table_name_conflict_raises_and_preserves_existing_table(spark, warehouse):
    warehouse.create_layers(["gold"])
    spark.range(2).write.saveAsTable("gold.not_ours")
    with pytest.raises(TableNameConflictError):
        warehouse.overwrite("gold.not_ours", spark.range(5))
    assert spark.table("gold.not_ours").count() == 2


def test_lakehouse_table_issues_resolvable_merge_statement(spark, warehouse):
    df = frame(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    warehouse.overwrite(TABLE, df)
    table = LakehouseTable(spark, "bronze", warehouse.name_of(TABLE), "parquet")
    with pytest.raises(PySparkException, match="does not support MERGE INTO"):
        table.merge(df, df.select("k"), ["k"])


def test_dataframe_read_before_upsert_remains_readable(spark, warehouse):
    warehouse.overwrite(TABLE, frame(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    before_df = warehouse.read(TABLE)
    assert (
        warehouse.upsert(TABLE, frame(spark, KEY_VALUE_SCHEMA, [(2, "c")]), ["k"]) == 1
    )
    assert_rows_equal(before_df, [(1, "a"), (2, "b")])
    assert_rows_equal(warehouse.read(TABLE), [(1, "a"), (2, "c")])


def test_null_keys_never_match_and_key_columns_can_change_between_upserts(
    spark, warehouse
):
    for value in "abc":
        warehouse.upsert(
            TABLE, frame(spark, KEY_VALUE_SCHEMA, [(None, value), (1, value)]), ["k"]
        )
    assert_rows_equal(
        warehouse.read(TABLE), [(None, "a"), (None, "b"), (None, "c"), (1, "c")]
    )
    warehouse.upsert(TABLE, frame(spark, KEY_VALUE_SCHEMA, [(9, "c")]), ["v"])
    assert_rows_equal(warehouse.read(TABLE), [(None, "a"), (None, "b"), (9, "c")])


def test_upsert_rejects_duplicate_keys_unless_ordering_is_given(spark, warehouse):
    batch_df = frame(spark, KEY_VALUE_SCHEMA, [(1, "b"), (1, "c")])
    with pytest.raises(DuplicateKeyError):
        warehouse.upsert(TABLE, batch_df, ["k"])
    assert not warehouse.exists(TABLE)
    warehouse.overwrite(TABLE, frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(DuplicateKeyError):
        warehouse.upsert(TABLE, batch_df, ["k"])
    assert_rows_equal(warehouse.read(TABLE), [(1, "a")])
    warehouse.upsert(TABLE, batch_df, ["k"], [F.desc("v")])
    assert_rows_equal(warehouse.read(TABLE), [(1, "c")])


def test_upsert_fails_when_target_is_missing_a_key_column(spark, warehouse):
    warehouse.overwrite(TABLE, frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(AnalysisException):
        warehouse.upsert(
            TABLE,
            frame(spark, f"{KEY_VALUE_SCHEMA}, line int", [(1, "b", 2)]),
            ["k", "line"],
        )
    assert_rows_equal(warehouse.read(TABLE), [(1, "a")])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.overwrite(TABLE, spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.overwrite(TABLE, spark.range(9).where("assert_true(id < 8) IS NULL"))
    assert warehouse.read(TABLE).count() == 3
    assert warehouse.overwrite(TABLE, warehouse.read(TABLE).where("id > 0")) == 2


def test_dropped_table_is_missing_until_recreated(spark, warehouse):
    warehouse.overwrite(TABLE, frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    warehouse.drop(TABLE)
    assert warehouse.attach() == []
    with pytest.raises(MissingTableError):
        warehouse.read(TABLE)
    warehouse.upsert(TABLE, frame(spark, KEY_VALUE_SCHEMA, [(2, "b")]), ["k"])
    assert_rows_equal(warehouse.read(TABLE), [(2, "b")])


def test_bronze_snapshot_overwrites_rows_and_schema_unless_empty(spark, warehouse):
    snapshot_bronze(
        warehouse, "things", frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]), MONDAY
    )
    extract_df = frame(
        spark, "`Task Owner` string, tags array<int>", [("x", [1]), ("None", None)]
    )
    assert (
        snapshot_bronze(
            warehouse, "things", extract_df, TUESDAY, mixed=["Task_Owner"]
        ).n_rows
        == 2
    )
    for empty_extract in (None, frame(spark, KEY_VALUE_SCHEMA, [])):
        assert snapshot_bronze(warehouse, "things", empty_extract, TUESDAY).skipped

    bronze_df = warehouse.read(TABLE)
    assert bronze_df.columns == [
        "Task_Owner",
        "tags",
        "_ingestion_timestamp",
        "_source_system",
    ]
    assert_rows_equal(
        bronze_df, [("x", "[1]", TUESDAY, "CRM"), (None, None, TUESDAY, "CRM")]
    )


def test_bronze_upsert_preserves_target_schema_and_is_idempotent(spark, warehouse):
    upsert_bronze(
        warehouse,
        "things",
        frame(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]),
        ["k"],
        MONDAY,
    )
    schema_drift_df = frame(spark, "extra int, K string", [(0, "2"), (0, "3")])
    for batch_df in (schema_drift_df, schema_drift_df, schema_drift_df.limit(0), None):
        upsert_bronze(warehouse, "things", batch_df, ["k"], TUESDAY)
        bronze_df = warehouse.read(TABLE).drop("_source_system")
        assert_rows_equal(
            bronze_df, [(1, "a", MONDAY), (2, None, TUESDAY), (3, None, TUESDAY)]
        )


def test_silver_casts_deduplicates_and_optionally_keeps_ingestion_time(
    spark, warehouse
):
    extract_df = frame(
        spark, "id int, price string", [(1, "7,4"), (1, "7.4"), (2, None)]
    )
    snapshot_bronze(warehouse, "raw", extract_df, MONDAY)
    assert conform_silver(warehouse, "things", ["id"], bronze_name="raw").n_rows == 2
    assert_rows_equal(warehouse.read("silver.things"), [(1, 7.4), (2, None)])
    conform_silver(
        warehouse, "things", ["id"], bronze_name="raw", keep_ingestion_time=True
    )
    assert_rows_equal(
        warehouse.read("silver.things"), [(1, 7.4, MONDAY), (2, None, MONDAY)]
    )


def test_gold_reports_missing_requested_columns(spark, warehouse):
    warehouse.overwrite("silver.things", frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    report = publish_gold(warehouse, "things", ["v", "absent"], {"v": "w", "w": "x"})
    assert (report.n_rows, report.missing_columns) == (1, ("absent",))
    assert warehouse.read("gold.things").columns == ["x"]


def test_layer_jobs_skip_and_report_missing_source_table(warehouse, caplog):
    assert conform_silver(warehouse, "things").skipped == "bronze.things is missing"
    assert publish_gold(warehouse, "things").skipped == "silver.things is missing"
    assert "gold.things: skipped" in caplog.text
    assert warehouse.attach() == []
