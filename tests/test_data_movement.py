"""Tests for shuffles, sorts and writes in the case jobs when tables are too large to broadcast."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from chargelake.entities.ownership import assign_task_owner, recompute_stale_ownership
from chargelake.entities.versions import current_cases, get_latest_versions_for_stations
from chargelake.operators.merging import filter_newer_than_stored
from chargelake.plans.medallion import run_medallion
from chargelake.plans.symptoms import refresh_parent_symptoms, store_case_links
from chargelake.rules import ASSET_SCOPE, REPORTING_DATE
from chargelake.session import overridden
from chargelake.sources.extracts import Extracts
from chargelake.sources.tables import FileTable
from chargelake.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, frame, parse_utc

TABLE = "bronze.things"
INCIDENT_SCHEMA = "case_id string, status string, case_owner string, subject string"
WORK_ORDER_SCHEMA = "id string, parentid string, pse_o_m string"
VERSION_SCHEMA = (
    "id string, assetid string, lastmodifieddate string, change_id long, subject string"
)
LABEL_SCHEMA = "id string, object_name string, name string"


@pytest.fixture(autouse=True)
def nothing_is_small(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def few_buckets(spark, warehouse) -> Warehouse:
    """Return a warehouse with fewer buckets than the session has shuffle partitions."""
    return Warehouse(spark, warehouse.root, n_buckets=3)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to a table during the test."""
    captured_dfs = []
    original_store = FileTable._store

    def capture_and_store(table: FileTable, df: DataFrame, *args) -> int:
        captured_dfs.append(df)
        return original_store(table, df, *args)

    monkeypatch.setattr(FileTable, "_store", capture_and_store)
    return captured_dfs


def find_plan_nodes_with_column(
    df: DataFrame, node_name: str, column: str
) -> list[str]:
    """Return the plan string of each ``node_name`` node (e.g. ``Sort``) that outputs ``column``."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    matching_nodes = (node for node in nodes if node.nodeName() == node_name)
    return [
        node.toString()
        for node in matching_nodes
        if column in list(node.schema().fieldNames())
    ]


def test_full_rows_are_shuffled_only_for_requested_stations(spark):
    latest_rows = [
        ("arrived", "a", "2026-02-01", 1, "new"),
        ("stayed", "a", "2026-01-01", None, "new"),
        ("tied", "a", "2026-01-01", 2, "new"),
    ]
    excluded_rows = [
        ("arrived", "b", "2026-01-01", None, "old"),
        ("stayed", "b", "unreadable", 3, "old"),
        ("tied", "b", "2026-01-01", None, "old"),
        *(
            (case_id, "a", "2026-01-01", None, "old")
            for case_id in ("left", "unfiled", None)
        ),
        ("left", "b", "2026-02-01", 4, "new"),
        ("unfiled", None, "2026-02-01", 5, "new"),
        (None, "b", "2026-02-01", 6, "new"),
    ]
    stations = frame(spark, "asset_id string", [("a",), ("a",), (None,)])
    result = get_latest_versions_for_stations(
        frame(spark, VERSION_SCHEMA, latest_rows * 2 + excluded_rows), stations
    )
    (shuffle,) = find_plan_nodes_with_column(result, "Exchange", "subject")
    assert "BroadcastHashJoin" in shuffle
    assert_rows_equal(result, latest_rows)


def test_recomputing_ownership_does_not_shuffle_stored_incidents(spark, few_buckets):
    incidents = frame(
        spark, INCIDENT_SCHEMA, [(case_id, None, "desk", "text") for case_id in "ab"]
    )
    assigned = assign_task_owner(
        incidents, frame(spark, WORK_ORDER_SCHEMA, []), REPORTING_DATE
    )
    few_buckets.overwrite(TABLE, assigned, ["case_id"])
    stored = few_buckets.read(TABLE)
    work_orders = frame(spark, WORK_ORDER_SCHEMA, [("1", "a", "crew")])
    recomputed = recompute_stale_ownership(
        stored, work_orders, REPORTING_DATE, few_buckets.buckets_of(TABLE)
    )
    assert find_plan_nodes_with_column(recomputed, "Exchange", "case_owner") == []
    assert_rows_equal(
        recomputed.select("case_id", "subject", "task_owner"), [("a", "text", "crew")]
    )


def test_buckets_are_written_without_a_sort(spark, few_buckets, monkeypatch):
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def save_and_explain(writer: DataFrameWriter, name: str) -> None:
        original_save(writer, name)
        plans.append(
            spark.sql(f"EXPLAIN INSERT INTO {name} SELECT * FROM range(9)").first().plan
        )

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_and_explain)
    for n_rows in (5, 9):
        few_buckets.upsert(TABLE, spark.range(n_rows), ["id"])
    assert ["WriteFiles" in plan and "Sort [" not in plan for plan in plans] == [
        True,
        True,
    ]
    assert_rows_equal(few_buckets.read(TABLE), spark.range(9))


def test_overridden_config_is_restored_when_last_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    first, second = (overridden(spark, config_key, "7") for _ in range(2))
    with first:
        second.__enter__()
    assert spark.conf.get(config_key) == "7"
    second.__exit__(None, None, None)
    assert spark.conf.get(config_key, None) is None


def test_replacing_rows_shuffles_only_the_batch(spark, few_buckets, written):
    for n_rows, subject in ((3, "old"), (2, "new")):
        batch = spark.range(n_rows).selectExpr("id", f"'{subject}' AS subject")
        few_buckets.replace(TABLE, batch, ["id"])
    (shuffle,) = find_plan_nodes_with_column(written[-1], "Exchange", "subject")
    assert "sf_things" not in shuffle
    assert len(few_buckets.read(TABLE).inputFiles()) <= 3
    assert_rows_equal(few_buckets.read(TABLE), [(0, "new"), (1, "new"), (2, "old")])


@pytest.mark.parametrize("n_buckets, is_shuffled", [(3, False), (17, True)])
def test_initial_write_shuffles_only_for_high_bucket_counts(
    spark, warehouse, written, n_buckets, is_shuffled
):
    bucketed = Warehouse(spark, warehouse.root, n_buckets=n_buckets)
    bucketed.upsert(TABLE, spark.range(100), ["id"])
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert ("Exchange" in plan) == is_shuffled
    bucketed.upsert(TABLE, spark.range(50, 150), ["id"])
    assert_rows_equal(bucketed.read(TABLE), spark.range(150))
    assert len(bucketed.read(TABLE).inputFiles()) == n_buckets


def test_reload_does_not_sort_full_extract_before_shuffle(spark, tmp_path):
    extract_rows = [
        (case_id, "a", "2026-02-01", None, "extracted")
        for case_id in ("kept", "changed")
    ]
    newer_rows = [
        (case_id, "a", "2026-02-01", 2, "fed") for case_id in ("changed", "added")
    ]
    change_feed = frame(
        spark,
        VERSION_SCHEMA,
        [("kept", "a", "2026-01-01", 1, "late"), *newer_rows, *newer_rows],
    )
    extract = frame(spark, VERSION_SCHEMA, extract_rows).drop("change_id")
    extract.write.parquet(str(tmp_path / "service_cases.parquet"))
    current = current_cases(
        Extracts(spark, str(tmp_path), {"case_changes": change_feed})
    )
    assert (
        sum(
            "FileScan" in plan
            for plan in find_plan_nodes_with_column(current, "Sort", "subject")
        )
        == 1
    )
    assert_rows_equal(
        current.select(*change_feed.columns), [extract_rows[0], *newer_rows]
    )


@pytest.mark.parametrize("keys", [[], ["id"]])
def test_parquet_tables_use_zstd_compression(spark, warehouse, keys):
    warehouse.overwrite(TABLE, spark.range(100), keys)
    footers = map(pq.read_metadata, warehouse.read(TABLE).inputFiles())
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_assigning_task_owners_does_not_sort_new_incidents(spark):
    incidents = frame(
        spark, INCIDENT_SCHEMA, [(case_id, None, "desk", "text") for case_id in "ab"]
    )
    assigned = assign_task_owner(
        incidents, frame(spark, WORK_ORDER_SCHEMA, [("1", "a", "crew")]), REPORTING_DATE
    )
    assert find_plan_nodes_with_column(assigned, "Sort", "subject") == []
    assert_rows_equal(
        assigned.select("case_id", "task_owner"), [("a", "crew"), ("b", None)]
    )


def test_stored_versions_are_compared_without_shuffle_or_sort(spark, few_buckets):
    few_buckets.overwrite(
        TABLE, spark.range(3).selectExpr("id", "5L AS version"), ["id"]
    )
    batch = frame(
        spark, "id long, version long", [(0, 4), (1, 6), (1, 7), (2, 5), (3, 1)]
    )
    stored = few_buckets.read(TABLE)
    n_buckets = few_buckets.buckets_of(TABLE)
    newer = filter_newer_than_stored(batch, stored, "id", F.col("version"), n_buckets)
    assert (
        find_plan_nodes_with_column(newer, "Exchange", "_stored")
        == find_plan_nodes_with_column(newer, "Sort", "_stored")
        == []
    )
    assert_rows_equal(newer, [(1, 7), (3, 1)])


def with_in_scope_asset_values(df: DataFrame) -> DataFrame:
    """Set each ``ASSET_SCOPE`` column to an accepted value so every asset is in scope."""
    return df.withColumns(
        {name: F.lit(accepted[0]) for name, accepted in ASSET_SCOPE.items()}
    )


def create_extracts(spark, source_dir, **extracts: DataFrame) -> Extracts:
    for name, df in extracts.items():
        df.coalesce(1).write.parquet(f"{source_dir}/{name}.parquet")
    return Extracts(spark, str(source_dir))


@pytest.mark.parametrize(
    "in_scope, join_type", [("a", "LeftSemi"), ("abc", "LeftAnti")]
)
def test_load_filters_in_scope_cases_without_shuffling_by_station(
    spark, few_buckets, written, tmp_path, in_scope, join_type
):
    case_types = {
        "eventos": ("event", None),
        "pedidos_operacao": (None, "PEDIDO_OPERACAO"),
    }
    cases = [
        (f"{t} {asset}", asset, *case_types[t], "text")
        for t in case_types
        for asset in (*"abcd", None)
    ]
    case_schema = (
        "id string, assetid string, recordtypeid string, type string, subject string"
    )
    source = create_extracts(
        spark,
        tmp_path,
        assets=with_in_scope_asset_values(
            frame(spark, "id string", zip([*in_scope, "a", "idle", None]))
        ),
        service_cases=frame(spark, case_schema, cases),
        accounts=frame(spark, "id string, name string", []),
        crm_labels=frame(spark, LABEL_SCHEMA, [("event", "RecordType", "Evento")]),
    )
    run_medallion(source, few_buckets, REPORTING_DATE, subjects=["cases"])
    case_writes = [
        df for df in written if {"subject", "_source_system"} <= set(df.columns)
    ]
    assert len(case_writes) == len(case_types)
    for df in case_writes:
        shuffles = find_plan_nodes_with_column(df, "Exchange", "subject")
        assert not any(
            plan.startswith("Exchange hashpartitioning(asset") for plan in shuffles
        )
        (scope_join,) = find_plan_nodes_with_column(df, "BroadcastHashJoin", "subject")
        assert join_type in scope_join.splitlines()[0]
    for table in case_types:
        assert_rows_equal(
            few_buckets.read(f"gold.{table}").select("asset_id"), zip(in_scope)
        )


def test_name_lookup_in_large_accounts_table_does_not_shuffle_stations(
    spark, warehouse, written, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    asset_schema = "id string, installator_pse__c string, om_pse__c string"
    source = create_extracts(
        spark,
        tmp_path,
        assets=with_in_scope_asset_values(
            frame(spark, asset_schema, [("a", "1", "2"), ("b", None, "unknown")])
        ),
        accounts=spark.range(50_000).selectExpr(
            "string(id) AS id", "'firm ' || id AS name"
        ),
        crm_labels=frame(spark, LABEL_SCHEMA, []),
    )
    run_medallion(source, warehouse, REPORTING_DATE, subjects=["assets"])
    assert find_plan_nodes_with_column(written[0], "Exchange", "productfamily") == []
    result = warehouse.read("gold.ativos").select(
        "id", "installator_pse_name", "om_pse_name"
    )
    assert_rows_equal(result, [("a", "firm 1", "firm 2"), ("b", "NA", "NA")])


def test_parent_symptom_join_shuffles_only_parent_case_links(
    spark, few_buckets, written, tmp_path
):
    links = [
        ("child", "parent", None),
        ("parent", None, "s"),
        ("stray", "unknown", "s"),
    ]
    source = create_extracts(
        spark,
        tmp_path,
        service_cases=frame(
            spark, "id string, parentid string, symptom__c string", links
        ),
        crm_labels=frame(spark, LABEL_SCHEMA, [("s", "Symptom_Catalog__c", "Offline")]),
    )
    store_case_links(few_buckets, source)
    case_ids = source["service_cases"].selectExpr("id AS case_id")
    refresh_parent_symptoms(few_buckets, source, case_ids, parse_utc("2026-07-01"))
    shuffles = find_plan_nodes_with_column(written[-1], "Exchange", "_symptom")
    (links_shuffle,) = (
        plan for plan in shuffles if plan.startswith("Exchange hashpartitioning(_right")
    )
    assert "LeftSemi" in links_shuffle and "Bucketed: true" in links_shuffle
    stored = few_buckets.read("bronze.sintomas_eventos_pai").select(
        "case_id", "symptom_name"
    )
    assert_rows_equal(stored, [("child", "Offline"), ("parent", ""), ("stray", "")])
