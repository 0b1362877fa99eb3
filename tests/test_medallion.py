"""End-to-end tests across pipeline runs: watermarks, restarts, missing tables and downstream use."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from chargelake.cli import main
from chargelake.crosscheck import statement
from chargelake.entities.ownership import (
    TASK_OWNER_COLUMNS,
    get_incidents_with_task_owner,
)
from chargelake.entities.symptoms import with_parent_symptoms
from chargelake.entities.versions import get_case_versions, get_latest_versions
from chargelake.plans.layers import cast_by_column_name
from chargelake.plans.medallion import SUBJECT_TABLES, TABLE_KEYS, run_medallion
from chargelake.quality.audits import audit_layers
from chargelake.rules import REPORTING_DATE
from chargelake.sources.extracts import Extracts
from chargelake.sources.warehouse import Warehouse
from tests.rough_data import write_extracts
from tests.support import assert_rows_equal, frame, collect_sorted_rows, parse_utc

CASES_ONLY_CONFIG = {"subjects": ["cases"], "change_feed": True}


class InjectedFailure(RuntimeError):
    pass


class FailingWarehouse(Warehouse):
    """Warehouse that raises ``InjectedFailure`` before an overwrite or upsert of ``stop_at``."""

    def __init__(self, warehouse: Warehouse, stop_at: str):
        super().__init__(warehouse.spark, warehouse.root)
        self.stop_at = stop_at

    def overwrite(self, table, *args, **kwargs):
        return super().overwrite(self.unless_stopped(table), *args, **kwargs)

    def upsert(self, table, *args, **kwargs):
        return super().upsert(self.unless_stopped(table), *args, **kwargs)

    def unless_stopped(self, table: str) -> str:
        if table == self.stop_at:
            raise InjectedFailure(table)
        return table


def copy_warehouse(warehouse: Warehouse, target_dir: Path) -> Warehouse:
    return Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.root, target_dir / "copy"))
    )


def assert_case_tables_equal(actual: Warehouse, expected: Warehouse) -> None:
    for table in SUBJECT_TABLES["cases"]:
        assert_rows_equal(actual.read(f"gold.{table}"), expected.read(f"gold.{table}"))


@pytest.fixture(scope="module")
def loaded(spark, rough, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    run_medallion(rough, warehouse, REPORTING_DATE)
    return warehouse


@pytest.fixture(scope="module")
def updated(loaded, rough, tmp_path_factory) -> Warehouse:
    warehouse = copy_warehouse(loaded, tmp_path_factory.mktemp("updated"))
    run_medallion(rough, warehouse, REPORTING_DATE, **CASES_ONLY_CONFIG)
    return warehouse


def test_later_run_date_recomputes_ownership_of_unchanged_open_incidents(
    spark, rough, loaded, tmp_path
):
    warehouse = copy_warehouse(loaded, tmp_path)
    later_date = REPORTING_DATE + timedelta(days=5)
    run_medallion(rough, warehouse, later_date, subjects=["cases"])
    expected = cast_by_column_name(
        get_incidents_with_task_owner(Extracts(spark, rough), later_date).select(
            "case_id", *TASK_OWNER_COLUMNS
        )
    )
    stored = warehouse.read("gold.eventos").select(*expected.columns)
    assert_rows_equal(
        stored.join(expected, "case_id", "left_semi"),
        expected.join(stored, "case_id", "left_semi"),
    )
    assert collect_sorted_rows(stored) != collect_sorted_rows(
        loaded.read("gold.eventos").select(*expected.columns)
    )


def test_only_missing_table_is_fully_reloaded(spark, rough, loaded, updated, tmp_path):
    warehouse = copy_warehouse(loaded, tmp_path)
    source = Extracts(spark, rough)
    warehouse.drop("bronze.eventos")
    run_medallion(rough, warehouse, REPORTING_DATE, **CASES_ONLY_CONFIG)
    expected = get_incidents_with_task_owner(
        source.with_cases(get_latest_versions(get_case_versions(source))),
        REPORTING_DATE,
    )
    assert_rows_equal(
        warehouse.read("gold.eventos").select("case_id", "status"),
        expected.select("case_id", "status"),
    )
    assert_rows_equal(
        warehouse.read("gold.pedidos_operacao"), updated.read("gold.pedidos_operacao")
    )


def test_writes_nothing_when_there_are_no_stations(warehouse, tmp_path):
    assert run_medallion(write_extracts(tmp_path, {}), warehouse, REPORTING_DATE) == []
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    "lost",
    [
        ["bronze.eventos"],
        ["bronze.sintomas_eventos_pai"],
        ["bronze.eventos", "bronze.sintomas_eventos_pai"],
        ["control.case_links"],
    ],
)
def test_parent_symptoms_are_complete_after_recovering_dropped_tables(
    spark, rough, loaded, tmp_path, lost
):
    warehouse = copy_warehouse(loaded, tmp_path)
    source = Extracts(spark, rough)
    for table in lost:
        warehouse.drop(table)
    run_medallion(rough, warehouse, REPORTING_DATE, **CASES_ONLY_CONFIG)
    latest_cases = get_latest_versions(get_case_versions(source))
    children = latest_cases.selectExpr("id AS case_id", "parentid")
    stored = children.join(warehouse.read("gold.eventos"), "case_id", "left_semi")
    expected = with_parent_symptoms(stored, source.with_cases(latest_cases))
    assert_rows_equal(warehouse.read("gold.sintomas_eventos_pai"), expected)


def test_audit_tolerates_missing_and_corrupt_tables(loaded, tmp_path):
    warehouse = copy_warehouse(loaded, tmp_path)
    warehouse.drop("silver.obra")
    # Deliberately corrupt the table's Parquet files.
    for file in Path(warehouse.root, "gold", "ativos").rglob("*.parquet"):
        file.write_text("not Parquet")
    audit = audit_layers(warehouse, TABLE_KEYS)
    unreadable_tables = audit.where("n_rows IS NULL").select(
        "layer", "table_name", "present"
    )
    assert_rows_equal(
        unreadable_tables, [("silver", "obra", False), ("gold", "ativos", True)]
    )
    assert audit.where("n_lost = 0").count() == 15


def test_cli_loads_checks_and_queries_tables(rough, warehouse, capsys):
    def run_cli(*args: str) -> str:
        main(["--warehouse", warehouse.root, *args])
        return capsys.readouterr().out

    load_args = ("load", rough, "--run-date", "2026-07-01", "--subjects", "assets")
    assert "gold.ativos" in run_cli(*load_args)
    assert "assets_by_lot" in run_cli("check")
    assert "gold.eventos is missing" in run_cli("feeds", "--only", "repeats")
    assert "tomadas_me" in run_cli("audit")
    assert "missing_id" in run_cli("offenders")
    assert '"lote":' in run_cli("preview", "gold.ativos")
    assert "_source_system" in run_cli("describe", "bronze.ativos")
    assert "pt_PT" in run_cli(
        "sql", "SELECT country__c, count(*) FROM gold.ativos GROUP BY ALL"
    )
    assert run_cli("superseded") == ""
    run_cli(*load_args)
    assert len(run_cli("superseded").split()) == 3
    run_cli("drop", "bronze.ativos")
    assert warehouse.attach() == ["gold.ativos", "silver.ativos"]
    with pytest.raises(SystemExit):
        run_cli("drop", "bronze.ativos")
    assert "gold.eventos" in run_cli(
        "backfill", rough, rough, "--run-date", "2026-07-01"
    )
