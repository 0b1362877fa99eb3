"""Load a single table into the bronze, silver or gold layer.

Bronze stores rows as extracted, with lineage columns. Silver casts and deduplicates them. Gold
serves the dashboards.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from chargelake import rules
from chargelake.entities.versions import latest_first_order
from chargelake.functions.names import get_existing_columns, has_column
from chargelake.functions.times import start_of_day
from chargelake.operators.casting import (
    cast_columns,
    cast_numerics_by_name,
    cast_timestamps_by_name,
    exact_match_patterns,
)
from chargelake.operators.columns import (
    add_lineage,
    drop_lineage,
    nested_to_json,
    rename_existing,
    sanitize_columns,
    select_existing,
    stringify_mixed,
)
from chargelake.operators.merging import find_duplicate_keys
from chargelake.operators.ranking import SortOrder, dedupe_by_key
from chargelake.sources.extracts import Extracts
from chargelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class LoadReport:
    """The result of a table load. ``skipped`` holds the reason if the load was skipped."""

    table: str
    n_rows: int = 0
    skipped: str | None = None
    missing_columns: Sequence[str] = ()

    def __str__(self) -> str:
        outcome = (
            f"skipped, {self.skipped}"
            if self.skipped
            else f"{self.n_rows} rows written"
        )
        missing = (
            f", without {', '.join(self.missing_columns)}"
            if self.missing_columns
            else ""
        )
        return f"{self.table}: {outcome}{missing}"


def to_bronze(
    extract: DataFrame, run_time: datetime, mixed: Sequence[str] = ()
) -> DataFrame:
    """Sanitize column names, serialize nested and mixed-type values to strings, and add lineage."""
    serialized_df = nested_to_json(stringify_mixed(sanitize_columns(extract), mixed))
    return add_lineage(serialized_df, run_time, rules.SOURCE_SYSTEM)


def cast_by_column_name(
    df: DataFrame, overrides: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Cast timestamp and numeric columns by name pattern, unless ``overrides`` gives a type."""
    overrides = overrides or {}
    excluded_patterns = exact_match_patterns(overrides)
    with_timestamps = cast_timestamps_by_name(
        df, rules.TIMESTAMP_NAME_PATTERNS, excluded_patterns
    )
    with_numerics = cast_numerics_by_name(
        with_timestamps,
        rules.MEASURE_NAME_PATTERNS,
        [*rules.IDENTIFIER_NAME_PATTERNS, *excluded_patterns],
    )
    return cast_columns(with_numerics, overrides)


def snapshot_bronze(
    warehouse: Warehouse,
    name: str,
    extract: DataFrame | None,
    run_time: datetime,
    mixed: Sequence[str] = (),
) -> LoadReport:
    """Overwrite a bronze table's rows and schema. A missing or empty extract is a no-op."""
    table = f"bronze.{name}"
    if extract is None:
        return _log_load_report(table, skipped="no extract")
    n_rows = warehouse.overwrite(
        table, to_bronze(extract, run_time, mixed), unless_empty=True
    )
    return _log_load_report(table, n_rows, skipped=None if n_rows else "empty extract")


def upsert_bronze(
    warehouse: Warehouse,
    name: str,
    extract: DataFrame | None,
    keys: Sequence[str],
    run_time: datetime,
    mixed: Sequence[str] = (),
    order: SortOrder = (),
) -> LoadReport:
    """Upsert an extract into a bronze table using its stored schema, or create the table.

    The extract's keys must be unique unless ``order`` determines which row to keep per key.
    """
    table = f"bronze.{name}"
    if extract is None:
        return _log_load_report(table, skipped="no extract")
    n_rows = warehouse.upsert(table, to_bronze(extract, run_time, mixed), keys, order)
    return _log_load_report(table, n_rows, skipped=None if n_rows else "empty extract")


def conform_silver(
    warehouse: Warehouse,
    name: str,
    keys: Sequence[str] = (),
    order: SortOrder = (),
    *,
    bronze_name: str | None = None,
    keep_ingestion_time: bool = False,
    overrides: Mapping[str, DataType] | None = None,
) -> LoadReport:
    """Rebuild a silver table from bronze: drop lineage, cast columns and deduplicate by key."""
    source_table = f"bronze.{bronze_name or name}"
    target_table = f"silver.{name}"
    if not warehouse.exists(source_table):
        return _log_load_report(target_table, skipped=f"{source_table} is missing")
    typed_df = cast_by_column_name(
        drop_lineage(warehouse.read(source_table), keep_ingestion_time), overrides
    )
    # Most tables are already unique, and checking that shuffles only the keys, not the full rows.
    has_all_keys = bool(keys) and get_existing_columns(typed_df, keys) == list(keys)
    is_unique = has_all_keys and find_duplicate_keys(typed_df, keys).isEmpty()
    deduped_df = typed_df if is_unique else dedupe_by_key(typed_df, keys, order)
    return _log_load_report(target_table, warehouse.overwrite(target_table, deduped_df))


def publish_gold(
    warehouse: Warehouse,
    name: str,
    columns: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
    *,
    silver_name: str | None = None,
) -> LoadReport:
    """Copy a silver table to gold, optionally selecting and renaming columns."""
    source_table = f"silver.{silver_name or name}"
    target_table = f"gold.{name}"
    if not warehouse.exists(source_table):
        return _log_load_report(target_table, skipped=f"{source_table} is missing")
    silver_df = warehouse.read(source_table)
    missing = tuple(
        col_name for col_name in columns if not has_column(silver_df, col_name)
    )
    selected_df = select_existing(silver_df, columns) if columns else silver_df
    n_rows = warehouse.overwrite(
        target_table, rename_existing(selected_df, renames or {})
    )
    return _log_load_report(target_table, n_rows, missing_columns=missing)


def _log_load_report(
    table: str,
    n_rows: int = 0,
    skipped: str | None = None,
    missing_columns: Sequence[str] = (),
) -> LoadReport:
    report = LoadReport(table, n_rows, skipped, missing_columns)
    log.log(
        logging.WARNING if skipped or missing_columns else logging.INFO, "%s", report
    )
    return report


def conform_case_changes(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Load the change feed into bronze, and return the silver table of each case's latest row."""
    warehouse = Warehouse.scratch(spark)
    changes = Extracts(spark, source_dir).all_fields("case_changes")
    warehouse.overwrite(
        "bronze.case_changes", to_bronze(changes, start_of_day(run_date))
    )
    conform_silver(warehouse, "case_changes", ["id"], latest_first_order())
    return warehouse.read("silver.case_changes")
