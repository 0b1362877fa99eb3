"""Data quality checks on the gold tables that the dashboards read."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.ownership import get_incidents_with_task_owner
from chargelake.functions.parsing import read_time
from chargelake.operators.joins import anti_join_keys, join_on
from chargelake.operators.merging import find_duplicate_keys, union_batches
from chargelake.plans.medallion import TABLE_KEYS, run_medallion
from chargelake.plans.reruns import load_both_extracts
from chargelake.quality.checks import stacked, violations
from chargelake.sources.extracts import Extracts
from chargelake.sources.warehouse import Warehouse

_CHECKED_SUBJECTS = ("assets", "companies", "cases")
# The schema the checks require of each gold table. A missing table is treated as empty.
_CHECKED_COLUMNS = {
    "ativos": "asset_id string, country__c string, lote bigint",
    "eventos": "case_id string, asset_id string, days_task_owner double",
    "pedidos_operacao": "case_id string, parentid string, status string",
    "empresa": "asset_id string, nome_empresa string",
}


@dataclass(frozen=True)
class CheckFailure:
    """The rows of a gold table that fail a check, with all their columns.

    ``link`` is the unmatched foreign key column, set only for orphan checks.
    """

    table: str
    rows: DataFrame
    link: str | None = None


def read_gold_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the gold tables to check, adding any missing required column as nulls."""

    def read_table(name: str, schema: str) -> DataFrame:
        empty_df = warehouse.spark.createDataFrame([], schema).limit(0)
        return union_batches(
            [warehouse.read_or_empty(f"gold.{name}", lambda: empty_df), empty_df]
        )

    return {name: read_table(name, schema) for name, schema in _CHECKED_COLUMNS.items()}


def find_gold_check_failures(
    gold_tables: Mapping[str, DataFrame],
) -> dict[str, CheckFailure]:
    """Return the failing rows of each row-level check, keyed by check name."""

    def find_duplicates(table: str) -> CheckFailure:
        keys = TABLE_KEYS[table]
        duplicate_keys = find_duplicate_keys(gold_tables[table], keys)
        return CheckFailure(
            table,
            join_on(
                gold_tables[table], duplicate_keys, keys, "left_semi", nulls_match=True
            ),
        )

    def find_invalid_rows(table: str, condition: str) -> CheckFailure:
        return CheckFailure(table, gold_tables[table].where(condition))

    def find_orphans(table: str, foreign_key: str, parent_table: str) -> CheckFailure:
        (parent_key,) = TABLE_KEYS[parent_table]
        orphans = anti_join_keys(
            gold_tables[table], gold_tables[parent_table], {foreign_key: parent_key}
        )
        return CheckFailure(table, orphans, foreign_key)

    return {
        "asset_duplicates": find_duplicates("ativos"),
        "work_order_duplicates": find_duplicates("pedidos_operacao"),
        "negative_days": find_invalid_rows("eventos", "days_task_owner < 0"),
        "incident_null_asset": find_invalid_rows("eventos", "asset_id IS NULL"),
        "company_null_name": find_invalid_rows("empresa", "nome_empresa IS NULL"),
        "incident_orphans": find_orphans("eventos", "asset_id", "ativos"),
        "work_order_orphans": find_orphans("pedidos_operacao", "parentid", "eventos"),
    }


def check_stored_gold(warehouse: Warehouse) -> DataFrame:
    """Run the row count, uniqueness, range, null, orphan and distribution checks.

    Results are returned as ``(check_name, group_value, n)`` rows.
    """
    gold_tables = read_gold_tables(warehouse)
    stations = gold_tables["ativos"]
    orders = gold_tables["pedidos_operacao"]

    def count_rows(df: DataFrame) -> DataFrame:
        return df.selectExpr("string(NULL) AS group_value", "count(*) AS n")

    def count_by(df: DataFrame, col_name: str) -> DataFrame:
        group_col = F.col(col_name).cast("string").alias("group_value")
        return df.groupBy(group_col).agg(F.count("*").alias("n"))

    checks = {
        name: count_rows(failure.rows)
        for name, failure in find_gold_check_failures(gold_tables).items()
    } | {
        "asset_duplicates": count_rows(find_duplicate_keys(stations, ["asset_id"])),
        "work_order_duplicates": count_rows(find_duplicate_keys(orders, ["case_id"])),
        "asset_total": count_rows(stations),
        "assets_by_country": count_by(stations, "country__c"),
        "assets_by_lot": count_by(stations, "lote"),
        "work_orders_by_status": count_by(orders, "status"),
    }
    return stacked(checks, "check_name")


def find_failing_keys(warehouse: Warehouse) -> DataFrame:
    """Return one row per check and failing key, with the invalid value where applicable."""

    def summarize_by_key(check_name: str, failure: CheckFailure) -> DataFrame:
        (key,) = TABLE_KEYS[failure.table]
        days = (
            F.col("days_task_owner") if check_name == "negative_days" else F.lit(None)
        )
        missing_id = F.col(failure.link) if failure.link else F.lit(None)
        table_name = F.lit(failure.table).alias("table_name")
        return failure.rows.groupBy(table_name, F.col(key).alias("row_key")).agg(
            F.count("*").alias("n_rows"),
            F.min(days.cast("double")).alias("days_task_owner"),
            F.min(missing_id.cast("string")).alias("missing_id"),
        )

    failures = find_gold_check_failures(read_gold_tables(warehouse))
    return stacked(
        {name: summarize_by_key(name, failure) for name, failure in failures.items()},
        "check_name",
    )


def gold_check_failing_keys(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Load both extracts in sequence and return the gold table keys that fail a check."""
    return find_failing_keys(
        load_both_extracts(spark, source_dir, run_date, _CHECKED_SUBJECTS)
    )


def check_gold_suite(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Load the station, company and case tables and run all checks on their gold layer."""
    warehouse = Warehouse.scratch(spark)
    run_medallion(source_dir, warehouse, run_date, subjects=_CHECKED_SUBJECTS)
    return check_stored_gold(warehouse)


def incident_rules() -> dict[str, Column]:
    """Return the default incident rules as a mapping of rule name to violation condition."""
    return {
        "negative_days": F.col("days_task_owner") < 0,
        "no_task_owner": F.col("task_owner").isNull(),
        "closed_before_created": read_time("closeddate") < read_time("createddate"),
    }


def check_violations(
    spark: SparkSession,
    source_dir: str,
    run_date: date = rules.REPORTING_DATE,
    violation_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the incidents that violate the given rules, or the default rules if none are given."""
    incidents = get_incidents_with_task_owner(Extracts(spark, source_dir), run_date)
    return violations(incidents, violation_conditions or incident_rules()).select(
        "case_id", "rule_name", "asset_id", "status", "task_owner", "days_task_owner"
    )
