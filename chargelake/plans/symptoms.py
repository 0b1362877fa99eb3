"""Incrementally update the parent-symptom table when incidents or their parents change."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chargelake import rules
from chargelake.entities.cases import get_recent_incidents
from chargelake.entities.symptoms import (
    build_parent_symptoms,
    case_links,
    with_parent_symptoms,
)
from chargelake.entities.versions import last_modified, get_latest_versions
from chargelake.functions.times import start_of_day
from chargelake.operators.columns import drop_lineage
from chargelake.operators.joins import repartition_to_buckets, join_on, semi_join_keys
from chargelake.operators.merging import distinct_keys
from chargelake.plans.layers import LoadReport, upsert_bronze
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import materialize
from chargelake.sources.warehouse import Warehouse

PARENT_SYMPTOMS_TABLE = "sintomas_eventos_pai"

# The last loaded parent, symptom and cause of every case, including out-of-scope cases.
CASE_LINKS_TABLE = "control.case_links"


def store_case_links(warehouse: Warehouse, changed_source: Extracts) -> None:
    """Upsert the links of the cases in ``changed_source`` (all cases on the initial load)."""
    warehouse.replace(
        CASE_LINKS_TABLE, case_links(changed_source["service_cases"]), ["id"]
    )


def refresh_parent_symptoms(
    warehouse: Warehouse,
    changed_source: Extracts,
    incident_ids: DataFrame,
    run_time: datetime,
) -> LoadReport:
    """Upsert parent symptoms for new incidents and stored ones that changed or whose parent did.

    The links of the changed cases must already be stored. The links table is joined on its existing
    buckets, so only the links of the affected incidents and their parents are shuffled.
    """
    affected_ids = incident_ids
    if warehouse.exists(f"bronze.{PARENT_SYMPTOMS_TABLE}"):
        stored = warehouse.read(f"bronze.{PARENT_SYMPTOMS_TABLE}")
        dependencies = stored.selectExpr(
            "case_id", "explode(array(case_id, parent_case_id)) AS id"
        )
        stale_ids = semi_join_keys(
            dependencies, changed_source["service_cases"], "id"
        ).select("case_id")
        affected_ids = join_on(
            incident_ids, stored, "case_id", "left_anti", skewed=False
        ).union(stale_ids)
    case_links = warehouse.read(CASE_LINKS_TABLE)
    children = case_links.selectExpr("id AS case_id", "parentid")
    children = materialize(
        join_on(children, affected_ids, "case_id", "left_semi", skewed=False),
        "children",
    )
    parent_ids = distinct_keys(children, ["parentid"], "id")
    parent_ids = repartition_to_buckets(
        parent_ids, ["id"], warehouse.buckets_of(CASE_LINKS_TABLE)
    )
    parents = join_on(case_links, parent_ids, "id", "left_semi", skewed=False)
    updates = with_parent_symptoms(children, changed_source.with_cases(parents))
    return upsert_bronze(
        warehouse, PARENT_SYMPTOMS_TABLE, updates, ["case_id"], run_time
    )


def upsert_parent_symptoms(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Load parent symptoms from the full extract, apply later changes, and return the result."""
    warehouse = Warehouse.scratch(spark)
    source = Extracts(spark, source_dir)
    watermark = last_modified(source["service_cases"])
    for changed_source in (
        source,
        source.with_cases(get_latest_versions(source["case_changes"], watermark)),
    ):
        incident_ids = get_recent_incidents(changed_source, run_date).select("case_id")
        store_case_links(warehouse, changed_source)
        refresh_parent_symptoms(
            warehouse, changed_source, incident_ids, start_of_day(run_date)
        )
    stored = warehouse.read_or_empty(
        f"bronze.{PARENT_SYMPTOMS_TABLE}",
        lambda: build_parent_symptoms(spark, source_dir, run_date),
    )
    return drop_lineage(stored)
