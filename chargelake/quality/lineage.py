"""Lineage checks that explain why a source row is missing or different in a business table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.cases import (
    get_incident_date_range,
    filter_incident_record_type,
    work_orders,
)
from chargelake.entities.versions import (
    get_case_versions,
    last_modified,
    get_latest_versions,
)
from chargelake.functions.parsing import read_time
from chargelake.functions.times import days_between, start_of_day, to_utc_date
from chargelake.operators.columns import add_columns_with_pushdown_barrier
from chargelake.operators.filters import in_scope
from chargelake.operators.joins import anti_join_keys, join_on
from chargelake.operators.merging import union_batches
from chargelake.plans.layers import upsert_bronze
from chargelake.quality.checks import discrepancies, stacked
from chargelake.sources.extracts import Extracts
from chargelake.sources.warehouse import Warehouse

# Maps each case id column that is displayed as a label to its lookup objects.
LABEL_OBJECTS_BY_KEY = {
    "recordtypeid": ("RecordType",),
    "ownerid": ("User", "Group"),
    "technical_contact_pse__c": ("Contact",),
    "symptom__c": ("Symptom_Catalog__c",),
    "incident_reason__c": ("Incident_Catalog__c",),
}

# Maps each manually entered date column to the system timestamp for the same event.
MANUAL_TO_SYSTEM_DATES = {
    "create_date__c": "createddate",
    "closed_date__c": "closeddate",
}


def incident_exclusions(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Return incident cases excluded from the incident table, with the first matching reason."""
    source = Extracts(spark, source_dir)
    start_date, end_date = get_incident_date_range(run_date)
    assets = source["assets"].select(
        "id", in_scope(rules.ASSET_SCOPE).eqNullSafe(True).alias("scoped")
    )
    cases = filter_incident_record_type(source["service_cases"], source)
    dated_cases = add_columns_with_pushdown_barrier(
        cases, day=to_utc_date(read_time("create_date__c"))
    )
    reason = (
        F.when(F.col("assetid").isNull(), "no_asset")
        .when(F.col("scoped").isNull(), "unknown_asset")
        .when(~F.col("scoped"), "asset_out_of_scope")
        .when(F.col("day").isNull(), "unreadable_date")
        .when(F.col("day") < start_date, "too_old")
        .when(F.col("day") > end_date, "in_the_future")
    )
    return (
        join_on(dated_cases, assets, {"assetid": "id"})
        .select("id", "assetid", "create_date__c", reason.alias("reason"))
        .dropna(subset="reason")
    )


def unresolved_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ids referenced by cases that have no label, with the number of affected cases."""
    source = Extracts(spark, source_dir)
    referenced_ids = (
        source["service_cases"]
        .unpivot([], list(LABEL_OBJECTS_BY_KEY), "column_name", "id")
        .dropna()
    )
    case_counts = referenced_ids.groupBy("column_name", "id").agg(
        F.count("*").alias("n_cases")
    )
    labels = {
        key: union_batches(map(source.label_rows, objects))
        for key, objects in LABEL_OBJECTS_BY_KEY.items()
    }
    return anti_join_keys(
        case_counts, stacked(labels, "column_name").dropna(), ["column_name", "id"]
    )


def manual_date_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count cases by days from the system date to the manual date (null if only one is set).

    The gap matters because incidents are filtered on manual dates but aged on system dates.
    """
    date_pairs = (
        F.struct(
            F.lit(manual_col).alias("column_name"),
            read_time(manual_col).alias("by_hand"),
            read_time(system_col).alias("by_system"),
        )
        for manual_col, system_col in MANUAL_TO_SYSTEM_DATES.items()
    )
    return (
        Extracts(spark, source_dir)["service_cases"]
        .select(F.inline(F.array(*date_pairs)))
        .dropna(how="all", subset=["by_hand", "by_system"])
        .groupBy(
            "column_name", days_between("by_system", "by_hand").alias("days_after")
        )
        .agg(F.count("*").alias("n_cases"))
    )


def reconcile_work_orders(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Compare incrementally loaded work orders with a full reload to detect when one is needed.

    Upserts retain orders that no longer qualify and miss late changes behind the watermark.
    """
    warehouse = Warehouse.scratch(spark)
    source = Extracts(spark, source_dir)
    versions = get_case_versions(source)
    watermark = last_modified(source["service_cases"])
    for cases in (source["service_cases"], get_latest_versions(versions, watermark)):
        orders = work_orders(source.with_cases(cases))
        upsert_bronze(
            warehouse, "pedidos_operacao", orders, ["case_id"], start_of_day(run_date)
        )
    full_reload_df = work_orders(source.with_cases(get_latest_versions(versions)))
    incremental_df = warehouse.read_or_empty(
        "bronze.pedidos_operacao", lambda: full_reload_df
    )
    return discrepancies(incremental_df, full_reload_df, "case_id")
