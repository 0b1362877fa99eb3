"""Views showing the rows and columns that each filter selects from the extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.assets import get_in_scope_assets
from chargelake.entities.cases import CASE_KEYS, CUSTOMER_REPORTED_FILTER, CaseFilter
from chargelake.entities.constructions import PROJECT_COLUMN_MAP, get_construction_links
from chargelake.entities.versions import MODIFIED_COLUMN, last_modified
from chargelake.operators.columns import alias_keys, rename_existing, select_existing
from chargelake.operators.filters import filter_changed_since
from chargelake.operators.merging import distinct_keys
from chargelake.quality.checks import stacked
from chargelake.sources.extracts import Extracts
from chargelake.sources.schemas import EXTRACT_SCHEMAS, INCIDENT_FIELDS


def incident_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all cases, selecting the incident fields that exist in the source."""
    return select_existing(
        Extracts(spark, source_dir).all_fields("service_cases"), INCIDENT_FIELDS
    )


def renamed_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all construction projects with columns renamed for the dashboards."""
    return rename_existing(
        Extracts(spark, source_dir)["constructions"], PROJECT_COLUMN_MAP
    )


def cases_with_conformed_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each case's conformed keys alongside their source columns."""
    cases = Extracts(spark, source_dir)["service_cases"]
    return alias_keys(cases.select("id", "casenumber", "assetid"), CASE_KEYS)


def assets_in_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the in-scope assets with their raw source values."""
    return get_in_scope_assets(Extracts(spark, source_dir))


def station_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct in-scope asset ids, which are used to filter every other extract."""
    return distinct_keys(
        get_in_scope_assets(Extracts(spark, source_dir)), ["id"], "asset_id"
    )


def cases_by_channel(
    spark: SparkSession,
    source_dir: str,
    origins: Sequence[str] = CUSTOMER_REPORTED_FILTER.origins,
    statuses: Sequence[str] = (),
) -> DataFrame:
    """Filter cases by origin channel and status. An empty list disables that filter."""
    cases = Extracts(spark, source_dir)["service_cases"].select(
        "id", "origin", "status"
    )
    return CaseFilter(origins=origins, statuses=statuses).apply(cases)


def cases_in_history(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Return cases whose manually entered creation date is in the incident lookback window."""
    cases = Extracts(spark, source_dir)["service_cases"].select("id", "create_date__c")
    return CaseFilter.recent(run_date).apply(cases)


def complete_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the links that reference both an asset and a construction."""
    return get_construction_links(Extracts(spark, source_dir))


def changes_after_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the change records at or after the full extract's high watermark."""
    extracts = Extracts(spark, source_dir)
    changes = extracts["case_changes"].select(
        "change_id", "batch_no", "id", MODIFIED_COLUMN
    )
    return filter_changed_since(
        changes, MODIFIED_COLUMN, last_modified(extracts["service_cases"])
    )


def extract_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each extract."""
    extracts = Extracts(spark, source_dir)
    row_counts = {
        name: extracts[name].selectExpr("count(*) AS n_rows")
        for name in EXTRACT_SCHEMAS
    }
    return stacked(row_counts, "table_name")


def cases_per_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count cases by raw type and status, which exposes inconsistent spellings."""
    cases = Extracts(spark, source_dir)["service_cases"]
    return cases.groupBy("type", "status").agg(F.count("*").alias("n_cases"))
