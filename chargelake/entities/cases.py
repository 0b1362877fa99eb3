"""Incidents and work orders, the two types of service case tracked by the dashboards."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.assets import (
    AssetScope,
    get_referenced_accounts,
    filter_to_in_scope_assets,
)
from chargelake.functions.names import column_or_null
from chargelake.functions.parsing import read_time
from chargelake.functions.times import hours_between, start_of_day
from chargelake.functions.values import is_in_null_safe
from chargelake.operators.columns import (
    alias_keys,
    add_columns_with_pushdown_barrier,
    rename_existing,
    select_existing,
)
from chargelake.operators.filters import (
    filter_changed_since,
    filter_optional_in,
    filter_period,
    filter_scope,
)
from chargelake.operators.joins import filter_by_label, lookup_label, lookup_polymorphic
from chargelake.sources.extracts import Extracts
from chargelake.sources.schemas import INCIDENT_FIELDS, WORK_ORDER_FIELDS

CASE_KEYS = {"case_id": "id", "asset_id": "assetid"}
_PROVIDER_COLUMN = "external_service_provider__c"


@dataclass(frozen=True)
class CaseFilter:
    """Optional filters for a case extract. Each is skipped if unset or if its column is missing.

    ``period`` is an inclusive creation date range; ``since`` is a lower bound on modification time.
    """

    period: tuple[date, date] | None = None
    origins: Sequence[str] = ()
    statuses: Sequence[str] = ()
    since: datetime | None = None

    @classmethod
    def recent(cls, run_date: date) -> "CaseFilter":
        """Create a filter for the incident table's history window as of ``run_date``."""
        return cls(period=get_incident_date_range(run_date))

    def apply(self, cases: DataFrame) -> DataFrame:
        """Return the cases that match all filters."""
        cases = filter_optional_in(
            cases, {"origin": self.origins, "status": self.statuses}
        )
        cases = filter_period(cases, "create_date__c", self.period)
        return filter_changed_since(cases, "lastmodifieddate", self.since)


def get_incident_date_range(run_date: date) -> tuple[date, date]:
    """Return the inclusive creation date range of the incidents reported on ``run_date``."""
    return run_date - timedelta(days=rules.INCIDENT_HISTORY_DAYS), run_date


def is_open(status: Column | None = None) -> Column:
    """Return whether a case is open. A null status counts as open."""
    return ~is_in_null_safe(
        F.col("status") if status is None else status, rules.FINISHED_STATUSES
    )


def with_case_timestamps(
    cases: DataFrame, created_column: str = "createddate"
) -> DataFrame:
    """Parse the creation and close times into ``created`` and ``closed`` timestamp columns."""
    return add_columns_with_pushdown_barrier(
        cases, created=read_time(created_column), closed=read_time("closeddate")
    )


def hours_to_close() -> Column:
    """Return the hours from ``created`` to ``closed``, or null if unknown or negative."""
    hours = hours_between("created", "closed")
    return F.when(hours >= 0, hours)


def responsible_party(status: Column, contact: Column, owner: Column) -> Column:
    """Return a work order's technical contact if it is open and has one, otherwise its owner."""
    return F.when(
        is_open(status) & (contact != rules.DEFAULT_LABEL), contact
    ).otherwise(owner)


def filter_incident_record_type(cases: DataFrame, source: Extracts) -> DataFrame:
    """Keep cases with the incident record type and add the type name as ``tipo_solicitacao``."""
    record_types = source.labels("RecordType")
    return filter_by_label(
        cases,
        "recordtypeid",
        record_types,
        "tipo_solicitacao",
        rules.INCIDENT_RECORD_TYPE,
    )


def get_incident_cases(
    source: Extracts, options: CaseFilter, any_asset: bool = False
) -> DataFrame:
    """Return incidents on in-scope stations, with all case fields and before name lookups.

    Callers that join to the stations themselves can set ``any_asset`` to skip the scope filter and
    avoid a shuffle.
    """
    cases = filter_incident_record_type(
        alias_keys(options.apply(source["service_cases"]), CASE_KEYS), source
    )
    return cases if any_asset else filter_to_in_scope_assets(cases, source)


def get_recent_incidents(
    source: Extracts, run_date: date, any_asset: bool = False
) -> DataFrame:
    """Return ``get_incident_cases`` for the history window ending on ``run_date``."""
    return get_incident_cases(source, CaseFilter.recent(run_date), any_asset)


def get_work_order_cases(
    source: Extracts, options: CaseFilter = CaseFilter(), any_asset: bool = False
) -> DataFrame:
    """Return work orders on in-scope stations (all assets if ``any_asset``), before name lookups."""
    cases = select_existing(source["service_cases"], WORK_ORDER_FIELDS)
    cases = options.apply(filter_scope(cases, rules.WORK_ORDER_SCOPE))
    orders = rename_existing(
        alias_keys(cases, CASE_KEYS), {"createddate": "wo_createddate"}
    )
    return orders if any_asset else filter_to_in_scope_assets(orders, source)


def get_referenced_providers(source: Extracts) -> DataFrame:
    """Return the id and name of each account referenced as a case's external service provider.

    Few accounts are providers. Filtering to those first lets Spark broadcast them even when the
    full account table is too large, which avoids shuffling the wide case rows.
    """
    return get_referenced_accounts(source["service_cases"], [_PROVIDER_COLUMN], source)


def with_provider(
    cases: DataFrame, source: Extracts, providers: DataFrame | None = None
) -> DataFrame:
    """Add ``pse``, the external service provider's name, to a subset of the source's cases."""
    providers = get_referenced_providers(source) if providers is None else providers
    return lookup_label(cases, _PROVIDER_COLUMN, providers, "pse", rules.DEFAULT_LABEL)


def with_symptom(cases: DataFrame, source: Extracts) -> DataFrame:
    """Add ``sintoma``, the catalogue name of the case's own symptom."""
    return lookup_label(
        cases, "symptom__c", source.labels("Symptom_Catalog__c"), "sintoma", ""
    )


def with_owner(cases: DataFrame, source: Extracts, output_column: str) -> DataFrame:
    """Add each case's owner name, looked up in users first and then in groups."""
    owners = [source.label_rows("User"), source.label_rows("Group")]
    return lookup_polymorphic(
        cases, "ownerid", owners, output_column, rules.DEFAULT_LABEL
    )


def with_responsible_party(orders: DataFrame, source: Extracts) -> DataFrame:
    """Add each work order's owner, technical contact and responsible party (``pse_o_m``)."""
    contact_column = "technical_contact_pse_name"
    orders_with_owner = with_owner(orders, source, "po_owner")
    enriched = lookup_label(
        orders_with_owner,
        "technical_contact_pse__c",
        source.labels("Contact"),
        contact_column,
        rules.DEFAULT_LABEL,
    )
    party = responsible_party(
        column_or_null(orders, "status"), F.col(contact_column), F.col("po_owner")
    )
    return enriched.withColumn("pse_o_m", party)


def get_enriched_incidents(
    source: Extracts,
    options: CaseFilter,
    providers: DataFrame | None = None,
    scope: AssetScope | None = None,
) -> DataFrame:
    """Return incidents with provider, symptom and owner names."""
    columns = [*CASE_KEYS, *INCIDENT_FIELDS, "tipo_solicitacao"]
    cases = filter_to_in_scope_assets(
        get_incident_cases(source, options, any_asset=True), source, scope=scope
    )
    cases_with_provider = with_provider(
        select_existing(cases, columns), source, providers
    )
    return with_owner(with_symptom(cases_with_provider, source), source, "case_owner")


def work_orders(
    source: Extracts,
    options: CaseFilter = CaseFilter(),
    providers: DataFrame | None = None,
    scope: AssetScope | None = None,
) -> DataFrame:
    """Build the ``pedidos_operacao`` table: work orders with provider and responsible party."""
    cases = filter_to_in_scope_assets(
        get_work_order_cases(source, options, any_asset=True), source, scope=scope
    )
    cases_with_provider = with_provider(cases, source, providers)
    return with_responsible_party(cases_with_provider, source)


def build_incidents(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Return incidents from the last 3,000 days on in-scope stations."""
    return get_enriched_incidents(
        Extracts(spark, source_dir), CaseFilter.recent(run_date)
    )


def build_work_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all work orders on in-scope stations, with their current responsible party."""
    return work_orders(Extracts(spark, source_dir))


_LAST_TWO_YEARS = {
    "period": (date(2024, 1, 1), date(2025, 12, 31)),
    "since": start_of_day(date(2024, 7, 1)),
}
CUSTOMER_REPORTED_FILTER = CaseFilter(origins=("Telefone", "Email"), **_LAST_TWO_YEARS)
COMPLETED_ORDERS_FILTER = CaseFilter(
    statuses=("FECHADO", "RESOLVIDO"), **_LAST_TWO_YEARS
)


def extract_cases_with_options(
    spark: SparkSession,
    source_dir: str,
    incident_filter: CaseFilter = CUSTOMER_REPORTED_FILTER,
    order_filter: CaseFilter = COMPLETED_ORDERS_FILTER,
) -> DataFrame:
    """Return an ad hoc extract of incidents and work orders, with a separate filter for each."""
    source = Extracts(spark, source_dir)
    columns = [
        "case_id",
        "asset_id",
        "origin",
        "status",
        "create_date__c",
        "lastmodifieddate",
    ]

    def select_with_entity(entity: str, cases: DataFrame) -> DataFrame:
        return select_existing(cases, columns).select(
            F.lit(entity).alias("entity"), "*"
        )

    return select_with_entity(
        "incident", get_incident_cases(source, incident_filter)
    ).union(
        select_with_entity("work_order", get_work_order_cases(source, order_filter))
    )
