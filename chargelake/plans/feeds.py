"""Refresh the dashboard tables in the ``feeds`` layer from gold."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from chargelake.entities.cases import CaseFilter, get_incident_date_range
from chargelake.operators.joins import join_on, dedupe_labels
from chargelake.plans.layers import LoadReport
from chargelake.reports import backlog, lots, portfolio, reliability, service
from chargelake.session import run_concurrently
from chargelake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """A dashboard table's builder function and its gold input tables, in argument order."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


def get_feeds(run_date: date) -> dict[str, Feed]:
    """Return all feeds keyed by table name, with reporting periods ending on the run date."""
    first_day, _ = get_incident_date_range(run_date)
    year_ago = run_date - timedelta(days=365)

    def build_symptom_mix(
        incidents: DataFrame, symptoms: DataFrame, stations: DataFrame
    ) -> DataFrame:
        return lots.monthly_symptom_mix(
            join_on(incidents, symptoms, "case_id"), stations
        )

    def build_worst_stations(incidents: DataFrame, stations: DataFrame) -> DataFrame:
        last_year_filter = CaseFilter(period=(year_ago, run_date))
        return lots.top_stations_by_incidents(
            last_year_filter.apply(incidents), stations
        )

    def build_provider_scores(orders: DataFrame) -> DataFrame:
        provider_names = orders.selectExpr(
            "external_service_provider__c AS id", "pse AS name"
        )
        return service.score_providers(orders, dedupe_labels(provider_names))

    daily_backlog = partial(backlog.backlog_by_day, first=first_day, last=run_date)
    availability = partial(reliability.availability, first=year_ago, end=run_date)
    failure_rates = partial(reliability.failure_rates, first=first_day, end=run_date)
    case_tables = ("eventos", "pedidos_operacao")
    hardware_tables = ("ct_me", "equipamentos_me", "tomadas_me")
    return {
        "backlog_by_owner": Feed(backlog.backlog_by_owner, ("eventos",)),
        "backlog_by_day": Feed(daily_backlog, ("eventos", "ativos")),
        "monthly_symptom_mix": Feed(
            build_symptom_mix, ("eventos", "sintomas_eventos_pai", "ativos")
        ),
        "worst_stations": Feed(build_worst_stations, ("eventos", "ativos")),
        "capacity_with_subtotals": Feed(
            lots.capacity_with_subtotals, ("tomadas_me", "ativos")
        ),
        "repeats": Feed(reliability.repeats, ("eventos",)),
        "last_preventive_visits": Feed(reliability.last_preventive_visits, case_tables),
        "availability": Feed(availability, ("eventos", "ativos")),
        "failure_rates": Feed(failure_rates, ("eventos", "ativos", "equipamentos_me")),
        "provider_scores": Feed(build_provider_scores, ("pedidos_operacao",)),
        "dispatches": Feed(service.dispatches, case_tables),
        "budget_use": Feed(service.budget_use, ("pedidos_operacao", "ativos")),
        "work_under_warranty": Feed(
            service.work_under_warranty,
            ("pedidos_operacao", "ativos", "equipamentos_me"),
        ),
        "station_overview": Feed(
            portfolio.station_overview,
            ("ativos", "empresa", *hardware_tables, "obra", *case_tables),
        ),
        "customer_portfolios": Feed(
            portfolio.customer_portfolios, ("empresa", "ativos", "eventos")
        ),
        "handover_times": Feed(portfolio.handover_times, ("obra",)),
    }


def publish_feeds(
    warehouse: Warehouse, run_date: date, names: Collection[str] = ()
) -> list[LoadReport]:
    """Rebuild the named feeds (all by default), skipping any with a missing gold input table."""
    feeds = get_feeds(run_date)

    def publish_feed(name: str, feed: Feed) -> LoadReport:
        table = f"feeds.{name}"
        input_tables = [f"gold.{gold_name}" for gold_name in feed.inputs]
        for input_table in input_tables:
            if not warehouse.exists(input_table):
                return LoadReport(table, skipped=f"{input_table} is missing")
        feed_df = feed.build(*map(warehouse.read, input_tables))
        return LoadReport(table, warehouse.overwrite(table, feed_df))

    jobs = [partial(publish_feed, name, feeds[name]) for name in names or feeds]
    return run_concurrently(warehouse.spark, jobs)
