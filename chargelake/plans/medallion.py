"""End-to-end pipeline that loads extracts into nine business tables in bronze, silver and gold.

Six tables are snapshots, overwritten on every run. The three case tables are upserted:
incrementally when both the table and a watermark exist, and from all cases otherwise.
Every step is idempotent and the watermark advances last, so a failed run can simply be restarted.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from chargelake import rules
from chargelake.entities import hardware
from chargelake.entities.assets import (
    assets,
    companies,
    build_asset_scope,
    get_in_scope_assets,
    get_station_providers,
)
from chargelake.entities.cases import (
    CaseFilter,
    get_enriched_incidents,
    get_referenced_providers,
    work_orders,
)
from chargelake.entities.constructions import constructions
from chargelake.entities.ownership import (
    TASK_OWNER_COLUMNS,
    assign_task_owner,
    get_incidents_with_task_owner,
    recompute_stale_ownership,
)
from chargelake.entities.versions import (
    MODIFIED_COLUMN,
    get_case_versions,
    current_cases,
    last_modified,
    get_latest_versions_for_stations,
    get_latest_versions,
)
from chargelake.functions.times import start_of_day
from chargelake.operators.casting import align_to_schema
from chargelake.operators.columns import drop_lineage
from chargelake.operators.filters import filter_changed_since
from chargelake.operators.joins import join_on
from chargelake.operators.merging import union_batches
from chargelake.plans.layers import (
    LAYERS,
    LoadReport,
    conform_silver,
    publish_gold,
    snapshot_bronze,
    cast_by_column_name,
    upsert_bronze,
)
from chargelake.plans.marks import SyncLog
from chargelake.plans.symptoms import (
    CASE_LINKS_TABLE,
    PARENT_SYMPTOMS_TABLE,
    refresh_parent_symptoms,
    store_case_links,
)
from chargelake.quality.audits import count_stored_rows
from chargelake.session import run_concurrently
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import materialize
from chargelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLE_KEYS = {
    "ativos": ("asset_id",),
    "eventos": ("case_id",),
    "pedidos_operacao": ("case_id",),
    "sintomas_eventos_pai": ("case_id",),
    "empresa": ("asset_id",),
    "obra": ("asset_id", "obra_id"),
    "ct_me": ("ct_id",),
    "equipamentos_me": ("eq_id",),
    "tomadas_me": ("componente_eq_id",),
}

# Groups of interdependent tables; a run can be limited to a subset of the groups.
SUBJECT_TABLES = {
    "cases": ("eventos", "pedidos_operacao", "sintomas_eventos_pai"),
    "hardware": ("ct_me", "equipamentos_me", "tomadas_me"),
    "assets": ("ativos",),
    "companies": ("empresa",),
    "constructions": ("obra",),
}

JOB_NAME = "medallion"

_INCIDENTS, _ORDERS, _SYMPTOMS = (f"bronze.{name}" for name in SUBJECT_TABLES["cases"])

_LoadJob = Callable[[], list[LoadReport]]


def run_medallion(
    source: str | Extracts,
    warehouse: Warehouse,
    run_date: date,
    *,
    change_feed: bool = False,
    look_back: timedelta = timedelta(0),
    subjects: Collection[str] = tuple(SUBJECT_TABLES),
    run_time: datetime | None = None,
) -> list[LoadReport]:
    """Update the warehouse from a directory of extracts, and return a load report per table.

    With ``change_feed``, each case's latest row across ``service_cases`` and ``case_changes`` is
    used; otherwise only ``service_cases`` is read. ``look_back`` also includes changes that long
    before the watermark, to catch late-arriving data. Bronze rows are stamped with ``run_time``,
    by default the start of the run date. Any failure is raised and leaves the watermark unchanged.
    """
    source = Extracts(warehouse.spark, source) if isinstance(source, str) else source
    if get_in_scope_assets(source).isEmpty():
        log.warning("no asset is in scope; nothing is written")
        return []
    warehouse.create_layers(LAYERS)
    sync_log = SyncLog(warehouse, JOB_NAME)
    last_sync = sync_log.last()
    watermark = last_sync.mark_after if last_sync else None
    since = watermark - look_back if watermark else None
    run = _MedallionRun(
        source,
        warehouse,
        run_date,
        run_time or start_of_day(run_date),
        since,
        change_feed,
    )
    jobs = [run.job(subject) for subject in subjects]
    if "cases" not in subjects:
        return run.together(*jobs)

    def compute_watermark() -> datetime | None:
        return last_modified(
            filter_changed_since(run.versions, MODIFIED_COLUMN, watermark)
        )

    reports, new_watermark = run_concurrently(
        warehouse.spark, [partial(run.together, *jobs), compute_watermark]
    )
    sync_log.record(last_sync, new_watermark)
    return reports


def backfill_stations(
    source: Extracts,
    warehouse: Warehouse,
    stations: DataFrame,
    run_date: date,
    *,
    change_feed: bool = False,
    run_time: datetime | None = None,
) -> list[LoadReport]:
    """Load all cases for the given stations (by ``asset_id``), regardless of modification time.

    Incremental runs miss the pre-watermark cases of a station that has just entered the scope. The
    backfill is idempotent, only touches the three case tables and does not advance the watermark.
    """
    run = _MedallionRun(
        source,
        warehouse,
        run_date,
        run_time or start_of_day(run_date),
        None,
        change_feed,
    )
    return run.load_cases(
        get_latest_versions_for_stations(run.versions.dropna(subset="id"), stations)
    )


@dataclass(frozen=True)
class _MedallionRun:
    """The table loads of one run. Existing case tables load incrementally from ``since``."""

    source: Extracts
    warehouse: Warehouse
    run_date: date
    run_time: datetime
    since: datetime | None
    change_feed: bool

    @property
    def versions(self) -> DataFrame:
        """All case versions available to this run."""
        return (
            get_case_versions(self.source)
            if self.change_feed
            else self.source["service_cases"]
        )

    def job(self, subject: str) -> _LoadJob:
        """Return the job that loads a subject's tables through all layers."""
        return {
            "cases": lambda: self.load_cases(self._changes()),
            "hardware": self._load_hardware,
            "assets": self._load_assets,
            "companies": lambda: self._snapshot("empresa", companies(self.source)),
            "constructions": lambda: self._snapshot("obra", constructions(self.source)),
        }[subject]

    def together(self, *jobs: _LoadJob) -> list[LoadReport]:
        """Run independent jobs concurrently and combine their reports."""
        return list(chain.from_iterable(run_concurrently(self.warehouse.spark, jobs)))

    def _snapshot(
        self, name: str, df: DataFrame, *downstream_jobs: _LoadJob
    ) -> list[LoadReport]:
        """Overwrite a bronze table and promote it. Downstream jobs only run if ``df`` has rows."""
        bronze_report = snapshot_bronze(self.warehouse, name, df, self.run_time)
        jobs_to_run = () if bronze_report.skipped else downstream_jobs
        return [
            bronze_report,
            *self.together(partial(self._promote, name), *jobs_to_run),
        ]

    def _upsert(
        self, name: str, df: DataFrame, *downstream_jobs: _LoadJob
    ) -> list[LoadReport]:
        """Upsert into a bronze table, then promote it and run the downstream jobs."""
        bronze_report = upsert_bronze(
            self.warehouse, name, df, TABLE_KEYS[name], self.run_time
        )
        return [
            bronze_report,
            *self.together(partial(self._promote, name), *downstream_jobs),
        ]

    def _promote(self, name: str) -> list[LoadReport]:
        silver_report = conform_silver(self.warehouse, name, TABLE_KEYS[name])
        return [silver_report, publish_gold(self.warehouse, name)]

    def _stored(self, table: str) -> DataFrame | None:
        return (
            drop_lineage(self.warehouse.read(table))
            if self.warehouse.exists(table)
            else None
        )

    def _load_assets(self) -> list[LoadReport]:
        """Load assets, materializing providers so Spark knows their size before shuffling stations."""
        providers = materialize(get_station_providers(self.source), "providers")
        return self._snapshot("ativos", assets(self.source, providers))

    def _load_hardware(self) -> list[LoadReport]:
        """Load each hardware level from its stored parent table to avoid recomputing rules."""

        def load_plugs() -> list[LoadReport]:
            posts = self._stored("bronze.equipamentos_me")
            return self._snapshot("tomadas_me", hardware.plugs(self.source, posts))

        def load_posts() -> list[LoadReport]:
            posts = hardware.posts(self.source, self._stored("bronze.ct_me"))
            return self._snapshot("equipamentos_me", posts, load_plugs)

        return self._snapshot("ct_me", hardware.controls(self.source), load_posts)

    def _changes(self) -> DataFrame | None:
        return get_latest_versions(self.versions, self.since) if self.since else None

    def load_cases(self, changes: DataFrame | None) -> list[LoadReport]:
        """Upsert the changed cases, or all if ``changes`` is None. Missing tables get a full load.

        Parent symptoms are derived from the incidents and the case links, so their table is dropped
        when either is missing. A restart then reloads all links, no matter where the run failed.
        """
        warehouse = self.warehouse
        if not (warehouse.exists(_INCIDENTS) and warehouse.exists(CASE_LINKS_TABLE)):
            warehouse.drop(_SYMPTOMS)
        latest_cases = (
            current_cases(self.source)
            if self.change_feed
            else get_latest_versions(self.versions)
        )
        changed_source = full_source = self.source.with_cases(latest_cases)
        if changes is not None:
            changed_source = self.source.with_cases(materialize(changes, "change-set"))
        incident_source, order_source, link_source = (
            changed_source if warehouse.exists(table) else full_source
            for table in (_INCIDENTS, _ORDERS, _SYMPTOMS)
        )
        # Providers and assets are only lookups, so older case versions are harmless; skip ranking.
        all_versions_source = self.source.with_cases(self.versions)
        lookup_source = (
            all_versions_source
            if full_source in (incident_source, order_source)
            else changed_source
        )
        providers, scope, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: materialize(
                    get_referenced_providers(lookup_source), "providers"
                ),
                lambda: build_asset_scope(lookup_source),
                lambda: store_case_links(warehouse, link_source),
            ],
        )
        new_incidents = get_enriched_incidents(
            incident_source, CaseFilter.recent(self.run_date), providers, scope
        )
        new_orders = work_orders(order_source, providers=providers, scope=scope)

        def load_symptoms() -> list[LoadReport]:
            incident_ids = warehouse.read_or_empty(
                _INCIDENTS, lambda: new_incidents
            ).select("case_id")
            bronze_report = refresh_parent_symptoms(
                warehouse, link_source, incident_ids, self.run_time
            )
            return [bronze_report, *self._promote(PARENT_SYMPTOMS_TABLE)]

        def load_incidents(orders: DataFrame) -> list[LoadReport]:
            return self._upsert(
                "eventos", self._assigned(new_incidents, orders), load_symptoms
            )

        def load_incidents_after_orders() -> list[LoadReport]:
            return load_incidents(warehouse.read_or_empty(_ORDERS, lambda: new_orders))

        stored_orders = self._stored(_ORDERS)
        if stored_orders is None:
            return self._upsert(
                "pedidos_operacao", new_orders, load_incidents_after_orders
            )
        order_batch = materialize(
            align_to_schema(new_orders, stored_orders.schema), "orders"
        )
        return self.together(
            lambda: load_incidents(
                _exclude_batch_cases(stored_orders, order_batch).union(order_batch)
            ),
            lambda: self._upsert("pedidos_operacao", order_batch),
        )

    def _assigned(self, incoming: DataFrame, orders: DataFrame) -> DataFrame:
        """Assign task owners to incoming incidents and to stored ones with a stale owner or age."""
        stored = self._stored(_INCIDENTS)
        if stored is None:
            return assign_task_owner(incoming, orders, self.run_date)
        batch = materialize(incoming, "incidents")
        n_buckets = self.warehouse.buckets_of(_INCIDENTS)
        recomputed = recompute_stale_ownership(stored, orders, self.run_date, n_buckets)
        assigned = assign_task_owner(batch, orders, self.run_date)
        return union_batches([_exclude_batch_cases(recomputed, batch), assigned])


def _exclude_batch_cases(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return join_on(stored, batch, "case_id", "left_anti", skewed=False)


def read_gold_ownership(
    source_dir: str, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Return the task owner of each incident as published in gold."""
    source = Extracts(warehouse.spark, source_dir)
    return warehouse.read_or_empty(
        "gold.eventos",
        lambda: cast_by_column_name(get_incidents_with_task_owner(source, run_date)),
    ).select(
        "case_id",
        "asset_id",
        "status",
        "case_owner",
        MODIFIED_COLUMN,
        *TASK_OWNER_COLUMNS,
    )


def medallion_full_load(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Run a full load in a new warehouse, and return row and station counts for all 27 tables."""
    warehouse = Warehouse.scratch(spark)
    run_medallion(source_dir, warehouse, run_date)
    return count_stored_rows(warehouse, TABLE_KEYS, distinct={"n_assets": "asset_id"})


def medallion_incremental_run(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Run a full load, apply the change feed, and return the incident task owners from gold."""
    warehouse = Warehouse.scratch(spark)
    run_medallion(source_dir, warehouse, run_date)
    run_medallion(source_dir, warehouse, run_date, change_feed=True)
    return read_gold_ownership(source_dir, warehouse, run_date)
