"""Streaming jobs that maintain current-state tables for cases, incident task owners and plugs.

The tables are bucketed by key, so a micro-batch shuffles only its own rows and those it affects.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chargelake import rules
from chargelake.entities.ownership import (
    TASK_OWNER_COLUMNS,
    assign_task_owner,
    get_incidents_with_task_owner,
    get_incidents_for_ownership,
    get_orders_for_ownership,
)
from chargelake.entities.versions import MODIFIED_COLUMN
from chargelake.functions.parsing import read_time
from chargelake.operators.columns import select_existing
from chargelake.operators.joins import join_batch, join_on
from chargelake.operators.merging import distinct_keys, filter_newer_than_stored
from chargelake.plans.corrections import PLUG_COLUMNS
from chargelake.plans.ingest import quarantine_unsound
from chargelake.session import run_concurrently
from chargelake.sources.extracts import Extracts
from chargelake.sources.responses import responses_for, parse_typed_records
from chargelake.sources.schemas import PLUG_OBJECT
from chargelake.sources.scratch import materialize, materialize_with_metrics
from chargelake.sources.warehouse import Warehouse
from chargelake.streaming.feed import replay_feed

CASES_TABLE = "bronze.cases"
PLUGS_TABLE = "bronze.plugs"
TASK_OWNERS_TABLE = "gold.task_owners"
TASK_OWNER_INPUTS_TABLE = "control.task_owner_cases"

_TASK_OWNER_FIELDS = (
    "id",
    "change_id",
    MODIFIED_COLUMN,
    "assetid",
    "parentid",
    "recordtypeid",
    "type",
    "status",
    "ownerid",
    "technical_contact_pse__c",
    "createddate",
    "create_date__c",
    "closeddate",
)


def _case_version() -> Column:
    return F.struct(read_time(MODIFIED_COLUMN).alias("modified"), "change_id")


def _extracted_cases(source: Extracts) -> DataFrame:
    return source["service_cases"].withColumn("change_id", F.lit(None).cast("bigint"))


def bootstrap_cases(source: Extracts, warehouse: Warehouse) -> None:
    """Initialize the table that ``keep_cases_current`` maintains from the full extract."""
    warehouse.overwrite(CASES_TABLE, _extracted_cases(source), ["id"])


def keep_cases_current(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert changes into the cases table. An older version never overwrites a newer one."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = warehouse.read(CASES_TABLE)
        n_buckets = warehouse.buckets_of(CASES_TABLE)
        updates_df = filter_newer_than_stored(
            batch_df, existing_df, "id", _case_version(), n_buckets
        )
        warehouse.replace(CASES_TABLE, updates_df, ["id"])

    return changes.writeStream.foreachBatch(upsert_batch)


def stream_case_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bootstrap a cases table from the full extract, stream all changes into it, and return it."""
    warehouse = Warehouse.scratch(spark)
    source = Extracts(spark, source_dir)
    bootstrap_cases(source, warehouse)
    job = partial(keep_cases_current, warehouse=warehouse)
    replay_feed(source["case_changes"], "batch_no", job, n_deliveries=3)
    return warehouse.read(CASES_TABLE).select(
        "id",
        "change_id",
        "assetid",
        "parentid",
        "status",
        "ownerid",
        "custo__c",
        "closeddate",
        MODIFIED_COLUMN,
    )


def bootstrap_task_owners(
    source: Extracts, warehouse: Warehouse, run_date: date
) -> None:
    """Initialize the tables that ``keep_holders_current`` maintains from the full extract."""
    inputs_df = select_existing(_extracted_cases(source), _TASK_OWNER_FIELDS)
    owners_df = get_incidents_with_task_owner(source, run_date).select(
        "case_id", "asset_id", "status", *TASK_OWNER_COLUMNS
    )
    table_specs = [
        (TASK_OWNER_INPUTS_TABLE, inputs_df, ["id"]),
        (TASK_OWNERS_TABLE, owners_df, ["case_id"]),
    ]
    run_concurrently(
        source.spark, [partial(warehouse.overwrite, *spec) for spec in table_specs]
    )


def keep_holders_current(
    changes: DataFrame, source: Extracts, warehouse: Warehouse, run_date: date
) -> DataStreamWriter:
    """Recompute task owners for each batch's changed cases and their old and new parents.

    Task owners are written before the cases, so a batch that is retried after a failure between
    the two writes still finds the old parents.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = warehouse.read(TASK_OWNER_INPUTS_TABLE)
        n_buckets = warehouse.buckets_of(TASK_OWNER_INPUTS_TABLE)
        inputs_df = batch_df.select(*existing_df.columns)
        updates_df = filter_newer_than_stored(
            inputs_df, existing_df, "id", _case_version(), n_buckets
        )
        updates_df = materialize(updates_df, "newer-cases")
        superseded_df, unchanged_df = (
            join_on(existing_df, updates_df, "id", how, skewed=False)
            for how in ("left_semi", "left_anti")
        )
        affected_keys_df = distinct_keys(
            updates_df.union(superseded_df), ["id", "parentid"], "case_id"
        )
        affected_keys_df, metrics = materialize_with_metrics(
            affected_keys_df, "touched-cases", n_rows=F.count("*")
        )
        cases_df, children_df = (
            join_batch(
                unchanged_df.union(updates_df),
                affected_keys_df,
                metrics["n_rows"],
                {key: "case_id"},
            )
            for key in ("id", "parentid")
        )
        incidents_df = get_incidents_for_ownership(
            source.with_cases(cases_df), run_date
        )
        orders_df = get_orders_for_ownership(source.with_cases(children_df))
        owners_df = assign_task_owner(incidents_df, orders_df, run_date)
        warehouse.replace(
            TASK_OWNERS_TABLE, owners_df, ["case_id"], listed=affected_keys_df
        )
        warehouse.replace(TASK_OWNER_INPUTS_TABLE, updates_df, ["id"])

    return changes.writeStream.foreachBatch(process_batch)


def stream_task_owner(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Return each incident's task owner, updated incrementally by streaming all changes."""
    warehouse = Warehouse.scratch(spark)
    source = Extracts(spark, source_dir)
    bootstrap_task_owners(source, warehouse, run_date)
    job = partial(
        keep_holders_current, source=source, warehouse=warehouse, run_date=run_date
    )
    replay_feed(
        select_existing(source["case_changes"], ["batch_no", *_TASK_OWNER_FIELDS]),
        "batch_no",
        job,
    )
    return warehouse.read(TASK_OWNERS_TABLE)


def _parse_plug_rows(responses: DataFrame) -> DataFrame:
    return parse_typed_records(responses, PLUG_OBJECT).select(
        "response_id",
        "record_no",
        *PLUG_COLUMNS,
        read_time(MODIFIED_COLUMN).alias(MODIFIED_COLUMN)
    )


def keep_plugs_current(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert plug records from valid responses, and quarantine invalid responses."""

    def upsert_plugs(batch_df: DataFrame) -> None:
        records_df = materialize(
            _parse_plug_rows(batch_df).dropna(subset="id"), "plug-records"
        )
        existing_df = warehouse.read_or_empty(PLUGS_TABLE, lambda: records_df)
        arrival_order = F.struct("response_id", "record_no")
        n_buckets = (
            warehouse.buckets_of(PLUGS_TABLE) if warehouse.exists(PLUGS_TABLE) else 0
        )
        updates_df = filter_newer_than_stored(
            records_df, existing_df, "id", arrival_order, n_buckets
        )
        warehouse.replace(PLUGS_TABLE, updates_df, ["id"])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        quarantine_invalid = partial(quarantine_unsound, warehouse, batch_df)
        run_concurrently(
            warehouse.spark, [quarantine_invalid, partial(upsert_plugs, batch_df)]
        )

    return responses_for(responses, PLUG_OBJECT).writeStream.foreachBatch(process_batch)


def stream_response_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all API responses into the plugs table and return its current rows."""
    warehouse = Warehouse.scratch(spark)
    responses = Extracts(spark, source_dir)["api_responses"]
    replay_feed(
        responses, "response_id", partial(keep_plugs_current, warehouse=warehouse)
    )
    return warehouse.read_or_empty(
        PLUGS_TABLE, lambda: _parse_plug_rows(responses)
    ).select(
        "id",
        "response_id",
        "equipment__c",
        "plug_id__c",
        "point_id__c",
        "power_kw__c",
        MODIFIED_COLUMN,
    )
