"""Incrementally sync a table of all cases from change feed batches."""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.versions import (
    MODIFIED_COLUMN,
    get_case_versions,
    get_source_as_of_batch,
    last_modified,
    latest_first_order,
    get_latest_versions,
)
from chargelake.functions.parsing import read_time
from chargelake.functions.times import start_of_day
from chargelake.plans.layers import to_bronze, upsert_bronze
from chargelake.plans.marks import SyncLog
from chargelake.session import run_concurrently
from chargelake.sources.extracts import Extracts
from chargelake.sources.warehouse import Warehouse

FULL_EXTRACT_BATCH = 0

_BATCH_METADATA_FIELDS = ("change_id", "batch_no", "extracted_at")


def iter_batches(source: Extracts) -> Iterator[tuple[int, DataFrame]]:
    """Yield the full extract as batch 0, then each change feed batch in order."""
    yield FULL_EXTRACT_BATCH, source["service_cases"]
    changes = source["case_changes"]
    for (batch_no,) in sorted(changes.select("batch_no").distinct().collect()):
        yield batch_no, changes.where(F.col("batch_no") == batch_no)


def sync_cases(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    batch_no: int,
    history: DataFrame,
) -> None:
    """Upsert batch rows modified at or after the watermark, log the sync and advance the watermark.

    If the table or watermark is missing, do a full load from ``history`` instead, which holds every
    case version delivered so far, including this batch.
    """
    sync_log = SyncLog(warehouse, table.replace(".", "_"))
    last_sync = sync_log.last()
    watermark = last_sync.mark_after if last_sync and warehouse.exists(table) else None
    updates = get_latest_versions(batch if watermark else history, since=watermark)

    def count_batch_rows() -> Row:
        is_accepted = (
            read_time(MODIFIED_COLUMN) >= watermark if watermark else F.lit(True)
        )
        return batch.agg(F.count("*"), F.count_if(is_accepted)).first()

    def upsert_cases() -> tuple[int, int, int]:
        n_before = warehouse.read(table).count() if warehouse.exists(table) else 0
        n_upserted = warehouse.replace(
            table, updates.drop(*_BATCH_METADATA_FIELDS), ["id"]
        )
        return n_before, n_upserted, warehouse.read(table).count()

    jobs = [
        count_batch_rows,
        partial(last_modified, batch if watermark else history),
        upsert_cases,
    ]
    (n_rows, n_accepted), max_modified, (n_before, n_upserted, n_stored) = (
        run_concurrently(warehouse.spark, jobs)
    )
    sync_log.record(
        last_sync,
        max_modified,
        batch_no=batch_no,
        n_rows=n_rows,
        n_skipped=n_rows - n_accepted,
        n_inserted=n_stored - n_before,
        n_updated=n_upserted - (n_stored - n_before),
        n_stored=n_stored,
    )


def incremental_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all cases, sync each change batch using the watermark, and return the sync log."""
    warehouse = Warehouse.scratch(spark)
    source = Extracts(spark, source_dir)
    for batch_no, batch in iter_batches(source):
        is_full_extract = batch_no == FULL_EXTRACT_BATCH
        history = (
            batch
            if is_full_extract
            else get_case_versions(get_source_as_of_batch(source, batch_no))
        )
        sync_cases(warehouse, "bronze.cases", batch, batch_no, history)
    log_entries = (
        SyncLog(warehouse, "bronze_cases")
        .entries()
        .where("sync_no > 1")
        .drop("sync_no")
    )
    return log_entries.select(
        F.col("batch_no").cast("int"), *log_entries.drop("batch_no").columns
    )


def upsert_case_batches(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Upsert all batches into a bronze case table, keeping each case's row from its last batch."""
    warehouse = Warehouse.scratch(spark)
    run_time = start_of_day(run_date)
    for batch_no, raw_batch in iter_batches(Extracts(spark, source_dir)):
        batch = raw_batch.withColumn("loaded_batch", F.lit(batch_no))
        order = () if batch_no == FULL_EXTRACT_BATCH else latest_first_order()
        upsert_bronze(warehouse, "cases", batch, ["id"], run_time, order=order)
    return warehouse.read_or_empty(
        "bronze.cases", lambda: to_bronze(batch, run_time)
    ).select(
        "id",
        "assetid",
        "parentid",
        "status",
        "ownerid",
        "custo__c",
        "closeddate",
        MODIFIED_COLUMN,
        "loaded_batch",
        "_source_system",
    )
