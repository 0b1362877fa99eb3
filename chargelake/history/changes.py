"""Change feed diffs, late-arrival audits, point-in-time queries and case exports."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.versions import (
    MODIFIED_COLUMN,
    get_case_versions,
    get_latest_versions,
)
from chargelake.functions.parsing import read_time
from chargelake.functions.times import start_of_day
from chargelake.functions.values import map_values
from chargelake.operators.joins import join_on
from chargelake.operators.sorting import export_sorted
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import new_scratch_path

TRACKED_FIELDS = (
    "assetid",
    "parentid",
    "recordtypeid",
    "status",
    "priority",
    "ownerid",
    "external_service_provider__c",
    "technical_contact_pse__c",
    "symptom__c",
    "closeddate",
)


def diff_fields(
    old_df: DataFrame, new_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per changed string field for each ``id`` in both tables (null-safe)."""
    old_values_df = old_df.select("id", F.array(*fields).alias("old_value"))
    new_values_df = new_df.select("id", F.array(*fields).alias("new_value"))
    return (
        join_on(old_values_df, new_values_df, "id", "inner")
        .withColumn("field_name", F.lit(list(fields)))
        .select("id", F.inline(F.arrays_zip("field_name", "old_value", "new_value")))
        .where("old_value IS DISTINCT FROM new_value")
    )


def build_case_field_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the field-level updates that merging the latest changes would make to stored cases."""
    source = Extracts(spark, source_dir)
    latest_df = get_latest_versions(source["case_changes"])
    return diff_fields(source["service_cases"], latest_df, TRACKED_FIELDS)


def find_late_arriving_cases(versions_df: DataFrame) -> DataFrame:
    """Find cases whose latest version arrived after the high-water mark had already passed it."""
    parsed_df = versions_df.select(
        "id", "batch_no", read_time(MODIFIED_COLUMN).alias("at")
    )
    batch_max_df = parsed_df.groupBy("batch_no").agg(
        F.unix_micros(F.max("at")).alias("newest")
    )
    batches = batch_max_df.dropna(subset="newest").collect()
    batches.sort(key=lambda batch: (batch.batch_no is not None, batch.batch_no))
    running_max = accumulate((batch.newest for batch in batches), max)
    watermarks = {
        str(batch.batch_no): watermark
        for batch, watermark in zip(batches[1:], running_max)
    }

    watermark = map_values(F.col("batch_no").cast("string"), watermarks, "bigint")
    is_late = F.coalesce(F.unix_micros("at") < watermark, F.lit(False))
    out_of_sync_df = (
        parsed_df.groupBy("id")
        .agg(
            F.max(F.when(~is_late, F.col("at"))).alias("stored_modified"),
            F.max("at").alias("source_modified"),
        )
        .where("stored_modified IS DISTINCT FROM source_modified")
    )
    problem = F.when(F.col("stored_modified").isNull(), "absent").otherwise("stale")
    return (
        join_on(parsed_df.where("batch_no IS NOT NULL"), out_of_sync_df, "id", "inner")
        .where("stored_modified IS NULL OR at > stored_modified")
        .groupBy("id", problem.alias("problem"), "stored_modified", "source_modified")
        .agg(F.count_distinct("at").alias("n_missed"))
    )


def missed_changes_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report cases that a high-water-mark sync leaves stale or absent due to late-arriving data."""
    return find_late_arriving_cases(get_case_versions(Extracts(spark, source_dir)))


def get_cases_as_of(
    spark: SparkSession,
    source_dir: str,
    as_of_date: date = rules.REPORTING_DATE - timedelta(days=28),
) -> DataFrame:
    """Return each case's status and owner as of the start of ``as_of_date``.

    The date must not precede the full extract. A case's row in that extract is treated as its
    oldest version, even if its timestamp cannot be parsed.
    """
    versions_df = get_case_versions(Extracts(spark, source_dir))
    is_before_cutoff = F.isnull("change_id") | (
        read_time(MODIFIED_COLUMN) < start_of_day(as_of_date)
    )
    snapshot_df = get_latest_versions(versions_df.where(is_before_cutoff))
    return snapshot_df.select(
        "id", "assetid", "status", "ownerid", read_time(MODIFIED_COLUMN).alias("since")
    )


def build_raw_case_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the full extract with all change batches, without deduplicating."""
    return get_case_versions(Extracts(spark, source_dir)).select(
        "id",
        "assetid",
        "status",
        "ownerid",
        "custo__c",
        MODIFIED_COLUMN,
        "change_id",
        "batch_no",
        "extracted_at",
    )


def export_cases_by_station(
    spark: SparkSession, source_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export all cases sorted by station, newest first, and return them numbered in that order."""
    cases_df = Extracts(spark, source_dir)["service_cases"].select(
        "id", "assetid", "status", read_time("createddate").alias("created_at")
    )
    sort_order = [F.asc_nulls_first("assetid"), F.desc_nulls_last("created_at"), "id"]
    return export_sorted(
        cases_df, sort_order, export_dir or new_scratch_path(spark, "export")
    )
