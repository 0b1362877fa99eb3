"""Append-only streaming jobs: the case version log and incident-to-order matches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chargelake import rules
from chargelake.entities.cases import filter_incident_record_type
from chargelake.entities.versions import MODIFIED_COLUMN
from chargelake.functions.parsing import read_time
from chargelake.functions.times import hours_between, time_slot
from chargelake.operators.filters import filter_scope
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import new_scratch_path
from chargelake.streaming.feed import replay_feed

VERSION_COLUMNS = ("id", MODIFIED_COLUMN, "status", "ownerid")


def _build_append_writer(output_dir: str, df: DataFrame) -> DataStreamWriter:
    """Build a writer for Spark's file sink, which commits each batch's files exactly once."""
    return df.writeStream.format("parquet").option("path", output_dir)


def log_distinct_versions(changes: DataFrame, log_dir: str) -> DataStreamWriter:
    """Deduplicate case versions and append each one to the log on first arrival."""
    return _build_append_writer(
        log_dir, changes.select(*VERSION_COLUMNS).dropDuplicates()
    )


def stream_distinct_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the at-least-once change feed into a deduplicated version log and return it."""
    log_dir = new_scratch_path(spark, "version-log")
    feed_df = Extracts(spark, source_dir)["case_changes"].select(
        "batch_no", *VERSION_COLUMNS
    )
    replay_feed(
        feed_df,
        "batch_no",
        partial(log_distinct_versions, log_dir=log_dir),
        stateful=True,
    )
    return spark.read.parquet(log_dir)


def log_dispatches(
    changes: DataFrame,
    source: Extracts,
    log_dir: str,
    within_hours: int = 48,
    n_lanes: int = 4,
) -> DataStreamWriter:
    """Append incidents paired with their orders created within ``within_hours``.

    Either side may arrive first. To limit state skew from parents with many orders, the join key
    includes a time slot and one of ``n_lanes`` salt values. Each order gets a single salt, and its
    incident is replicated to every slot and salt that could contain a match.
    """
    created_at = read_time("createddate")
    incidents_df = (
        filter_incident_record_type(changes, source)
        .select(F.col("id").alias("case_id"), created_at.alias("incident_created"))
        .dropna()
        .dropDuplicates()
    )
    orders_df = (
        filter_scope(changes, rules.WORK_ORDER_SCOPE)
        .withColumn("order_created", created_at)
        .selectExpr("parentid AS case_id", "id AS order_id", "order_created")
        .dropna()
        .dropDuplicates()
    )

    slot = time_slot("incident_created", within_hours)
    slots = F.array(slot, slot + 1)
    salts = F.lit(list(range(n_lanes)))
    replicated_incidents_df = incidents_df.withColumn(
        "slot", F.explode(slots)
    ).withColumn("lane", F.explode(salts))
    salted_orders_df = orders_df.withColumns(
        {
            "slot": time_slot("order_created", within_hours),
            "lane": F.pmod(F.hash("order_id"), n_lanes),
        }
    )
    matches_df = (
        salted_orders_df.join(replicated_incidents_df, ["case_id", "slot", "lane"])
        .where(
            hours_between("incident_created", "order_created").between(0, within_hours)
        )
        .select("case_id", "order_id", "incident_created", "order_created")
    )
    return _build_append_writer(log_dir, matches_df)


def stream_dispatch_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed and return incidents paired with their work orders created within 48 hours."""
    source = Extracts(spark, source_dir)
    log_dir = new_scratch_path(spark, "dispatch-log")
    feed_df = source["case_changes"].select(
        "batch_no", "id", "parentid", "recordtypeid", "type", "createddate"
    )
    replay_feed(
        feed_df,
        "batch_no",
        partial(log_dispatches, source=source, log_dir=log_dir),
        stateful=True,
    )
    return spark.read.parquet(log_dir)
