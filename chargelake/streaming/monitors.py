"""Streaming jobs that monitor the change feed for lag and for bursts of case activity by station."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chargelake.entities.versions import MODIFIED_COLUMN
from chargelake.functions.parsing import read_time
from chargelake.functions.times import (
    MICROS_PER_HOUR,
    hours_between,
    time_slot,
    to_utc_date,
)
from chargelake.operators.joins import join_batch, join_on
from chargelake.operators.ordered import OrderedGroups
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import materialize_with_metrics, new_scratch_path
from chargelake.sources.warehouse import Warehouse
from chargelake.streaming.feed import replay_feed

FEED_LAG_TABLE = "gold.feed_lag"
BURSTS_TABLE = "gold.activity_bursts"

_BURST_KEY = ("assetid", "first_at")


def watch_feed_lag(
    changes: DataFrame, warehouse: Warehouse, late_hours: int = 24
) -> DataStreamWriter:
    """Aggregate change counts and lag per origin over 24-hour windows that slide every 6 hours.

    A late change updates its original windows, and only windows changed by a batch are upserted.
    """
    deduped_df = (
        changes.select(
            "change_id",
            "origin",
            "extracted_at",
            read_time(MODIFIED_COLUMN).alias("modified"),
        )
        .dropna(subset="modified")
        .dropDuplicates(["change_id"])
    )
    lag_hours = hours_between("modified", "extracted_at")
    counts_df = (
        deduped_df.groupBy(F.window("modified", "24 hours", "6 hours"), "origin")
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(lag_hours > late_hours).alias("n_late"),
            F.max(lag_hours).alias("max_lag_hours"),
        )
        .withColumn(
            "period", F.struct(F.col("window.start").alias("period_start"), "origin")
        )
        .drop("window", "origin")
    )

    # The merge key is a struct so that windows with a null origin also match their existing rows.
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace(FEED_LAG_TABLE, batch_df, ["period"])

    return counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def stream_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed and return change counts and lag per origin and sliding 24-hour window."""
    warehouse = Warehouse.scratch(spark)
    feed_df = Extracts(spark, source_dir)["case_changes"].select(
        "batch_no", "change_id", "origin", "extracted_at", MODIFIED_COLUMN
    )
    replay_feed(
        feed_df, "batch_no", partial(watch_feed_lag, warehouse=warehouse), stateful=True
    )
    return warehouse.read(FEED_LAG_TABLE).select(
        "period.*", "n_changes", "n_late", "max_lag_hours"
    )


def find_bursts(
    activities_df: DataFrame, gap_hours: int, min_activities: int
) -> DataFrame:
    """Sessionize each station's distinct ``(assetid, id, at)`` activities into bursts.

    A gap longer than ``gap_hours`` ends a burst, so activities in one time slot of that length
    always share a burst. The gaps-and-islands step therefore runs on slots, of which a station has
    only a few per day regardless of its activity volume.
    """
    slotted_df = activities_df.withColumn("slot", time_slot("at", gap_hours))
    slot_bounds_df = slotted_df.groupBy("assetid", "slot").agg(
        F.unix_micros(F.min("at")).alias("first"),
        F.unix_micros(F.max("at")).alias("last"),
    )
    sessions = OrderedGroups(slot_bounds_df, ["assetid"], ["slot"]).islands(
        "burst", F.col("first"), F.col("last") + gap_hours * MICROS_PER_HOUR
    )
    return (
        join_on(slotted_df, sessions.rows, ["assetid", "slot"])
        .groupBy("assetid", "burst")
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.count("*").alias("n_activities"),
            F.count_distinct("id").alias("n_cases"),
        )
        .where(F.col("n_activities") >= min_activities)
        .drop("burst")
    )


def _get_recompute_start(
    batch_df: DataFrame, bursts_df: DataFrame, lookback_hours: int
) -> DataFrame:
    """Return the time (``since``) from which to recompute bursts for each station in the batch.

    A session that was too short to be stored lies within ``lookback_hours`` of any activity that
    extends it. A stored burst that ends within the lookback is recomputed from its start.
    """
    lookback = F.make_dt_interval(hours=F.lit(lookback_hours))
    affected_df = batch_df.groupBy("assetid").agg(
        (F.min("at") - lookback).alias("since")
    )
    affected_df, metrics = materialize_with_metrics(
        affected_df, "touched-stations", n_rows=F.count("*")
    )
    station_bursts_df = join_batch(
        bursts_df, affected_df, metrics["n_rows"], "assetid", "inner"
    )
    starts_df = affected_df.union(
        station_bursts_df.where("last_at >= since").select("assetid", "first_at")
    )
    return starts_df.groupBy("assetid").agg(F.min("since").alias("since"))


def watch_bursts(
    changes: DataFrame,
    warehouse: Warehouse,
    log_dir: str,
    gap_hours: int = 6,
    min_activities: int = 5,
) -> DataStreamWriter:
    """Recompute the bursts a batch can affect, since a late activity may extend one or merge two.

    Activities are appended to a log partitioned by day, and each batch reads only the partitions
    it needs. The log is deduplicated on read, so a batch can safely be replayed.
    """

    def compute_bursts(activities_df: DataFrame) -> DataFrame:
        deduped_df = activities_df.select("assetid", "id", "at").distinct()
        return find_bursts(deduped_df, gap_hours, min_activities)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dated_df = batch_df.withColumn("day", to_utc_date("at"))
        dated_df.hint("rebalance", "day").write.mode("append").partitionBy(
            "day"
        ).parquet(log_dir)
        log_df = warehouse.spark.read.schema(dated_df.schema).parquet(log_dir)
        if not warehouse.exists(BURSTS_TABLE):
            warehouse.overwrite(BURSTS_TABLE, compute_bursts(log_df), _BURST_KEY)
            return
        bursts_df = warehouse.read(BURSTS_TABLE)
        recompute_starts_df, metrics = materialize_with_metrics(
            _get_recompute_start(batch_df, bursts_df, gap_hours * min_activities),
            "bursts-to-redo",
            n_rows=F.count("*"),
            first_day=F.min(to_utc_date("since")),
        )
        pruned_log_df = log_df.where(F.col("day") >= F.lit(metrics["first_day"]))
        recent_activities_df, stale_bursts_df = (
            join_batch(
                df, recompute_starts_df, metrics["n_rows"], "assetid", "inner"
            ).where(f"{time_col} >= since")
            for df, time_col in ((pruned_log_df, "at"), (bursts_df, "first_at"))
        )
        warehouse.replace(
            BURSTS_TABLE,
            compute_bursts(recent_activities_df),
            _BURST_KEY,
            listed=stale_bursts_df,
        )

    activities_df = changes.select(
        "assetid", "id", read_time(MODIFIED_COLUMN).alias("at")
    ).dropna()
    return activities_df.writeStream.foreachBatch(process_batch)


def stream_activity_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed and return each station's bursts of case activity, such as flapping alarms."""
    warehouse = Warehouse.scratch(spark)
    feed_df = Extracts(spark, source_dir)["case_changes"].select(
        "batch_no", "assetid", "id", MODIFIED_COLUMN
    )
    log_dir = new_scratch_path(spark, "activities")
    replay_feed(
        feed_df, "batch_no", partial(watch_bursts, warehouse=warehouse, log_dir=log_dir)
    )
    return warehouse.read(BURSTS_TABLE)
