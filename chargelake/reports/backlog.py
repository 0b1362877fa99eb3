"""Open incident backlog by owner and by day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.assets import get_assets_with_location, join_station_lot
from chargelake.entities.cases import (
    get_incident_date_range,
    is_open,
    get_recent_incidents,
)
from chargelake.entities.ownership import get_incidents_with_task_owner
from chargelake.functions.parsing import read_time
from chargelake.functions.times import to_utc_date
from chargelake.sources.extracts import Extracts


def backlog_by_owner(held: DataFrame) -> DataFrame:
    """Count open incidents per owner, bucketed by days assigned, with the longest-assigned case."""
    days_assigned = F.col("days_task_owner").cast("bigint")
    return (
        held.where(is_open())
        .groupBy("task_owner")
        .agg(
            F.count("*").alias("n_open"),
            F.count_if(days_assigned <= 7).alias("n_to_7"),
            F.count_if(days_assigned.between(8, 30)).alias("n_to_30"),
            F.count_if(days_assigned.between(31, 90)).alias("n_to_90"),
            F.count_if(days_assigned > 90).alias("n_over_90"),
            F.max(days_assigned).alias("max_days"),
            F.min(F.struct(-days_assigned, "case_id"))["case_id"].alias(
                "oldest_case_id"
            ),
        )
    )


def open_backlog_by_owner(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Report open incidents per current task owner, bucketed by days assigned."""
    return backlog_by_owner(
        get_incidents_with_task_owner(Extracts(spark, source_dir), run_date)
    )


def backlog_by_day(
    incidents: DataFrame, stations: DataFrame, first: date, last: date
) -> DataFrame:
    """Count the incidents opened, closed and still open per lot and calendar day.

    Each incident yields one open event and at most one close event, not a row per open day. Dates
    outside the period are clamped to the day before or after it, bounding each window partition.
    """
    lower_bound = F.lit(first - timedelta(days=1))
    upper_bound = F.lit(last + timedelta(days=1))
    intervals = incidents.select(
        "asset_id",
        to_utc_date(read_time("createddate")).alias("opened"),
        to_utc_date(read_time("closeddate")).alias("closed"),
    )
    events = join_station_lot(intervals, stations).selectExpr(
        "lote",
        "posexplode(array(opened, CASE WHEN closed >= opened THEN closed"
        " WHEN closed < opened THEN opened END)) AS (is_closing, day)",
    )
    daily_counts = (
        events.where(F.col("day").isNotNull())
        .groupBy(
            "lote", F.least(F.greatest("day", lower_bound), upper_bound).alias("day")
        )
        .agg(
            F.sum(1 - F.col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )

    lot_window = Window.partitionBy("lote").orderBy("day")
    backlog_ranges = daily_counts.withColumns(
        {
            "open": F.sum(F.col("opened") - F.col("closed")).over(lot_window),
            "since": F.when(
                F.row_number().over(lot_window) == 1, lower_bound
            ).otherwise(F.col("day")),
            "until": F.coalesce(
                F.date_sub(F.lead("day").over(lot_window), 1), upper_bound
            ),
        }
    )
    return (
        backlog_ranges.withColumn(
            "calendar_day", F.explode(F.sequence("since", "until"))
        )
        .where(F.col("calendar_day").between(first, last))
        .selectExpr(
            "lote",
            "calendar_day",
            "if(calendar_day = day, opened, 0) AS n_opened",
            "if(calendar_day = day, closed, 0) AS n_closed",
            "if(calendar_day >= day, open, 0) AS n_open",
        )
    )


def daily_open_backlog(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Report daily counts of opened, closed and still open incidents per maintenance lot."""
    source = Extracts(spark, source_dir)
    incidents = get_recent_incidents(source, run_date, any_asset=True)
    return backlog_by_day(
        incidents, get_assets_with_location(source), *get_incident_date_range(run_date)
    )
