"""Station reliability: failure rates, downtime, repeat incidents and maintenance effectiveness."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities import hardware
from chargelake.entities.assets import get_in_scope_assets
from chargelake.entities.cases import (
    get_incident_date_range,
    is_open,
    get_recent_incidents,
    with_case_timestamps,
    get_work_order_cases,
)
from chargelake.functions.parsing import read_time
from chargelake.functions.times import (
    MICROS_PER_HOUR,
    days_between,
    hours_between,
    start_of_day,
    to_utc_date,
)
from chargelake.functions.values import sum_or_zero
from chargelake.operators.columns import add_columns_with_pushdown_barrier
from chargelake.operators.joins import join_on
from chargelake.operators.merging import union_batches
from chargelake.operators.ordered import OrderedGroups
from chargelake.operators.ranking import first_per_key
from chargelake.sources.extracts import Extracts


def repeats(incidents: DataFrame, within_days: int = 30) -> DataFrame:
    """Return incidents within ``within_days`` of the previous one for that station and symptom."""
    timestamped_incidents = (
        with_case_timestamps(incidents)
        .where("symptom__c IS NOT NULL AND created IS NOT NULL")
        .select("case_id", "asset_id", "symptom__c", "created", "closed")
    )
    incident_groups = OrderedGroups.balanced(
        timestamped_incidents, ["asset_id", "symptom__c"], ["created", "case_id"]
    )
    return (
        incident_groups.previous("before", "case_id", "created", "closed")
        .rows.select(
            "case_id",
            "asset_id",
            "symptom__c",
            F.col("before.case_id").alias("previous_case_id"),
            hours_between("before.created", "created").alias("gap_hours"),
            F.expr("coalesce(before.closed <= created, false)").alias("after_closing"),
        )
        .where(F.col("gap_hours") <= within_days * 24)
    )


def repeat_incidents(
    spark: SparkSession,
    source_dir: str,
    run_date: date = rules.REPORTING_DATE,
    within_days: int = 30,
) -> DataFrame:
    """Report incidents that repeat a symptom on the same station within ``within_days``."""
    return repeats(
        get_recent_incidents(Extracts(spark, source_dir), run_date), within_days
    )


def last_preventive_visits(incidents: DataFrame, orders: DataFrame) -> DataFrame:
    """Match each incident to its station's latest preventive visit at or before its creation.

    This as-of join unions visits and incidents into one timeline per station, with visits first on
    ties, to avoid joining each incident to every earlier visit.
    """
    preventive_orders = orders.where(
        F.col("tipo_de_pedido_de_operacao__c") == rules.PREVENTIVE_WORK
    )
    dated_orders = add_columns_with_pushdown_barrier(
        preventive_orders, at=read_time("data_de_intervencao__c")
    ).dropna(subset="at")
    visit_events = first_per_key(dated_orders, ["asset_id", "at"], ["id"]).select(
        "asset_id",
        "at",
        F.struct("at", "id", "external_service_provider__c").alias("visit"),
    )
    incident_events = incidents.select(
        "asset_id", read_time("createddate").alias("at"), "case_id"
    )
    timeline = OrderedGroups.balanced(
        union_batches([visit_events, incident_events]), ["asset_id"], ["at", "case_id"]
    )
    return (
        timeline.max_before("last", F.col("visit"))
        .rows.where(F.col("case_id").isNotNull())
        .select(
            "case_id",
            "asset_id",
            F.col("last.id").alias("visit_id"),
            F.col("last.at").alias("visited_at"),
            F.col("last.external_service_provider__c").alias("provider_id"),
            days_between("last.at", "at").alias("days_since"),
        )
    )


def incidents_after_maintenance(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Report each incident's preceding preventive visit, to assess maintenance effectiveness."""
    source = Extracts(spark, source_dir)
    return last_preventive_visits(
        get_recent_incidents(source, run_date), get_work_order_cases(source)
    )


def availability(
    incidents: DataFrame, stations: DataFrame, first: date, end: date
) -> DataFrame:
    """Compute station downtime and availability in ``[first, end)``, merging overlapping incidents.

    An incident with no close time runs until ``end`` if it is open, and is excluded otherwise.
    """
    period_start = F.lit(start_of_day(first))
    period_end = F.lit(start_of_day(end))
    intervals = with_case_timestamps(incidents).select(
        "asset_id",
        "case_id",
        F.col("created").alias("start"),
        F.coalesce("closed", F.when(is_open(), period_end)).alias("stop"),
    )
    clipped_intervals = (
        intervals.dropna()
        .withColumns(
            {
                "start": F.greatest("start", period_start),
                "stop": F.least("stop", period_end),
            }
        )
        .where("start < stop")
    )
    outages = (
        OrderedGroups.balanced(clipped_intervals, ["asset_id"], ["start", "case_id"])
        .islands("outage", F.col("start"), F.col("stop"))
        .rows.groupBy("asset_id", "outage")
        .agg(
            (F.unix_micros(F.max("stop")) - F.unix_micros(F.min("start"))).alias(
                "micros"
            )
        )
    )
    downtime = outages.groupBy("asset_id").agg(
        F.count("*").alias("n_outages"),
        (F.sum("micros") / MICROS_PER_HOUR).alias("down_hours"),
        (F.max("micros") / MICROS_PER_HOUR).alias("longest_hours"),
    )
    period_hours = (end - first).days * 24
    return (
        join_on(stations.select("asset_id"), downtime, "asset_id")
        .fillna(0)
        .withColumn("availability", (period_hours - F.col("down_hours")) / period_hours)
    )


def asset_downtime(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Report each station's availability over the 365 days before the run date."""
    source = Extracts(spark, source_dir)
    start_date = run_date - timedelta(days=365)
    incidents = get_recent_incidents(source, run_date, any_asset=True)
    return availability(incidents, get_in_scope_assets(source), start_date, run_date)


def failure_rates(
    incidents: DataFrame, stations: DataFrame, posts: DataFrame, first: date, end: date
) -> DataFrame:
    """Compute incidents per year in service for each station model in ``[first, end)``."""
    models = hardware.get_station_models(posts)
    in_service_stations = (
        add_columns_with_pushdown_barrier(
            stations, installed=to_utc_date(read_time("installdate"))
        )
        .where(F.col("installed") < end)
        .select("asset_id", F.greatest("installed", F.lit(first)).alias("since"))
    )
    dated_incidents = add_columns_with_pushdown_barrier(
        incidents, day=to_utc_date(read_time("create_date__c"))
    )
    incident_counts = (
        join_on(dated_incidents, in_service_stations, "asset_id", "inner")
        .where((F.col("day") >= F.col("since")) & (F.col("day") < end))
        .groupBy("asset_id")
        .count()
    )
    return (
        join_on(
            join_on(in_service_stations, models, "asset_id", "inner"),
            incident_counts,
            "asset_id",
        )
        .groupBy("model")
        .agg(
            F.count("*").alias("n_assets"),
            F.sum(F.datediff(F.lit(end), "since")).alias("service_days"),
            sum_or_zero("count").alias("n_incidents"),
        )
        .withColumn(
            "incidents_per_year", F.col("n_incidents") * 365.25 / F.col("service_days")
        )
    )


def incident_rate_by_model(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Report incidents per station-year in service for each charger model."""
    source = Extracts(spark, source_dir)
    return failure_rates(
        get_recent_incidents(source, run_date, any_asset=True),
        get_in_scope_assets(source),
        hardware.posts(source),
        *get_incident_date_range(run_date),
    )
