"""Incidents and installed hardware per maintenance lot."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities import hardware
from chargelake.entities.assets import get_assets_with_location, join_station_lot
from chargelake.entities.cases import (
    CaseFilter,
    get_incident_cases,
    get_recent_incidents,
)
from chargelake.entities.symptoms import with_parent_symptoms
from chargelake.functions.parsing import read_time
from chargelake.functions.times import utc_month
from chargelake.functions.values import sum_or_zero
from chargelake.operators.joins import join_on
from chargelake.operators.ranking import top_per_key
from chargelake.sources.extracts import Extracts


def monthly_symptom_mix(
    classified_incidents: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count incidents per lot, month and symptom class, with share and month-over-month change."""
    month_start = utc_month(read_time("create_date__c")).alias("month_start")
    dated_incidents = classified_incidents.select(
        "asset_id", month_start, "macro_symptom"
    )
    counts = (
        join_station_lot(dated_incidents, stations)
        .groupBy("lote", "month_start", "macro_symptom")
        .agg(
            F.count("*").alias("n_incidents"),
            F.count_distinct("asset_id").alias("n_assets"),
        )
    )
    n_incidents = F.col("n_incidents")
    month_index = F.year("month_start") * 12 + F.month("month_start")
    month_window = Window.partitionBy("lote", "macro_symptom").orderBy(month_index)
    return counts.repartition("lote").withColumns(
        {
            "share": n_incidents
            / F.sum(n_incidents).over(Window.partitionBy("lote", "month_start")),
            "n_change": n_incidents
            - F.coalesce(
                F.sum(n_incidents).over(month_window.rangeBetween(-1, -1)), F.lit(0)
            ),
        }
    )


def incidents_by_lot_month(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Report monthly incidents per maintenance lot and symptom class."""
    source = Extracts(spark, source_dir)
    incidents = get_recent_incidents(source, run_date, any_asset=True)
    classified_incidents = with_parent_symptoms(
        incidents.select("asset_id", "create_date__c", "parentid"), source
    )
    return monthly_symptom_mix(classified_incidents, get_assets_with_location(source))


def top_stations_by_incidents(
    incidents: DataFrame, stations: DataFrame, per_lot: int = 10
) -> DataFrame:
    """Return the top stations per lot by incident count, with their share of the lot total."""
    counts = incidents.groupBy("asset_id").agg(F.count("*").alias("n_incidents"))
    counts_with_lot = join_station_lot(counts, stations, "name")
    lot_totals = counts_with_lot.groupBy("lote").agg(
        F.sum("n_incidents").alias("n_in_lot")
    )
    top_stations = top_per_key(
        counts_with_lot,
        ["lote"],
        [F.desc("n_incidents"), "asset_id"],
        per_lot,
        "rank_no",
    )
    return join_on(top_stations, lot_totals, "lote", nulls_match=True).selectExpr(
        "lote",
        "rank_no",
        "asset_id",
        "name",
        "n_incidents",
        "n_incidents / n_in_lot AS share",
    )


def top_assets_per_lot(
    spark: SparkSession,
    source_dir: str,
    run_date: date = rules.REPORTING_DATE,
    per_lot: int = 10,
) -> DataFrame:
    """Report the stations with the most incidents in each maintenance lot over the last year."""
    source = Extracts(spark, source_dir)
    last_year_filter = CaseFilter(period=(run_date - timedelta(days=365), run_date))
    incidents = get_incident_cases(source, last_year_filter, any_asset=True)
    return top_stations_by_incidents(
        incidents, get_assets_with_location(source), per_lot
    )


def capacity_with_subtotals(plugs: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up stations, posts, plugs and power; ``detail`` counts the grouping columns in use."""
    rollup_cols = ("country__c", "lote", "current_type__c")
    return (
        join_station_lot(plugs, stations, "country__c")
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("detail"),
            F.count_distinct("asset_id").alias("n_assets"),
            F.count_distinct("eq_id").alias("n_posts"),
            F.count("*").alias("n_plugs"),
            sum_or_zero("power_kw__c").alias("power_kw"),
        )
        .select("detail", *rollup_cols, "n_assets", "n_posts", "n_plugs", "power_kw")
    )


def installed_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report installed hardware and power by country, lot and current type, with subtotals."""
    source = Extracts(spark, source_dir)
    return capacity_with_subtotals(
        hardware.plugs(source), get_assets_with_location(source)
    )
