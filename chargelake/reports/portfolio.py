"""Overviews per station, per customer and per construction product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities import hardware
from chargelake.entities.assets import (
    companies,
    get_assets_with_location,
    get_in_scope_assets,
    get_station_accounts,
)
from chargelake.entities.cases import (
    is_open,
    get_recent_incidents,
    with_symptom,
    get_work_order_cases,
)
from chargelake.entities.constructions import get_construction_links, constructions
from chargelake.functions.parsing import read_time
from chargelake.functions.times import days_between, utc_year
from chargelake.functions.values import sum_or_zero
from chargelake.operators.joins import join_on
from chargelake.sources.extracts import Extracts


def station_overview(
    stations: DataFrame,
    customers: DataFrame,
    controls: DataFrame,
    posts: DataFrame,
    plugs: DataFrame,
    links: DataFrame,
    incidents: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Return one row per station, reducing each table to that grain first to avoid join fan-out.

    Join keys are unique on both sides, so there is no skew and plain joins share one partitioning.
    """
    plug_totals = plugs.groupBy("equipment__c").agg(
        F.count("*").alias("n_plugs"), F.sum("power_kw__c").alias("power_kw")
    )
    posts_with_plugs = join_on(
        posts.select("asset_id", "eq_id"), plug_totals, {"eq_id": "equipment__c"}
    )
    per_station_dfs = [
        customers.select("asset_id", "nome_empresa"),
        controls.select("asset_id", "ct_id"),
        posts_with_plugs.groupBy("asset_id").agg(
            F.count("*").alias("n_posts"),
            F.sum("n_plugs").alias("n_plugs"),
            F.sum("power_kw").alias("power_kw"),
        ),
        links.groupBy("asset_id").agg(
            F.count_distinct("obra_id").alias("n_constructions")
        ),
        incidents.groupBy("asset_id").agg(
            F.count("*").alias("n_incidents"),
            F.count_if(is_open()).alias("n_open_incidents"),
            F.max(read_time("createddate")).alias("last_incident_at"),
        ),
        orders.groupBy("asset_id").agg(
            F.count("*").alias("n_work_orders"), F.sum("custo__c").alias("order_cost")
        ),
    ]
    overview = stations.select("asset_id", "lote")
    for df in per_station_dfs:
        overview = overview.join(df, "asset_id", "left")
    metric_cols = [
        "n_posts",
        "n_plugs",
        "power_kw",
        "n_constructions",
        "n_incidents",
        "n_open_incidents",
        "n_work_orders",
        "order_cost",
    ]
    return overview.fillna(0, metric_cols).select(
        "asset_id", "lote", "nome_empresa", "ct_id", *metric_cols, "last_incident_at"
    )


def asset_overview(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Report one row per station with its company, hardware, constructions and service history."""
    source = Extracts(spark, source_dir)
    controls = hardware.controls(source)
    return station_overview(
        get_assets_with_location(source),
        get_station_accounts(source),
        controls,
        hardware.posts(source, controls),
        source["plugs"],
        get_construction_links(source),
        get_recent_incidents(source, run_date, any_asset=True),
        get_work_order_cases(source, any_asset=True),
    )


def customer_portfolios(
    customers: DataFrame, stations: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Aggregate stations, contract value, incidents and the most common symptom per customer."""
    customer_stations = customers.dropna(subset="empresa_id")
    station_totals = (
        join_on(
            customer_stations,
            stations.select("asset_id", "contract_serv_value__c"),
            "asset_id",
        )
        .groupBy("empresa_id", "nome_empresa", "cae")
        .agg(
            F.count("*").alias("n_assets"),
            sum_or_zero("contract_serv_value__c").alias("contract_value"),
        )
    )
    customer_lookup = customer_stations.select("asset_id", "empresa_id")
    top_symptom = F.min(
        F.when(F.col("sintoma") != "", F.struct(-F.col("count"), "sintoma"))
    )
    incident_stats = (
        join_on(
            incidents.select("asset_id", "sintoma"),
            customer_lookup,
            "asset_id",
            "inner",
        )
        .groupBy("empresa_id", "sintoma")
        .count()
        .groupBy("empresa_id")
        .agg(
            F.sum("count").alias("n_incidents"),
            top_symptom["sintoma"].alias("top_symptom"),
        )
    )
    return (
        station_totals.join(incident_stats, "empresa_id", "left")
        .fillna(0, "n_incidents")
        .selectExpr(
            *station_totals.columns,
            "n_incidents",
            "n_incidents / n_assets AS incidents_per_asset",
            "top_symptom",
        )
    )


def company_portfolio(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Report each customer's stations, contract value, incidents and most common symptom."""
    source = Extracts(spark, source_dir)
    incidents = with_symptom(
        get_recent_incidents(source, run_date, any_asset=True), source
    )
    return customer_portfolios(
        companies(source), get_in_scope_assets(source), incidents
    )


def handover_times(links: DataFrame) -> DataFrame:
    """Aggregate days from power-on to handover per product and year, counting each project once."""
    group_cols = ["produto", "power_year"]
    powered_links = links.dropna(subset="data_ligacao_instalacao").withColumns(
        {
            "power_year": utc_year("data_ligacao_instalacao"),
            "days": days_between("data_ligacao_instalacao", "data_passagem_ga"),
        }
    )
    days = F.col("days")
    lead_times = (
        powered_links.select(*group_cols, "obra_id", "days")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_constructions"),
            F.count_if(days.isNull()).alias("n_pending"),
            F.count_if(days < 0).alias("n_negative"),
            F.avg(F.when(days >= 0, days)).alias("mean_days"),
            F.max(F.when(days >= 0, days)).alias("max_days"),
        )
    )
    asset_counts = powered_links.groupBy(*group_cols).agg(
        F.count_distinct("asset_id").alias("n_assets")
    )
    return join_on(lead_times, asset_counts, group_cols, nulls_match=True).select(
        *group_cols,
        "n_constructions",
        "n_assets",
        "n_pending",
        "n_negative",
        "mean_days",
        "max_days",
    )


def construction_handover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report construction lead times from power-on to handover, per product and year."""
    return handover_times(constructions(Extracts(spark, source_dir)))
