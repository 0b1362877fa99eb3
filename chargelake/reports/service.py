"""Work order reports on turnaround time, on-time performance and cost."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities import hardware
from chargelake.entities.assets import get_in_scope_assets
from chargelake.entities.cases import (
    hours_to_close,
    get_recent_incidents,
    with_case_timestamps,
    get_work_order_cases,
)
from chargelake.functions.parsing import read_time
from chargelake.functions.times import days_between, hours_between, utc_year
from chargelake.functions.values import sum_or_zero
from chargelake.operators.columns import add_columns_with_pushdown_barrier
from chargelake.operators.joins import join_on, lookup_label
from chargelake.operators.ordered import exact_percentiles
from chargelake.operators.ranking import first_per_key
from chargelake.sources.extracts import Extracts


def score_providers(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate orders, cost, exact time-to-close percentiles and on-time rate by provider and year."""
    keys = ["provider_id", "created_year"]
    scheduled_at = read_time("data_de_agendamento__c")
    visited_at = read_time("data_de_intervencao__c")
    order_facts = with_case_timestamps(orders, "wo_createddate").select(
        F.col("external_service_provider__c").alias("provider_id"),
        utc_year("created").alias("created_year"),
        "custo__c",
        hours_to_close().alias("hours"),
        (days_between(scheduled_at, visited_at) <= 0).cast("int").alias("on_time"),
    )
    order_stats = order_facts.groupBy(*keys).agg(
        F.count("*").alias("n_orders"),
        sum_or_zero("custo__c").alias("total_cost"),
        F.avg("on_time").alias("on_time_share"),
    )
    percentiles = exact_percentiles(
        order_facts, keys, "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    scorecard = join_on(order_stats, percentiles, keys, nulls_match=True)
    return lookup_label(
        scorecard, "provider_id", accounts, "pse", rules.DEFAULT_LABEL
    ).select(
        *keys,
        "pse",
        "n_orders",
        "total_cost",
        "median_hours",
        "p90_hours",
        "on_time_share"
    )


def provider_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report yearly volume, cost, time to close and on-time rate for each service provider."""
    extracts = Extracts(spark, source_dir)
    return score_providers(get_work_order_cases(extracts), extracts["accounts"])


def dispatches(incidents: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each incident's order count, provider count, order cost and hours to first order."""
    child_orders = orders.dropna(subset="parentid").withColumn(
        "raised", read_time("wo_createddate")
    )
    order_stats = child_orders.groupBy("parentid").agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("external_service_provider__c").alias("n_providers"),
        F.sum("custo__c").alias("order_cost"),
        F.min(F.when(F.col("raised").isNotNull(), F.struct("raised", "id"))).alias(
            "first"
        ),
    )
    reported_incidents = incidents.select(
        "case_id", "priority", read_time("createddate").alias("reported")
    )
    return (
        join_on(reported_incidents, order_stats, {"case_id": "parentid"})
        .fillna(0)
        .select(
            "case_id",
            "priority",
            "n_orders",
            "n_providers",
            "order_cost",
            F.col("first.id").alias("first_order_id"),
            hours_between("reported", "first.raised").alias("hours_to_dispatch"),
        )
    )


def dispatch_delay(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Report the time to first work order and the total order cost for each incident."""
    extracts = Extracts(spark, source_dir)
    return dispatches(
        get_recent_incidents(extracts, run_date), get_work_order_cases(extracts)
    )


def budget_use(orders: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute cost, billed value and budget use by station and year, excluding cancelled orders."""
    yearly_totals = (
        add_columns_with_pushdown_barrier(
            orders, created_year=utc_year(read_time("wo_createddate"))
        )
        .where(~F.col("status").eqNullSafe(rules.CANCELLED_STATUS))
        .groupBy("asset_id", "created_year")
        .agg(
            F.count("*").alias("n_orders"),
            sum_or_zero("custo__c").alias("cost"),
            sum_or_zero("valor__c").alias("billed"),
        )
        .where(F.col("created_year").isNotNull())
    )
    cumulative_window = Window.partitionBy("asset_id").orderBy("created_year")
    running_totals = yearly_totals.withColumn(
        "cost_to_date", F.sum("cost").over(cumulative_window)
    )
    budgets = stations.selectExpr("asset_id", "cost_om_expected__c AS budget")
    return (
        running_totals.join(budgets, "asset_id")
        .withColumn(
            "budget_use", F.when(F.col("budget") > 0, F.col("cost") / F.col("budget"))
        )
        .drop("budget")
    )


def maintenance_cost_vs_expected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each station's yearly work order cost and billed value against its maintenance budget."""
    extracts = Extracts(spark, source_dir)
    return budget_use(
        get_work_order_cases(extracts, any_asset=True), get_in_scope_assets(extracts)
    )


def work_under_warranty(
    orders: DataFrame, stations: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return paid corrective orders covered by a charging post's warranty.

    All of a station's warranties start on its installation date, so only the longest is checked.
    """
    posts_with_warranty = posts.where("warranty_years__c > 0")
    longest_warranties = first_per_key(
        posts_with_warranty, ["asset_id"], [F.desc("warranty_years__c"), "eq_id"]
    )
    install_dates = stations.select(
        "asset_id", read_time("installdate").alias("installed")
    )
    is_corrective = F.col("tipo_de_pedido_de_operacao__c") == rules.CORRECTIVE_WORK
    paid_orders = orders.where(is_corrective & (F.col("custo__c") > 0)).select(
        "case_id", "asset_id", "custo__c", read_time("wo_createddate").alias("raised")
    )
    return (
        join_on(
            paid_orders,
            join_on(longest_warranties, install_dates, "asset_id"),
            "asset_id",
            "inner",
        )
        .withColumn("age_days", days_between("installed", "raised"))
        .where("age_days >= 0 AND age_days < warranty_years__c * 365")
        .select(
            "case_id", "asset_id", "custo__c", "age_days", "eq_id", "warranty_years__c"
        )
    )


def warranty_claim_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report paid corrective orders created while one of the station's posts was under warranty."""
    extracts = Extracts(spark, source_dir)
    return work_under_warranty(
        get_work_order_cases(extracts, any_asset=True),
        get_in_scope_assets(extracts),
        hardware.posts(extracts),
    )
