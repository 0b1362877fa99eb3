"""Resolve case hierarchies and detect cases filed under the wrong station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.assets import extract_station_id
from chargelake.entities.cases import with_symptom
from chargelake.operators.columns import add_columns_with_pushdown_barrier
from chargelake.operators.filters import in_scope
from chargelake.operators.hierarchy import subtree_sums, trace_roots
from chargelake.operators.joins import anti_join_keys, join_on
from chargelake.sources.extracts import Extracts


def case_root_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each case's root ancestor and the symptom of that root case."""
    extracts = Extracts(spark, source_dir)
    cases = extracts["service_cases"]
    case_roots = trace_roots(cases.selectExpr("id", "parentid AS parent"))
    symptoms = with_symptom(cases, extracts).selectExpr("id", "sintoma AS root_symptom")
    return join_on(case_roots, symptoms, {"root_id": "id"}).select(
        "id", "root_id", "depth", "root_symptom", "looped"
    )


def aggregate_subtree_costs(cases: DataFrame) -> DataFrame:
    """Return descendant and descendant work order counts, and subtree cost, per parent case."""
    nodes = cases.select(
        "id",
        F.col("parentid").alias("parent"),
        F.lit(1).cast("bigint").alias("n_cases"),
        F.when(in_scope(rules.WORK_ORDER_SCOPE), 1)
        .otherwise(0)
        .cast("bigint")
        .alias("n_orders"),
        F.coalesce("custo__c", F.lit(0.0)).alias("total_cost"),
    )
    totals = subtree_sums(nodes, ["n_cases", "n_orders", "total_cost"]).where(
        "n_cases > 1"
    )
    return join_on(
        totals, nodes.selectExpr("id", "n_orders AS own"), "id", "inner"
    ).selectExpr(
        "id", "n_cases - 1 AS n_descendants", "n_orders - own AS n_orders", "total_cost"
    )


def case_tree_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each parent case's total cost, including all descendant cases and work orders."""
    return aggregate_subtree_costs(Extracts(spark, source_dir)["service_cases"])


def find_misfiled_cases(cases: DataFrame, assets: DataFrame) -> DataFrame:
    """Return cases whose subject has a station id that matches other assets but not their own."""
    parsed_assets = add_columns_with_pushdown_barrier(
        assets.select("id", "name"), station_id=extract_station_id(F.col("name"))
    )
    candidates = parsed_assets.groupBy("station_id").agg(
        F.count("*").alias("n_candidates"), F.min("id").alias("suggested_asset_id")
    )
    parsed_cases = add_columns_with_pushdown_barrier(
        cases, station_id=extract_station_id(F.col("subject"))
    )
    mentions = parsed_cases.select("id", "assetid", "station_id")
    mismatched = anti_join_keys(
        mentions, parsed_assets, {"assetid": "id", "station_id": "station_id"}
    )
    return join_on(mismatched, candidates, "station_id", "inner")


def misfiled_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cases whose subject mentions a different station from the one they are filed under."""
    extracts = Extracts(spark, source_dir)
    return find_misfiled_cases(extracts["service_cases"], extracts["assets"])
