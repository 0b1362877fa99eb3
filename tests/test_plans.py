"""Check physical plan properties that matter at scale but do not show up in small results."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.entities.assets import build_assets
from chargelake.entities.cases import CaseFilter, get_work_order_cases
from chargelake.entities.constructions import build_constructions
from chargelake.entities.hardware import build_controls, build_plugs
from chargelake.entities.ownership import build_task_owner, recompute_stale_ownership
from chargelake.history.changes import export_cases_by_station, missed_changes_audit
from chargelake.matching.companies import district_lot_coverage
from chargelake.operators.joins import join_batch, join_on, semi_join_keys
from chargelake.operators.merging import filter_newer_than_stored
from chargelake.plans.medallion import run_medallion
from chargelake.reports.backlog import daily_open_backlog
from chargelake.reports.lots import top_assets_per_lot
from chargelake.reports.portfolio import asset_overview
from chargelake.reports.reliability import incidents_after_maintenance
from chargelake.reports.service import warranty_claim_candidates
from chargelake.reports.sketches import approx_affected_assets
from chargelake.rules import REPORTING_DATE
from chargelake.sources.extracts import Extracts
from chargelake.sources.responses import filter_invalid_responses
from chargelake.sources.tables import FileTable
from tests.support import get_shuffled_columns, parse_utc


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        build_assets,
        build_task_owner,
        build_plugs,
        asset_overview,
        daily_open_backlog,
        incidents_after_maintenance,
        warranty_claim_candidates,
        district_lot_coverage,
        missed_changes_audit,
        export_cases_by_station,
        approx_affected_assets,
    ],
)
def test_plan_has_no_python_udf_cartesian_product_global_window_or_forced_broadcast(
    spark, rough, plan_of, configure, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "Python|Cartesian|Broadcast|SinglePartition", plan_of(job(spark, rough))
    )


@pytest.mark.parametrize(
    "job", [build_task_owner, build_controls, build_constructions, top_assets_per_lot]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, rough, plan_of, configure, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(job(spark, rough))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        > 0
    )


def test_case_scan_uses_predicate_pushdown_and_column_pruning(spark, rough, plan_of):
    case_filter = CaseFilter(
        period=(date(2024, 1, 1), date(2024, 1, 31)),
        since=parse_utc("2024-07-01T00:00"),
    )
    plan = plan_of(
        get_work_order_cases(Extracts(spark, rough), case_filter).select("case_id")
    )
    for pushed_filter in (
        "EqualTo(type,PEDIDO_OPERACAO)",
        "GreaterThanOrEqual(create_date__c,2023-12-27)",
        "LessThan(create_date__c,2024-02-06)",
        "GreaterThanOrEqual(lastmodifieddate,2024-06-26)",
    ):
        assert pushed_filter in plan
    assert "descricao_do_problema__c" not in plan


def test_response_validation_parses_body_once(spark, rough, plan_of):
    plan = plan_of(filter_invalid_responses(Extracts(spark, rough)["api_responses"]))
    assert plan.count("parseJson") == 1


def test_skew_join_optimization_applies_across_operations_on_same_key(
    spark, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    matched_df = semi_join_keys(skewed_df, min_ids_df, "key")
    result_df = (
        join_on(matched_df, min_ids_df, "key")
        .groupBy("key")
        .agg(F.sum(F.expr("id - first")))
    )
    result_df.collect()
    assert plan_of(result_df).count("SortMergeJoin(skew=true)") == 2


@pytest.mark.parametrize("job, n_shuffles", [(build_task_owner, 25), (build_plugs, 9)])
def test_join_sides_with_unique_keys_are_not_reshuffled(
    spark, rough, plan_of, configure, job, n_shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert plan_of(job(spark, rough)).count("Exchange ") == n_shuffles


def test_recompute_stale_ownership_does_not_shuffle_long_text_column(
    rough, warehouse, configure
):
    run_medallion(rough, warehouse, REPORTING_DATE, subjects=["cases"])
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    incidents_df, work_orders_df = map(
        warehouse.read, ("bronze.eventos", "bronze.pedidos_operacao")
    )
    recomputed_df = recompute_stale_ownership(
        incidents_df, work_orders_df, REPORTING_DATE
    )
    assert "descricao_do_problema__c" in recomputed_df.columns
    assert "descricao_do_problema__c" not in set.union(
        *get_shuffled_columns(recomputed_df)
    )


def test_upsert_shuffles_only_source_batch(spark, warehouse, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    notes_df = spark.range(50).selectExpr("id", "id AS version", "string(id) AS note")
    warehouse.overwrite("bronze.notes", notes_df, ["id"])
    newer_df = filter_newer_than_stored(
        notes_df, warehouse.read("bronze.notes"), "id", F.col("version")
    )
    assert not any(
        "_stored" in column_names for column_names in get_shuffled_columns(newer_df)
    )

    merged_dfs = []
    monkeypatch.setattr(
        FileTable, "_store", lambda _table, df, *_: merged_dfs.append(df)
    )
    warehouse.upsert("bronze.notes", notes_df.limit(5), ["id"])
    assert (
        sum(
            "note" in column_names for column_names in get_shuffled_columns(*merged_dfs)
        )
        == 1
    )
    assert (
        "Bucketed: true"
        in merged_dfs[0]._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("n_rows, is_shuffled", [(10, False), (10_000_000, True)])
def test_join_batch_broadcasts_only_small_batches(
    spark, configure, n_rows, is_shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = join_batch(spark.range(50), spark.range(10), n_rows, "id")
    assert bool(get_shuffled_columns(joined_df)) == is_shuffled
    assert joined_df.count() == 10
