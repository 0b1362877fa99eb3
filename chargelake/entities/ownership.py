"""Incident ownership: the current task owner, assignment date and days assigned."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.cases import (
    CaseFilter,
    get_enriched_incidents,
    get_recent_incidents,
    with_owner,
    with_responsible_party,
    get_work_order_cases,
)
from chargelake.functions.names import column_or_null
from chargelake.functions.parsing import parse_optional_timestamp
from chargelake.functions.times import days_assigned
from chargelake.operators.columns import select_existing
from chargelake.operators.joins import join_latest_child, join_on
from chargelake.sources.extracts import Extracts

TASK_OWNER_COLUMNS = ("task_owner", "task_owner_attribution_date", "days_task_owner")
OWNERSHIP_COLUMNS = ("pse_o_m", "wo_createddate", *TASK_OWNER_COLUMNS)


def owner_by_status(
    status: Column, incident_value: Column, order_value: Column
) -> Column:
    """Return the incident's value for owner-assigned statuses, otherwise the work order's.

    There is no fallback if the selected value is null.
    """
    return F.when(
        status.isin(*rules.OWNER_ASSIGNED_STATUSES), incident_value
    ).otherwise(order_value)


def assign_task_owner(
    incidents: DataFrame, orders: DataFrame, run_date: date, n_buckets: int = 0
) -> DataFrame:
    """Add the ownership columns to incidents, using each incident's latest work order."""
    parsed_orders = orders.select(
        "id",
        column_or_null(orders, "parentid").alias("parentid"),
        "pse_o_m",
        parse_optional_timestamp(orders, "wo_createddate").alias("wo_createddate"),
    )
    with_latest_order = join_latest_child(
        incidents,
        parsed_orders,
        {"case_id": "parentid"},
        time="wo_createddate",
        ties=["id"],
        columns=["pse_o_m", "wo_createddate"],
        n_buckets=n_buckets,
    )
    assigned_at_column = "task_owner_attribution_date"
    status = column_or_null(incidents, "status")
    created, closed = (
        parse_optional_timestamp(incidents, name)
        for name in ("createddate", "closeddate")
    )
    return with_latest_order.withColumns(
        {
            "task_owner": owner_by_status(
                status, F.col("case_owner"), F.col("pse_o_m")
            ),
            assigned_at_column: owner_by_status(
                status, created, F.col("wo_createddate")
            ),
        }
    ).withColumn(
        "days_task_owner", days_assigned(F.col(assigned_at_column), closed, run_date)
    )


def recompute_stale_ownership(
    stored: DataFrame, orders: DataFrame, run_date: date, n_buckets: int = 0
) -> DataFrame:
    """Return the stored incidents whose ownership columns are stale, with recomputed values.

    Ownership is computed on a narrow projection. The remaining columns, including long text fields,
    are joined back by id, which needs no shuffle if the table is bucketed into ``n_buckets``.
    """
    ownership = F.struct(*OWNERSHIP_COLUMNS)
    required_columns = [
        "case_id",
        "status",
        "case_owner",
        "createddate",
        "closeddate",
        "_before",
    ]
    projected = select_existing(
        stored.withColumn("_before", ownership), required_columns
    )
    recomputed = assign_task_owner(projected, orders, run_date, n_buckets)
    changed = recomputed.where(ownership != F.col("_before"))
    updates = changed.select("case_id", *OWNERSHIP_COLUMNS).hint("shuffle_hash")
    return join_on(
        stored.drop(*OWNERSHIP_COLUMNS), updates, "case_id", "inner", skewed=False
    )


def get_orders_for_ownership(source: Extracts) -> DataFrame:
    """Return work orders with only the name lookups needed to compute ownership."""
    return with_responsible_party(get_work_order_cases(source), source)


def get_incidents_for_ownership(source: Extracts, run_date: date) -> DataFrame:
    """Return incidents with only the owner name lookup needed to compute ownership."""
    return with_owner(get_recent_incidents(source, run_date), source, "case_owner")


def get_incidents_with_task_owner(source: Extracts, run_date: date) -> DataFrame:
    """Return incidents with their task owner, skipping the provider and symptom lookups."""
    orders = get_orders_for_ownership(source)
    return assign_task_owner(
        get_incidents_for_ownership(source, run_date), orders, run_date
    )


def build_task_owner(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Return each incident's task owner, assignment date and days assigned."""
    source = Extracts(spark, source_dir)
    incidents = get_enriched_incidents(source, CaseFilter.recent(run_date))
    return select_existing(
        assign_task_owner(incidents, get_orders_for_ownership(source), run_date),
        [
            "case_id",
            "asset_id",
            "status",
            "pse",
            "sintoma",
            "case_owner",
            *OWNERSHIP_COLUMNS,
        ],
    )
