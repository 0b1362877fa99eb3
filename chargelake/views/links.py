"""Views that resolve the foreign keys in the extracts."""

from pyspark.sql import DataFrame, SparkSession

from chargelake import rules
from chargelake.entities.assets import PROVIDER_ROLES, filter_to_in_scope_assets
from chargelake.entities.cases import (
    filter_incident_record_type,
    with_owner,
    with_symptom,
)
from chargelake.entities.constructions import (
    get_construction_links,
    enrich_construction_links,
)
from chargelake.operators.filters import filter_scope
from chargelake.operators.joins import (
    anti_join_keys,
    join_ancestor_keys,
    join_latest_child,
    join_parent,
    join_suffixed,
    lookup_roles,
)
from chargelake.sources.extracts import Extracts


def cases_on_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cases of any type that reference an in-scope station."""
    source = Extracts(spark, source_dir)
    cases_df = source["service_cases"].selectExpr(
        "id", "assetid AS asset_id", "type", "status"
    )
    return filter_to_in_scope_assets(cases_df, source)


def cases_without_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cases whose asset ID is missing or matches no asset."""
    source = Extracts(spark, source_dir)
    cases_df = source["service_cases"].select("id", "assetid")
    return anti_join_keys(cases_df, source["assets"], {"assetid": "id"})


def case_symptoms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each case's symptom name in the symptom catalog."""
    source = Extracts(spark, source_dir)
    return with_symptom(source["service_cases"].select("id", "symptom__c"), source)


def case_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the name of the user or group that owns each case."""
    source = Extracts(spark, source_dir)
    return with_owner(
        source["service_cases"].select("id", "ownerid"), source, "owner_name"
    )


def cases_of_incident_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cases with the incident record type, regardless of asset or age."""
    source = Extracts(spark, source_dir)
    return filter_incident_record_type(
        source["service_cases"].select("id", "recordtypeid"), source
    )


def cases_with_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each case's asset and status along with those of its parent case."""
    cases_df = Extracts(spark, source_dir)["service_cases"].select(
        "id", "parentid", "assetid", "status"
    )
    return join_parent(cases_df, "parentid", cases_df.drop("parentid"))


def cases_with_latest_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each case to its latest child work order, regardless of asset."""
    cases_df = Extracts(spark, source_dir)["service_cases"]
    orders_df = filter_scope(cases_df, rules.WORK_ORDER_SCOPE).selectExpr(
        "parentid", "createddate", "id AS order_id", "status AS order_status"
    )
    return join_latest_child(
        cases_df.select("id", "status"),
        orders_df,
        {"id": "parentid"},
        time="createddate",
        ties=["order_id"],
        columns=["order_id", "order_status"],
    )


def asset_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the names of each asset's installer and maintainer."""
    source = Extracts(spark, source_dir)
    assets_df = source["assets"].select("id", *PROVIDER_ROLES)
    return lookup_roles(
        assets_df, PROVIDER_ROLES, source["accounts"], rules.DEFAULT_LABEL
    )


def assets_with_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each asset's name and address along with those of its customer account."""
    source = Extracts(spark, source_dir)
    assets_df = source["assets"].select("id", "accountid", "name", "address__c")
    accounts_df = source["accounts"].select("id", "name", "address__c", "nipc__c")
    return join_suffixed(
        assets_df, accounts_df, {"accountid": "id"}, "left", ("", "_account")
    )


def devices_with_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each device (suffix ``_y``) to its technical control (suffix ``_x``)."""
    source = Extracts(spark, source_dir)
    common_columns = ["id", "name", "createddate"]
    devices_df = source["equipment"].selectExpr(
        "controlo_tecnico__c AS ct_id", *common_columns
    )
    controls_df = source["technical_controls"].selectExpr(
        "id AS ct_id", *common_columns, "asset__c"
    )
    return join_suffixed(devices_df, controls_df, "ct_id", "inner", ("_y", "_x"))


def plug_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each plug with its device, control and asset IDs, where the foreign keys resolve."""
    source = Extracts(spark, source_dir)
    plugs_df = source["plugs"].selectExpr("id", "equipment__c AS eq_id")
    devices_df = source["equipment"].selectExpr(
        "id AS eq_id", "controlo_tecnico__c AS ct_id"
    )
    controls_df = source["technical_controls"].selectExpr(
        "id AS ct_id", "asset__c AS asset_id"
    )
    devices_with_asset_df = join_ancestor_keys(
        devices_df, controls_df, "ct_id", ["asset_id"]
    )
    return join_ancestor_keys(
        plugs_df, devices_with_asset_df, "eq_id", ["ct_id", "asset_id"]
    )


def links_with_construction_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all asset-to-construction links, enriched as in the construction table."""
    source = Extracts(spark, source_dir)
    return enrich_construction_links(get_construction_links(source), source)
