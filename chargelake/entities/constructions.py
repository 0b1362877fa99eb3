"""The construction projects (*obras*) that built each station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.assets import filter_to_in_scope_assets
from chargelake.functions.parsing import parse_optional_timestamp
from chargelake.operators.columns import rename_existing
from chargelake.operators.filters import filter_scope
from chargelake.operators.joins import join_bridge, lookup_label
from chargelake.sources.extracts import Extracts

PROJECT_COLUMN_MAP = {
    "id": "obra_id",
    "name": "nome_obra",
    "stage__c": "fase_obra",
    "construction_current_status__c": "estado_obra",
    "project_manager_team__c": "gestor_obra_id",
    "product2__c": "produto_id",
}
_MILESTONE_COLUMN_MAP = {
    "changeover_date_asset_management__c": "data_passagem_ga",
    "installation_power_date__c": "data_ligacao_instalacao",
}


def get_construction_links(source: Extracts) -> DataFrame:
    """Return ``(asset_id, obra_id)`` links where both keys are non-null, including duplicates."""
    links = source["asset_lines"].selectExpr(
        "ativo__c AS asset_id", "construction__c AS obra_id"
    )
    return links.dropna()


def enrich_construction_links(links: DataFrame, source: Extracts) -> DataFrame:
    """Join each link to its project, the milestones of its earliest handover, and its product.

    Only Portuguese projects are joined; links to other projects are kept with null attributes.
    """
    in_scope = filter_scope(source["constructions"], rules.CONSTRUCTION_SCOPE)
    projects = rename_existing(in_scope.drop("country__c"), PROJECT_COLUMN_MAP)
    controls = source["operational_controls"]
    milestones = controls.select(
        F.col("construction__c").alias("obra_id"),
        *(
            parse_optional_timestamp(controls, name).alias(alias)
            for name, alias in _MILESTONE_COLUMN_MAP.items()
        ),
    )
    earliest_first = [F.asc_nulls_last(name) for name in _MILESTONE_COLUMN_MAP.values()]
    enriched = join_bridge(links, projects, milestones, "obra_id", earliest_first)
    products = source.labels("Product2")
    return lookup_label(enriched, "produto_id", products, "produto").drop("produto_id")


def constructions(source: Extracts, one_per_asset: bool = False) -> DataFrame:
    """Build the ``obra`` table.

    With ``one_per_asset``, keep only each station's lowest project id and add its project count.
    """
    links = get_construction_links(source)
    if not one_per_asset:
        return enrich_construction_links(
            filter_to_in_scope_assets(links, source), source
        )
    first_projects = links.groupBy("asset_id").agg(
        F.min("obra_id").alias("obra_id"),
        F.count_distinct("obra_id").alias("n_constructions"),
    )
    enriched = enrich_construction_links(
        filter_to_in_scope_assets(first_projects, source, skewed=False), source
    )
    return enriched.select(*enriched.drop("n_constructions").columns, "n_constructions")


def build_constructions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return station-project links with stage, status, product, and handover and power-on dates."""
    return constructions(Extracts(spark, source_dir))


def build_construction_per_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the construction table deduplicated to one project per station."""
    return constructions(Extracts(spark, source_dir), one_per_asset=True)
