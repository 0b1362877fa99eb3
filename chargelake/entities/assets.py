"""Charging stations and the companies that own them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.functions.names import has_column, column_or_null
from chargelake.functions.text import (
    clean_phone,
    extract_first_pattern,
    normalize_place,
)
from chargelake.functions.values import map_values
from chargelake.operators.columns import alias_keys, select_existing
from chargelake.operators.filters import filter_scope
from chargelake.operators.joins import (
    join_batch,
    join_on,
    join_suffixed,
    lookup_label,
    lookup_roles,
)
from chargelake.operators.merging import distinct_keys
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import materialize_with_metrics

PROVIDER_ROLES = {
    "installator_pse__c": "installator_pse_name",
    "om_pse__c": "om_pse_name",
}


@dataclass(frozen=True)
class AssetScope:
    """Asset ids referenced by a set of cases: an allowlist if ``in_scope``, else a denylist."""

    asset_ids: DataFrame
    n_assets: int
    in_scope: bool


def get_in_scope_assets(source: Extracts) -> DataFrame:
    """Return the charging station assets in Portugal or Spain, keyed by ``asset_id``."""
    return alias_keys(
        filter_scope(source["assets"], rules.ASSET_SCOPE), {"asset_id": "id"}
    )


def build_asset_scope(source: Extracts) -> AssetScope:
    """Split the assets referenced by cases into in- and out-of-scope, and return the smaller set.

    Either set can be used to filter the cases. The smaller one can often be broadcast even when the
    full station list is too large, which avoids shuffling and sorting the wide case rows.
    """
    referenced_ids = distinct_keys(source["service_cases"], ["assetid"], "asset_id")
    stations = get_in_scope_assets(source).select("asset_id").distinct()
    flagged = join_on(
        referenced_ids,
        stations.withColumn("found", F.lit(True)),
        "asset_id",
        skewed=False,
    )
    is_station = F.col("found").isNotNull()
    materialized, counts = materialize_with_metrics(
        flagged, "scope", inside=F.count_if(is_station), outside=F.count_if(~is_station)
    )
    in_scope = counts["inside"] <= counts["outside"]
    asset_ids = materialized.where(is_station if in_scope else ~is_station).select(
        "asset_id"
    )
    return AssetScope(asset_ids, min(counts.values()), in_scope)


def filter_to_in_scope_assets(
    df: DataFrame,
    source: Extracts,
    skewed: bool = True,
    scope: AssetScope | None = None,
) -> DataFrame:
    """Keep rows whose ``asset_id`` is an in-scope station. Use ``skewed=False`` if it is unique.

    If given, ``scope`` must have been built from cases that include these rows.
    """
    if scope is None:
        return join_on(
            df, get_in_scope_assets(source), "asset_id", "left_semi", skewed=skewed
        )
    non_null_df = df.where(F.col("asset_id").isNotNull())
    how = "left_semi" if scope.in_scope else "left_anti"
    return join_batch(non_null_df, scope.asset_ids, scope.n_assets, "asset_id", how)


def get_referenced_accounts(
    df: DataFrame, columns: Sequence[str], source: Extracts
) -> DataFrame:
    """Return the id and name of each account referenced by any of the given columns."""
    accounts = select_existing(source["accounts"], ["id", "name"])
    return join_on(
        accounts, distinct_keys(df, columns, "id"), "id", "left_semi", skewed=False
    )


def get_station_providers(source: Extracts) -> DataFrame:
    """Return the id and name of each account that installs or maintains an in-scope station."""
    return get_referenced_accounts(
        get_in_scope_assets(source), list(PROVIDER_ROLES), source
    )


def extract_station_id(text: Column) -> Column:
    """Extract the public station id from a name or subject, or null if there is none."""
    return extract_first_pattern(text, rules.STATION_ID_PATTERNS)


def map_district_to_lot(district: Column) -> Column:
    """Map a normalized district name to its maintenance lot, or null if it is unmapped."""
    return map_values(district, rules.DISTRICT_LOTS, "bigint")


def get_assets_with_location(source: Extracts) -> DataFrame:
    """Return in-scope stations with their district and lot, computed once per district."""
    districts = (
        source.labels("Distrito__c")
        .withColumn("district_normalizado", normalize_place(F.col("name")))
        .withColumn("lote", map_district_to_lot(F.col("district_normalizado")))
        .withColumnRenamed("name", "district_name")
    )
    stations = get_in_scope_assets(source)
    keyed = stations.withColumn("_district", column_or_null(stations, "district__c"))
    defaults = {
        "district_name": rules.DEFAULT_LABEL,
        "district_normalizado": rules.DEFAULT_LABEL.lower(),
    }
    return (
        join_on(keyed, districts, {"_district": "id"})
        .drop("_district")
        .fillna(defaults)
    )


def join_station_lot(
    df: DataFrame, stations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join to ``stations`` on ``asset_id``, adding ``lote`` and any extra station columns."""
    return join_on(
        df, stations.select("asset_id", "lote", *extra_columns), "asset_id", "inner"
    )


def assets(source: Extracts, providers: DataFrame | None = None) -> DataFrame:
    """Build the ``ativos`` table: stations with location, installer, maintainer and manager."""
    providers = source["accounts"] if providers is None else providers
    enriched = lookup_roles(
        get_assets_with_location(source), PROVIDER_ROLES, providers, rules.DEFAULT_LABEL
    )
    return lookup_label(
        enriched,
        "asset_manager__c",
        source.labels("User"),
        "asset_manager_name",
        rules.DEFAULT_LABEL,
    )


def get_station_accounts(source: Extracts) -> DataFrame:
    """Left join in-scope stations to their customer accounts, with phone numbers cleaned."""
    scoped = get_in_scope_assets(source)
    stations = scoped.select(
        "asset_id", column_or_null(scoped, "accountid").alias("empresa_id"), "id"
    )
    accounts = alias_keys(source["accounts"], {"empresa_id": "id"})
    if has_column(accounts, "phone"):
        accounts = accounts.withColumn("phone", clean_phone(F.col("phone")))
    joined = join_suffixed(stations, accounts, "empresa_id", "left", ("", "_account"))
    return joined.drop("id").withColumnRenamed("name", "nome_empresa")


def companies(source: Extracts) -> DataFrame:
    """Build the ``empresa`` table: each station's account with its economic activity (CAE)."""
    accounts = get_station_accounts(source)
    with_cae_id = accounts.withColumn(
        "cae_id", column_or_null(accounts, "cae__c")
    ).drop("cae__c")
    return lookup_label(with_cae_id, "cae_id", source.labels("CAE__c"), "cae", "")


def build_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return in-scope stations with district, maintenance lot, installer, maintainer, manager."""
    return assets(Extracts(spark, source_dir))


def build_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's customer company, keeping stations that have none."""
    return companies(Extracts(spark, source_dir))


def build_provider_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return in-scope stations' installer and maintainer account ids, to scope the next extract."""
    stations = get_in_scope_assets(Extracts(spark, source_dir))
    return distinct_keys(stations, list(PROVIDER_ROLES), "account_id")
