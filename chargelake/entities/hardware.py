"""Station hardware: the top-ranked technical control, its charging posts, and their plugs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.assets import filter_to_in_scope_assets, extract_station_id
from chargelake.functions.geo import is_valid_position
from chargelake.functions.names import column_or_null
from chargelake.functions.values import majority_vote
from chargelake.operators.columns import (
    alias_keys,
    coalesce_coordinates,
    flatten_struct,
    select_existing,
)
from chargelake.operators.conflicts import resolve_by_embedded_id
from chargelake.operators.filters import filter_scope
from chargelake.operators.joins import join_ancestor_keys, join_on
from chargelake.operators.ranking import dedupe_by_preferred_source
from chargelake.sources.extracts import Extracts

_CONTROL_LEADING_COLUMNS = (
    "asset_id",
    "ct_id",
    "origem",
    "numero_postos_carregamento",
    "latitude",
    "longitude",
)
POST_SUMMARY_COLUMNS = (
    "eq_id",
    "asset_id",
    "ct_id",
    "origem",
    "name_x",
    "latitude_x",
    "longitude_x",
    "name_y",
    "latitude_y",
    "longitude_y",
    "id_mobi_e__c",
    "brand_and_model_name__c",
    "serial_number__c",
    "potencia_kw__c",
    "n_plugs__c",
    "warranty_years__c",
    "observations__c",
)
_PLUG_LEADING_COLUMNS = ("componente_eq_id", "asset_id", "ct_id", "eq_id", "tomada")


def deduplicate_controls(df: DataFrame) -> DataFrame:
    """Keep one control per asset, ranked by source, then completeness, then highest station count.

    Asset management is the preferred source. Completeness is scored after the conformed columns are
    added, so a null source or station count is counted twice, and before the location struct is
    flattened, so a null location is counted once.
    """
    station_count = column_or_null(df, "number_of_charging_stations__c", "double")
    conformed = alias_keys(df, {"asset_id": "asset__c", "ct_id": "id"}).withColumns(
        {
            "origem": column_or_null(df, "source__c"),
            "numero_postos_carregamento": station_count,
        }
    )
    tiebreakers = [F.desc_nulls_last("numero_postos_carregamento"), "ct_id"]
    return dedupe_by_preferred_source(
        conformed, "asset_id", "origem", rules.PREFERRED_CONTROL_SOURCE, tiebreakers
    )


def controls(source: Extracts) -> DataFrame:
    """Build the ``ct_me`` table: each station's top-ranked control, with its location flattened."""
    deduplicated = filter_to_in_scope_assets(
        deduplicate_controls(source["technical_controls"]), source, skewed=False
    )
    flattened = flatten_struct(deduplicated, "localizacao__c")
    return select_existing(flattened, [*_CONTROL_LEADING_COLUMNS, *flattened.columns])


def get_charging_posts(source: Extracts) -> DataFrame:
    """Return all charging post devices, with ``eq_id``, ``ct_id`` and coordinates."""
    devices = filter_scope(source["equipment"], rules.POST_SCOPE)
    keyed = alias_keys(devices, {"eq_id": "id", "ct_id": "controlo_tecnico__c"})
    return coalesce_coordinates(
        keyed, "location__latitude__s", "location__longitude__s", "location__c"
    )


def mappable_posts(source: Extracts) -> DataFrame:
    """Return ``(eq_id, latitude, longitude)`` for all posts with valid coordinates."""
    positions = get_charging_posts(source).select("eq_id", "latitude", "longitude")
    return positions.where(is_valid_position(F.col("latitude"), F.col("longitude")))


def get_candidate_posts(source: Extracts, control_rows: DataFrame) -> DataFrame:
    """Join posts to one control per asset, adding ``kept`` and the station id in the asset's name.

    Overlapping columns are suffixed with ``_x`` for the control and ``_y`` for the post.
    """
    station_id = extract_station_id(column_or_null(source["assets"], "name"))
    asset_station_ids = source["assets"].select(
        "id", station_id.alias("name_station_id")
    )
    return resolve_by_embedded_id(
        get_charging_posts(source),
        join_on(control_rows, asset_station_ids, {"asset_id": "id"}, skewed=False),
        key="ct_id",
        row_id="eq_id",
        public_id="id_mobi_e__c",
        embedded_id="name_station_id",
        suffixes=("_y", "_x"),
    )


def posts(source: Extracts, control_rows: DataFrame | None = None) -> DataFrame:
    """Build the ``equipamentos_me`` table: posts retained after resolving station id conflicts."""
    control_rows = controls(source) if control_rows is None else control_rows
    return (
        get_candidate_posts(source, control_rows)
        .where("kept")
        .drop("kept", "name_station_id")
    )


def get_station_models(post_rows: DataFrame) -> DataFrame:
    """Return ``(asset_id, model)`` from each station's first post, normalized for grouping."""
    model = F.lower(F.trim(F.min_by("brand_and_model_name__c", "eq_id")))
    return post_rows.groupBy("asset_id").agg(model.alias("model"))


def with_public_plug_id(plug_rows: DataFrame) -> DataFrame:
    """Add ``tomada`` by majority vote of three id columns, falling back to the most trusted."""
    candidate_ids = (
        column_or_null(plug_rows, name)
        for name in ("point_id__c", "plug_id__c", "name")
    )
    return plug_rows.withColumn("tomada", majority_vote(*candidate_ids))


def plugs(source: Extracts, post_rows: DataFrame | None = None) -> DataFrame:
    """Build the ``tomadas_me`` table: plugs of the retained posts, with all ancestor keys."""
    post_rows = posts(source) if post_rows is None else post_rows
    keyed = alias_keys(
        source["plugs"], {"componente_eq_id": "id", "eq_id": "equipment__c"}
    )
    joined = join_ancestor_keys(
        keyed, post_rows, "eq_id", ["asset_id", "ct_id"], "inner"
    )
    return select_existing(
        with_public_plug_id(joined), [*_PLUG_LEADING_COLUMNS, *joined.columns]
    )


def build_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top-ranked technical control record for each station."""
    return controls(Extracts(spark, source_dir))


def build_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return summary columns for each station's retained posts. Use ``posts`` for all columns."""
    return select_existing(posts(Extracts(spark, source_dir)), POST_SUMMARY_COLUMNS)


def build_plugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the plugs of the retained posts, each with its resolved public id."""
    return plugs(Extracts(spark, source_dir))
