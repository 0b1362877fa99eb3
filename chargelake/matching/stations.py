"""Group stations by shared construction project or by proximity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.entities.constructions import get_construction_links
from chargelake.entities.hardware import mappable_posts
from chargelake.functions.geo import to_cartesian_metres, arc_to_chord_metres
from chargelake.operators.components import build_shared_value_edges, label_components
from chargelake.operators.joins import join_on
from chargelake.operators.proximity import edges_within_radius
from chargelake.sources.extracts import Extracts


def group_stations_by_project(links: DataFrame) -> DataFrame:
    """Return each linked station's group, with the group's station and project counts."""
    edges = build_shared_value_edges(links, "asset_id", ["obra_id"])
    stations = links.select("asset_id").distinct()
    station_groups = label_components(
        stations, "asset_id", edges, "group_id", "n_assets"
    )
    # All stations of a project are in the same group, so any of them can represent the project.
    projects = links.groupBy("obra_id").agg(F.min("asset_id").alias("asset_id"))
    project_counts = (
        join_on(projects, station_groups, "asset_id")
        .groupBy("group_id")
        .agg(F.count("*").alias("n_constructions"))
    )
    return join_on(station_groups, project_counts, "group_id")


def construction_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group stations that are transitively linked by shared construction projects."""
    return group_stations_by_project(
        get_construction_links(Extracts(spark, source_dir))
    )


def cluster_posts_into_sites(posts: DataFrame, max_metres: float) -> DataFrame:
    """Cluster ``(eq_id, latitude, longitude)`` posts by single linkage within ``max_metres``."""
    points = posts.withColumns(
        to_cartesian_metres(F.col("latitude"), F.col("longitude"))
    )
    edges = edges_within_radius(
        points.selectExpr("eq_id AS id", "x", "y", "z"), arc_to_chord_metres(max_metres)
    )
    return label_components(posts.select("eq_id"), "eq_id", edges, "site_id", "n_posts")


def charging_sites(
    spark: SparkSession, source_dir: str, max_metres: float = 30.0
) -> DataFrame:
    """Cluster nearby charging posts into physical sites."""
    return cluster_posts_into_sites(
        mappable_posts(Extracts(spark, source_dir)), max_metres
    )
