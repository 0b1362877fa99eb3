"""Data quality checks on charging post records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.entities import hardware
from chargelake.functions.geo import haversine_metres, is_valid_position
from chargelake.functions.values import sum_or_zero
from chargelake.operators.columns import flatten_struct
from chargelake.operators.joins import join_on
from chargelake.operators.ranking import most_complete_per_key
from chargelake.sources.extracts import Extracts


def _with_plug_counts(posts: DataFrame, plugs: DataFrame) -> DataFrame:
    plug_counts = plugs.groupBy("equipment__c").agg(F.count("*").alias("n_plugs"))
    return join_on(posts, plug_counts, {"eq_id": "equipment__c"}).fillna({"n_plugs": 0})


def summarize_post_conflicts(candidates: DataFrame, plugs: DataFrame) -> DataFrame:
    """Count retained posts and dropped plugs for each station with multiple candidate posts."""
    outcome = (
        F.when(F.col("n_station_ids") == 1, "same_id")
        .when(F.col("n_kept") > 0, "matched_name")
        .otherwise("all_dropped")
    )
    return (
        _with_plug_counts(candidates, plugs)
        .groupBy("asset_id", "name_station_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct("id_mobi_e__c").alias("n_station_ids"),
            F.count_if("kept").alias("n_kept"),
            sum_or_zero(F.when(~F.col("kept"), F.col("n_plugs"))).alias("n_plugs_lost"),
        )
        .where("n_posts > 1")
        .select(
            "asset_id",
            "n_posts",
            "n_station_ids",
            "name_station_id",
            "n_kept",
            "n_plugs_lost",
            outcome.alias("outcome"),
        )
    )


def equipment_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how the conflict was resolved for each station with multiple candidate posts."""
    source = Extracts(spark, source_dir)
    candidates = hardware.get_candidate_posts(source, hardware.controls(source))
    return summarize_post_conflicts(candidates, source["plugs"])


def find_misplaced_posts(posts: DataFrame, max_metres: float) -> DataFrame:
    """Return posts whose own and control coordinates are invalid or too far apart.

    A post is flagged if either position is invalid or their distance exceeds ``max_metres``.
    """
    post_coords = F.col("latitude_y"), F.col("longitude_y")
    control_coords = F.col("latitude_x"), F.col("longitude_x")
    both_valid = is_valid_position(*post_coords) & is_valid_position(*control_coords)
    problem = (
        F.when(~is_valid_position(*post_coords), "post_unusable")
        .when(~both_valid, "control_unusable")
        .when(F.col("distance_m") > max_metres, "far")
    )
    return (
        posts.withColumn(
            "distance_m",
            F.when(both_valid, haversine_metres(*post_coords, *control_coords)),
        )
        .select("eq_id", "asset_id", problem.alias("problem"), "distance_m")
        .where(F.col("problem").isNotNull())
    )


def post_coordinate_mismatch(
    spark: SparkSession, source_dir: str, max_metres: float = 500.0
) -> DataFrame:
    """Report charging posts that have invalid coordinates or are far from their control."""
    return find_misplaced_posts(hardware.posts(Extracts(spark, source_dir)), max_metres)


def plug_count_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return station posts whose declared plug count differs from their number of plug records."""
    source = Extracts(spark, source_dir)
    return (
        _with_plug_counts(hardware.posts(source), source["plugs"])
        .selectExpr(
            "eq_id", "asset_id", "n_plugs__c AS n_declared", "n_plugs AS n_recorded"
        )
        .where("n_declared <> n_recorded")
    )


def most_complete_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most complete device record per station id, with the number of candidates."""
    devices = Extracts(spark, source_dir).all_fields(
        "equipment", "id_mobi_e__c IS NOT NULL"
    )
    most_complete = most_complete_per_key(
        flatten_struct(devices, "location__c"), ["id_mobi_e__c"], ["id"]
    )
    candidate_counts = devices.groupBy("id_mobi_e__c").agg(
        F.count("*").alias("n_candidates")
    )
    return join_on(most_complete, candidate_counts, "id_mobi_e__c").select(
        "id_mobi_e__c",
        "id",
        "serial_number__c",
        "brand_and_model_name__c",
        "n_nulls",
        "n_candidates",
    )
