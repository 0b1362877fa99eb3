"""Station failure risk scoring and maintenance zone clustering."""

import json
import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities import hardware
from chargelake.entities.assets import get_in_scope_assets
from chargelake.entities.cases import get_recent_incidents
from chargelake.functions.parsing import read_time
from chargelake.functions.times import shift_month, to_utc_date
from chargelake.learning.regression import predict_probability
from chargelake.learning.splits import HORIZON_MONTHS, get_horizon_start
from chargelake.operators.joins import join_on
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import materialize

# Number of past horizons needed to cover the full history of the incident table.
_N_PAST_HORIZONS = math.ceil(rules.INCIDENT_HISTORY_DAYS / 365 * 12 / HORIZON_MONTHS)
_GRID_CELLS_PER_SPREAD = 100


def _build_horizon_features(
    stations_df: DataFrame, posts_df: DataFrame, incidents_df: DataFrame, start: date
) -> DataFrame:
    """Build one row per station and horizon; ``age`` 0 begins at ``start``, 1 is the one before.

    Each row has the features as of the start of its horizon and a label for whether an incident
    occurred during it.
    """
    day = F.col("day")
    ages = range(_N_PAST_HORIZONS + 1)
    cutoffs = [
        shift_month(start, -HORIZON_MONTHS * age) for age in range(-1, len(ages) + 1)
    ]
    counts_df = (
        incidents_df.select(
            "asset_id", to_utc_date(read_time("createddate")).alias("day")
        )
        .groupBy("asset_id")
        .agg(
            F.array(*(F.count_if(day < cutoff) for cutoff in cutoffs)).alias("n_before")
        )
    )
    station_attributes_df = join_on(
        stations_df.select(
            "asset_id", to_utc_date(read_time("installdate")).alias("installed")
        ),
        hardware.get_station_models(posts_df),
        "asset_id",
    )
    return (
        join_on(station_attributes_df, counts_df, "asset_id")
        .select(
            "*", F.lit(cutoffs).alias("cuts"), F.explode(F.lit(list(ages))).alias("age")
        )
        .selectExpr(
            "asset_id",
            "age",
            "model",
            "coalesce(n_before[age + 1], 0) AS n_earlier",
            "coalesce(n_before[age] > n_before[age + 1], false) AS had_incident",
            "log1p(n_earlier) AS earlier",
            "log1p(coalesce(n_before[age + 1] - n_before[age + 2], 0)) AS recent",
            "double(installed IS NULL) AS undated",
            "log1p(greatest(datediff(cuts[age + 1], installed), 0) / 365) AS service",
            "double(coalesce(installed >= cuts[age], false)) AS not_yet_installed",
            f"age / {_N_PAST_HORIZONS} AS remoteness",
        )
    )


def predict_station_risk(
    stations_df: DataFrame, posts_df: DataFrame, incidents_df: DataFrame, start: date
) -> DataFrame:
    """Predict station incident risk for the horizon from ``start``, training on all past ones."""
    horizons_df = materialize(
        _build_horizon_features(stations_df, posts_df, incidents_df, start), "horizons"
    )
    feature_cols = horizons_df.drop(
        "asset_id", "age", "n_earlier", "had_incident"
    ).columns
    train_df = horizons_df.where("age > 0")
    test_df = horizons_df.where("age = 0")
    return predict_probability(
        train_df, test_df, feature_cols, "had_incident", "risk"
    ).select("asset_id", "n_earlier", "had_incident", "risk")


def learn_asset_risk(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Score each station's risk of an incident within three months, to plan preventive visits."""
    source = Extracts(spark, source_dir)
    incidents_df = get_recent_incidents(source, run_date, any_asset=True)
    start = get_horizon_start(run_date)
    return predict_station_risk(
        get_in_scope_assets(source), hardware.posts(source), incidents_df, start
    )


def _fit_zone_centres(posts_df: DataFrame, n_zones: int) -> list[list[float]]:
    """Fit k-means centres on weighted grid cells sized by the posts' standard deviation."""
    coord_cols = ("latitude", "longitude")
    centroid = F.array(*(F.avg(coord) for coord in coord_cols))
    mean, variance = posts_df.agg(
        centroid, sum(F.var_pop(coord) for coord in coord_cols)
    ).first()
    if not variance or n_zones == 1:
        return [mean]
    cell_size = math.sqrt(variance) / _GRID_CELLS_PER_SPREAD
    cell_keys = (
        F.floor(F.col(coord) / cell_size).alias(f"{coord}_cell") for coord in coord_cols
    )
    cells_df = posts_df.groupBy(*cell_keys).agg(
        centroid.alias("middle"), F.count("*").alias("weight")
    )
    points_df = materialize(cells_df, "grid").withColumn(
        "features", array_to_vector("middle")
    )
    model = KMeans(k=n_zones, weightCol="weight", seed=0, tol=cell_size).fit(points_df)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def assign_service_zones(posts_df: DataFrame, n_zones: int) -> DataFrame:
    """Assign each ``(eq_id, latitude, longitude)`` post to the nearest fitted zone centre."""
    centres = F.from_json(
        F.lit(json.dumps(_fit_zone_centres(posts_df, n_zones))), "array<array<double>>"
    )

    def score_zone(centre: Column, zone_no: Column) -> Column:
        squared_distance = (centre[0] - F.col("latitude")) ** 2 + (
            centre[1] - F.col("longitude")
        ) ** 2
        return F.struct(
            squared_distance.alias("cost"),
            zone_no.alias("zone_no"),
            centre[0].alias("centre_latitude"),
            centre[1].alias("centre_longitude"),
        )

    assigned_df = posts_df.withColumn(
        "zone", F.array_min(F.transform(centres, score_zone))
    )
    return assigned_df.select(*posts_df.columns, "zone.*").drop("cost")


def learn_service_zones(
    spark: SparkSession, source_dir: str, n_zones: int = len(rules.LOT_DISTRICTS)
) -> DataFrame:
    """Cluster posts by location into compact maintenance zones, as an alternative to the lots."""
    return assign_service_zones(
        hardware.mappable_posts(Extracts(spark, source_dir)), n_zones
    )
