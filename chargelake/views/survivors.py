"""Views showing which row each deduplication rule keeps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.entities import hardware
from chargelake.entities.versions import MODIFIED_COLUMN
from chargelake.operators.ranking import dedupe_by_key, first_per_key, latest_per_key
from chargelake.plans.layers import cast_by_column_name
from chargelake.sources.extracts import Extracts

_CHANGE_COLUMNS = ("id", "change_id", "status", MODIFIED_COLUMN)


def deduplicated_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one milestone row per construction, using silver's deduplication rule."""
    typed_df = cast_by_column_name(Extracts(spark, source_dir)["operational_controls"])
    return dedupe_by_key(typed_df, ["construction__c"])


def first_case_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first change feed record for each case."""
    changes = Extracts(spark, source_dir)["case_changes"].select(*_CHANGE_COLUMNS)
    return first_per_key(changes, ["id"], ["change_id"])


def latest_case_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most recently modified change feed record for each case."""
    changes = Extracts(spark, source_dir)["case_changes"].select(*_CHANGE_COLUMNS)
    return latest_per_key(changes, ["id"], MODIFIED_COLUMN, [F.desc("change_id")])


def deduplicated_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top-ranked control for each asset, including out-of-scope assets."""
    deduped_df = hardware.deduplicate_controls(
        Extracts(spark, source_dir)["technical_controls"]
    )
    return deduped_df.select(
        "asset_id", "ct_id", "origem", "numero_postos_carregamento"
    )


def post_conflict_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each candidate post's station id, the id in its asset's name, and its kept flag."""
    extracts = Extracts(spark, source_dir)
    return hardware.get_candidate_posts(extracts, hardware.controls(extracts)).select(
        "eq_id", "asset_id", "id_mobi_e__c", "name_station_id", "kept"
    )


def station_ids_per_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the devices and distinct station ids for each control."""
    devices = Extracts(spark, source_dir)["equipment"]
    return devices.groupBy("controlo_tecnico__c").agg(
        F.count("*").alias("n_devices"),
        F.count_distinct("id_mobi_e__c").alias("n_station_ids"),
    )
