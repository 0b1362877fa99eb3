"""Case validity periods (SCD Type 2) and status transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.entities.versions import MODIFIED_COLUMN, get_case_versions
from chargelake.functions.parsing import read_time
from chargelake.functions.times import hours_between
from chargelake.operators.joins import anti_join_keys, semi_join_keys
from chargelake.operators.merging import union_batches
from chargelake.operators.ordered import OrderedGroups
from chargelake.sources.extracts import Extracts
from chargelake.sources.warehouse import Warehouse


def _get_changed_ids(source: Extracts) -> DataFrame:
    return source["case_changes"].select("id").distinct()


def _get_changed_case_versions(source: Extracts) -> DataFrame:
    """Return all versions of the cases that appear in the change feed."""
    changed_cases_df = semi_join_keys(
        source["service_cases"], _get_changed_ids(source), "id"
    )
    return get_case_versions(source.with_cases(changed_cases_df))


def _find_change_points(
    versions_df: DataFrame, tracked_cols: Sequence[str]
) -> OrderedGroups:
    """Return the versions where a tracked column changed, each with the ``next`` such version.

    If several versions share a timestamp, only the last one ingested is kept.
    """
    parsed_df = versions_df.select(
        "id", read_time(MODIFIED_COLUMN).alias("at"), "change_id", *tracked_cols
    )
    return (
        OrderedGroups.balanced(parsed_df, ["id"], ["at", "change_id"])
        .following("later", "at")
        .where(F.col("at").isNotNull() & ~F.col("later.at").eqNullSafe(F.col("at")))
        .previous("earlier", *tracked_cols)
        .where(~F.col("earlier").eqNullSafe(F.struct(*tracked_cols)))
        .following("next", "at", *tracked_cols)
    )


def build_validity_periods(
    versions_df: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one versioned row per period in which a case's tracked columns were unchanged."""
    return (
        _find_change_points(versions_df, tracked_cols)
        .running_sum("version_no", F.lit(1))
        .rows.selectExpr(
            "id",
            "int(version_no) AS version_no",
            *tracked_cols,
            "at AS valid_from",
            "next.at AS valid_to",
        )
    )


def build_case_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each case's status and owner.

    Most cases never appear in the change feed; they have a single period and skip the sort.
    """
    warehouse = Warehouse.scratch(spark)
    source = Extracts(spark, source_dir)
    tracked_cols = ["status", "ownerid"]
    unchanged_df = anti_join_keys(
        source["service_cases"], _get_changed_ids(source), "id"
    ).select(
        "id",
        F.lit(1).alias("version_no"),
        *tracked_cols,
        read_time(MODIFIED_COLUMN).alias("valid_from"),
    )
    history_df = union_batches(
        [
            build_validity_periods(_get_changed_case_versions(source), tracked_cols),
            unchanged_df.dropna(subset="valid_from"),
        ]
    )
    return warehouse.store("silver.case_history", history_df)


def aggregate_transitions(versions_df: DataFrame) -> DataFrame:
    """Aggregate transition counts and hours spent in the previous status, per status pair."""
    transitions_df = (
        _find_change_points(versions_df, ["status"])
        .rows.where(F.col("next").isNotNull())
        .select(
            "id",
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
            hours_between("at", "next.at").alias("hours"),
        )
    )
    return transitions_df.groupBy("from_status", "to_status").agg(
        F.count("*").alias("n_transitions"),
        F.count_distinct("id").alias("n_cases"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )


def build_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the frequency and timing of case status transitions, including reopenings."""
    return aggregate_transitions(
        _get_changed_case_versions(Extracts(spark, source_dir))
    )
