"""Incident outcome predictions from features available at creation time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.cases import (
    hours_to_close,
    get_recent_incidents,
    with_case_timestamps,
    get_work_order_cases,
)
from chargelake.learning.regression import predict_numeric, predict_probability
from chargelake.learning.splits import hold_out_last_year
from chargelake.operators.joins import join_on
from chargelake.sources.extracts import Extracts

_CREATION_TIME_FEATURES = ("priority", "origin", "type", "symptom__c")


def predict_resolution_hours(incidents_df: DataFrame, run_date: date) -> DataFrame:
    """Return actual and predicted resolution hours for incidents created in the last year.

    Resolution times are heavy-tailed, so the label is log-transformed. The model is trained only
    on incidents that closed before the holdout year began.
    """
    feature_cols = [*_CREATION_TIME_FEATURES, "external_service_provider__c"]
    features_df = with_case_timestamps(incidents_df).select(
        "case_id",
        "created",
        "closed",
        *feature_cols,
        hours_to_close().alias("actual_hours")
    )
    closed_before_cutoff_df, _ = hold_out_last_year(features_df, "closed", run_date)
    _, test_df = hold_out_last_year(features_df, "created", run_date)
    labelled_df = closed_before_cutoff_df.dropna(subset="actual_hours")
    train_df = labelled_df.withColumn("log_hours", F.log1p("actual_hours"))
    return predict_numeric(
        train_df, test_df, feature_cols, "log_hours", "estimate"
    ).selectExpr(
        "case_id", "actual_hours", "expm1(greatest(estimate, 0D)) AS predicted_hours"
    )


def learn_resolution_hours(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Predict how long a new incident will take to close."""
    return predict_resolution_hours(
        get_recent_incidents(Extracts(spark, source_dir), run_date), run_date
    )


def predict_dispatch_probability(
    incidents_df: DataFrame, work_orders_df: DataFrame, run_date: date
) -> DataFrame:
    """Return the work order label and predicted probability for the last year's incidents."""
    dispatched_df = (
        work_orders_df.select("parentid")
        .distinct()
        .withColumn("dispatched", F.lit(True))
    )
    features_df = incidents_df.select(
        "case_id", "createddate", *_CREATION_TIME_FEATURES
    )
    labelled_df = join_on(features_df, dispatched_df, {"case_id": "parentid"}).fillna(
        {"dispatched": False}
    )
    train_df, test_df = hold_out_last_year(labelled_df, "createddate", run_date)
    return predict_probability(
        train_df, test_df, _CREATION_TIME_FEATURES, "dispatched", "probability"
    ).select("case_id", "dispatched", "probability")


def learn_dispatch_need(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Predict whether a new incident will need a work order."""
    source = Extracts(spark, source_dir)
    return predict_dispatch_probability(
        get_recent_incidents(source, run_date), get_work_order_cases(source), run_date
    )
