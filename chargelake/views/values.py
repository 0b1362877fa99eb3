"""Views showing derived columns alongside their source columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.assets import map_district_to_lot, extract_station_id
from chargelake.entities.hardware import get_charging_posts, with_public_plug_id
from chargelake.entities.ownership import (
    get_incidents_with_task_owner,
    get_orders_for_ownership,
)
from chargelake.entities.symptoms import classify_symptom
from chargelake.functions.parsing import read_time
from chargelake.functions.text import clean_phone, normalize_place
from chargelake.functions.times import days_assigned
from chargelake.functions.values import row_null_count
from chargelake.operators.columns import flatten_struct
from chargelake.sources.extracts import Extracts


def company_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's raw and normalized district."""
    district = normalize_place(F.col("distrito__c")).alias("district")
    return Extracts(spark, source_dir)["accounts"].select("id", "distrito__c", district)


def district_lot_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lot and account count for each normalized account district."""
    districts = company_districts(spark, source_dir).groupBy("district")
    return districts.agg(
        map_district_to_lot(F.col("district")).alias("lote"),
        F.count("*").alias("n_accounts"),
    )


def problem_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each case's full problem description using the symptom rules."""
    problem_class = classify_symptom(F.col("descricao_do_problema__c")).alias(
        "problem_class"
    )
    return Extracts(spark, source_dir)["service_cases"].select("id", problem_class)


def cleaned_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's raw and cleaned phone number."""
    cleaned_phone = clean_phone(F.col("phone")).alias("cleaned_phone")
    return Extracts(spark, source_dir)["accounts"].select("id", "phone", cleaned_phone)


def station_ids_in_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the public station id from each asset's name, if present."""
    station_id = extract_station_id(F.col("name")).alias("station_id")
    return Extracts(spark, source_dir)["assets"].select("id", "name", station_id)


def public_plug_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each plug's public id, reconciled from its three source variants."""
    return with_public_plug_id(Extracts(spark, source_dir)["plugs"]).select(
        "id", "tomada"
    )


def control_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten each control's location struct into two columns."""
    controls = Extracts(spark, source_dir)["technical_controls"]
    return flatten_struct(
        controls.select("id", "asset__c", "localizacao__c"), "localizacao__c"
    )


def post_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each charging post's flat coordinates, falling back to the nested ones."""
    return get_charging_posts(Extracts(spark, source_dir)).select(
        "eq_id", "latitude", "longitude"
    )


def control_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the null fields in each control."""
    controls = Extracts(spark, source_dir)["technical_controls"]
    return controls.select("id", row_null_count(controls.schema).alias("n_nulls"))


def case_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each case's raw and parsed creation and closing timestamps."""
    return Extracts(spark, source_dir)["service_cases"].select(
        "id",
        "createddate",
        read_time("createddate").alias("created_at"),
        "closeddate",
        read_time("closeddate").alias("closed_at"),
    )


def get_case_ages(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Return the calendar days from each case's creation to its closing, or to the run date."""
    age = days_assigned(
        read_time("createddate"), read_time("closeddate"), run_date
    ).alias("age_days")
    return Extracts(spark, source_dir)["service_cases"].select("id", age)


def get_responsible_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each work order's responsible party, with its status and both candidate names."""
    return get_orders_for_ownership(Extracts(spark, source_dir)).select(
        "case_id", "status", "po_owner", "technical_contact_pse_name", "pse_o_m"
    )


def get_incident_holders(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Return each incident's task owner, with its status and both candidate names."""
    return get_incidents_with_task_owner(Extracts(spark, source_dir), run_date).select(
        "case_id",
        "status",
        "case_owner",
        "pse_o_m",
        "task_owner",
        "task_owner_attribution_date",
    )
