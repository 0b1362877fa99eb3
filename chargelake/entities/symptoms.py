"""Symptoms from each incident's parent case, which records the original complaint."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake import rules
from chargelake.entities.cases import get_recent_incidents
from chargelake.functions.names import column_or_null
from chargelake.functions.text import classify_keywords
from chargelake.operators.joins import join_on, join_parent, lookup_label
from chargelake.sources.extracts import Extracts


def classify_symptom(symptom_name: Column) -> Column:
    """Classify a symptom name using the keyword rules."""
    return classify_keywords(symptom_name, rules.SYMPTOM_CLASSES, rules.OTHER_SYMPTOM)


def get_symptom_catalogue(source: Extracts) -> DataFrame:
    """Return an ``(id, symptom_name, macro_symptom)`` lookup, so the rules run once per symptom."""
    return source.labels("Symptom_Catalog__c").select(
        "id",
        F.col("name").alias("symptom_name"),
        classify_symptom(F.col("name")).alias("macro_symptom"),
    )


def case_links(cases: DataFrame) -> DataFrame:
    """Select the columns needed on either side of the parent symptom self-join."""
    fields = ("parentid", "symptom__c", "incident_reason__c")
    return cases.select(
        "id", *(column_or_null(cases, name).alias(name) for name in fields)
    )


def with_parent_symptoms(cases: DataFrame, source: Extracts) -> DataFrame:
    """Add the parent case's symptom, incident reason and symptom class, joining on ``parentid``.

    Parents are looked up in all of the source's cases, because a parent may be out of scope.
    """
    links = case_links(source["service_cases"])
    children = cases.withColumnRenamed("parentid", "parent_case_id")
    parents = links.selectExpr(
        "id", "symptom__c AS _symptom", "incident_reason__c AS _reason"
    )
    with_parent = join_parent(children, "parent_case_id", parents)
    classified = join_on(with_parent, get_symptom_catalogue(source), {"_symptom": "id"})
    reasons = source.labels("Incident_Catalog__c")
    return (
        lookup_label(classified, "_reason", reasons, "incident_reason_name")
        .fillna({"symptom_name": "", "macro_symptom": rules.OTHER_SYMPTOM})
        .select(
            *children.columns, "symptom_name", "incident_reason_name", "macro_symptom"
        )
    )


def build_parent_symptoms(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """The ``sintomas_eventos_pai`` table: each incident's parent with its symptom and cause."""
    source = Extracts(spark, source_dir)
    links = case_links(get_recent_incidents(source, run_date))
    return with_parent_symptoms(links.selectExpr("id AS case_id", "parentid"), source)
