"""Ingest landed query responses and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.functions.parsing import read_time
from chargelake.operators.columns import flatten_struct, nested_to_json
from chargelake.session import run_concurrently
from chargelake.sources.extracts import Extracts
from chargelake.sources.responses import (
    classify_responses,
    land_responses,
    read_landed_responses,
    responses_for,
    parse_typed_records,
    filter_invalid_responses,
)
from chargelake.sources.schemas import EQUIPMENT_OBJECT
from chargelake.sources.scratch import new_scratch_path
from chargelake.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine.responses"


class InvalidResponseError(RuntimeError):
    """Raised in strict mode when a response failed, was truncated or is missing records."""


def quarantine_unsound(
    warehouse: Warehouse, responses: DataFrame, strict: bool = False
) -> int:
    """Quarantine invalid responses with their verdict and body, and return their count.

    In strict mode, raise ``InvalidResponseError`` after the write if there are any.
    """
    n_invalid = warehouse.replace(
        QUARANTINE_TABLE, filter_invalid_responses(responses), ["response_id"]
    )
    if strict and n_invalid:
        raise InvalidResponseError(
            f"{n_invalid} unsound responses; see {QUARANTINE_TABLE}"
        )
    return n_invalid


def ingest_records(
    warehouse: Warehouse,
    landing_dir: str,
    object_name: str,
    table: str,
    strict: bool = False,
) -> None:
    """Overwrite a table with the records of an object's valid responses in a landing directory."""
    responses = responses_for(
        read_landed_responses(warehouse.spark, landing_dir), object_name
    )

    def quarantine_invalid() -> int:
        return quarantine_unsound(warehouse, responses, strict)

    def write_records() -> int:
        return warehouse.overwrite(
            table, nested_to_json(parse_typed_records(responses, object_name))
        )

    if strict:
        quarantine_invalid()
        write_records()
    else:
        run_concurrently(warehouse.spark, [quarantine_invalid, write_records])


def scan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the equipment responses as JSON files, and return their records as a typed table."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = new_scratch_path(spark, "landing")
    responses = Extracts(spark, source_dir)["api_responses"]
    land_responses(responses_for(responses, EQUIPMENT_OBJECT), landing_dir)
    ingest_records(warehouse, landing_dir, EQUIPMENT_OBJECT, "landed.equipment")
    return flatten_struct(warehouse.read("landed.equipment"), "location__c").select(
        "response_id",
        "record_no",
        "id",
        "controlo_tecnico__c",
        "equipment_type__c",
        "id_mobi_e__c",
        "n_plugs__c",
        "warranty_years__c",
        "latitude",
        "longitude",
        read_time("lastmodifieddate").alias("lastmodifieddate"),
    )


def validate_responses(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid responses, and return the validation verdict for every response."""
    responses = Extracts(spark, source_dir)["api_responses"]
    quarantine_unsound(Warehouse.scratch(spark), responses, strict)
    return classify_responses(responses).select(
        "response_id", "object_name", "verdict", "total_size", "n_records"
    )


def scan_costly_or_urgent_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all fields of the non-closed cases that cost over 100 or are urgent."""
    is_costly_or_urgent = (F.col("custo__c") > 100) | (F.col("priority") == "Urgente")
    condition = (F.col("status") != "FECHADO") & is_costly_or_urgent
    return Extracts(spark, source_dir).all_fields("service_cases", condition)
