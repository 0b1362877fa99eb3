"""Views showing how each load step transforms an extract for the medallion layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargelake import rules
from chargelake.entities.assets import get_assets_with_location
from chargelake.entities.versions import MODIFIED_COLUMN, latest_first_order
from chargelake.functions.times import start_of_day
from chargelake.operators.casting import (
    align_to_schema,
    cast_numerics_by_name,
    cast_timestamps_by_name,
)
from chargelake.operators.columns import (
    add_lineage,
    fill_defaults,
    nested_to_json,
    stringify_mixed,
)
from chargelake.operators.merging import merge_upsert
from chargelake.sources.extracts import Extracts
from chargelake.sources.responses import parse_typed_records
from chargelake.sources.schemas import EQUIPMENT_OBJECT, MIXED_FIELDS, PLUG_OBJECT
from chargelake.sources.warehouse import Warehouse


def stored_station_lots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each station's district and lot to a table and read it back."""
    warehouse = Warehouse.scratch(spark)
    extracts = Extracts(spark, source_dir)
    lots = get_assets_with_location(extracts).select(
        "asset_id", "district_name", "lote"
    )
    return warehouse.store("gold.station_lots", lots)


def merged_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the full change feed, showing which cases are unchanged, updated or inserted."""
    extracts = Extracts(spark, source_dir)
    target_df = extracts["service_cases"].select(
        "id", "status", "ownerid", MODIFIED_COLUMN
    )
    return merge_upsert(
        target_df, extracts["case_changes"], ["id"], latest_first_order()
    )


def mixed_fields_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert device fields with mixed JSON types to strings, as stored in bronze."""
    records = parse_typed_records(
        Extracts(spark, source_dir)["api_responses"], EQUIPMENT_OBJECT
    )
    return stringify_mixed(
        records.select("response_id", "record_no", *MIXED_FIELDS), MIXED_FIELDS
    )


def locations_as_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize each control's nested location to JSON, as stored in bronze."""
    controls = Extracts(spark, source_dir)["technical_controls"]
    return nested_to_json(controls.select("id", "localizacao__c"))


def accounts_with_lineage(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Return the accounts with lineage columns for the given run date."""
    accounts = Extracts(spark, source_dir)["accounts"]
    return add_lineage(accounts, start_of_day(run_date), rules.SOURCE_SYSTEM)


def assets_with_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the assets with timestamp columns cast according to silver's name patterns."""
    return cast_timestamps_by_name(
        Extracts(spark, source_dir)["assets"], rules.TIMESTAMP_NAME_PATTERNS
    )


def devices_with_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the flat device columns, casting measures according to silver's name patterns."""
    devices = Extracts(spark, source_dir)["equipment"].drop("location__c")
    return cast_numerics_by_name(
        devices, rules.MEASURE_NAME_PATTERNS, rules.IDENTIFIER_NAME_PATTERNS
    )


def aligned_plug_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align the re-extracted plugs to the plug extract's schema, as an upsert would."""
    extracts = Extracts(spark, source_dir)
    records = parse_typed_records(extracts["api_responses"], PLUG_OBJECT)
    return align_to_schema(records, extracts["plugs"].schema)


def cases_with_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each case's channel, priority and cost, filling defaults for dashboard filters."""
    defaults = {
        "origin": rules.DEFAULT_LABEL,
        "priority": rules.DEFAULT_LABEL,
        "custo__c": 0.0,
    }
    cases = Extracts(spark, source_dir)["service_cases"]
    return fill_defaults(cases, defaults).select("id", *defaults)
