"""Checks on the raw extracts, before any scope filter or business rule is applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.entities.assets import get_station_accounts
from chargelake.operators.joins import join_on
from chargelake.operators.merging import find_duplicate_keys
from chargelake.operators.ranking import dedupe_by_key
from chargelake.quality.checks import missing_values, orphan_counts, stacked
from chargelake.sources.extracts import Extracts
from chargelake.sources.responses import explode_raw_records
from chargelake.sources.scratch import materialize

# Maps each foreign key to the extract it references.
FOREIGN_KEYS = {
    "service_cases.assetid": "assets",
    "technical_controls.asset__c": "assets",
    "asset_lines.ativo__c": "assets",
    "service_cases.parentid": "service_cases",
    "assets.accountid": "accounts",
    "equipment.controlo_tecnico__c": "technical_controls",
    "plugs.equipment__c": "equipment",
    "asset_lines.construction__c": "constructions",
    "operational_controls.construction__c": "constructions",
}

# Columns that look like keys but have no uniqueness constraint in the source.
CANDIDATE_KEYS = (
    "case_changes.id",
    "equipment.serial_number__c",
    "equipment.id_mobi_e__c",
    "plugs.plug_id__c",
    "accounts.nipc__c",
)

# Deduplication keys for the asset lines. The extract does not include the line number.
LINE_KEYS = {"partial": ("ativo__c", "line_no"), "none": ("line_no",)}


def preview_rows(spark: SparkSession, source_dir: str, n_rows: int = 25) -> DataFrame:
    """Return a deterministic preview: the first ``n_rows`` cases ordered by id."""
    return (
        Extracts(spark, source_dir)
        .all_fields("service_cases")
        .orderBy("id")
        .limit(n_rows)
    )


def check_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and blank values in every column of the case, asset and account extracts."""
    source = Extracts(spark, source_dir)
    tables = ("service_cases", "assets", "accounts")
    return stacked(
        {name: missing_values(source.all_fields(name)) for name in tables}, "table_name"
    )


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows with no matching parent for each foreign key between extracts."""
    source = Extracts(spark, source_dir)
    counts = {}
    for foreign_key, parent_table in FOREIGN_KEYS.items():
        child_table, key_col = foreign_key.split(".")
        counts[foreign_key] = orphan_counts(
            source[child_table], key_col, source[parent_table]
        )
    return stacked(counts, "link_name")


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the candidate key values that occur in more than one row."""
    source = Extracts(spark, source_dir)
    values_by_key = {}
    for key_name in CANDIDATE_KEYS:
        table, key_col = key_name.split(".")
        values_by_key[key_name] = source[table].select(
            F.col(key_col).alias("key_value")
        )
    return find_duplicate_keys(
        stacked(values_by_key, "key_name"), ["key_name", "key_value"]
    )


def deduplicated_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the asset lines that survive silver deduplication with missing key columns."""
    asset_lines = Extracts(spark, source_dir)["asset_lines"]
    return stacked(
        {mode: dedupe_by_key(asset_lines, keys) for mode, keys in LINE_KEYS.items()},
        "key_mode",
    )


def profile_phone_formats(companies: DataFrame) -> DataFrame:
    """Count the cleaned phone numbers by format, masking every digit as 9."""
    return companies.groupBy(
        F.regexp_replace("phone", "[0-9]", "9").alias("shape")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("empresa_id").alias("n_companies"),
        F.min("phone").alias("example_phone"),
    )


def check_phone_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the station companies' phone formats so invalid ones can be spotted in review."""
    return profile_phone_formats(get_station_accounts(Extracts(spark, source_dir)))


def profile_field_drift(responses: DataFrame) -> DataFrame:
    """Return occurrence counts, first and last seen times and JSON types per object and field."""
    fields = explode_raw_records(responses).select(
        "object_name",
        "fetched_at",
        F.posexplode_outer("fields").alias("place", "field_name", "v"),
    )
    variant_type = F.schema_of_variant("v")
    json_type = (
        F.when(F.col("type") == "VOID", None)
        .when(F.col("type").startswith("ARRAY"), "array")
        .when(F.col("type").startswith("OBJECT"), "object")
        .when(F.col("type") == "BOOLEAN", "boolean")
        .when(F.col("type") == "STRING", "string")
        .otherwise("number")
    )
    # Count each record once: at its first field, or at the null row emitted if it has no fields.
    field_stats = (
        fields.withColumn("type", variant_type)
        .groupBy("object_name", "field_name")
        .agg(
            F.count("*").alias("n_present"),
            F.count_if(F.col("type") == "VOID").alias("n_null"),
            F.array_join(F.array_sort(F.collect_set(json_type)), ",").alias("kinds"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_leading"),
        )
    )
    field_stats = materialize(field_stats, "fields")
    record_counts = field_stats.groupBy("object_name").agg(
        F.sum("n_leading").alias("n_records")
    )
    return join_on(
        field_stats.where("field_name <> 'attributes'"), record_counts, "object_name"
    ).selectExpr(
        "object_name",
        "field_name",
        "n_present",
        "n_null",
        "n_records - n_present AS n_absent",
        "kinds",
        "first_seen",
        "last_seen",
    )


def source_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report schema drift in the API responses: added, removed and mixed-type fields."""
    return profile_field_drift(Extracts(spark, source_dir)["api_responses"])
