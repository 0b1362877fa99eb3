"""Merge re-extracted device and plug records into the existing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.operators.joins import semi_join_keys
from chargelake.operators.merging import merge_upsert, replace_groups
from chargelake.operators.ranking import first_per_key
from chargelake.plans.layers import cast_by_column_name
from chargelake.sources.extracts import Extracts
from chargelake.sources.responses import latest_record_order, parse_typed_records
from chargelake.sources.schemas import EQUIPMENT_OBJECT, PLUG_OBJECT
from chargelake.sources.scratch import materialize
from chargelake.sources.warehouse import Warehouse

PLUG_COLUMNS = ("id", "equipment__c", "plug_id__c", "point_id__c", "power_kw__c")
PLUG_BUSINESS_KEY = ("equipment__c", "plug_id__c")
_DEVICE_COLUMNS = (
    "id",
    "id_mobi_e__c",
    "brand_and_model_name__c",
    "potencia_kw__c",
    "n_plugs__c",
    "warranty_years__c",
)


def _load_plug_records(source: Extracts) -> DataFrame:
    """Load the re-extracted plug records, materialized so that the JSON is parsed only once."""
    records = parse_typed_records(source["api_responses"], PLUG_OBJECT)
    return materialize(
        records.select("response_id", "record_no", *PLUG_COLUMNS), "plug-records"
    )


def apply_plug_corrections(target: DataFrame, records: DataFrame) -> DataFrame:
    """Replace the plugs of each device in ``records`` with those from its latest API response.

    Records with a null plug id are dropped.
    """
    latest_responses = records.groupBy("equipment__c").agg(
        F.max("response_id").alias("response_id")
    )
    latest_records = semi_join_keys(
        records, latest_responses, ["equipment__c", "response_id"]
    )
    valid_plugs = latest_records.where(F.col("plug_id__c").isNotNull()).select(
        *target.columns
    )
    return replace_groups(
        target.withColumn("corrected", F.lit(False)),
        valid_plugs.withColumn("corrected", F.lit(True)),
        ["equipment__c"],
        listed=latest_responses,
    )


def replace_device_plugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace all plugs of each re-extracted device, deleting those removed at the source."""
    source = Extracts(spark, source_dir)
    return apply_plug_corrections(
        source["plugs"].select(*PLUG_COLUMNS), _load_plug_records(source)
    )


def merge_plugs_by_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert re-extracted plugs by device and plug id, a key that may be null or duplicated."""
    warehouse = Warehouse.scratch(spark)
    source = Extracts(spark, source_dir)
    target = source["plugs"].select(*PLUG_COLUMNS)
    merged = merge_upsert(
        target, _load_plug_records(source), PLUG_BUSINESS_KEY, latest_record_order()
    )
    return warehouse.store("bronze.plugs", merged)


def upsert_records(
    warehouse: Warehouse, table: str, responses: DataFrame, object_name: str
) -> int:
    """Upsert the last delivered record per id into a table, preserving the table's schema."""
    records = parse_typed_records(responses, object_name, warehouse.read(table).schema)
    latest_records = first_per_key(
        records.dropna(subset="id"), ["id"], latest_record_order()
    )
    return warehouse.replace(table, latest_records, ["id"])


def upsert_with_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert records into the device table, tolerating added, removed and retyped fields."""
    warehouse = Warehouse.scratch(spark)
    source = Extracts(spark, source_dir)
    devices = cast_by_column_name(source["equipment"].select(*_DEVICE_COLUMNS))
    warehouse.overwrite("silver.equipment", devices)
    upsert_records(
        warehouse, "silver.equipment", source["api_responses"], EQUIPMENT_OBJECT
    )
    return warehouse.read("silver.equipment")
