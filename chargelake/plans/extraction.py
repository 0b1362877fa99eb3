"""Convert query API responses into the extracts that all other jobs read."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chargelake.operators.joins import join_on
from chargelake.operators.merging import union_batches
from chargelake.operators.ranking import first_per_key
from chargelake.session import run_concurrently
from chargelake.sources.extracts import Extracts
from chargelake.sources.responses import (
    VALID_VERDICTS,
    classify_responses,
    latest_record_order,
    explode_raw_records,
    responses_for,
    parse_typed_records,
)
from chargelake.sources.schemas import EXTRACT_OBJECTS, EXTRACT_SCHEMAS, LABEL_OBJECTS

LabelFields = Mapping[str, tuple[str, str]]


def _infer_extract_schema(responses: DataFrame, name: str) -> StructType:
    """Return the expected fields found in any record, or the full schema if none are found."""
    expected_schema = EXTRACT_SCHEMAS[name]
    records = explode_raw_records(responses_for(responses, EXTRACT_OBJECTS[name]))
    fields = records.select(
        F.explode(F.transform(F.map_keys("fields"), F.lower)).alias("field")
    )
    known_fields = fields.where(F.col("field").isin(expected_schema.names))
    seen = {row.field for row in known_fields.distinct().collect()}
    return StructType(
        [field for field in expected_schema if field.name in seen or not seen]
    )


def extract_of(responses: DataFrame, name: str) -> DataFrame:
    """Build an extract from the valid responses, keeping the last delivered record per id.

    Links and milestones have no id, so they are deduplicated by response body instead. This only
    drops the records of a retry that repeats an earlier body.
    """
    schema = _infer_extract_schema(responses, name)
    object_name = EXTRACT_OBJECTS[name]
    if "id" in schema.names:
        records = parse_typed_records(responses, object_name, schema).dropna(
            subset="id"
        )
        records = first_per_key(records, ["id"], latest_record_order())
    else:
        grouped_by_body = responses.groupBy("object_name", "body")
        unique_responses = grouped_by_body.agg(
            F.min("response_id").alias("response_id")
        )
        records = parse_typed_records(unique_responses, object_name, schema)
    return records.drop("response_id", "record_no")


def labels_of(responses: DataFrame, label_fields: LabelFields) -> DataFrame:
    """Union the id-to-name lookup objects, reading ``Id`` and ``Name`` unless overridden.

    Each id takes its names from the latest response that lists it, so a rename drops the old name.
    """

    def get_latest_labels(object_name: str) -> DataFrame:
        key, name = label_fields.get(object_name, ("id", "name"))
        schema = StructType([StructField(field, StringType()) for field in (key, name)])
        records = parse_typed_records(responses, object_name, schema)
        latest = records.groupBy(key).agg(F.max("response_id").alias("response_id"))
        current = join_on(
            records, latest, [key, "response_id"], "left_semi", nulls_match=True
        )
        return current.select(key, F.lit(object_name), name).toDF(
            "id", "object_name", "name"
        )

    return union_batches(map(get_latest_labels, LABEL_OBJECTS))


def write_extracts(
    responses: DataFrame, source_dir: str, label_fields: LabelFields | None = None
) -> list[str]:
    """Write an extract for each object with a valid response, and return the extract names.

    An object without a valid response gets no extract, so downstream jobs fail instead of
    treating it as empty.
    """
    known_df = responses.where(
        F.col("object_name").isin(*EXTRACT_OBJECTS.values(), *LABEL_OBJECTS)
    )
    valid_df = classify_responses(known_df).where(
        F.col("verdict").isin(*VALID_VERDICTS)
    )
    valid_objects = {
        row.object_name for row in valid_df.select("object_name").distinct().collect()
    }
    builders = {
        name: partial(extract_of, responses, name)
        for name, object_name in EXTRACT_OBJECTS.items()
        if object_name in valid_objects
    }
    if valid_objects.intersection(LABEL_OBJECTS):
        builders["crm_labels"] = partial(labels_of, responses, label_fields or {})

    def write_extract(name: str) -> None:
        builders[name]().write.parquet(f"{source_dir}/{name}.parquet")

    run_concurrently(
        responses.sparkSession, [partial(write_extract, name) for name in builders]
    )
    return list(builders)


def plugs_from_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the plug extract from the landed responses, limited to the fields they contain."""
    return extract_of(Extracts(spark, source_dir)["api_responses"], "plugs")
