"""Land, validate and parse responses from the CRM query API.

A body looks like ``{"totalSize": 2, "records": [{...}, {...}]}``. It is *valid* if it is one
complete JSON object whose ``records`` array has ``totalSize`` entries. Anything else is a failed
extract and must not be treated as an empty one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from chargelake.operators.casting import cast_columns
from chargelake.operators.columns import add_columns_with_pushdown_barrier
from chargelake.sources.schemas import EXTRACT_SCHEMAS, MIXED_FIELDS, RECORD_SCHEMAS

VALID_VERDICTS = ("ok", "empty")

_LANDING_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses as JSON Lines partitioned by object, keeping each body as a raw string."""
    writer = responses.write.mode("append").partitionBy("object_name")
    writer.options(**_LANDING_OPTIONS).json(landing_dir)


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read responses from a landing directory, failing fast on corrupt files."""
    schema = EXTRACT_SCHEMAS["api_responses"]
    return (
        spark.read.schema(schema)
        .options(**_LANDING_OPTIONS)
        .json(landing_dir)
        .select(*schema.names)
    )


def responses_for(responses: DataFrame, object_name: str) -> DataFrame:
    """Filter responses to a single source object."""
    return responses.where(F.col("object_name") == object_name)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``verdict``, ``total_size``, ``n_records`` and the parsed ``records``.

    The verdict is ``missing`` (no body), ``malformed`` (not exactly one JSON value), ``error``
    (valid JSON, but not a query result), ``incomplete`` (count mismatch), ``empty`` or ``ok``.

    If a JSON object has duplicate keys, the last value wins. Spark only allows this through a
    session config, which this function enables as a side effect.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The JSON parser ignores trailing content after the first value. To detect it, wrap the body
    # in an array and check that the second element is the body's hash.
    body_hash = F.xxhash64("body")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(","), body_hash.cast("string"), F.lit("]")
    )
    parsed_df = add_columns_with_pushdown_barrier(
        responses, _json=F.try_parse_json(wrapped_body)
    )

    total_size = F.try_variant_get("_json", "$[0].totalSize", "variant")
    extracted_df = parsed_df.withColumns(
        {
            "_whole": F.try_variant_get("_json", "$[1]", "bigint").eqNullSafe(
                body_hash
            ),
            "_size": F.when(
                F.schema_of_variant(total_size) == "BIGINT", total_size.cast("bigint")
            ),
            "records": F.try_variant_get("_json", "$[0].records", "array<variant>"),
        }
    )
    n_records = F.array_size("records").cast("bigint")
    is_query_result = (
        F.col("_whole") & F.col("_size").isNotNull() & n_records.isNotNull()
    )
    verdict = (
        F.when(F.col("body").isNull() | (F.col("body") == ""), "missing")
        .when(~F.col("_whole"), "malformed")
        .when(~is_query_result, "error")
        .when(n_records != F.col("_size"), "incomplete")
        .when(n_records == 0, "empty")
        .otherwise("ok")
    )
    return extracted_df.select(
        *responses.columns,
        verdict.alias("verdict"),
        F.when(is_query_result, F.col("_size")).alias("total_size"),
        F.when(is_query_result, n_records).alias("n_records"),
        "records",
    )


def filter_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their ``verdict`` and body."""
    invalid_df = classify_responses(responses).where(
        ~F.col("verdict").isin(*VALID_VERDICTS)
    )
    return invalid_df.select(*responses.columns, "verdict")


def explode_raw_records(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per record, with ``record_no`` and a ``fields`` map."""
    metadata_columns = [name for name in responses.columns if name != "body"]
    valid_records = F.when(F.col("verdict") == "ok", F.col("records"))
    return (
        classify_responses(responses)
        .select(
            *metadata_columns, F.posexplode(valid_records).alias("_place", "_record")
        )
        .select(
            *metadata_columns,
            (F.col("_place") + 1).alias("record_no"),
            F.try_variant_get("_record", "$", "map<string,variant>").alias("fields"),
        )
    )


def parse_typed_records(
    responses: DataFrame, object_name: str, schema: StructType | None = None
) -> DataFrame:
    """Parse an object's records into typed columns, preceded by ``response_id`` and ``record_no``.

    ``schema`` defaults to the object's declared schema. Field names are matched
    case-insensitively. Fields outside the schema, such as ``attributes``, are dropped; missing or
    unparseable fields are null.
    """
    schema = schema or RECORD_SCHEMAS[object_name]
    object_responses = responses_for(responses, object_name)
    mixed_type_fields = [name for name in MIXED_FIELDS if name in schema.names]
    if mixed_type_fields:
        object_responses = object_responses.withColumn(
            "body", _quote_numbers(F.col("body"), mixed_type_fields)
        )
    records = explode_raw_records(object_responses).select(
        "response_id",
        "record_no",
        F.transform(F.map_keys("fields"), F.lower).alias("_names"),
        F.map_values("fields").alias("_values"),
    )
    extracted_df = records.select(
        "response_id", "record_no", *map(_extract_field, schema)
    )
    return cast_columns(extracted_df, {field.name: field.dataType for field in schema})


def latest_record_order() -> list[Column]:
    """Return the latest-first sort order: by response, then by position in its records array."""
    return [F.desc("response_id"), F.desc("record_no")]


def _extract_field(field: StructField) -> Column:
    index = F.array_position("_names", field.name.lower()).cast("int") - 1
    value = F.get("_values", index)
    if isinstance(field.dataType, VariantType):
        return F.when(~F.is_variant_null(value), value).alias(field.name)
    return value.cast("string").alias(field.name)


def _quote_numbers(body: Column, field_names: Sequence[str]) -> Column:
    """Quote numeric values of the given fields so parsing does not reformat values like ``22.0``."""
    key_pattern = "|".join(
        "".join(map(_json_char_pattern, name)) for name in field_names
    )
    key_value_pattern = rf'("(?i:{key_pattern})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])'
    return F.regexp_replace(body, key_value_pattern, '$1"$2"')


def _json_char_pattern(character: str) -> str:
    """Build a regex for a letter, digit or underscore, or its JSON Unicode escape in either case."""
    escapes = (
        rf"\\u{ord(char):04x}" for char in (character.lower(), character.upper())
    )
    return f"(?:{'|'.join((character, *escapes))})"
