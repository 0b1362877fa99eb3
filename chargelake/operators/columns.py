"""Projections that handle missing columns, nested columns and invalid column names."""

import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from chargelake.functions.names import (
    column,
    get_existing_columns,
    has_column,
    column_or_null,
    quoted,
)
from chargelake.functions.text import nullify_null_strings

INGESTION_TIMESTAMP_COLUMN = "_ingestion_timestamp"
SOURCE_SYSTEM_COLUMN = "_source_system"
POSITION_SCHEMA = "struct<latitude:double,longitude:double>"

# Characters that table formats reject in column names.
_INVALID_NAME_CHARS = re.compile(r"[ \t\n,;{}()=&]")


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order, skipping missing and duplicate names."""
    return df.selectExpr(*map(quoted, get_existing_columns(df, names)))


def rename_existing(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply renames sequentially, so they can chain. Missing columns are ignored."""
    return df.withColumnsRenamed(dict(renames))


def alias_keys(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Prepend copies of columns under conformed names, given as ``{alias: column}``."""
    alias_exprs = (
        f"{quoted(name)} AS {quoted(alias)}" for alias, name in aliases.items()
    )
    return df.selectExpr(*alias_exprs, "*")


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a default per column, creating any missing columns."""
    return df.withColumns(
        {
            name: (
                F.coalesce(column(name), F.lit(value))
                if has_column(df, name)
                else F.lit(value)
            )
            for name, value in defaults.items()
        }
    )


def add_columns_with_pushdown_barrier(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not re-evaluate them.

    Spark pushes a filter below a projection by inlining the expression, so a parse would run
    once per predicate. It does not push a filter below the generator that produces its input.
    """
    row = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    return df.select("*", F.inline(F.array(row)))


def sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Return column names that are valid for storage and case-insensitively unique."""
    used_names: dict[str, str] = {}
    for name in names:
        base_name = _INVALID_NAME_CHARS.sub("_", name).strip("_") or "column"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(1))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns so that every name is valid for storage."""
    names = sanitize_column_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def stringify_mixed(df: DataFrame, mixed_columns: Iterable[str]) -> DataFrame:
    """Cast mixed-type columns to string, preserving nulls."""
    return df.withColumns(
        {
            name: nullify_null_strings(column(name).cast("string"))
            for name in get_existing_columns(df, mixed_columns)
        }
    )


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialise struct, map, array and variant columns to JSON strings, keeping null fields."""
    return df.withColumns(
        {
            field.name: F.to_json(column(field.name), {"ignoreNullFields": "false"})
            for field in df.schema
            if isinstance(
                field.dataType, StructType | MapType | ArrayType | VariantType
            )
        }
    )


def add_lineage(df: DataFrame, ingested_at: datetime, source_system: str) -> DataFrame:
    """Add the ingestion timestamp and source system columns."""
    return df.withColumns(
        {
            INGESTION_TIMESTAMP_COLUMN: F.lit(ingested_at),
            SOURCE_SYSTEM_COLUMN: F.lit(source_system),
        }
    )


def drop_lineage(df: DataFrame, keep_ingestion_time: bool = False) -> DataFrame:
    """Drop the columns added by ``add_lineage``."""
    return (
        df.drop(SOURCE_SYSTEM_COLUMN)
        if keep_ingestion_time
        else df.drop(SOURCE_SYSTEM_COLUMN, INGESTION_TIMESTAMP_COLUMN)
    )


def flatten_struct(
    df: DataFrame, col_name: str, schema: str = POSITION_SCHEMA
) -> DataFrame:
    """Replace a struct column with its fields, using ``schema`` if it is JSON text or missing."""
    struct_df = _with_struct_column(df, col_name, col_name, schema)
    return struct_df.select("*", f"{quoted(col_name)}.*").drop(col_name)


def coalesce_coordinates(
    df: DataFrame, latitude_col: str, longitude_col: str, position_col: str
) -> DataFrame:
    """Add ``latitude`` and ``longitude``, each from its flat column or else the position struct."""
    coordinates = {
        axis: F.coalesce(
            column_or_null(df, flat_col, "double"), F.col(f"_position.{axis}")
        )
        for axis, flat_col in (("latitude", latitude_col), ("longitude", longitude_col))
    }
    return (
        _with_struct_column(df, position_col, "_position", POSITION_SCHEMA)
        .withColumns(coordinates)
        .drop("_position")
    )


def _with_struct_column(
    df: DataFrame, input_col: str, output_col: str, schema: str
) -> DataFrame:
    value = column_or_null(df, input_col, schema)
    if any(
        isinstance(df.schema[name].dataType, StringType)
        for name in get_existing_columns(df, [input_col])
    ):
        value = F.from_json(value, schema)
    return df.withColumn(output_col, value)
