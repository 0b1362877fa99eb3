"""Cast columns by name or to match a target schema. Invalid values become null."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chargelake.functions.names import column, get_existing_columns, quoted
from chargelake.functions.parsing import parse_double, read_time


def try_cast_field(field: StructField, target_type: DataType) -> Column:
    """Cast a field to the target type, returning null for values that cannot be converted."""
    if isinstance(target_type, TimestampType):
        is_boolean = isinstance(field.dataType, BooleanType)
        return F.lit(None).cast(target_type) if is_boolean else read_time(field.name)
    if isinstance(target_type, DoubleType) and isinstance(field.dataType, StringType):
        return parse_double(field.name)
    if isinstance(target_type, StructType) and isinstance(field.dataType, StringType):
        return F.from_json(column(field.name), target_type)
    return column(field.name).try_cast(target_type)


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the named columns, skipping any that are missing or already have the target type."""
    return df.withColumns(
        {
            resolved_name: try_cast_field(df.schema[resolved_name], target_type)
            for name, target_type in types.items()
            for resolved_name in get_existing_columns(df, [name])
            if df.schema[resolved_name].dataType != target_type
        }
    )


def filter_column_names(
    names: Iterable[str], patterns: Sequence[str], exclude: Sequence[str] = ()
) -> list[str]:
    """Return names whose lowercase form matches any of ``patterns`` and none of ``exclude``."""

    def matches_any(name: str, regexes: Sequence[str]) -> bool:
        return any(re.search(pattern, name.lower()) for pattern in regexes)

    return [
        name
        for name in names
        if matches_any(name, patterns) and not matches_any(name, exclude)
    ]


def exact_match_patterns(names: Iterable[str]) -> list[str]:
    """Build regex patterns that match exactly these column names, lowercased."""
    return [f"^{re.escape(name.lower())}$" for name in names]


def cast_timestamps_by_name(
    df: DataFrame, patterns: Sequence[str], exclude: Sequence[str] = ()
) -> DataFrame:
    """Cast columns with matching names to timestamp."""
    names = filter_column_names(df.columns, patterns, exclude)
    return cast_columns(df, dict.fromkeys(names, TimestampType()))


def cast_numerics_by_name(
    df: DataFrame, patterns: Sequence[str], exclude: Sequence[str] = ()
) -> DataFrame:
    """Cast columns with matching names to double."""
    names = filter_column_names(df.columns, patterns, exclude)
    return cast_columns(df, dict.fromkeys(names, DoubleType()))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add, cast, reorder and drop columns to match a schema. Names are case-insensitive."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    aligned_columns = {}
    for target in schema:
        field = source_fields.get(target.name.lower())
        if field is None:
            aligned_columns[target.name] = F.lit(None).cast(target.dataType)
        elif field.dataType.simpleString() != target.dataType.simpleString():
            aligned_columns[target.name] = try_cast_field(field, target.dataType)
    return df.withColumns(aligned_columns).selectExpr(*map(quoted, schema.names))
