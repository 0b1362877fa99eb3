"""Column expressions for value lookup, selection and null handling."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from chargelake.functions.names import quoted


def map_values(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up the key in a small static mapping, returning null if it is not found."""
    lookup = F.from_json(F.lit(json.dumps(dict(mapping))), f"map<string,{value_type}>")
    return F.try_element_at(lookup, key)


def is_in_null_safe(value: Column, options: Sequence[str]) -> Column:
    """Like ``isin`` but false for null, so that its negation keeps null values."""
    return F.coalesce(value.isin(*options), F.lit(False))


def majority_vote(first: Column, second: Column, third: Column) -> Column:
    """Return the value shared by two of the three columns, otherwise the first non-null value."""
    return F.when(second == third, second).otherwise(F.coalesce(first, second, third))


def row_null_count(fields: Iterable[StructField]) -> Column:
    """Count how many of the given fields are null in each row. NaN counts as null."""
    terms = ["0"]
    for field in fields:
        col_sql = quoted(field.name)
        if isinstance(field.dataType, DoubleType | FloatType):
            col_sql = f"nanvl({col_sql}, NULL)"
        terms.append(f"int({col_sql} IS NULL)")
    return F.expr(" + ".join(terms))


def sum_or_zero(value: Column | str) -> Column:
    """Sum over a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
