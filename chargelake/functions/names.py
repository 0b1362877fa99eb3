"""Safe handling of column names that contain spaces, dots or other punctuation."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Return the name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def get_existing_columns(df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Return the candidates that exist in ``df``, ignoring case, deduplicated and in order."""
    column_lookup = {name.lower(): name for name in df.columns}
    matches = (
        column_lookup[name.lower()]
        for name in candidates
        if name.lower() in column_lookup
    )
    return list(dict.fromkeys(matches))


def has_column(df: DataFrame, name: str) -> bool:
    """Check whether ``df`` has the column, ignoring case."""
    return bool(get_existing_columns(df, [name]))


def column_or_null(df: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return the column if it exists in ``df``, otherwise a null literal of the given type."""
    return column(name) if has_column(df, name) else F.lit(None).cast(data_type)
