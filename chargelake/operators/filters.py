"""Row filters designed for predicate pushdown, so that Parquet scans can skip row groups."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chargelake.functions.names import column, get_existing_columns, has_column, quoted
from chargelake.functions.parsing import read_time
from chargelake.functions.times import start_of_day

_DAY = timedelta(days=1)
_MAX_UTC_OFFSET = timedelta(hours=100)


def in_scope(scope: Mapping[str, Sequence[str]]) -> Column:
    """Return a predicate that every column in ``scope`` has one of its allowed values."""
    predicates = (column(name).isin(*values) for name, values in scope.items())
    return reduce(and_, predicates, F.lit(True))


def keys_not_null(keys: Iterable[str]) -> Column:
    """Return a predicate that all key columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def filter_scope(df: DataFrame, scope: Mapping[str, Sequence[str]]) -> DataFrame:
    """Keep rows where every column in ``scope`` has one of its allowed values."""
    return df.where(in_scope(scope))


def filter_optional_in(
    df: DataFrame, filters: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Like ``filter_scope``, but ignore empty value lists and missing columns."""
    active_filters = {
        name: values
        for name, values in filters.items()
        if values and has_column(df, name)
    }
    return filter_scope(df, active_filters) if active_filters else df


def filter_period(
    df: DataFrame, col_name: str, period: tuple[date, date] | None
) -> DataFrame:
    """Keep rows whose timestamp falls within the inclusive UTC date range ``period``.

    Rows with unparseable timestamps are dropped. If the period is ``None`` or the column is
    missing, all rows are kept.
    """
    if period is None or not has_column(df, col_name):
        return df
    start = start_of_day(period[0])
    end = start_of_day(period[1] + _DAY)
    timestamp = read_time(col_name)
    if not _is_string_column(df, col_name):
        return df.where((timestamp >= start) & (timestamp < end))
    # width_bucket parses the string once, whereas two comparisons would parse it twice.
    bucket = F.width_bucket(
        F.unix_seconds(timestamp), F.lit(start.timestamp()), F.lit(end.timestamp()), 1
    )
    return df.where(
        _pushdown_lower_bound(col_name, start)
        & _pushdown_upper_bound(col_name, end)
        & (bucket == 1)
    )


def filter_changed_since(
    df: DataFrame, col_name: str, watermark: datetime | None
) -> DataFrame:
    """Keep rows modified at or after the watermark, or all rows if it or the column is missing."""
    if watermark is None or not has_column(df, col_name):
        return df
    is_changed = read_time(col_name) >= watermark
    return df.where(
        _pushdown_lower_bound(col_name, watermark) & is_changed
        if _is_string_column(df, col_name)
        else is_changed
    )


def _is_string_column(df: DataFrame, col_name: str) -> bool:
    return isinstance(
        df.schema[get_existing_columns(df, [col_name])[0]].dataType, StringType
    )


def _pushdown_lower_bound(col_name: str, timestamp: datetime) -> Column:
    """Return a raw-string bound that is pushed down to the scan, padded for any UTC offset."""
    return (
        column(col_name)
        >= (timestamp.astimezone(timezone.utc) - _MAX_UTC_OFFSET).date().isoformat()
    )


def _pushdown_upper_bound(col_name: str, timestamp: datetime) -> Column:
    padded_end = timestamp.astimezone(timezone.utc) + _MAX_UTC_OFFSET
    return column(col_name) < (padded_end + _DAY).date().isoformat()
