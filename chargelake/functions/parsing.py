"""Strict parsers for the timestamps and numbers that the CRM delivers as strings.

Spark's built-in casts are far more lenient (``2024``, ``1d``, ``NaN``) and would turn typos into
plausible values. Malformed input returns null and never fails a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.names import has_column, quoted

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d(?:T\d\d:\d\d:\d\d\.\d{3}[+-]\d\d[0-5]\d)?\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def read_time(name: str) -> Column:
    """Parse the named column as a timestamp.

    Strings must be formatted like ``2024-03-09T14:05:00.000+0100`` or ``2024-03-09`` (midnight
    UTC). Already typed columns pass through, so the same code reads raw extracts and gold tables.
    """
    col_sql = quoted(name)
    text = f"string({col_sql})"
    # Spark only parses UTC offsets of up to 18 hours; larger ones are subtracted manually.
    hours = f"int(substr({text}, 24, 3))"
    minutes = f"int(substr({text}, 24)) % 100"
    return F.expr(f"""CASE
            WHEN typeof({col_sql}) = 'timestamp' THEN try_cast({col_sql} AS timestamp)
            WHEN typeof({col_sql}) = 'timestamp_ntz' THEN try_cast({text} || 'Z' AS timestamp)
            WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN if(
                octet_length({text}) = 10,
                timestamp_seconds(unix_date(try_cast({text} AS date)) * 86400L),
                coalesce(
                    try_cast({text} AS timestamp),
                    timestamp_micros(
                        unix_micros(try_cast(left({text}, 23) || 'Z' AS timestamp))
                        - ({hours} * 60 + {minutes}) * 60000000L
                    )
                )
            )
        END""")


def parse_optional_timestamp(df: DataFrame, name: str) -> Column:
    """Parse the column with ``read_time``, or return a null timestamp if it is missing."""
    return read_time(name) if has_column(df, name) else F.lit(None).cast("timestamp")


def parse_double(name: str) -> Column:
    """Parse the named column as a double; values such as ``7,4`` and ``22 kW`` become null."""
    text = f"string({quoted(name)})"
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({text} AS double) END"
    )
