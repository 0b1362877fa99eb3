"""Helpers for building small DataFrames and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargelake.sources.schemas import EXTRACT_SCHEMAS, INCREMENTAL_FILES


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample directory under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp that has no offset as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def frame(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps normalized to UTC."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    return sort_rows(rows)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in a deterministic order that tolerates floating-point rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, repr(value))
            for value in row
            if not isinstance(value, float)
        ]
        return exact_key, [round(value, 5) for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    actual_rows = collect_sorted_rows(actual)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet extracts in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in (*EXTRACT_SCHEMAS, *INCREMENTAL_FILES.values()):
            path = Path(source_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual: DataFrame, query: str, source_dir: str) -> None:
    """Assert that the columns and rows match a DuckDB query's result, which must be non-empty."""
    expected = run_sql(query, source_dir)
    assert expected.num_rows, "the extracts do not exercise this statement"
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column and nested field names of each shuffle in the physical plan."""
    shuffled_columns = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffled_columns.append(
                set(re.findall(r"(\w+):", node.schema().catalogString()))
            )
    return shuffled_columns


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return value


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return type(a) is type(b) and a == b
