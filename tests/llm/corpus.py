"""Small test corpora and reference implementations of shared steps. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, collect_sorted_rows

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "rank",
    "node",
    "root",
    "bin",
    "size",
    "shard",
    "score",
    "digest",
    "pos",
    "col",
    "spans",
    "host",
    "verdict",
    "component_id",
    "n_words",
    "votes",
    "salt",
    "payload",
    "content",
    "toxic",
    "tail",
    "odd.name",
)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of ``n_words`` random synthetic words."""
    syllables = ["ba", "de", "fi", "go", "ku", "lé", "mo", "ña", "or", "pu", "ra", "sü"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns that operators must ignore without failing on name collisions."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows plus conflicting columns."""
    return with_conflicting_columns(frame(spark, TEXT_SCHEMA, rows)).repartition(3)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as sorted rows."""
    return collect_sorted_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def assert_matches_table_query(
    actual: DataFrame, query: str, data_dir: str, table: str
) -> None:
    """Assert that ``actual`` has the same columns and rows as a DuckDB query over one table."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = connection.sql(query).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_component_min_ids(
    ids: Sequence[Hashable], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the smallest non-null id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            for row in smaller:
                components[row] = larger
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
