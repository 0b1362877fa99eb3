"""Read-only audits of warehouse tables."""

import logging
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from chargelake import rules
from chargelake.functions.names import column, has_column
from chargelake.functions.times import start_of_day
from chargelake.operators.casting import try_cast_field
from chargelake.operators.columns import drop_lineage
from chargelake.plans.layers import LAYERS, to_bronze, cast_by_column_name
from chargelake.quality.checks import per_column, stacked
from chargelake.session import run_concurrently
from chargelake.sources.extracts import Extracts
from chargelake.sources.warehouse import MissingTableError, Warehouse

log = logging.getLogger(__name__)

_AUDITED_EXTRACTS = (
    "assets",
    "service_cases",
    "technical_controls",
    "equipment",
    "plugs",
)


def count_stored_rows(
    warehouse: Warehouse,
    tables: Collection[str],
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``n_rows`` per layer and table, plus distinct counts given as ``{alias: column}``.

    Each table is counted in a separate job, so a missing or unreadable table gets null counts
    without affecting the others.
    """
    distinct = distinct or {}

    def count_table(layer: str, name: str) -> dict[str, object]:
        base_row = {"layer": layer, "table_name": name}
        try:
            df = warehouse.read(f"{layer}.{name}")
            distinct_counts = (
                F.count_distinct(col_name).alias(alias)
                for alias, col_name in distinct.items()
                if has_column(df, col_name)
            )
            return (
                base_row
                | df.agg(F.count("*").alias("n_rows"), *distinct_counts)
                .first()
                .asDict()
            )
        except (MissingTableError, PySparkException, Py4JJavaError) as error:
            log.warning("%s.%s cannot be counted: %s", layer, name, error)
            return base_row

    jobs = [partial(count_table, layer, name) for layer in LAYERS for name in tables]
    schema = pa.schema(
        {"layer": pa.string(), "table_name": pa.string()}
        | dict.fromkeys(["n_rows", *distinct], pa.int64())
    )
    counts = pa.Table.from_pylist(run_concurrently(warehouse.spark, jobs), schema)
    return warehouse.spark.createDataFrame(counts)


def audit_layers(warehouse: Warehouse, tables: Collection[str]) -> DataFrame:
    """Report existence, row count and rows lost since the previous layer, per layer and table."""
    layer_position = F.array_position(F.lit(list(LAYERS)), F.col("layer"))
    previous_count = F.lag("n_rows").over(
        Window.partitionBy("table_name").orderBy(layer_position)
    )
    existing_tables = filter(
        warehouse.exists, (f"{layer}.{name}" for layer in LAYERS for name in tables)
    )
    is_present = F.concat_ws(".", "layer", "table_name").isin(list(existing_tables))
    return count_stored_rows(warehouse, tables).select(
        "layer",
        "table_name",
        is_present.alias("present"),
        "n_rows",
        (previous_count - F.col("n_rows")).alias("n_lost"),
    )


def audit_cast_losses(bronze_df: DataFrame) -> DataFrame:
    """Report each column's bronze and silver types, non-null count and values nulled by casting."""
    df = drop_lineage(bronze_df)
    silver_schema = cast_by_column_name(df).schema

    def build_metrics(field: StructField) -> dict[str, Column]:
        target_type = silver_schema[field.name].dataType
        n_values = F.count(column(field.name))
        n_castable = (
            n_values
            if target_type == field.dataType
            else F.count(try_cast_field(field, target_type))
        )
        return {
            "column_no": F.lit(silver_schema.names.index(field.name) + 1),
            "bronze_type": F.lit(field.dataType.simpleString()),
            "silver_type": F.lit(target_type.simpleString()),
            "n_values": n_values,
            "n_lost": n_values - n_castable,
        }

    return per_column(df, build_metrics)


def audit_table_schemas(
    spark: SparkSession, source_dir: str, run_date: date = rules.REPORTING_DATE
) -> DataFrame:
    """Load the wide extracts into bronze, and report how silver's casts would affect each column."""
    warehouse = Warehouse.scratch(spark)
    source = Extracts(spark, source_dir)

    def audit_extract(name: str) -> DataFrame:
        warehouse.overwrite(
            f"bronze.{name}", to_bronze(source.all_fields(name), start_of_day(run_date))
        )
        return audit_cast_losses(warehouse.read(f"bronze.{name}"))

    audits = run_concurrently(
        spark, [partial(audit_extract, name) for name in _AUDITED_EXTRACTS]
    )
    return stacked(dict(zip(_AUDITED_EXTRACTS, audits)), "table_name")
