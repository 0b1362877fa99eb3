"""Helpers for reading corpus tables and joining narrow results back to their source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.functions.names import column
from chargelake.sources.folders import HadoopFileSystem

_ROW_GROUP_BYTES = 128 << 20
_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder.

    A single file no larger than a Parquet row group would be processed by one task, so it is
    repartitioned across the available cores. Larger tables keep their scan partitioning.
    """
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    size_bytes = HadoopFileSystem(spark, folder).file_size(f"{folder}/{name}.parquet")
    if 2 * _TASK_BYTES <= size_bytes <= _ROW_GROUP_BYTES:
        return df.repartition(
            min(size_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism)
        )
    return df


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join ``key`` from ``doc_id`` and a row hash, shared only by duplicate rows.

    Joins on this key stay correct when ids are null or not unique. Its fields are nullable to match
    the schema of a materialized key; otherwise a join would add a cast and an extra shuffle.
    """
    other_columns_json = F.to_json(F.struct(*map(column, docs.drop("text").columns)))
    digest = F.xxhash64("text", F.isnull("text"), other_columns_json)
    key_schema = f"struct<doc_id: {dict(docs.dtypes)['doc_id']}, digest: long>"
    return F.struct("doc_id", digest.alias("digest")).cast(key_schema).alias("key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return docs.select(row_key(docs), F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in the body reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
