"""Globally sort and number rows without collapsing them into a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.operators.ranking import SortOrder


def export_sorted(df: DataFrame, order: SortOrder, output_dir: str) -> DataFrame:
    """Write globally sorted Parquet files and return the rows with a ``row_no`` column.

    Each file holds one range of the sort order, file names follow that order, and only the input
    columns are written. A row's number is its index in its file plus the row count of all preceding
    files, so only one count per file is collected to the driver.
    """
    df.orderBy(*order).write.option("maxRecordsPerFile", 0).parquet(output_dir)
    exported = df.sparkSession.read.schema(df.schema).parquet(output_dir)
    partition_id = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast(
        "int"
    )

    row_counts = dict(
        exported.select(partition_id.alias("part")).groupBy("part").count().collect()
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id
    )
    return exported.select(
        (offset + F.col("_metadata.row_index")).alias("row_no"), *df.columns
    )
