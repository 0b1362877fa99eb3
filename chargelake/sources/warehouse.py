"""Read and write job output tables, which any tool on the same catalog can query by name.

Jobs address a table as ``layer.name``. In the catalog each layer is a database and bronze tables
have a prefix, so by default SQL sees ``bronze.sf_eventos`` and ``gold.eventos``. A name always
resolves to the current rows, with upserts applied. Each table supports one writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.functions.names import quoted
from chargelake.operators.casting import align_to_schema
from chargelake.operators.filters import keys_not_null
from chargelake.operators.merging import (
    require_unique_keys,
    dedupe_non_null_keys,
    union_batches,
)
from chargelake.operators.ranking import SortOrder
from chargelake.sources.folders import HadoopFileSystem
from chargelake.sources.scratch import materialize_with_metrics, new_scratch_path
from chargelake.sources.tables import (
    LAKEHOUSE_FORMATS,
    FileTable,
    LakehouseTable,
    create_database,
)


class MissingTableError(LookupError):
    """The table was never written, or was dropped."""


class Warehouse:
    """A collection of tables under one root directory.

    ``databases`` maps layers to database names; any other layer uses ``database_prefix`` followed
    by the layer name. File-based tables that receive upserts are written in ``n_buckets`` buckets,
    by default one per core of the session that first writes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        databases: Mapping[str, str] | None = None,
        database_prefix: str = "",
        bronze_prefix: str = "sf_",
        table_format: str = "parquet",
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders = HadoopFileSystem(spark, self.root)
        self._location = self._folders.absolute(self.root)
        self._databases = dict(databases or {})
        self._database_prefix = database_prefix
        self._bronze_prefix = bronze_prefix
        self._format = table_format
        self._n_buckets = n_buckets or spark.sparkContext.defaultParallelism

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with its own databases in the session's scratch directory."""
        prefix = f"scratch_{uuid4().hex[:12]}_"
        return cls(spark, new_scratch_path(spark, "warehouse"), database_prefix=prefix)

    def name_of(self, table: str) -> str:
        """Return the table's qualified SQL name."""
        layer, name = table.split(".")
        prefix = self._bronze_prefix if layer == "bronze" else ""
        return f"{self._database(layer)}.{quoted(prefix + name)}"

    def create_layers(self, layers: Sequence[str]) -> None:
        """Create each layer's database if it does not exist."""
        for layer in layers:
            create_database(
                self.spark, self._database(layer), f"{self._location}/{layer}"
            )

    def attach(self) -> list[str]:
        """Ensure all file-based tables are registered in the catalog, and return their names."""
        tables = [table for table in self._ever_written() if self.exists(table)]
        for table in tables:
            self.read(table)
        return tables

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        return self._table(table).exists()

    def buckets_of(self, table: str) -> int:
        """Return the bucket count of an existing table, or zero if it is not bucketed."""
        return self._table(table).stored_buckets()

    def read(self, table: str) -> DataFrame:
        """Read the table through the catalog."""
        if not self.exists(table):
            raise MissingTableError(f"{table} is not stored under {self.root}")
        return self._table(table).read()

    def read_or_empty(
        self, table: str, build_template: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the table, or if missing, return an empty DataFrame with the template's schema."""
        return (
            self._table(table).read()
            if self.exists(table)
            else build_template().limit(0)
        )

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str] = (),
        unless_empty: bool = False,
    ) -> int:
        """Overwrite the table's data and schema, and return the row count.

        ``keys`` are the merge keys that later writes will use.
        """
        return self._table(table).write(
            rows, keys, lambda _, n_rows: bool(n_rows) or not unless_empty
        )

    def store(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.overwrite(table, rows)
        return self.read(table)

    def upsert(
        self, table: str, rows: DataFrame, keys: Sequence[str], order: SortOrder = ()
    ) -> int:
        """Upsert rows by key and return the batch's row count.

        A missing table is created if the batch is not empty; for an existing table, the batch is
        aligned to its schema. A key containing a null never matches. Duplicate keys raise an error
        unless ``order`` is given, in which case the first row per key is kept.
        """

        def should_commit(batch_df: DataFrame, n_rows: int) -> bool:
            if n_rows and not order:
                require_unique_keys(batch_df, keys)
            return bool(n_rows)

        rows = dedupe_non_null_keys(rows, keys, order) if order else rows
        if not self.exists(table):
            return self._table(table).write(
                rows, _resolve_key_columns(rows, keys), should_commit
            )
        batch_df, n_rows = self._fitted(table, rows)
        if should_commit(batch_df, n_rows):
            self._merge(table, batch_df, batch_df.select(*map(quoted, keys)))
        return n_rows

    def replace(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        listed: DataFrame | None = None,
    ) -> int:
        """Replace all rows for each key in the batch, and delete keys found only in ``listed``."""
        if not self.exists(table):
            return self.overwrite(table, rows, _resolve_key_columns(rows, keys))
        batch_df, n_rows = self._fitted(table, rows)
        if n_rows or listed is not None:
            affected_df = (
                batch_df
                if listed is None
                else union_batches([batch_df, listed.select(*keys)])
            )
            self._merge(
                table, batch_df, affected_df.select(*map(quoted, keys)).distinct()
            )
        return n_rows

    def drop(self, table: str) -> None:
        """Drop the table if it exists. Its data files are retained until they are expired."""
        if self.exists(table):
            self._table(table).drop()

    def superseded(self) -> list[str]:
        """Return the version directories no new reader needs, in expiry order (oldest first)."""
        return [
            path
            for table in self._ever_written()
            for path in self._table(table).superseded()
        ]

    def _fitted(self, table: str, rows: DataFrame) -> tuple[DataFrame, int]:
        """Align a batch to the table schema, materialize it, and return it with its row count."""
        aligned_df = align_to_schema(rows, self._table(table).schema())
        batch_df, metrics = materialize_with_metrics(
            aligned_df, "batch", n_rows=F.count("*")
        )
        return batch_df, metrics["n_rows"]

    def _merge(
        self, table: str, batch_df: DataFrame, delete_keys_df: DataFrame
    ) -> None:
        keys = _resolve_key_columns(batch_df, delete_keys_df.columns)
        self._table(table).merge(
            batch_df, delete_keys_df.where(keys_not_null(keys)), keys
        )

    def _table(self, table: str) -> FileTable | LakehouseTable:
        layer, name = table.split(".")
        common_args = (
            self.spark,
            self._database(layer),
            self.name_of(table),
            self._format,
        )
        if self._format in LAKEHOUSE_FORMATS:
            return LakehouseTable(*common_args)
        return FileTable(
            *common_args,
            self._folders,
            f"{self._location}/{layer}/{name}",
            self._n_buckets,
        )

    def _database(self, layer: str) -> str:
        return quoted(self._databases.get(layer, self._database_prefix + layer))

    def _ever_written(self) -> list[str]:
        layers = (
            []
            if self._format in LAKEHOUSE_FORMATS
            else self._folders.children(self.root)
        )
        return [
            f"{layer}.{name}"
            for layer in layers
            for name in self._folders.children(f"{self.root}/{layer}")
            if "." not in layer + name
        ]


def _resolve_key_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Resolve keys to the DataFrame's column names, ignoring case. Raise if one is missing."""
    columns_by_lower_name = {name.lower(): name for name in rows.columns}
    return [
        columns_by_lower_name[key.lower()]
        for key in rows.select(*map(quoted, keys)).columns
    ]
