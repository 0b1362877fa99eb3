"""Format-specific overwrite and merge operations for a single catalog table."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargelake.functions.names import quoted
from chargelake.operators.joins import repartition_to_buckets
from chargelake.session import overridden
from chargelake.sources.folders import HadoopFileSystem
from chargelake.sources.scratch import materialize_with_metrics

# Formats that maintain their own transaction log and support MERGE.
LAKEHOUSE_FORMATS = ("delta", "iceberg", "hudi")

# Takes the written rows and their count, and returns whether to commit them. It may also raise.
CommitPredicate = Callable[[DataFrame, int], bool]

_DEFINITION_FILE = "_table.json"
_LAYOUT = "chargelake_layout"
_VERSION_PATTERN = re.compile(r"v\d+")
# Every run rewrites whole tables, so use a high-ratio codec at its fastest level.
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"},
}
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Maximum number of buckets that one task writes concurrently. Each open file uses memory.
_MAX_OPEN_BUCKETS = 16
# Concurrent jobs may all find a table missing from the catalog, but only one may register it.
_NAME_LOCKS: dict[str, Lock] = defaultdict(Lock)


class TableNameConflictError(RuntimeError):
    """The table name is already used by an unrelated table or view in the catalog."""


@dataclass(frozen=True)
class FileTable:
    """An external table backed by plain files, such as Parquet or ORC.

    These files cannot be updated in place, and overwriting them loses the table if the job fails.
    Each write therefore creates a full snapshot in a new version directory (``v000001`` and so on)
    and points the catalog entry at it. Readers see either the old or the new snapshot, and no file
    is ever deleted.

    A committed version also stores the table definition. It is used to re-register the table in a
    session whose catalog lacks it, as happens without a metastore.
    """

    spark: SparkSession
    database: str
    name: str
    table_format: str
    folders: HadoopFileSystem
    folder: str
    n_buckets: int

    def exists(self) -> bool:
        """Return whether the table exists in storage."""
        return self._current() is not None

    def schema(self) -> StructType:
        """Return the table schema."""
        _, definition = self._current()
        return StructType.fromDDL(definition["columns"])

    def stored_buckets(self) -> int:
        """Return the bucket count of the current version, or zero if it is not bucketed."""
        _, definition = self._current()
        return definition["n_buckets"]

    def read(self) -> DataFrame:
        """Read the current version through the catalog, registering it if needed."""
        with _NAME_LOCKS[self.name]:
            self._declare(*self._current())
            self.spark.catalog.refreshTable(self.name)
            return self.spark.table(self.name)

    def write(
        self, df: DataFrame, keys: Sequence[str], should_commit: CommitPredicate
    ) -> int:
        """Overwrite the data and schema, bucketing by ``keys`` if any are given.

        With few buckets the shuffle is skipped: each task writes one file per bucket, and the next
        merge compacts those files.
        """
        n_buckets = self.n_buckets if keys else 0
        output_df = (
            repartition_to_buckets(df, keys, n_buckets)
            if n_buckets > _MAX_OPEN_BUCKETS
            else df
        )
        return self._store(output_df, keys, n_buckets, should_commit)

    def merge(
        self, df: DataFrame, delete_keys_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Write a new version that drops the rows matching ``delete_keys_df`` and adds ``df``.

        Only the batch is shuffled: each task copies one existing bucket. A table that is unbucketed
        or bucketed by other keys is rebucketed once.
        """
        _, definition = self._current()
        n_buckets = definition["n_buckets"] if definition["keys"] == list(keys) else 0
        delete_keys_df = repartition_to_buckets(delete_keys_df, keys, n_buckets).hint(
            "shuffle_hash"
        )
        unchanged_df = (
            self.read()
            .join(delete_keys_df, list(keys), "left_anti")
            .select(*map(quoted, df.columns))
        )
        if not n_buckets:
            self.write(unchanged_df.union(df), keys, _always_commit)
            return
        self._store(
            unchanged_df.union(repartition_to_buckets(df, keys, n_buckets)),
            keys,
            n_buckets,
            _always_commit,
        )

    def drop(self) -> None:
        """Write a tombstone version and remove the catalog entry. Data files are retained."""
        self.folders.write_text(
            f"{self._next_version()}/{_DEFINITION_FILE}", json.dumps(None)
        )
        if self._described():
            self.spark.sql(f"DROP TABLE {self.name}")

    def superseded(self) -> list[str]:
        """Return the version directories older than the current one, oldest first."""
        versions = self._versions()
        current = self._current()
        return versions[: versions.index(current[0]) if current else -1]

    def _store(
        self,
        df: DataFrame,
        keys: Sequence[str],
        n_buckets: int,
        should_commit: CommitPredicate,
    ) -> int:
        version_path = self._next_version()
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n_rows"))
        options = _WRITE_OPTIONS.get(self.table_format, {})
        writer = observed_df.write.format(self.table_format).options(
            path=version_path, **options
        )
        if keys:
            # Spark only writes bucketed output to a named table, so use a temporary staging table.
            self._create_database()
            staging_table = f"{self.database}.staging_{uuid4().hex}"
            # Without concurrent writers, a task sorts its rows by bucket even if it has only one.
            with overridden(
                df.sparkSession, _MAX_WRITERS_SETTING, str(_MAX_OPEN_BUCKETS + 1)
            ):
                writer.bucketBy(n_buckets, *keys).saveAsTable(staging_table)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            writer.save()
        n_rows = observation.get["n_rows"]
        if should_commit(
            self.spark.read.load(version_path, self.table_format, df.schema), n_rows
        ):
            definition = {
                "columns": df.schema.toNullable().toDDL(),
                "format": self.table_format,
                "keys": list(keys),
                "n_buckets": n_buckets,
            }
            with _NAME_LOCKS[self.name]:
                self.folders.write_text(
                    f"{version_path}/{_DEFINITION_FILE}", json.dumps(definition)
                )
                self._declare(version_path, definition)
        return n_rows

    def _declare(self, version_path: str, definition: dict) -> None:
        """Point the catalog entry at a version, atomically unless the schema or layout changed."""
        metadata = self._described()
        layout_hash = sha256(json.dumps(definition).encode()).hexdigest()
        if metadata and metadata["table_properties"][_LAYOUT] == layout_hash:
            if unquote(metadata["location"]) != unquote(self.folders.uri(version_path)):
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {_sql_string_literal(version_path)}"
                )
            return
        if metadata:
            self.spark.sql(f"DROP TABLE {self.name}")
        else:
            self._create_database()
        keys = ", ".join(map(quoted, definition["keys"]))
        bucket_clause = (
            f"CLUSTERED BY ({keys}) INTO {definition['n_buckets']} BUCKETS"
            if keys
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({definition['columns']}) USING {definition['format']}"
            f" {bucket_clause} LOCATION {_sql_string_literal(version_path)} TBLPROPERTIES ({_LAYOUT} = '{layout_hash}')"
        )

    def _described(self) -> dict | None:
        """Return the catalog metadata, if any. Raise if the name belongs to an unrelated table."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        ((metadata_json,),) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()
        metadata = json.loads(metadata_json)
        if metadata["type"] != "EXTERNAL" or _LAYOUT not in metadata.get(
            "table_properties", {}
        ):
            raise TableNameConflictError(
                f"{self.name} was not made by a warehouse and is left alone"
            )
        return metadata

    def _create_database(self) -> None:
        create_database(self.spark, self.database, self.folder.rpartition("/")[0])

    def _versions(self) -> list[str]:
        names = [
            name
            for name in self.folders.children(self.folder)
            if _VERSION_PATTERN.fullmatch(name)
        ]
        return [
            f"{self.folder}/{name}" for name in sorted(names, key=_parse_version_number)
        ]

    def _next_version(self) -> str:
        return f"{self.folder}/v{max(map(_parse_version_number, self._versions()), default=0) + 1:06d}"

    def _current(self) -> tuple[str, dict] | None:
        """Return the latest committed version's path and definition, or None if absent or dropped."""
        for version_path in reversed(self._versions()):
            if self.folders.exists(f"{version_path}/{_DEFINITION_FILE}"):
                definition = json.loads(
                    self.folders.read_text(f"{version_path}/{_DEFINITION_FILE}")
                )
                return definition and (version_path, definition)
        return None


@dataclass(frozen=True)
class LakehouseTable:
    """A table in one of the ``LAKEHOUSE_FORMATS``, which manage their own data files."""

    spark: SparkSession
    database: str
    name: str
    table_format: str

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def schema(self) -> StructType:
        """Return the table schema."""
        return self.read().schema

    def stored_buckets(self) -> int:
        """Return zero, since the table format manages the layout."""
        return 0

    def read(self) -> DataFrame:
        """Read the table."""
        return self.spark.table(self.name)

    def write(
        self, df: DataFrame, _keys: Sequence[str], should_commit: CommitPredicate
    ) -> int:
        """Overwrite the data and schema."""
        staged_df, metrics = materialize_with_metrics(
            df, "staging", n_rows=F.count("*")
        )
        if should_commit(staged_df, metrics["n_rows"]):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            staged_df.writeTo(self.name).using(self.table_format).createOrReplace()
        return metrics["n_rows"]

    def merge(
        self, df: DataFrame, delete_keys_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Delete the rows matching ``delete_keys_df`` and insert ``df`` in one transaction."""
        deletes_df = delete_keys_df.withColumn("_removes", F.lit(True))
        batch_df = df.withColumn("_removes", F.lit(False)).unionByName(deletes_df, True)
        key_conditions = (
            f"{self.name}.{key} = batch.{key}" for key in map(quoted, keys)
        )
        insert_values = {
            name: F.col(f"batch.{name}") for name in map(quoted, df.columns)
        }
        (
            batch_df.alias("batch")
            .mergeInto(
                self.name, F.expr(" AND ".join(["batch._removes", *key_conditions]))
            )
            .whenMatched()
            .delete()
            .whenNotMatched(~F.col("batch._removes"))
            .insert(insert_values)
            .merge()
        )

    def drop(self) -> None:
        """Soft-delete the table by renaming it, so that its data files are retained."""
        self.spark.sql(
            f"ALTER TABLE {self.name} RENAME TO {self.database}.dropped_{uuid4().hex}"
        )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` if it does not already exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_string_literal(location)}"
        )


def _always_commit(_rows: DataFrame, _n_rows: int) -> bool:
    return True


def _parse_version_number(path: str) -> int:
    return int(path.rpartition("v")[2])


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
