"""Reader for the directory of raw CRM extracts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargelake.operators.casting import align_to_schema
from chargelake.operators.joins import dedupe_labels
from chargelake.sources.schemas import EXTRACT_SCHEMAS


class Extracts:
    """Lazily loads one ``<name>.parquet`` file or directory per source object.

    A missing or corrupt extract raises an error and is never treated as empty. ``frames``
    overrides extracts by name, which lets jobs run on a change set or on another format.
    ``files`` maps extract names to file names where the two differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        frames: Mapping[str, DataFrame] | None = None,
        files: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})
        self._files = dict(files or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return an extract aligned to its declared schema, omitting fields the source lacks."""
        if name in self._frames:
            return self._frames[name]
        if name not in self._opened:
            raw_df = self.all_fields(name)
            declared_fields = {field.name: field for field in EXTRACT_SCHEMAS[name]}
            present_fields = [
                declared_fields[c]
                for c in map(str.lower, raw_df.columns)
                if c in declared_fields
            ]
            # Use setdefault so threads that load an extract concurrently share one file listing.
            self._opened.setdefault(
                name, align_to_schema(raw_df, StructType(present_fields))
            )
        return self._opened[name]

    def all_fields(self, name: str, condition: Column | str | None = None) -> DataFrame:
        """Read all columns of an extract, filtered by ``condition`` unless it is None or blank."""
        df = self.spark.read.parquet(
            f"{self.folder}/{self._files.get(name, name)}.parquet"
        )
        if condition is None or (isinstance(condition, str) and not condition.strip()):
            return df
        return df.where(condition)

    def label_rows(self, object_name: str) -> DataFrame:
        """Return the raw ``(id, name)`` rows of a lookup object, without deduplication."""
        return (
            self["crm_labels"]
            .where(F.col("object_name") == object_name)
            .select("id", "name")
        )

    def labels(self, object_name: str) -> DataFrame:
        """Return a deduplicated ``(id, name)`` lookup of the object's ids that have a name."""
        return dedupe_labels(self.label_rows(object_name))

    def with_cases(self, cases: DataFrame) -> "Extracts":
        """Return a copy with ``service_cases`` overridden by ``cases``."""
        return self.with_frames(service_cases=cases)

    def with_frames(self, **frames: DataFrame) -> "Extracts":
        """Return a copy with the named extracts overridden by the given DataFrames."""
        extracts = Extracts(self.spark, self.folder, self._frames | frames, self._files)
        extracts._opened = self._opened
        return extracts
