"""Case versions from the full extract and the change feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.names import has_column
from chargelake.functions.parsing import parse_optional_timestamp, read_time
from chargelake.functions.times import from_micros
from chargelake.operators.columns import select_existing
from chargelake.operators.filters import filter_changed_since
from chargelake.operators.joins import join_batch
from chargelake.operators.merging import union_batches
from chargelake.operators.ranking import first_per_key
from chargelake.sources.extracts import Extracts
from chargelake.sources.scratch import materialize_with_metrics

MODIFIED_COLUMN = "lastmodifieddate"


def latest_first_order() -> list[Column]:
    """Return a descending sort order by modification time, then ``change_id``.

    Full extract rows have no ``change_id``, so change feed rows take precedence on ties.
    """
    return [
        read_time(MODIFIED_COLUMN).desc_nulls_last(),
        F.desc_nulls_last("change_id"),
    ]


def get_case_versions(source: Extracts) -> DataFrame:
    """Return every version of every case by unioning the full extract and the change feed."""
    return union_batches([source["service_cases"], source["case_changes"]])


def get_source_as_of_batch(source: Extracts, batch_no: int) -> Extracts:
    """Return the source with its change feed limited to batches up to and including ``batch_no``."""
    changes = source["case_changes"]
    return source.with_frames(case_changes=changes.where(F.col("batch_no") <= batch_no))


def get_latest_versions(
    versions: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Return the latest version of each case, excluding cases not modified since ``since``.

    Input without a ``change_id`` column is a full extract, which already has one row per case.
    """
    recent = filter_changed_since(versions, MODIFIED_COLUMN, since)
    if not has_column(versions, "change_id"):
        return recent
    order_by = (
        latest_first_order()
        if has_column(versions, MODIFIED_COLUMN)
        else [F.desc_nulls_last("change_id")]
    )
    return first_per_key(recent, ["id"], order_by)


def current_cases(source: Extracts) -> DataFrame:
    """Return the latest version of each case across the full extract and the change feed.

    Only the change feed is deduplicated before the shuffle. That step sorts all rows, which would
    be wasted on the full extract because it already has one row per case.
    """
    combined = union_batches(
        [source["service_cases"], get_latest_versions(source["case_changes"])]
    )
    return get_latest_versions(combined.repartition("id"))


def get_latest_versions_for_stations(
    versions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the latest version of each case, if that version's asset is in ``stations``.

    Stations are identified by ``asset_id``, and only versions that match one are ranked as full
    rows. A case may have since moved to another asset, so its other versions are ranked too, using
    only the key and ordering columns.
    """
    join_keys = {"assetid": "asset_id"}
    station_keys_and_count = _get_keys_and_row_count(stations, "asset_id")
    matched = join_batch(versions, *station_keys_and_count, join_keys)
    projected = select_existing(
        versions, ["id", "assetid", MODIFIED_COLUMN, "change_id"]
    )
    case_history = join_batch(
        projected, *_get_keys_and_row_count(matched, "id"), "id", nulls_match=True
    )
    unmatched = join_batch(
        case_history, *station_keys_and_count, join_keys, "left_anti"
    )
    candidates = union_batches([matched.withColumn("_there", F.lit(True)), unmatched])
    return get_latest_versions(candidates).where("_there").drop("_there")


def last_modified(cases: DataFrame) -> datetime | None:
    """Return the latest parseable modification time, or ``None`` if there is none."""
    return from_micros(
        cases.agg(
            F.max(F.unix_micros(parse_optional_timestamp(cases, MODIFIED_COLUMN)))
        ).first()[0]
    )


def _get_keys_and_row_count(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    keys, metrics = materialize_with_metrics(
        df.select(key).distinct(), "keys", n_rows=F.count("*")
    )
    return keys, metrics["n_rows"]
