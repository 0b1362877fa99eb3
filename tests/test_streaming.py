"""Check that streaming jobs give the same result with out-of-order data and after failures."""

import random
from datetime import timedelta
from functools import partial
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chargelake.crosscheck import statement
from chargelake.rules import REPORTING_DATE
from chargelake.sources.extracts import Extracts
from chargelake.sources.warehouse import Warehouse
from chargelake.streaming import current, logs, monitors
from chargelake.streaming.feed import (
    run_available_now,
    read_landing_stream,
    replay_feed,
)
from tests.support import (
    assert_rows_equal,
    frame,
    collect_sorted_rows,
    run_sql,
    parse_utc,
)


class FailOnceAfterWriteWarehouse(Warehouse):
    """Warehouse that raises once after writing to ``fail_after``, so Spark replays the batch."""

    fail_after = None

    def replace(self, table, *args, **kwargs):
        n_rows = super().replace(table, *args, **kwargs)
        if table == self.fail_after:
            self.fail_after = None
            raise RuntimeError("lost the connection")
        return n_rows


@pytest.fixture
def flaky(warehouse) -> FailOnceAfterWriteWarehouse:
    return FailOnceAfterWriteWarehouse(warehouse.spark, warehouse.root)


@pytest.fixture(scope="module")
def source(spark, rough) -> Extracts:
    return Extracts(spark, rough)


def stream_out_of_order_with_failure(
    feed_df, first_batch_filter, job, warehouse, table
):
    """Stream the later records selected by ``first_batch_filter``, then the full feed.

    The second micro-batch fails once after writing to ``table`` and is then retried.
    """
    landing_dir = f"{warehouse.root}-landing"
    checkpoint_dir = f"{warehouse.root}-checkpoint"

    def run_stream() -> None:
        run_available_now(
            read_landing_stream(feed_df.sparkSession, landing_dir, feed_df.schema),
            job,
            checkpoint_dir,
        )

    feed_df.where(first_batch_filter).write.parquet(landing_dir)
    run_stream()
    feed_df.write.mode("append").parquet(landing_dir)
    warehouse.fail_after = table
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        run_stream()
    run_stream()


def assert_matches_reference_sql(actual_df, query_name: str, source: Extracts) -> None:
    expected = run_sql(statement(query_name), source.folder)
    assert expected.num_rows
    assert_rows_equal(
        actual_df.select(*expected.column_names), collect_sorted_rows(expected)
    )


def test_older_versions_never_overwrite_newer_versions(source, flaky):
    current.bootstrap_cases(source, flaky)
    job = partial(current.keep_cases_current, warehouse=flaky)
    stream_out_of_order_with_failure(
        source["case_changes"], "batch_no > 2", job, flaky, current.CASES_TABLE
    )
    assert_matches_reference_sql(
        flaky.read(current.CASES_TABLE), "current_cases", source
    )


@pytest.mark.parametrize(
    "table", [current.TASK_OWNERS_TABLE, current.TASK_OWNER_INPUTS_TABLE]
)
def test_task_owners_recover_from_failure_after_either_write(source, flaky, table):
    current.bootstrap_task_owners(source, flaky, REPORTING_DATE)
    job = partial(
        current.keep_holders_current,
        source=source,
        warehouse=flaky,
        run_date=REPORTING_DATE,
    )
    stream_out_of_order_with_failure(
        source["case_changes"], "batch_no IN (1, 3)", job, flaky, table
    )
    assert_matches_reference_sql(
        flaky.read(current.TASK_OWNERS_TABLE), "current_holders", source
    )


def test_failed_responses_are_quarantined_exactly_once(source, flaky):
    job = partial(current.keep_plugs_current, warehouse=flaky)
    stream_out_of_order_with_failure(
        source["api_responses"], "response_id > 99", job, flaky, current.PLUGS_TABLE
    )
    assert_matches_reference_sql(
        flaky.read(current.PLUGS_TABLE), "current_plugs", source
    )
    verdicts = run_sql(statement("response_verdicts"), source.folder).to_pylist()
    failed_responses = [
        v
        for v in verdicts
        if v["object_name"] == "Plug__c" and v["verdict"] not in ("ok", "empty")
    ]
    quarantined_df = flaky.read("quarantine.responses").select("response_id", "verdict")
    assert_rows_equal(
        quarantined_df, [(v["response_id"], v["verdict"]) for v in failed_responses]
    )


def test_redelivered_changes_are_counted_once(source, flaky):
    job = partial(monitors.watch_feed_lag, warehouse=flaky)
    stream_out_of_order_with_failure(
        source["case_changes"], "batch_no > 2", job, flaky, monitors.FEED_LAG_TABLE
    )
    assert_matches_reference_sql(
        flaky.read(monitors.FEED_LAG_TABLE).select("period.*", "*"), "feed_lag", source
    )


def test_burst_detection_is_idempotent_when_batch_is_logged_twice(
    source, flaky, tmp_path
):
    job = partial(monitors.watch_bursts, warehouse=flaky, log_dir=str(tmp_path / "log"))
    stream_out_of_order_with_failure(
        source["case_changes"], "batch_no > 2", job, flaky, monitors.BURSTS_TABLE
    )
    assert_matches_reference_sql(
        flaky.read(monitors.BURSTS_TABLE), "activity_bursts", source
    )


def test_late_event_merges_two_bursts(spark, warehouse, tmp_path):
    batch_hours = [(1, 0), (1, 1), (1, 13), (1, 14), (2, 7)]
    rows = [
        (batch, "a", f"case {batch}", f"2026-06-01T{h:02d}:00:00.000+0000")
        for batch, h in batch_hours
    ]
    feed_df = frame(
        spark, "batch_no int, assetid string, id string, lastmodifieddate string", rows
    )
    job = partial(
        monitors.watch_bursts, warehouse=warehouse, log_dir=str(tmp_path / "log")
    )
    replay_feed(feed_df, "batch_no", partial(job, min_activities=2))
    merged_burst = (
        "a",
        parse_utc("2026-06-01T00:00"),
        parse_utc("2026-06-01T14:00"),
        5,
        2,
    )
    assert_rows_equal(warehouse.read(monitors.BURSTS_TABLE), [merged_burst])


def test_incremental_bursts_match_full_recompute(spark, warehouse, tmp_path):
    rng, rows = random.Random(0), []
    for station in range(40):
        hours = accumulate(rng.choice([1, 5, 6, 6, 6, 7, 40]) for _ in range(60))
        for event_index, hour in enumerate(hours):
            batch_no = min(event_index // 15 + (rng.random() < 0.03), 3)
            event_time = parse_utc("2026-06-01T00:00") + timedelta(hours=hour)
            rows.append((batch_no, str(station), str(rng.randrange(5)), event_time))
    feed_df = frame(
        spark,
        "batch_no int, assetid string, id string, lastmodifieddate timestamp",
        rows,
    )
    job = partial(
        monitors.watch_bursts, warehouse=warehouse, log_dir=str(tmp_path / "log")
    )
    replay_feed(feed_df, "batch_no", job, n_deliveries=4)
    expected_df = monitors.find_bursts(
        feed_df.withColumnRenamed("lastmodifieddate", "at"), 6, 5
    )
    assert_rows_equal(warehouse.read(monitors.BURSTS_TABLE), expected_df)


def test_logs_handle_out_of_order_and_duplicate_changes(spark, source, tmp_path):
    changes_df = source["case_changes"]
    redelivered_df = changes_df.withColumn("batch_no", F.hash("change_id")).union(
        changes_df
    )
    versions_dir = str(tmp_path / "versions")
    dispatches_dir = str(tmp_path / "dispatches")
    replay_feed(
        redelivered_df,
        "batch_no",
        partial(logs.log_distinct_versions, log_dir=versions_dir),
        3,
    )
    replay_feed(
        redelivered_df,
        "batch_no",
        partial(logs.log_dispatches, source=source, log_dir=dispatches_dir),
        3,
    )
    assert_matches_reference_sql(
        spark.read.parquet(versions_dir), "distinct_versions", source
    )
    assert_matches_reference_sql(
        spark.read.parquet(dispatches_dir), "timely_dispatches", source
    )
