"""Test lossless archive round trips, WARC format compliance and index-based selective reads."""

import gzip
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from chargelake.llm import warc_format
from chargelake.llm.reports import ARCHIVED_PAYLOADS_SQL, build_archive_report
from chargelake.llm.warc import ArchiveSettings, WarcArchive, coalesce_ranges
from tests.llm.corpus import (
    assert_matches_table_query,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame

PAGE_SCHEMA = "page_id long, url string, html string"
NOON_UTC = datetime(2026, 7, 1, 12, tzinfo=timezone.utc)
# Synthetic test pages, including one URL with a deliberate header injection attempt.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://a.test/é x\r\nWARC-Type: revisit", "x" * 99),
    (4, "http://a.test/", "x" * 99),
    (7, "http://b.test/7", "é" * 50),
    (-5, None, "é" * 50),
    (6, "http://b.test/6", "é" * 50),
    (8, "http://c.test/", "\r\n\r\nWARC/1.1\r\n\r\n\x00😀"),
    (9, "http://d.test/", generate_text(random.Random(0), 400_000)),
    (0, "http://e.test/", "y" * 100),
    (10, "http://e.test/", "y" * 100),
]


def test_sample_report_matches_reference_sql(spark, sample):
    assert_matches_table_query(
        build_archive_report(spark, sample), ARCHIVED_PAYLOADS_SQL, sample, "pages"
    )


def test_edge_case_pages_match_reference_sql(spark, tmp_path):
    pages_df = with_conflicting_columns(
        frame(spark, PAGE_SCHEMA, EDGE_CASE_PAGES + EDGE_CASE_PAGES[4:6])
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    report_df = build_archive_report(spark, str(tmp_path))
    assert_matches_table_query(report_df, ARCHIVED_PAYLOADS_SQL, str(tmp_path), "pages")


def test_pages_round_trip_across_many_small_files(spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        (None, "http://f.test/", "é" * 50),
        *[(None, None, "z" * 200)] * 2,
    ]
    archive = WarcArchive(
        spark, f"{tmp_path}/a b", ArchiveSettings(file_bytes=900, read_bytes=500)
    )
    archive.write(frame(spark, PAGE_SCHEMA, rows).coalesce(2), NOON_UTC)
    assert archive.index.select("file").distinct().count() > 2
    assert_rows_equal(
        archive.read_pages(archive.index), [(*row[:2], row[2] or "") for row in rows]
    )
    assert_rows_equal(
        archive.read_pages(archive.index.where("page_id = 7")), [EDGE_CASE_PAGES[4]]
    )
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        archive.write(frame(spark, PAGE_SCHEMA, rows), NOON_UTC)


def test_files_can_be_read_sequentially_without_index(spark, tmp_path):
    WarcArchive(spark, str(tmp_path)).write(
        frame(spark, PAGE_SCHEMA, EDGE_CASE_PAGES).coalesce(1), NOON_UTC
    )
    records = []
    for path in tmp_path.glob("records/*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                header_lines = iter(stream.readline, b"\r\n")
                records.append(
                    dict(line.decode().rstrip().split(": ", 1) for line in header_lines)
                )
                stream.read(int(records[-1]["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert records[0]["WARC-Type"] == "warcinfo" and len(records_by_id) == len(records)
    assert len(revisits) == 3
    for revisit in revisits:
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_corrupt_record_raises_only_when_selected(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(
        frame(spark, PAGE_SCHEMA, [(n, "http://a.test/", str(n)) for n in range(9)]),
        NOON_UTC,
    )
    index_entry = archive.index.where("page_id = 4").first()
    # Deliberately corrupt this record for the test.
    with open(tmp_path / "records" / index_entry.file, "r+b") as file:
        file.seek(index_entry.offset + index_entry.length // 2)
        file.write(b"damage")
    intact_df = archive.read(archive.index.where("page_id IN (3, 5, 8)"))
    assert_rows_equal(
        intact_df.select("page_id", "payload"), [(3, b"3"), (5, b"5"), (8, b"8")]
    )
    with pytest.raises(PySparkException):
        archive.read(archive.index).collect()


def test_rejects_record_with_wrong_content_length():
    with pytest.raises(ValueError):
        warc_format.decode_record(
            gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab\r\n\r\n")
        )


def test_coalesces_ranges_within_gap_and_read_size_limits():
    byte_ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 45), (96, 500), (596, 1)]
    groups = coalesce_ranges(byte_ranges, ArchiveSettings(read_bytes=60, gap_bytes=5))
    assert list(groups) == [
        byte_ranges[:3],
        byte_ranges[3:5],
        byte_ranges[5:6],
        byte_ranges[6:],
    ]


def test_empty_input(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(frame(spark, PAGE_SCHEMA, []), NOON_UTC)
    assert archive.read_pages(archive.index).collect() == []
