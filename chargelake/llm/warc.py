"""Write indexed WARC archives and read records through the index.

Each task writes its own files and emits the location of each record; those rows become a Parquet
index. A reader filters the index and fetches only the selected records, sorted by offset and with
nearby byte ranges coalesced into one read.

File names are unique per task attempt, and only committed attempts are indexed. A lost executor
therefore leaves at most an orphaned file.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chargelake.llm import warc_format
from chargelake.operators.joins import join_on
from chargelake.sources.folders import HadoopFileSystem
from chargelake.sources.scratch import materialize

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("digest", pa.string()),
    ("refers_to", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

_BATCH_SIZE = 256


@dataclass(frozen=True)
class ArchiveSettings:
    """Size thresholds in bytes, and the gzip compression level.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. A file rolls over when it reaches
    ``file_bytes``. One read covers at most ``read_bytes``, unless a single record is larger, and
    spans gaps of up to ``gap_bytes``.
    """

    min_revisit_bytes: int = 100
    file_bytes: int = 1 << 30
    read_bytes: int = 2 << 20
    gap_bytes: int = 64 << 10
    compression: int = 3


class WarcArchive:
    """A folder of ``records/*.warc.gz`` and their ``index``, on storage that executors share."""

    def __init__(
        self,
        spark: SparkSession,
        archive_dir: str,
        settings: ArchiveSettings = ArchiveSettings(),
    ):
        self._spark, self._settings = spark, settings
        self._index_path = f"{archive_dir}/index"
        uri = HadoopFileSystem(spark, archive_dir).uri(f"{archive_dir}/records")
        self._records_uri = re.sub("^s3a:", "s3:", uri)

    @property
    def index(self) -> DataFrame:
        """Each record's page id, URL, type and payload digest, with its file, offset and length."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index_path
        )

    def write(self, pages: DataFrame, captured_at: datetime) -> None:
        """Write one record per ``(page_id, url, html)`` row. Fails if the index already exists.

        Among pages with the same payload, the one with the smallest id becomes the response record
        and the others become revisit records. Null HTML is stored as an empty payload, and long
        HTML is never truncated. Duplicates of the response's row are also written as responses.
        A page with a null id can be a revisit but never the target of one.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        hashed_pages = pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            payload.alias("payload"),
            F.sha2(payload, 256).alias("digest"),
        )
        first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
        originals = (
            hashed_pages.where(F.length("payload") >= self._settings.min_revisit_bytes)
            .groupBy("digest")
            .agg(first_page.alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        # Materialise for size statistics: a small table is broadcast, so no payload is shuffled.
        joined = join_on(
            hashed_pages, materialize(originals.drop("copies"), "originals"), "digest"
        )
        date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        write_partition = partial(_write_files, self._records_uri, date, self._settings)
        joined.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(self._index_path)

    def read(self, index_rows: DataFrame) -> DataFrame:
        """Read and parse the records for the given index rows, including their payloads.

        Revisit records have an empty payload; ``read_pages`` resolves it from the response record.
        """
        offset_bucket = F.floor(F.col("offset") / self._settings.read_bytes)
        ranges = index_rows.select("file", "offset", "length").repartition(
            "file", offset_bucket
        )
        read_partition = partial(_read_files, self._records_uri, self._settings)
        sorted_ranges = ranges.sortWithinPartitions("file", "offset")
        return sorted_ranges.mapInArrow(
            read_partition, from_arrow_schema(_RECORD_SCHEMA)
        )

    def read_pages(self, index_rows: DataFrame) -> DataFrame:
        """Return ``(page_id, url, html)`` per index row, fetching each distinct payload once."""
        responses = self.index.where("record_type = 'response'").dropDuplicates(
            ["digest"]
        )
        required_responses = responses.join(
            index_rows.select("digest").distinct(), "digest"
        )
        payloads = self.read(required_responses).select(
            "digest", F.col("payload").cast("string").alias("html")
        )
        pages = join_on(
            index_rows.select("page_id", "url", "digest"), payloads, "digest"
        )
        return pages.drop("digest")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], settings: ArchiveSettings
) -> Iterator[list[tuple[int, int]]]:
    """Group a file's sorted ``(offset, length)`` ranges so that each group needs a single read."""
    group = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > settings.gap_bytes
            or offset + length - group[0][0] > settings.read_bytes
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _write_files(
    uri: str, date: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, records_dir = FileSystem.from_uri(uri)
    pages = _iter_rows(batches)

    def write_file(first_page: dict) -> Iterator[dict]:
        file_name = f"{uuid4().hex}.warc.gz"
        fs.create_dir(records_dir)
        with fs.open_output_stream(
            f"{records_dir}/{file_name}", None, buffer_size=1 << 20
        ) as out:
            offset = out.write(_build_warcinfo_record(file_name, date, settings))
            for page in chain([first_page], pages):
                entry, member = _build_page_record(page, date, settings)
                yield entry | {
                    "file": file_name,
                    "offset": offset,
                    "length": len(member),
                }
                offset += out.write(member)
                if offset >= settings.file_bytes:
                    return

    return _iter_batches(
        (entry for first_page in pages for entry in write_file(first_page)),
        _INDEX_SCHEMA,
    )


def _read_files(
    uri: str, settings: ArchiveSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, records_dir = FileSystem.from_uri(uri)
    for file_name, entries in groupby(_iter_rows(batches), itemgetter("file")):
        with fs.open_input_file(f"{records_dir}/{file_name}") as source:
            for group in coalesce_ranges(
                map(itemgetter("offset", "length"), entries), settings
            ):
                start = group[0][0]
                data = source.read_at(sum(group[-1]) - start, start)
                members = (
                    data[offset - start : offset - start + length]
                    for offset, length in group
                )
                yield from _iter_batches(map(_parse_record, members), _RECORD_SCHEMA)


def _build_warcinfo_record(
    file_name: str, date: str, settings: ArchiveSettings
) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: chargelake\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.encode_record(headers, block, settings.compression)


def _build_page_record(
    page: dict, date: str, settings: ArchiveSettings
) -> tuple[dict, bytes]:
    """Return a page's index metadata and its compressed WARC record."""
    page_id, url, digest, original = itemgetter("page_id", "url", "digest", "original")(
        page
    )
    is_revisit = original is not None and original["page_id"] != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.to_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                date, digest, original["page_id"], original["url"]
            ),
            "WARC-Refers-To-Target-URI": warc_format.to_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = warc_format.build_http_header(len(page["payload"])) + (
        b"" if is_revisit else page["payload"]
    )
    member = warc_format.encode_record(headers, block, settings.compression)
    return _described(headers) | {"url": url}, member


def _parse_record(member: bytes) -> dict:
    headers, block = warc_format.decode_record(member)
    return _described(headers) | {"payload": warc_format.extract_http_payload(block)}


def _described(headers: dict) -> dict:
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": None if page_id is None else int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": None if refers_to is None else int(refers_to),
    }


def _make_record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, json.dumps(parts)).urn}>"


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            yield from batch[start : start + _BATCH_SIZE].to_pylist()


def _iter_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
