"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import re
from collections.abc import Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_SECTION_END = _LINE_END * 2
_UNSAFE_URI_PATTERN = re.compile(r"[^\x21-\x7E]+")


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """A compressed record with the headers that are not null, and its ``Content-Length``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    record = _LINE_END.join((_VERSION, *lines)) + _SECTION_END + block + _SECTION_END
    return gzip.compress(record, compression_level, mtime=0)


def decode_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers and content block of a compressed record. Raises if it is corrupt."""
    header_bytes, _, body = gzip.decompress(member).partition(_SECTION_END)
    version, *lines = header_bytes.split(_LINE_END)
    headers = dict(line.decode().split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", -1))
    if version != _VERSION or length < 0 or body[length:] != _SECTION_END:
        raise ValueError("not one complete WARC record")
    return headers, body[:length]


def build_http_header(content_length: int) -> bytes:
    """Build the HTTP response header for an HTML payload of ``content_length`` bytes."""
    fields = (
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {content_length}"
    )
    return f"HTTP/1.1 200 OK\r\n{fields}".encode() + _SECTION_END


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_SECTION_END)[2]


def to_target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII for a header. A missing URL is ``about:blank``."""
    return _UNSAFE_URI_PATTERN.sub(lambda match: quote(match[0]), url or "about:blank")
