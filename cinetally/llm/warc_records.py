"""Serialize and deserialize pages as WARC 1.1 records."""

from __future__ import annotations

import base64
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_WARC_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """An archived page. A revisit record omits ``payload`` but keeps its length and SHA-1 hex digest."""

    record_id: str
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def record_id(page_id: int | None, payload_digest: str) -> str:
    """Return a deterministic record ID, so that a revisit can reference its response without a lookup."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{payload_digest}").urn


def to_bytes(record: WarcRecord, date: str) -> bytes:
    """Serialize a record with an HTTP response as its content block. Page IDs are stored in two extension fields."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), record.url or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record.payload_digest)).decode(),
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = (
            f"<{record_id(record.refers_to, record.payload_digest)}>"
        )
        fields["Refers-To-Page-ID"] = record.refers_to
    return _encode_headers(_WARC_VERSION, fields) + block + _HEADER_TERMINATOR


def from_bytes(data: bytes, offset: int) -> tuple[WarcRecord, int]:
    """Parse the ``to_bytes`` output at ``offset``, returning the record and the offset of the next one."""
    if not data.startswith(_WARC_VERSION.encode(), offset):
        raise ValueError(f"No WARC record starts at offset {offset}")
    fields, block_start = _parse_headers(data, offset)
    http_headers, payload_start = _parse_headers(data, block_start)
    end = block_start + int(fields["Content-Length"])
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    record = WarcRecord(
        record_id=fields["WARC-Record-ID"].strip("<>"),
        page_id=page_id,
        url=(
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        record_type=fields["WARC-Type"],
        refers_to=refers_to,
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        payload=data[payload_start:end] if fields["WARC-Type"] == RESPONSE else None,
    )
    return record, end + len(_HEADER_TERMINATOR)


def _encode_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _HEADER_TERMINATOR


def _parse_headers(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = data.index(_HEADER_TERMINATOR, offset)
    return dict(
        line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:]
    ), end + len(_HEADER_TERMINATOR)
