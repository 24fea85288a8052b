"""Serialize and parse WARC 1.1 records (ISO 28500) for captured pages."""

from __future__ import annotations

import string
import uuid
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_BLANK_LINE = b"\r\n\r\n"


def record_uri(key: bytes) -> str:
    """Derive a deterministic record id (a UUID URN) from a capture's digest."""
    return uuid.UUID(bytes=key[:16], version=5).urn


def serialize_capture(capture: dict) -> bytes:
    """Serialize ``capture`` as a response record, or as a revisit with only HTTP headers if it has an ``original``."""
    original = capture["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_uri(capture['key'])}>",
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_target_uri(capture["url"]),
        "WARC-Payload-Digest": _DIGEST_LABEL + capture["digest"],
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": capture["id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record_uri(original['key'])}>",
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": capture["size"]},
    )
    block = http_headers if original else http_headers + capture["payload"]
    return b"".join(
        [
            _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)}),
            block,
            _BLANK_LINE,
        ]
    )


def parse_record(record: bytes) -> dict:
    """Parse one complete response or revisit record into its header fields and payload."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or body[int(headers["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    is_revisit = headers["WARC-Type"] == "revisit"
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "date": headers["WARC-Date"],
        "stated_digest": headers["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL),
        "original_id": headers["WARC-Refers-To"].strip("<>") if is_revisit else None,
        "payload": (
            None
            if is_revisit
            else body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : -len(_BLANK_LINE)]
        ),
    }


def _serialize_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that ``url`` is safe to use in a header."""
    return quote(url or "about:blank", safe=string.punctuation)
