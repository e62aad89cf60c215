"""Encode and decode WARC 1.1 records (ISO 28500), compressed individually for random access."""

import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


class Page(NamedTuple):
    """A page to archive. A revisit also references the page whose response holds its payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    is_revisit: bool
    original_id: int | None
    original_url: str | None


class Record(NamedTuple):
    """A decoded record. A revisit has the payload's size and digest, but not the payload itself."""

    page_id: int | None
    url: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None


def target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII for a header; use ``about:blank`` if None or empty."""
    return quote((url or "").strip() or "about:blank", safe=string.punctuation)


def encode(page: Page, date: str) -> bytes:
    """Serialize a page as a gzipped response or revisit record."""
    uri = target_uri(page.url)
    warc_headers = {
        "WARC-Type": "revisit" if page.is_revisit else "response",
        "WARC-Record-ID": _record_id(page.page_id, uri, page.digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.page_id,
    }
    if page.is_revisit:
        original_uri = target_uri(page.original_url)
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page.original_id, original_uri, page.digest, date
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page.original_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if page.is_revisit else page.payload
    )
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def decode(compressed: bytes) -> Record:
    """Decode one record, raising an error if the checksum or either content length is invalid."""
    warc_headers, body = _split_header(zlib.decompress(compressed, wbits=_GZIP_WBITS))
    length = int(warc_headers["Content-Length"])
    http_headers, payload = _split_header(body[:length])
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    payload_bytes = int(http_headers["Content-Length"])
    if body[length:] != _BLANK_LINE or len(payload) != (
        0 if is_revisit else payload_bytes
    ):
        raise ValueError(
            f"record {warc_headers['WARC-Record-ID']} doesn't have its stated length"
        )

    def get_int_header(name: str) -> int | None:
        return int(warc_headers[name]) if name in warc_headers else None

    return Record(
        page_id=get_int_header("Page-ID"),
        url=warc_headers["WARC-Target-URI"],
        record_type=warc_headers["WARC-Type"],
        payload_bytes=payload_bytes,
        payload_digest=warc_headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        refers_to=get_int_header("Refers-To-Page-ID"),
        refers_to_url=warc_headers.get("WARC-Refers-To-Target-URI"),
        payload=None if is_revisit else payload,
    )


def _record_id(page_id: int | None, uri: str, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {page_id} {digest}').urn}>"


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
