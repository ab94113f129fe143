"""Turn WARC response records into linked metadata and plain-text conversion records.

Both derivatives name the response in ``WARC-Refers-To`` and carry its URI, date and
digests, so either can be traced to the capture. Record ids follow from the
response's id: a task that runs again writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, record_date string,"
    " source_headers map<string,string>, source_digest string, payload_digest string, block_digest string,"
    " block string, record binary"
)

_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head", "title")}
_END["comment"] = re.compile("-->")
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|footer|header|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title[^>]*>", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    """The labelled SHA-1 digest that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def headers_and_rest(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers (repeated ones joined by a comma) and what follows them."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    found: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            found[name] = f"{found[name]}, {value}" if name in found else value
    return first, found, rest


def unchunked(body: bytes) -> bytes:
    """A chunked body in one piece. What isn't chunked, as crawlers may store it, stays."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + n])
        at = size.end() + n + 2
    return b"".join(parts) if parts and at >= len(body) else body


def inflated(body: bytes, coding: str) -> bytes:
    """The body without its gzip or deflate coding, as far as it was captured; other
    codings, and bodies that are plain in spite of their header, stay."""
    if coding not in ("gzip", "x-gzip", "deflate"):
        return body
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS) if coding == "deflate" else (zlib.MAX_WBITS | 32,):
        out, rest = [], body
        try:
            while rest:
                member = zlib.decompressobj(window)
                out.append(member.decompress(rest))
                rest = member.unused_data
        except zlib.error:
            pass
        if any(out):
            return b"".join(out)
    return body


def codings(header: str | None) -> list[str]:
    """The codings of a header, the last one applied first."""
    return [name.strip().lower() for name in reversed((header or "").split(","))]


def _visible(page: str) -> str:
    """The page with a space for each comment and hidden element. What is never closed
    stays; its end is looked for only once, so the time grows with the page's length."""
    parts, kept, at, unclosed = [], 0, 0, set()
    while start := _HIDDEN.search(page, at):
        name, at = (start[1] or "comment").lower(), start.end()
        end = None if name in unclosed else _END[name].search(page, at)
        if end:
            parts.append(page[kept : start.start()])
            kept = at = end.end()
        else:
            unclosed.add(name)
    return " ".join([*parts, page[kept:]])


def title_of(page: str) -> str | None:
    """The text of the first title element."""
    start = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and _END["title"].search(page, start.end())
    return html.unescape(page[start.end() : end.start()]).strip() if end else None


def plain_text(page: str) -> str:
    """Visible text of a page, one line per block element."""
    seen = _visible(page)
    # No tag ends after the last ">".
    last = seen.rfind(">") + 1
    bare = html.unescape(_TAG.sub("", _BREAK.sub("\n", seen[:last])) + seen[last:])
    return "\n".join(line for line in (" ".join(part.split()) for part in bare.split("\n")) if line)


def _record(kind: str, source: dict[str, str], content_type: str, block: bytes, payload: str) -> tuple[str, bytes]:
    refers_to = source.get("warc-record-id", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{refers_to}')}>"
    lines = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Payload-Digest": payload if kind == "metadata" else None,
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value)
    return record_id, f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derivatives(data: bytes | None) -> Iterator[tuple]:
    """The metadata and the conversion record of one response; nothing for anything else."""
    version, source, rest = headers_and_rest(bytes(data or b""))
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return
    size = source.get("content-length", "")
    block = rest[: int(size)] if size.isdecimal() else rest
    status, http, body = headers_and_rest(block)
    for coding in codings(http.get("transfer-encoding")):
        body = unchunked(body) if coding == "chunked" else inflated(body, coding)
    payload = source.get("warc-payload-digest") or digest(body)
    for coding in codings(http.get("content-encoding")):
        body = inflated(body, coding)
    charset = _CHARSET.search(http.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    about = {"http-status": status, "title": title_of(page), "http-headers": http}
    for kind, content_type, text in (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False, sort_keys=True)),
        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
    ):
        made = text.encode("utf-8", "replace")
        record_id, record = _record(kind, source, content_type, made, payload)
        yield (
            record_id, kind, source["warc-record-id"], source.get("warc-target-uri"), source.get("warc-date"), source | http,
            source.get("warc-block-digest"), payload, digest(made), made.decode(), record,
        )


def derive_records(responses: DataFrame, record_column: str = "record") -> DataFrame:
    """Two rows per response record in ``record_column`` (binary): metadata and conversion.

    ``source_headers`` holds the response's WARC and HTTP headers by lower-case name,
    ``record`` the finished WARC record. NULLs, other record types and data without a
    record id give nothing; a response without a body gives an empty text. Repeated
    responses give repeated rows.
    """
    names = [field.split()[0] for field in SCHEMA.replace("string,string", "string").split(",")]

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = [row for data in batch["record"].iloc[at : at + 256] for row in derivatives(data)]
                yield pd.DataFrame(rows, columns=names)

    return responses.select(F.col(record_column).alias("record")).mapInPandas(derive, SCHEMA)
