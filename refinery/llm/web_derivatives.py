"""Records derived from archived web responses: metadata with links, and plain text.

Every response (a WARC record) yields a ``metadata`` record and, if it holds text, a ``conversion``
record. Both refer to the response by its identifier, address and date, and carry on the digest of
what they were made from. The metadata also keep every header field of the response and its message.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import MapType

#: What readers don't see, by how it begins and how it ends.
UNSEEN = re.compile(r"<(?:(!--)|(script|style|template|noscript|head)\b)", re.I)
UNSEEN_END = {"!--": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "head", "title")
}
TITLE = re.compile(r"<title\b[^>]*>", re.I)
LINK = re.compile(r"<a\s[^>]*", re.I)
TARGET = re.compile(r"href\s*=\s*", re.I)
VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")
PAGE_TAG = re.compile(r"<html\b[^>]*>", re.I)
LANGUAGE = re.compile(r"\slang\s*=\s*[\"']?([A-Za-z-]+)", re.I)
#: Tags that end a line of text.
LINE_END = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|"
    r"main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>",
    re.I,
)
FOLDED = re.compile(r"\s*[\r\n]\s*")
TAG = re.compile(r"<[/!?A-Za-z][^>]*>")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
RECORD = (
    "record_id string, type string, refers_to string, target_uri string, date string, "
    "headers map<string,string>, content binary"
)


def web_derivatives(responses: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Metadata and conversion records of archived responses.

    ``responses`` needs the columns ``headers`` (the record's own header fields: a map or, as fields may
    repeat, an array of name and value structs) and ``content`` (the HTTP message, binary). Returns
    ``source_id`` (the value of ``id_col``) and, per derived record, ``record_id, type, refers_to,
    target_uri, date, headers`` and ``content``.

    Identifiers depend on the response's identifier and the record's type alone, so reruns agree. A
    response without a text type, or whose content can't be unpacked, has metadata only; null content
    is an empty message. Header fields that the response lacks are left out; their names may be in any case.
    """
    is_map = isinstance(responses.schema["headers"].dataType, MapType)
    fields = F.map_entries("headers") if is_map else F.col("headers")
    source = responses.select(F.col(id_col).alias("source_id"), fields.alias("headers"), "content")
    kind = source.schema["source_id"].dataType

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"source_id": key} | record
                for key, headers, content in zip(*(column.to_pylist() for column in batch.columns))
                for record in derived_records(
                    [tuple(field.values()) for field in headers or () if field], content or b""
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    text = pa.string()
    names = ("record_id", "type", "refers_to", "target_uri", "date")
    schema = pa.schema(
        [
            ("source_id", to_arrow_type(kind)),
            *((name, text) for name in names),
            ("headers", pa.map_(text, text)),
            ("content", pa.binary()),
        ]
    )
    return source.mapInArrow(derive, f"source_id {kind.simpleString()}, {RECORD}")


def derived_records(record_fields: list[tuple[str, str]], content: bytes) -> Iterator[dict]:
    """The records made from one response."""
    status, message_fields, body = parsed_message(content)
    headers = {name.lower(): value for name, value in record_fields}
    fields = {name.lower(): value for name, value in message_fields}
    content_type = fields.get("content-type", "text/html")
    digest = headers.get("warc-payload-digest") or sha1_digest(body)
    about = {"http-status": [status], "content-type": [content_type], "payload-digest": [digest]}
    text = None
    try:
        page = _decoded(_unpacked(body, fields), content_type)
    except (zlib.error, ValueError) as error:
        about["error"] = [f"{type(error).__name__}: {error}"]
    else:
        if "html" in content_type.lower():
            about["title"] = [_title(page)]
            about["language"] = LANGUAGE.findall(tag[0])[:1] if (tag := PAGE_TAG.search(_closed(page))) else []
            about["outlink"] = list(_links(page, headers.get("warc-target-uri") or ""))
            text = plain_text(page)
        elif content_type.lower().startswith("text/"):
            text = page
    about["record-header"] = _field_lines(record_fields)
    about["http-header"] = _field_lines(message_fields)
    lines = "".join(f"{name}: {value}\r\n" for name, values in about.items() for value in values if value)
    yield _record("metadata", "application/warc-fields", lines.encode(), headers, digest)
    if text is not None:
        yield _record("conversion", "text/plain; charset=utf-8", text.encode(), headers, digest)


def _field_lines(fields: list[tuple[str, str]]) -> list[str]:
    return [f"{name}: {FOLDED.sub(' ', value)}" for name, value in fields if value is not None]


def parsed_message(content: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status, header fields in their order, and body of an HTTP message."""
    head, _, body = content.partition(b"\r\n\r\n")
    # A line that begins with white space goes on with the field before it.
    first, *lines = re.split(r"\r\n(?![ \t])", head.decode("latin-1"))
    pairs = (line.partition(":") for line in lines)
    status = first.split(" ")[1] if first.startswith("HTTP/") and " " in first else ""
    return status, [(name.strip(), value.strip()) for name, _, value in pairs if name.strip()], body


def _unpacked(body: bytes, fields: dict[str, str]) -> bytes:
    if "chunked" in fields.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while at < len(body):
            end = body.index(b"\r\n", at)
            size = int(body[at:end].split(b";")[0], 16)
            parts.append(body[end + 2 : end + 2 + size])
            at = end + 4 + size if size else len(body)
        body = b"".join(parts)
    codings = fields.get("content-encoding", "").lower().split(",")
    for coding in filter(None, map(str.strip, reversed(codings))):
        if coding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body)
        elif coding != "identity":
            raise ValueError(f"unknown content encoding {coding}")
    return body


def _inflated(body: bytes) -> bytes:
    """Unpack gzip of any number of members, and deflate with or without its header."""
    parts = []
    while body:
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            parts.append(inflater.decompress(body))
        except zlib.error:
            if parts:  # what follows the last member isn't part of the page
                break
            inflater = zlib.decompressobj(-zlib.MAX_WBITS)
            parts.append(inflater.decompress(body))
        if not inflater.eof:
            raise ValueError("the packed content is cut short")
        body = inflater.unused_data.lstrip(b"\0")
    return b"".join(parts)


def _decoded(body: bytes, content_type: str) -> str:
    named = CHARSET.search(content_type) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _closed(page: str) -> str:
    """The page up to its last tag's end. Searching for tags behind it would read the rest again and again."""
    return page[: page.rfind(">") + 1]


def _without_unseen(page: str) -> str:
    """The page without comments, scripts and the like. What is never closed stays, and is looked for once."""
    parts, at, never_closed = [], 0, set()
    for start in UNSEEN.finditer(page):
        kind = (start[1] or start[2]).lower()
        if start.start() < at or kind in never_closed:
            continue
        end = UNSEEN_END[kind].search(page, start.end())
        if end:
            parts += [page[at : start.start()], " "]
            at = end.end()
        else:
            never_closed.add(kind)
    return "".join([*parts, page[at:]])


def plain_text(page: str) -> str:
    """What a reader sees of an HTML page, a line per block, without white space around lines."""
    seen = _without_unseen(page).replace("\n", " ")
    tags = _closed(seen)
    text = TAG.sub("", LINE_END.sub("\n", tags)) + seen[len(tags) :]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(filter(None, lines))


def _title(page: str) -> str:
    start = TITLE.search(_closed(page))
    end = start and UNSEEN_END["title"].search(page, start.end())
    return _one_line(page[start.end() : end.start()]) if end else ""


def _one_line(text: str) -> str:
    tags = _closed(text)
    return " ".join(html.unescape(TAG.sub("", tags) + text[len(tags) :]).split())


def _links(page: str, base: str) -> Iterator[str]:
    names = ((link, TARGET.search(link[0])) for link in LINK.finditer(page))
    values = (VALUE.match(page, link.start() + name.end()) for link, name in names if name)
    for target in dict.fromkeys("".join(value.groups("")) for value in values if value):
        try:
            yield _one_line(urljoin(base, html.unescape(target.strip())))
        except ValueError:  # not an address
            continue


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, content_type: str, content: bytes, source: dict[str, str], digest: str) -> dict:
    refers_to = source.get("warc-record-id")
    name = f"{refers_to} {source.get('WARC-Target-URI')} {source.get('WARC-Date')} {kind}"
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": source.get("warc-target-uri"),
        "WARC-Date": source.get("warc-date"),
        "WARC-Warcinfo-ID": source.get("warc-warcinfo-id"),
        "WARC-Refers-To": refers_to,
        "WARC-Refers-To-Target-URI": source.get("warc-target-uri"),
        "WARC-Refers-To-Date": source.get("warc-date"),
        "WARC-Source-Payload-Digest": digest,
        "WARC-Block-Digest": sha1_digest(content),
        "Content-Type": content_type,
        "Content-Length": str(len(content)),
    }
    return {
        "record_id": record_id,
        "type": kind,
        "refers_to": refers_to,
        "target_uri": source.get("warc-target-uri"),
        "date": source.get("warc-date"),
        "headers": [(name, value) for name, value in headers.items() if value is not None],
        "content": content,
    }


def record_bytes(headers: dict[str, str], content: bytes) -> bytes:
    """One record as it stands in a WARC file."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + content + b"\r\n\r\n"
