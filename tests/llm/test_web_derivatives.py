"""Derived web records: links to their source, digests, and text of odd messages made up here."""

import gzip
import time
import zlib

import pytest

from refinery.llm.web_derivatives import derived_records, record_bytes, sha1_digest, web_derivatives

PAGE = (
    '<!DOCTYPE html><html lang="fr"><head><title>A &amp; B</title><style>p{}</style></head><body>'
    "<script>var t='</p>';</script><!-- no --><h1>Un\n titre</h1><p>caf&eacute; <b>no</b>ir<br>2 &lt; 3"
    '</p><a href="/x?a=1&amp;b=2">lien</a> <a href=\'http://[bad\'>y</a></body></html>'
)
SOURCE = {
    "WARC-Record-ID": "<urn:uuid:1>",
    "WARC-Target-URI": "http://site.example/dir/",
    "WARC-Date": "2024-05-06T07:08:09Z",
    "WARC-Payload-Digest": "sha1:SOURCE",
}


def message(body, fields="Content-Type: text/html; charset=utf-8"):
    return f"HTTP/1.1 200 OK\r\n{fields}\r\n\r\n".encode() + body


def derived(spark, rows):
    table = spark.createDataFrame(
        [(*row, "x") for row in rows], "record_id long, headers map<string,string>, content binary, type string"
    )
    return {(r.source_id, r.type): r for r in web_derivatives(table).collect()}


def test_records_refer_to_their_response(spark):
    found = derived(spark, [(1, SOURCE, message(PAGE.encode()))])
    text, about = found[1, "conversion"], found[1, "metadata"]
    assert bytes(text.content).decode() == "Un titre\ncafé noir\n2 < 3\nlien y"
    lines = bytes(about.content).decode().split("\r\n")
    assert {"title: A & B", "language: fr", "outlink: http://site.example/x?a=1&b=2"} <= set(lines)
    for record in (text, about):
        assert record.refers_to == record.headers["WARC-Refers-To"] == SOURCE["WARC-Record-ID"]
        assert record.headers["WARC-Refers-To-Target-URI"] == record.target_uri == SOURCE["WARC-Target-URI"]
        assert record.headers["WARC-Refers-To-Date"] == SOURCE["WARC-Date"]
        assert record.headers["WARC-Source-Payload-Digest"] == "sha1:SOURCE"
        assert record.headers["WARC-Block-Digest"] == sha1_digest(bytes(record.content))
        whole = record_bytes(record.headers, bytes(record.content))
        head, _, rest = whole.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and f"WARC-Type: {record.type}".encode() in head
        assert rest == bytes(record.content) + b"\r\n\r\n"
    assert text.record_id != about.record_id


def test_metadata_keep_all_header_fields(spark):
    fields = "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nX-Long: one\r\n  two\r\nX-Empty:"
    record = [*SOURCE.items(), ("WARC-IP-Address", "192.0.2.7")]
    record += [("WARC-Concurrent-To", "<urn:uuid:2>"), ("WARC-Concurrent-To", "<urn:uuid:3>")]
    table = spark.createDataFrame(
        [(1, record, message(b"<p>x", fields))],
        "record_id long, headers array<struct<name:string,value:string>>, content binary",
    )
    found = {r.type: r for r in web_derivatives(table).collect()}
    lines = bytes(found["metadata"].content).decode().split("\r\n")
    assert [line for line in lines if line.startswith("record-header: ")] == [
        f"record-header: {name}: {value}" for name, value in record
    ]
    assert [line.removeprefix("http-header: ") for line in lines if line.startswith("http-header: ")] == [
        "Content-Type: text/html", "Set-Cookie: a=1", "Set-Cookie: b=2", "X-Long: one two", "X-Empty: "
    ]
    from_map = derived(spark, [(1, dict(record), message(b"<p>x", fields))])[1, "metadata"]
    assert b"record-header: WARC-IP-Address: 192.0.2.7\r\n" in bytes(from_map.content)


def test_odd_responses(spark):
    chunked = b"3;x=y\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, {}, b""),
        (3, SOURCE, message(gzip.compress(b"<p>packed"), "Content-Encoding: gzip")),
        (4, SOURCE, message(b"not packed", "Content-Encoding: gzip")),
        (5, SOURCE, message(chunked, "Content-Type: text/plain\r\nTransfer-Encoding: chunked")),
        (6, SOURCE, message(b"\x89PNG", "Content-Type: image/png")),
        (7, SOURCE, message("é".encode("latin-1"), "Content-Type: text/html; charset=iso-8859-1")),
        (8, SOURCE, message(b"<p>" + b"word " * 200_000, "Content-Type: text/html; charset=none-such")),
        (None, SOURCE, message(b"<" * 5000)),
    ]
    found = derived(spark, rows)
    assert {key for key, kind in found if kind == "metadata"} == {row[0] for row in rows}
    texts = {key: bytes(r.content).decode() for (key, kind), r in found.items() if kind == "conversion"}
    assert texts == {
        1: "", 2: "", 3: "packed", 5: "abcde", 7: "é", 8: ("word " * 200_000).strip(), None: "<" * 5000
    }
    assert b"error: " in bytes(found[4, "metadata"].content)
    assert derived(spark, []) == {}


def test_packed_pages_and_header_names_in_any_case(spark):
    # Made up for the test.
    raw = zlib.compressobj(wbits=-15)
    bodies = {
        1: ("gzip", gzip.compress(b"<p>one ") + gzip.compress(b"two")),
        2: ("deflate", raw.compress(b"<p>one two") + raw.flush()),
        3: ("deflate", zlib.compress(b"<p>one two")),
        4: ("br", b"\x0b\x02\x80<p>x"),
        5: ("gzip", gzip.compress(b"<p>one two")[:-9]),
        6: ("identity", b"<p>one two"),
    }
    lower = {name.lower(): value for name, value in SOURCE.items()}
    rows = [(i, lower, message(body, f"content-type: text/html\r\nContent-Encoding: {kind}")) for i, (kind, body) in bodies.items()]
    found = derived(spark, rows)
    texts = {i: bytes(r.content) for (i, kind), r in found.items() if kind == "conversion"}
    assert texts == dict.fromkeys((1, 2, 3, 6), b"one two")
    assert {r.refers_to for r in found.values()} == {SOURCE["WARC-Record-ID"]}
    assert b"error: ValueError: unknown content encoding br" in bytes(found[4, "metadata"].content)


@pytest.mark.parametrize("piece", ["<script ", "<!-- ", "<a ", "<title>", "<html ", "<p", "<a href=", "<head>x", "<a href='", "&amp"])
def test_a_page_of_unclosed_tags_ends_soon(piece):
    # Made up for the test: a megabyte of the same piece, with and without an end.
    for end in ("", ">", "</b>"):
        page = "<p>start</p>" + piece * (1_000_000 // len(piece)) + end
        began = time.monotonic()
        records = list(derived_records(list(SOURCE.items()), message(page.encode())))
        assert len(records) == 2 and records[1]["content"].startswith(b"start")
        assert time.monotonic() - began < 10
