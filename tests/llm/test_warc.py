"""All URLs, pages and corrupt files in this module are synthetic test data."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlelake import UsageError
from candlelake.llm.derivatives import (
    build_derivatives,
    derive_records,
    flatten_derived_records,
)
from candlelake.llm.warc import read_archives, write_archives
from candlelake.llm.web_pages import Page, Response, decode_text
from tests.llm.texts import to_multiset

HTML = """<!DOCTYPE html><html><head><meta name=author content='A &amp; B'><title>Caf&eacute;  news</title>
<style>p{}</style><script src="/s.js">var t = "</p>";</script></head><body><!-- <p>hidden</p> -->
<p>One <b>bo</b>ld
line<br>1 < 2 &lt;b&gt;<P><a title="a > b" HREF="/next?a=1&amp;b=2">Next</a></body></html>"""
TEXT = "Café news\nOne bold line\n1 < 2 <b>\nNext"


def sha1(content):
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def make_response_record(name, body, *http_headers, payload=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:example:{name}>",
        "WARC-Date": "2025-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": sha1(body if payload is None else payload),
        "Content-Length": str(len(block)),
    }
    return list(headers.items()), block


PAGE = make_response_record(
    "page",
    HTML.encode(),
    "Content-Type: text/html",
    "Set-Cookie: a=1",
    "Set-Cookie: b=2,\r\n c=3",
)
IMAGE = make_response_record(
    "image", b"\x89PNG\r\n\r\nWARC/1.1\r\n", "Content-Type: image/png"
)


def make_records_df(spark, *rows):
    schema = "headers array<struct<name: string, value: string>>, block binary"
    return spark.createDataFrame(list(rows), schema).selectExpr(
        "*", "1 AS problem", "'x' AS fields"
    )


def count_record_tuples(df):
    return to_multiset(
        (tuple(map(tuple, row.headers)), bytes(row.block)) for row in df.collect()
    )


def test_wet_and_wat_records_reference_source_response_and_each_other(spark):
    conversion, metadata = sorted(
        flatten_derived_records(derive_records(make_records_df(spark, PAGE))).collect()
    )
    source_headers = dict(PAGE[0])
    assert (conversion.record_type, conversion.content, metadata.record_type) == (
        "conversion",
        TEXT,
        "metadata",
    )
    assert (conversion.concurrent_to, metadata.concurrent_to) == (
        metadata.record_id,
        conversion.record_id,
    )
    for row in (conversion, metadata):
        lineage = (
            row.refers_to,
            row.captured_at,
            row.target_uri,
            row.source_block_digest,
            row.source_payload_digest,
        )
        assert lineage == tuple(source_headers.values())[1:6]
        assert (row.block_digest, row.problem) == (sha1(row.content.encode()), None)

    envelope = json.loads(metadata.content)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == list(map(list, PAGE[0]))
    assert envelope["Payload-Metadata"] == {
        "Block-Digest-Matches": True,
        "Payload-Digest-Matches": True,
        "HTTP-Response-Metadata": {
            "Status": 200,
            "Headers": [
                ["Content-Type", "text/html"],
                ["Set-Cookie", "a=1"],
                ["Set-Cookie", "b=2, c=3"],
            ],
            "Entity-Length": len(HTML),
            "HTML-Metadata": {
                "Head": {
                    "Title": "Café news",
                    "Metas": [{"name": "author", "content": "A & B"}],
                },
                "Links": [
                    {"path": "SCRIPT@/src", "url": "/s.js"},
                    {"path": "A@/href", "url": "/next?a=1&b=2"},
                ],
            },
        },
    }


def test_transfer_and_content_encodings(spark):
    content_type = "Content-Type: text/plain; charset=latin-1"
    gzipped = gzip.compress(b"caf\xe9")
    chunks = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    source_df = make_records_df(
        spark,
        make_response_record(
            "chunked",
            chunks,
            content_type,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
            payload=gzipped,
        ),
        make_response_record(
            "deflated",
            zlib.compress(b"tea", wbits=-15),
            content_type,
            "Content-Encoding: deflate",
        ),
        make_response_record(
            "cut", gzipped[:-9], content_type, "Content-Encoding: gzip"
        ),
        make_response_record(
            "bomb", gzip.compress(bytes(2000)), content_type, "Content-Encoding: gzip"
        ),
        make_response_record("altered", b"milk", content_type, payload=b"water"),
        make_response_record(
            "long", b"<p>word" * 200_000, "Content-Type: text/html; charset=none"
        ),
        IMAGE,
    )
    rows = flatten_derived_records(
        derive_records(source_df, max_inflated_bytes=1000)
    ).collect()
    texts = {
        row.target_uri.split("/")[-1]: row.content
        for row in rows
        if row.record_type == "conversion"
    }
    assert texts == {
        "chunked": "café",
        "deflated": "tea",
        "altered": "milk",
        "long": "\n".join(["word"] * 200_000),
    }
    assert len(rows) == len(texts) + 7
    errors = {row.target_uri.split("/")[-1]: row.problem for row in rows if row.problem}
    assert errors == {
        "cut": "unreadable content",
        "bomb": "unreadable content",
        "altered": "wrong digest",
    }


def test_edge_case_rows(spark):
    incomplete_record = [
        ("warc-type", "response"),
        ("WARC-Date", None),
        (None, "x"),
        None,
    ], None
    source_df = make_records_df(
        spark,
        (None, PAGE[1]),
        ([], b""),
        ([("WARC-Type", "request")], b"GET /"),
        incomplete_record,
        IMAGE,
        IMAGE,
    )
    first, second, missing_id_row = sorted(
        flatten_derived_records(derive_records(source_df)).collect(),
        key=lambda row: row.refers_to,
    )
    assert first == second and first.refers_to == "<urn:example:image>"
    assert (
        missing_id_row.refers_to.startswith("<urn:uuid:")
        and missing_id_row.captured_at is None
    )
    assert missing_id_row.source_block_digest == sha1(b"")
    assert derive_records(make_records_df(spark)).isEmpty()


def test_archive_round_trip_preserves_records(spark, tmp_path):
    source_df = make_records_df(spark, PAGE, IMAGE, IMAGE)
    assert write_archives(source_df.coalesce(1), str(tmp_path)) == 3
    (path,) = tmp_path.iterdir()
    assert (
        zlib.decompressobj(31).decompress(path.read_bytes()).count(b"WARC-Type: ") == 1
    )
    assert gzip.decompress(path.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    assert count_record_tuples(
        read_archives(spark, str(tmp_path)).where("headers[0].value = 'response'")
    ) == count_record_tuples(source_df)
    with pytest.raises(UsageError, match="not empty"):
        write_archives(source_df, str(tmp_path))


def test_corrupt_file_yields_complete_records_and_reports_error(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes(record + record[:-5])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:20]
    )
    (tmp_path / "other.txt").write_bytes(b"hello")
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [bytes(row.block) for row in rows if not row.problem] == [b"hi", b"hi"]
    assert sorted(row.problem.split(":")[0] for row in rows if row.problem) == [
        "cut.warc",
        "cut.warc.gz",
        "other.txt",
    ]


def test_build_derivatives_writes_wat_and_wet_directories(spark, tmp_path):
    source_df = make_records_df(spark, PAGE, IMAGE)
    write_archives(source_df, str(tmp_path / "crawl"))
    assert build_derivatives(spark, str(tmp_path / "crawl"), str(tmp_path)) == {
        "wat": 2,
        "wet": 1,
    }
    output_df = read_archives(spark, str(tmp_path / "wat")).union(
        read_archives(spark, str(tmp_path / "wet"))
    )
    assert count_record_tuples(
        output_df.where("headers[0].value != 'warcinfo'")
    ) == count_record_tuples(derive_records(source_df))


_FUZZ_FRAGMENTS = "< > </ <a <!-- <title> <script> <meta href= ' \" &# 999999999999 ; x HTTP/1.1 200 \r\n charset=utf-7 +2AA-"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*_FUZZ_FRAGMENTS.split(" "), " "])).map("".join))
def test_parsers_do_not_raise_on_fuzzed_input(text):
    Page.parse(decode_text(Response.parse(text.encode()).payload, text)).text.encode()
