"""Derived archive records, through every way a body may be encoded."""

from __future__ import annotations

import gzip
import zlib

import pytest

from tallyspark.llm.warc import derive, derive_records, parse_response

PAGE = b"<html><title>River notes</title><body><article><p>" + b"The river rose again. " * 5_000 + b"</p></article></body></html>"


def chunked(body: bytes, size: int = 7_001) -> bytes:
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def raw_deflate(body: bytes) -> bytes:
    packer = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    return packer.compress(body) + packer.flush()


def response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", "Content-Type: text/html", *headers, "", ""]).encode() + body


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (PAGE, []),
        (gzip.compress(PAGE), ["Content-Encoding: gzip"]),
        (gzip.compress(PAGE[:999]) + gzip.compress(PAGE[999:]), ["content-encoding: x-gzip"]),
        (zlib.compress(PAGE), ["Content-Encoding: deflate"]),
        (raw_deflate(PAGE), ["Content-Encoding: deflate"]),
        (chunked(PAGE), ["Transfer-Encoding: chunked"]),
        (chunked(gzip.compress(PAGE), 11), ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),
        (PAGE, ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),  # decoded when stored
        (PAGE, ["Content-Encoding: br"]),
    ],
)
def test_bodies_are_decoded(body, headers):
    assert parse_response(response(body, *headers))[2].encode() == PAGE


def test_a_broken_body_gives_what_is_left():
    start = parse_response(response(gzip.compress(PAGE, 0)[:50_000], "Content-Encoding: gzip"))[2]
    assert len(start) > 40_000 and PAGE.decode().startswith(start)
    cut = parse_response(response(chunked(PAGE)[:20_000], "Transfer-Encoding: chunked"))[2]
    assert len(cut) > 15_000 and PAGE.decode().startswith(cut)
    assert parse_response(response(b"\x1f\x8b broken", "Content-Encoding: gzip"))[2] == ""


def test_records_of_encoded_and_odd_responses(spark):
    rows = [("<urn:1>", {"WARC-Target-URI": "https://a.example/x"}, response(gzip.compress(PAGE), "Content-Encoding: gzip")), ("<urn:2>", None, None), (None, {}, b"")]
    responses = spark.createDataFrame(rows, "record_id string, headers map<string,string>, block binary")
    got = derive_records(responses).collect()
    expected = [r for i, h, b in rows for r in derive(i or "", h or {}, b or b"")]
    assert sorted((r.refers_to, r.warc_type, r.block) for r in got) == sorted((r[2], r[0], r[4]) for r in expected)
    text = next(r.block for r in got if r.refers_to == "<urn:1>" and r.warc_type == "conversion")
    assert text == " ".join(["The river rose again."] * 5_000)
    assert derive_records(responses.limit(0)).count() == 0
