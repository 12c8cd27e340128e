"""Derived web archive records: metadata and plain text of stored responses.

Every response record yields a ``metadata`` record with the response's headers,
title and links, and a ``conversion`` record with its visible text. Both name
the response in ``WARC-Refers-To``, keep its address, date and digests, and
carry a digest of their own block.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import send_small_batches
from tallyspark.llm.htmltext import page_lines

RECORD = "warc_type string, record_id string, refers_to string, headers array<struct<name:string,value:string>>, block string"
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-IP-Address", "WARC-Warcinfo-ID")
PIECE = 1 << 16
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
_LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def block_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body, up to where it breaks off; other bodies as they are."""
    parts, at = [], 0
    while line := re.compile(rb"\s*([0-9A-Fa-f]+)[^\r\n]*\r?\n").match(body, at):
        size, start = int(line[1], 16), line.end()
        if not size:
            break
        parts.append(body[start : start + size])
        at = start + size
    return b"".join(parts) if at or line else body


def _unpacked(body: bytes, window: int) -> bytes:
    """Decompress all members of a body; of a broken one what comes before the damage."""
    parts = []
    while body:
        member = zlib.decompressobj(window)
        try:
            for start in range(0, len(body), PIECE):
                parts.append(member.decompress(body[start : start + PIECE]))
        except zlib.error:
            break
        body = member.unused_data + body[start + PIECE :] if member.eof else b""
    return b"".join(parts)


def decoded_body(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without the encodings its headers name.

    Crawlers may store a decoded body under its former headers, so a body that doesn't
    look encoded stays as it is; so does one in an encoding other than gzip and deflate.
    """
    named = {n.lower(): v.lower() for n, v in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        body = _joined_chunks(body)
    for encoding in reversed(re.findall(r"[\w-]+", named.get("content-encoding", ""))):
        if encoding in ("gzip", "x-gzip") and body[:2] == b"\x1f\x8b":
            body = _unpacked(body, 16 + zlib.MAX_WBITS)
        elif encoding == "deflate":
            body = _unpacked(body, zlib.MAX_WBITS) or _unpacked(body, -zlib.MAX_WBITS) or body
    return body


def parse_response(block: bytes) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, headers and decoded body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(n.strip(), v.strip()) for n, _, v in (line.partition(":") for line in lines) if n.strip()]
    body = decoded_body(headers, body)
    kind = next((v for n, v in headers if n.lower() == "content-type"), "")
    charset = re.search(r"charset\s*=\s*\"?([\w.:-]+)", kind, re.I)
    try:
        return status, headers, body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that doesn't exist
        return status, headers, body.decode("utf-8", "replace")


def _derived(kind: str, source_id: str, source: dict[str, str], media: str, block: str) -> tuple:
    # The id follows from the source's, so a repeated run names the same records.
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}')}>"
    data = block.encode("utf-8", "replace")
    headers = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source_id)]
    headers += [(name, source[name]) for name in KEPT_HEADERS if source.get(name)]
    headers += [("WARC-Block-Digest", block_digest(data)), ("Content-Type", media), ("Content-Length", str(len(data)))]
    return kind, record_id, source_id, [{"name": n, "value": v} for n, v in headers], data.decode()


def derive(source_id: str, source: dict[str, str], block: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    status, headers, body = parse_response(block)
    address = source.get("WARC-Target-URI") or ""
    title = _TITLE.search(body)
    fields = [("http-status", status), *[(f"http-header-{n.lower()}", v) for n, v in headers]]
    if title:
        fields.append(("title", " ".join(title[1].split())))
    for link in dict.fromkeys(next(filter(None, m), "") for m in _LINK.findall(body)):
        try:
            fields.append(("outlink", urljoin(address, link)))
        except ValueError:  # an address that can't be read is kept as it stands
            fields.append(("outlink", link))
    about = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)
    text = "\n".join(line for _, line in page_lines(body))
    return [
        _derived("metadata", source_id, source, "application/warc-fields", about),
        _derived("conversion", source_id, source, "text/plain; charset=utf-8", text),
    ]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two derived records for every row of ``record_id, headers, block``.

    ``headers`` maps the response record's header names to values and ``block``
    holds the HTTP response as binary. Missing headers are left out and a missing
    block counts as empty; chunked and compressed bodies are decoded; repeated responses give repeated records. Returns the
    columns of ``RECORD``.
    """

    send_small_batches()

    @F.pandas_udf(f"array<struct<{', '.join(f.replace(' ', ':', 1) for f in RECORD.split(', '))}>>")
    def build(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        for ids, headers, blocks in batches:
            yield pd.Series(
                [
                    [dict(zip(names, r, strict=True)) for r in derive(i or "", dict(h or {}), bytes(b or b""))]
                    for i, h, b in zip(ids, headers, blocks, strict=True)
                ],
                dtype=object,
            )

    return responses.select(F.explode(build("record_id", "headers", "block")).alias("record")).select("record.*")


def record_bytes(headers: list[tuple[str, str]], block: str) -> bytes:
    """A record as it stands in an archive file."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block.encode() + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as archive text, one file per partition, through Spark's text writer."""
    head = F.array_join(F.transform("headers", lambda h: F.concat(h["name"], F.lit(": "), h["value"], F.lit("\r\n"))), "")
    whole = F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), F.col("block"), F.lit("\r\n"))
    records.select(whole.alias("value")).write.option("lineSep", "\r\n").text(folder)
