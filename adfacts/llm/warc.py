"""Metadata and plain-text records derived from the responses of a web archive (WARC 1.1).

Each response record gives two more: a metadata record (title, status, links, the
HTTP headers and the response's digests) and a conversion record (the page as plain
text). Both name the response in WARC-Refers-To and repeat its target, date and
payload digest, so either can be traced back without the response. Record ids come from
the response's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from adfacts.llm.tables import map_batches

RECORDS = "record_id string, warc_type string, refers_to string, target_uri string, record binary"

HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title)\b.*?(?:</\1\s*>|\Z)")
# A head may lack its end tag; the body's start ends it too. Without either, only the elements in HIDDEN go.
HEAD = re.compile(r"(?is)<head(?=[\s>/])(?:(?!<head[\s>/]).)*?(?:</head\s*>|(?=<body[\s>/]))")
# Group 1 is there for tags that start a new line of text. A match takes the whole tag, so no character is read twice.
TAG = re.compile(
    r"(?i)<(?:(/?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|blockquote|pre)\b)|[a-z/!?])[^>]*>"
)
ANCHOR = re.compile(r"(?i)<a\b[^>]*>")
TITLE, TITLE_END = re.compile(r"(?i)<title\b[^>]*>"), re.compile(r"(?i)</title")
LINK = re.compile(r"""(?i)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
# What the new records say in headers of their own, or what only holds for the old one.
OWN_HEADERS = {
    "warc-type", "warc-record-id", "warc-target-uri", "warc-date", "warc-block-digest", "warc-payload-digest",
    "content-type", "content-length",
}
CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"(?i)charset=[\"']?([\w-]+)")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record; headers without a value are left out, the length and the block's digest are added."""
    headers = {**headers, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    lines = [f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def fields(lines: str) -> list[tuple[str, str]]:
    """Header fields in order, with names in lower case; a continued line belongs to the field before it."""
    pairs = (line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", lines).splitlines())
    return [(name.strip().lower(), value.strip()) for name, colon, value in pairs if colon]


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record; of repeated headers, the last."""
    headers, block = parts(record)
    return dict(headers), block


def parts(record: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """All headers and the block of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = fields(head.decode("utf-8", "replace").partition("\n")[2])
    size = dict(headers).get("content-length", "")
    return headers, rest[: int(size)] if size.isdigit() else rest


def plain_text(page: str) -> str:
    """The visible text of a page, one line a block; text that is no well-formed markup stays as it is."""
    text = HEAD.sub(" ", HIDDEN.sub(" ", page))
    end = text.rfind(">") + 1  # no tag ends behind it
    text = TAG.sub(lambda tag: "\n" if tag[1] else " ", text[:end]) + text[end:]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def title_of(page: str) -> str | None:
    start = TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else None


def links_of(page: str) -> list[str]:
    """Targets of the page's links, in order."""
    anchors = ANCHOR.finditer(page, 0, page.rfind(">") + 1)
    found = (LINK.search(anchor[0]) for anchor in anchors)
    return [html.unescape(next(filter(None, link.groups()), "")) for link in found if link]


def unchunked(body: bytes) -> bytes:
    """The body without its chunk sizes, as far as it goes; one that is not in chunks stays as it is."""
    out, at = [], 0
    while at < len(body):
        size = CHUNK.match(body, at)
        if not size:
            return b"".join(out) if body[at:].strip(b"0123456789abcdefABCDEF\r") == b"" and out else body
        end = size.end() + int(size[1], 16)
        if end == size.end():
            break
        if body[end : end + 2] not in (b"\r\n", b"\r", b""):
            return body
        out.append(body[size.end() : end])
        at = end + 2
    return b"".join(out)


def inflated(body: bytes, wbits: int) -> bytes:
    """The decompressed body, of a damaged one what comes before the damage; one that is not compressed stays as it is."""
    out, at, stream = [], 0, zlib.decompressobj(wbits)
    try:
        while at < len(body):
            piece = body[at : at + 4096]
            out.append(stream.decompress(piece))
            at += len(piece) - len(stream.unused_data)
            if stream.eof:
                stream = zlib.decompressobj(wbits)
    except zlib.error:
        if not any(out):
            return body
    return b"".join(out)


def decoded(body: bytes, http: dict[str, str]) -> bytes:
    """The body without the codings that its HTTP headers name, the last one first.

    Archives may store a body decoded and keep its headers, so each coding is
    undone only where it is found. Codings other than chunked, gzip and deflate stay.
    """
    named = ",".join(http.get(name, "") for name in ("content-encoding", "transfer-encoding"))
    for coding in reversed([x.strip().lower() for x in named.split(",")]):
        if coding == "chunked":
            body = unchunked(body)
        elif coding in ("gzip", "x-gzip"):
            body = inflated(body, 31)
        elif coding == "deflate":  # with a zlib header, as the standard asks, or without
            headed = len(body) > 1 and body[0] & 15 == 8 and int.from_bytes(body[:2]) % 31 == 0
            body = inflated(body, 15 if headed else -15)
    return body


def derive(record: bytes) -> Iterator[tuple[str, str, str, str | None, bytes]]:
    """The two records that follow from a response; none from records of other types."""
    headers, block = parts(record)
    source = dict(headers)
    if source.get("warc-type") != "response":
        return
    head, _, body = block.partition(b"\r\n\r\n")
    status, _, lines = head.decode("latin-1").partition("\n")
    received = fields(lines)
    http = dict(received)
    charset = CHARSET.search(http.get("content-type", ""))
    content = decoded(body, http)
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    refers = source.get("warc-record-id") or f"<urn:{digest(record)}>"
    facts = [
        ("status", " ".join(status.split()[1:])),
        ("title", title_of(page)),
        ("source-block-digest", source.get("warc-block-digest") or digest(block)),
        *((f"source-{name}", value) for name, value in headers if name not in OWN_HEADERS),
        *((f"http-{name}", value) for name, value in received),
        *(("outlink", " ".join(link.split())) for link in links_of(page) if link),
    ]
    described = "".join(f"{k}: {v}\r\n" for k, v in facts if v).encode()
    payload = source.get("warc-payload-digest") or digest(body)
    for kind, content, new in (
        ("metadata", "application/warc-fields", described),
        ("conversion", "text/plain; charset=utf-8", plain_text(page).encode("utf-8", "replace")),
    ):
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, refers + kind)}>"
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": name,
            "WARC-Refers-To": refers,
            "WARC-Target-URI": source.get("warc-target-uri"),
            "WARC-Date": source.get("warc-date"),
            "WARC-Source-Payload-Digest": payload,
            "Content-Type": content,
        }
        yield name, kind, refers, source.get("warc-target-uri"), build(headers, new)


def derivatives(records: DataFrame) -> DataFrame:
    """The metadata and conversion records (RECORDS) of all responses in `records`, a table with a binary column `record`.

    Null records and records of other types give nothing; a repeated response gives
    its records again. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "warc_type", "refers_to", "target_uri", "record"]
        kinds = [pa.string()] * 4 + [pa.binary()]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.column(0).slice(start, 500).to_pylist()
                rows = list(zip(*(new for record in part if record for new in derive(record))))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(rows, kinds)], names)

    return records.select("record").transform(map_batches, run, RECORDS)
