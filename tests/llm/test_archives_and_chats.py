"""Archive records and quoted conversations. All pages and messages are made up for the tests."""

from __future__ import annotations

import gzip
import time
import zlib

import pytest

from adfacts.llm.quotes import reply_ordered
from adfacts.llm.warc import build, decoded, derivatives, derive, digest, parse, plain_text

PAGE = """<html><head><title>A &amp; B</title><script>var x = "<p>no</p>";</script></head>
<body><p>One <b>two</b></p><!-- gone --><ul><li>three</li></ul>5 &lt; 6 <a href='/next'>on</a><script>open"""


def response(page: str | None, **headers) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (page or "").encode()
    return build({"WARC-Type": "response", "WARC-Record-ID": "<urn:x:1>", "WARC-Target-URI": "http://a.example/", **headers}, block)


def test_derived_records(spark):
    rows = [(response(PAGE),), (None,), (b"",), (b"no record",), (build({"WARC-Type": "request"}, b"GET"),), (response(None),)]
    out = derivatives(spark.createDataFrame(rows, "record binary")).collect()
    assert [r.warc_type for r in out] == ["metadata", "conversion"] * 2
    parsed = [parse(bytes(r.record)) for r in out]
    for row, (headers, block) in zip(out, parsed):
        assert headers["warc-refers-to"] == row.refers_to == "<urn:x:1>"
        assert headers["warc-block-digest"] == digest(block) and int(headers["content-length"]) == len(block)
    assert parsed[0][0]["warc-source-payload-digest"] == digest(PAGE.encode())
    assert parsed[1][1].decode() == "One two\nthree\n5 < 6 on"
    facts = parsed[0][1].decode()
    assert "title: A & B\r\n" in facts and "outlink: /next\r\n" in facts and "http-content-type: text/html" in facts
    assert parsed[3][1] == b""


def test_head_without_end_tag():
    head = "<html><head><title>T</title><style>p {}</style><script>'<body>'</script>"
    assert plain_text(f"{head}<body><p>All the text</p>") == "All the text"
    assert plain_text(f"{head}<p>All the text</p>") == "All the text"
    assert plain_text(f"{head}x</head><header>All</header> the text") == "All\nthe text"


def in_chunks(body: bytes) -> bytes:
    parts = [body[i : i + 40] for i in range(0, len(body), 40)]
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


@pytest.mark.parametrize(
    "codings, body",
    [
        ("Transfer-Encoding: chunked", in_chunks(PAGE.encode())),
        ("Content-Encoding: gzip", gzip.compress(PAGE[:50].encode()) + gzip.compress(PAGE[50:].encode())),
        ("Content-Encoding: deflate", zlib.compress(PAGE.encode())),
        ("Content-Encoding: deflate", zlib.compress(PAGE.encode(), wbits=-15)),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", in_chunks(gzip.compress(PAGE.encode()))),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", PAGE.encode()),
        ("Content-Encoding: deflate", PAGE.encode()),
    ],
)
def test_bodies_stored_as_sent(codings, body):
    block = f"HTTP/1.1 200 OK\r\n{codings}\r\n\r\n".encode() + body
    described, text = (parse(row[4]) for row in derive(build({"WARC-Type": "response"}, block)))
    assert text[1].decode() == "One two\nthree\n5 < 6 on"
    assert b"title: A & B\r\n" in described[1] and b"outlink: /next\r\n" in described[1]
    assert text[0]["warc-source-payload-digest"] == digest(body)


def test_body_cut_short():
    text = " ".join(map(str, range(5000))).encode()
    whole = gzip.compress(text)
    assert len(decoded(whole[:-3000], {"content-encoding": "gzip"})) > 5000
    assert decoded(in_chunks(text)[:-30], {"transfer-encoding": "chunked"}) in text


def test_reply_order(spark):
    schema = "conv_id long, turn long, role string, text string, thread string"
    rows = [
        (1, 0, "user", "How are you?", ""),
        (1, 1, "user", "What time is it?", ""),
        (1, 2, "assistant", "> how  are you?\nFine.", ""),
        (1, 3, "assistant", "> What time is it?\nNoon.", ""),
        (1, 4, "user", ">> How are you?\n> Fine.\nGood.", ""),
        (1, 5, "user", "> never said\nHm.", ""),
        (1, 6, "user", None, None),
        (1, 7, "user", "> Good.", None),
        (None, 1, "user", "> Good.\nx", None),
    ]
    out = reply_ordered(spark.createDataFrame(rows, schema)).collect()
    assert [(r.conv_id, r.thread, r.turn, r.reply_to, r.text) for r in out] == [
        (None, 1, 1, None, "x"),
        (1, 0, 0, None, "How are you?"),
        (1, 0, 2, 0, "Fine."),
        (1, 0, 4, 2, "Good."),
        (1, 0, 7, 4, ""),
        (1, 1, 1, None, "What time is it?"),
        (1, 1, 3, 1, "Noon."),
        (1, 5, 5, None, "Hm."),
        (1, 6, 6, None, None),
    ]
    assert reply_ordered(spark.createDataFrame([], schema)).count() == 0


def test_a_repeated_message_is_answered_at_its_latest_place(spark):
    texts = ["Thanks.", "> Thanks.\nSure.", "Thanks.", "> Thanks.\nAny time.", ">> Thanks.\n> Sure.\nBye."]  # made up for the test
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    out = reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in out} == {0: None, 1: 0, 2: None, 3: 2, 4: 1}


@pytest.mark.parametrize("piece", ["<a ", "<title>", "<title ", "<p", "<a href=x <", "<head>", "<!-- ", "</script "])
def test_broken_pages_take_linear_time(piece):
    page = piece * (300_000 // len(piece))
    block = b"HTTP/1.1 200 OK\r\n\r\n" + page.encode()
    start = time.process_time()
    for tail in (b"", b">"):
        assert len(list(derive(build({"WARC-Type": "response"}, block + tail)))) == 2
    assert time.process_time() - start < 5


def test_all_source_headers_are_kept():
    block = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\nx"
    described = parse(next(derive(build({"WARC-Type": "response", "WARC-IP-Address": "192.0.2.1"}, block)))[4])[1]
    for line in (b"http-set-cookie: a=1", b"http-set-cookie: b=2", b"source-warc-ip-address: 192.0.2.1"):
        assert line + b"\r\n" in described
