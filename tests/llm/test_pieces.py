"""Piece encoding against the sentencepiece library, and round trips."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from adfacts.llm.lattice import frequent_words
from adfacts.llm.pieces import MODEL, decoded, encoded, load

TEXTS = ["Hello  world\nfoo", "", " ", "  a ", "tabs\tand 漢字 €", "\n\n", "x" * 5000, "word " * 3000, "Straße naïve café", "😀 a😀b"]


@pytest.fixture(scope="module")
def pieces():
    return load()


def as_unigram() -> sentencepiece.SentencePieceProcessor:
    """The same pieces and scores, with the file's model type set to unigram, whose encoder also takes the best path."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        proto = bytearray(file.read())

    def number(at):
        value = shift = 0
        while True:
            value |= (proto[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if proto[at - 1] < 128:
                return value, at

    at = 0
    while at < len(proto):
        tag, at = number(at)
        size, at = number(at)
        if tag >> 3 == 2:  # the trainer's settings, of which field 3 is the model type
            end = at + size
            while at < end:
                tag, at = number(at)
                if tag == 3 << 3:
                    proto[at] = 1
                size, at = number(at) if tag & 7 in (0, 2) else (4, at)
                at += size if tag & 7 in (2, 5) else 0
        else:
            at += size
    return sentencepiece.SentencePieceProcessor(model_proto=bytes(proto))


def test_ids_are_the_tokenizers(pieces, sf001):
    texts = [*TEXTS, "aaaaaaa", *pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist()]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    assert pieces.encode(pa.array(texts)).to_pylist() == [text if text is None else library.encode(text) for text in texts]


def test_paths_score_as_high_as_the_librarys(sf001):
    """Equal totals can have several paths, so totals are compared; the library's plain encode() rounds scores."""
    texts = pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist()
    words = sorted({word for text in texts if text for word in text.split()})[:4000]
    library, pieces = as_unigram(), load()
    pieces.merges = False
    total = lambda ids: sum(library.get_score(i) for i in ids)
    found = pieces.encode(pa.array(words)).to_pylist()
    assert [total(x) for x in found] == [total(library.nbest_encode_as_ids(w, 2)[0]) for w in words]


def test_tables_of_words_give_the_tokenizers_ids(spark, pieces, sf001):
    texts = pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist()
    words = sorted({" " + word for text in texts if text for word in text.split()})[:3000]
    words += [" " + w for w in ("aaaaaaa", "漢字", "😀a😀b", "\x01", "Straße", "xyzzy" * 12)] + ["  ", "   a", "\n", "after"]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    found = {r.word: r.ids for r in pieces.solved(frame).collect()}
    assert len(found) == len(words)
    assert {w: found[w] for w in words if w[0] == " "} == {w: library.encode(w[1:]) for w in words if w[0] == " "}
    assert found["\n"] == [pieces.byte_ids[10]] and library.encode("\nafter")[-len(found["after"]):] == found["after"]


def test_tables_of_words_take_the_best_path(spark, sf001):
    texts = pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist()
    words = sorted({" " + word for text in texts if text for word in text.split()})[:2000]
    library, pieces = as_unigram(), load()
    pieces.merges = False
    found = pieces.solved(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    total = lambda ids: sum(library.get_score(i) for i in ids)
    assert len(found) == len(words)
    assert all(total(r.ids) == total(library.nbest_encode_as_ids(r.word[1:], 2)[0]) for r in found)


def test_most_frequent_words_in_whole_classes(spark):
    rows = [("a", 5), ("a", 4), ("b", 8), ("c", 3), ("d", 2), ("e", 1)]
    counted = spark.createDataFrame(rows, "word string, times long")
    kept = lambda most: {r.word for r in frequent_words(counted, most).collect()}
    assert [kept(1), kept(2), kept(3), kept(4), kept(9)] == [set(), {"a", "b"}, {"a", "b"}, {"a", "b", "c", "d"}, set("abcde")]


def test_round_trip_and_odd_rows(spark, pieces):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None, TEXTS[0]])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    out = decoded(encoded(frame, pieces), pieces).orderBy("doc_id").collect()
    assert [r.decoded for r in out] == [t for _, t, _ in rows]
    assert out[1].pieces == [] and out[len(TEXTS)].pieces is None
    assert encoded(frame.limit(0), pieces).count() == 0


def test_decodes_any_ids(pieces):
    out = pieces.decode(pa.array([[1, 2, -5, 10**6, None], [pieces.byte_ids[0xFF]]], pa.list_(pa.int32())))
    assert out.to_pylist() == ["", "�"]
