"""Packed windows hold every token once, in order, and need no padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from adfacts.llm.packing import TOKENIZER, Windows, document_windows, packed


def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def check_windows(rows, size: int) -> dict[int, int]:
    """The windows' lengths, after checking that pieces lie side by side."""
    filled = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert all(n <= size and (n == size or n & (n - 1) == 0) for n in filled.values())
    return filled


@pytest.mark.parametrize("most_open", [1, 1000])
def test_pieces_spell_the_tokenizers_ids(spark, sf001, most_open):
    from tokenizers import Tokenizer

    odd = ["", None, "  It's  12 é İSTANBUL ", "<|endoftext|>x <|startoftext|>", "word " * 5000]
    frame = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    frame = frame.union(spark.createDataFrame([(-i - 1, text) for i, text in enumerate(odd)], frame.schema))
    rows = packed(frame.repartition(3), model(), window=256, most_open=most_open).collect()
    check_windows(rows, 256)
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == len(found[row.doc_id]) and row.length == len(row.ids) // 4
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        assert row.start + row.length <= row.doc_tokens
    tokenizer = Tokenizer.from_file(model())
    for doc_id, text in frame.collect():
        assert found.pop(doc_id) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert not found


def test_report_over_the_table(spark, sf001):
    rows = document_windows(spark, sf001).collect()
    lengths = check_windows(rows, 2048)
    tokens = {row.doc_id: row.doc_tokens for row in rows}
    assert sum(lengths.values()) == sum(tokens.values())


def test_sum_of_squares_rule():
    windows = Windows(10, 100, 0)
    for length in (6, 6, 3):  # a new window for 3 would leave 2 * 2 + 1 * 1; on a 6 it leaves 1 + 1
        list(windows.add(0, np.zeros(length, np.uint32)))
    assert {level: int(n) for level, n in enumerate(windows.counts) if n} == {6: 1, 9: 1}
    assert windows.level_for(4) == 6


def test_empty_table_has_no_windows(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string, ids string"), model()).count() == 0
