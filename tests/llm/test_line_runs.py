"""Runs of repeated lines against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from adfacts.llm.line_runs import without_repeated_lines

SCHEMA = "doc_id long, text string, doc string, n_chars long"


def brute(rows: list[tuple[int, str]], min_words: int) -> dict[tuple[int, str], str]:
    """Deletes every line of every run of min_words words that has an earlier occurrence."""
    docs = [(i, t, t.split("\n")) for i, t in sorted(set(rows))]
    seen: dict[tuple[str, ...], tuple[int, int]] = {}
    gone = set()
    for d, (_, _, lines) in enumerate(docs):
        for s in range(len(lines)):
            for e in range(s + 1, len(lines) + 1):
                run = tuple(" ".join(x.split()) for x in lines[s:e])
                if sum(len(x.split()) for x in run) >= min_words and run[0] and run[-1]:
                    if run in seen:
                        gone |= {(d, i) for i in range(s, e)}
                    else:
                        seen[run] = (d, s)
    return {(i, t): "\n".join(x for n, x in enumerate(lines) if (d, n) not in gone) for d, (i, t, lines) in enumerate(docs)}


@pytest.mark.parametrize("min_words", [1, 4])
def test_equals_brute_force(spark, min_words):
    draw = random.Random(min_words)
    lines = ["a", "b c", "d", "e f g", "", "h i", "j k l m n"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 9)))) for i in range(60)]
    frame = spark.createDataFrame([(i, t, "x", len(t)) for i, t in rows], SCHEMA)
    out = without_repeated_lines(frame, min_words).collect()
    kept = {r.doc_id: [x for x in r.text.split("\n") if x] for r in out}
    assert kept == {i: [x for x in t.split("\n") if x] for (i, _), t in brute(rows, min_words).items()}
    assert all(r.n_chars == len(r.text) for r in out)


def test_short_headers_and_footers_between_unique_lines(spark):
    head, foot = "News of the day from the whole valley", "All rights reserved."
    rows = [(i, f"{head}\nstory {i} has its own words\nYes.\nand number {i} ends\n{foot}", None, None) for i in range(4)]
    out = without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == {0: rows[0][1]} | {i: f"story {i} has its own words\nYes.\nand number {i} ends" for i in range(1, 4)}


def test_odd_rows(spark):
    long = "\n".join(f"line {i} of a long text" for i in range(3000))
    rows = [(1, None), (2, ""), (3, "one two three four"), (3, "one two three four"), (None, "one two three four"), (4, long), (5, long), (6, "one two\nthree four\n")]
    out = without_repeated_lines(spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA), 4).collect()
    assert sorted(((r.doc_id or 0, r.text, r.lines_removed) for r in out), key=str) == sorted(
        [(1, None, 0), (2, "", 0), (3, "one two three four", 0), (3, "one two three four", 0), (0, "", 1), (4, long, 0), (5, "", 3000), (6, "one two\nthree four\n", 0)],
        key=str,
    )


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_lines_take_linear_time(spark):
    lines = [f"line number {i} of many" for i in range(40_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(x for line in lines for x in (line, f"own {line}")))]
    start = time.monotonic()
    out = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert time.monotonic() - start < 60
    assert out[1].lines_removed == 0 and out[2].lines_removed == 40_000
    assert out[2].text.split("\n") == [f"own {line}" for line in lines]
