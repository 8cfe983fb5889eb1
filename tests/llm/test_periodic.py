"""Back-to-back repetition against a search of every period, and what is left of the texts."""

from __future__ import annotations

import random

import pytest

from adfacts.llm.periodic import repetition_report, without_repetition

WORDS = ["la", "La", "na", "é"]


def expected_runs(words: list[str], least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at < len(words) - period and words[at] == words[at + period]:
                continue
            length = at + period - start
            if length >= max(least, times * period):
                found.setdefault((start, length), period)
            start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts(n: int) -> list[str]:
    """Texts of few different words, most of which loop from some place on; made up for the test."""
    rng, texts = random.Random(7), []
    for _ in range(n):
        words = [rng.choice(WORDS[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 80))]
        at, period = rng.randint(0, len(words)), rng.randint(1, 9)
        looped = words[:at] + [words[min(at + i % period, len(words) - 1)] for i in range(len(words) - at)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(looped))
    return texts


def test_runs_and_collapsed_texts_match_a_full_search(spark):
    texts = [*made_up_texts(400), "", " \n", None, "x " * 30_000, "a b c d"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in without_repetition(frame).collect():
        words = (row.text or "").encode().split()
        runs = expected_runs(words) if row.text != "x " * 30_000 else [(0, 30_000, 1)]
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("text,top", [("a " * 7 + "b c " * 5 + "d", (0, 7, 1, 7000)), ("a b " * 4 + "a", (0, 9, 2, 4500)), ("a b", (None,) * 4)])
def test_report_names_the_most_repeated_run(spark, text, top):
    row = repetition_report(spark.createDataFrame([(1, text, "x")], "doc_id long, text string, runs string")).first()
    assert (row.start, row.length, row.period, row.exponent_milli) == top
    assert row.n_runs == len(expected_runs(text.split()))


def test_empty_table_stays_empty(spark):
    assert without_repetition(spark.createDataFrame([], "text string, doc_id long")).count() == 0
