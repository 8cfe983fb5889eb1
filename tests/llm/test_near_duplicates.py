"""Near-duplicate groups against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from adfacts.llm.components import components
from adfacts.llm.near_duplicates import candidates, near_duplicates
from adfacts.llm.shingles import super_minhash

SCHEMA = "doc_id long, text string, class string"


def shingles(text: str | None) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset([tuple(words)] if 0 < len(words) < 5 else (tuple(words[i : i + 5]) for i in range(len(words) - 4)))


def brute(rows: list[tuple[int, str]]) -> dict[int, int]:
    sets, least = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


def texts(seed: int, families: int, copies: int, words: int) -> list[tuple[int, str]]:
    draw, rows = random.Random(seed), []
    for _ in range(families):
        base = [str(draw.randrange(10_000)) for _ in range(words)]
        for _ in range(copies):
            edited = base[:]
            for _ in range(draw.randrange(4)):
                edited[draw.randrange(words)] = "edit" + str(draw.randrange(10_000))
            rows.append(" ".join(edited))
    draw.shuffle(rows)
    return list(enumerate(rows))


def test_equals_brute_force(spark):
    rows = texts(1, 12, 8, 90)
    out = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in out} == brute(rows)
    assert {r.doc_id: r.n_shingles for r in out} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_groups_larger_than_a_part(spark):
    rows = texts(2, 2, 60, 90)
    out = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA), part=20).collect()
    assert {r.doc_id: r.component_id for r in out} == brute(rows)


def test_pairs_in_a_crowded_bucket_meet(spark):
    draw, rows = np.random.default_rng(5), []
    for pair in range(60):
        signature = draw.integers(0, 2**32, 63, dtype=np.uint32).tobytes()
        rows += [(2 * pair, 75 + pair, signature, [1]), (2 * pair + 1, (75 + pair) * 4 // 3, signature, [1])]
    signed = spark.createDataFrame(rows, "doc_id long, n_shingles long, signature binary, bands array<long>")
    found = {r.node: r.root for r in candidates(signed, 75, 10).collect()}
    assert found == {2 * pair + 1: 2 * pair for pair in range(60)}


def test_odd_rows(spark):
    long = " ".join(map(str, range(60_000)))
    rows = [(5, None), (6, " \n"), (7, "One two"), (3, "one\ttwo"), (3, "one\ttwo"), (8, "one two three"), (None, "one two"), (9, long), (10, long + " x")]
    out = near_duplicates(spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.component_id, r.kept) for r in out} == {
        5: (5, True), 6: (6, True), 7: (3, False), 3: (3, True), 8: (8, True), None: (None, True), 9: (9, True), 10: (9, False),
    }
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long").repartition(16)).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1400)}


def test_signature_estimates_similarity():
    draw = np.random.default_rng(3)
    errors = []
    for _ in range(200):
        items = draw.integers(0, 2**63, 130, dtype=np.uint64)
        both = super_minhash(np.concatenate([items[:100], items[30:]]), np.array([0, 100, 200]), 64)
        errors.append((both[0] == both[1]).mean() - 70 / 130)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07
