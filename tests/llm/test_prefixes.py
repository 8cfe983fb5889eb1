"""The prefix trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from adfacts.llm.prefixes import Slots, prefix_nodes

TURNS = "conv_id long, turn long, role string, text string"


def expected(turns, others=()):
    """The same nodes from dictionaries of whole prefixes."""
    talks = {conv: [] for conv in others if conv is not None}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(t[2:] for t in sorted(rows)) for conv, rows in talks.items()}
    members, children = {(): set()}, {(): set()}
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], set()).add(conv)
            children.setdefault(talk[:d], set())
            if d:
                children[talk[: d - 1]].add(talk[:d])

    def below(node):
        leaves, saved = (0 if children[node] else 1), 0
        if node:
            saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(convs, default=None), len(node), parent, len(convs), len(children[node]), *below(node), digest))
    return out


def made_up_turns(conversations: int, seed: int) -> list[tuple]:
    """Short chats that often begin alike; made up for the test, with nulls, empty texts and repeated turns."""
    rng, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(rng.choice([1, 2, 4, 7])):
            role = rng.choice(["user", "user", "assistant", None])
            text = rng.choice(["yes", "yes", "no  thanks\tat all", "", None, "a\nb"])
            rows.append((conv * 7 % conversations, rng.choice([turn, turn, turn, None]), role, text))
    return rows + [(None, 1, "user", "nobody's")]


@pytest.mark.parametrize("part", [1_000_000, 40, 3])
def test_trie_matches_prefix_dictionaries(spark, part):
    turns = made_up_turns(120, part)
    frame = spark.createDataFrame(turns, TURNS)
    others = spark.createDataFrame([(5,), (900,), (901,), (None,)], "conv_id long")
    rows = prefix_nodes(frame, others, part=part).collect()
    got = {tuple(row) for row in rows}
    assert len(got) == len(rows)
    assert got == expected(turns, [5, 900, 901])


def test_no_conversations_leave_the_root(spark):
    empty = spark.createDataFrame([], TURNS + ", parent long")
    assert {tuple(row) for row in prefix_nodes(empty).collect()} == expected([])


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(3)
    node, check = (rng.integers(-(2**63), 2**63 - 1, 5000) for _ in range(2))
    node[1] = node[0]  # equal in one half of the key
    slots = Slots(node, check)
    assert sorted(slots.find(node, check)) == list(range(5000))
    assert (slots.find(node, check + 1) == -1).all()
