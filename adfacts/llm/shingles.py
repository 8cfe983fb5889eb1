"""Distinct word shingles of texts, and SuperMinHash signatures over them."""

from __future__ import annotations

import numpy as np

from adfacts.llm.words import mix, word_hashes

_SEED = 0xD1342543DE82EF95
_STEP = np.uint64(_SEED)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct k-word shingle hashes of each row, and each row's offsets into them.

    A row with fewer than k words has one shingle, its whole sequence; a row
    without words has none.
    """
    words, rows = word_hashes(data, offsets)
    counts = np.diff(rows)
    sizes = np.where(counts == 0, 0, np.maximum(counts - k + 1, 1))
    owner = np.repeat(np.arange(len(counts)), sizes)
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(len(owner)) - first[owner] + rows[owner]
    short = counts < k
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    sums = np.zeros(len(owner), np.uint64)
    whole = short[owner]
    for j in range(k):
        word = padded[at + j]
        word[whole & (j >= counts[owner])] = 0
        sums = sums * _STEP + word
    sums = mix(sums)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        sums[start:end].sort()
    fresh = np.ones(len(sums), bool)
    fresh[1:] = (sums[1:] != sums[:-1]) | (owner[1:] != owner[:-1])
    sums, owner = sums[fresh], owner[fresh]
    return sums, np.searchsorted(owner, np.arange(len(counts) + 1))


def super_minhash(items: np.ndarray, rows: np.ndarray, m: int) -> np.ndarray:
    """SuperMinHash signatures (rows x m, 32 bits a slot) of sets of 64-bit items.

    Each item draws a random permutation of the m slots and offers the value
    j + u, with u uniform in [0, 1), to the j-th slot of its permutation; a slot
    keeps its least offer. Every offer of step j exceeds those of earlier
    steps, so a slot once filled is final, and a set stops at the first step
    after which all its slots are filled: for large sets, after a few steps.
    Rows without items keep zeros.
    """
    n = len(rows) - 1
    owner = np.repeat(np.arange(n), np.diff(rows))
    least = np.full(n * m, np.iinfo(np.uint64).max, np.uint64)
    open_slots = np.ones(n * m, bool)
    slots = None
    for j in range(m):
        draw = mix(items + np.uint64((j + 1) * _SEED % 2**64))
        pick = j + ((draw >> np.uint64(40)) % np.uint64(m - j)).astype(np.int64)
        if j == 0:
            slot = pick
        else:
            if slots is None:  # the permutations of the sets still open, after their first swap
                slots = np.tile(np.arange(m, dtype=np.uint8 if m <= 256 else np.int32), (len(items), 1))
                each = np.arange(len(items))
                slots[each, swapped], slots[:, 0] = 0, swapped
            slot = slots[each, pick].astype(np.int64)
            slots[each, pick] = slots[:, j]
            slots[:, j] = slot
        cell = owner * m + slot
        free = open_slots[cell]
        np.minimum.at(least, cell[free], draw[free] & np.uint64(0xFFFFFFFFFF))
        open_slots[cell] = False
        still = open_slots.reshape(n, m).any(axis=1)[owner]
        if not still.any():
            break
        if not still.all() or j == 0:
            items, owner, swapped = items[still], owner[still], slot[still]
            if slots is not None:
                slots, each = slots[still], np.arange(len(items))
    least[open_slots] = 0
    return (mix(least) >> np.uint64(32)).astype(np.uint32).reshape(n, m)
