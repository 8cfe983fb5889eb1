"""Words of Arrow text columns as arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Work goes through numpy over the bytes of a chunk of
rows at a time, so memory stays bounded and no Python code runs per word. A
text longer than a chunk is a chunk of its own and is always read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTES = np.arange(256)
FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def row_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of successive runs of rows of about `most` bytes; null reads as empty."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and per-row offsets of the runs where `inside` holds, cut at row borders."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[borders] = inside[borders]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept for the next chunk."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 2 * CHUNK_BYTES:
            _powers[int(base)] = have
    return have[:n]


def prefix_sums(data: np.ndarray, fold: bool = True) -> np.ndarray:
    """What `hashes_between` needs of a chunk; `fold` reads A-Z as a-z."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.take(_CODES[FOLDED] if fold else _CODES, data, out=sums[1:])
    sums[1:] *= powers(_BASE, len(data))
    return np.cumsum(sums, out=sums)


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span that does not depend on where the span lies."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    return hashes_between(prefix_sums(data, fold), starts, ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z folded, and each row's offsets into them."""
    starts, ends, rows = spans(~SPACE[data], offsets)
    return span_hashes(data, starts, ends), rows


class KnownWords:
    """Ids of words by hash, kept from one chunk to the next so that each word is encoded about once.

    The first `most` distinct words stay; those of later chunks are encoded again.
    """

    def __init__(self, most: int) -> None:
        self.most = most
        self.table = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def ids(self, keys: np.ndarray, encode: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, size, ids): the ids of the word with keys[i] are ids[begin[i] : begin[i] + size[i]].

        `keys` are sorted and distinct. `encode` takes the places of the new ones and gives (begin, size, ids) alike.
        """
        known, begins, sizes, ids = self.table
        new = np.flatnonzero(~np.isin(keys, known, assume_unique=True))
        if len(new):
            begin, size, found = encode(new)
            at = np.searchsorted(known, keys[new])
            known, begins = np.insert(known, at, keys[new]), np.insert(begins, at, begin + len(ids))
            sizes, ids = np.insert(sizes, at, size), np.concatenate([ids, found])
            if len(known) <= self.most:
                self.table = known, begins, sizes, ids
        at = np.searchsorted(known, keys)
        return begins[at], sizes[at], ids
