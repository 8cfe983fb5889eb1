"""Packing of tokenized documents into windows by the sum-of-squares rule.

Every task reads its documents once, tokenizes them, and puts each where it keeps
the counts of half-filled windows evenly spread: of all fill levels that have room,
the document goes to the one after which the sum of the squared counts is least. The
counts are one array, indexed by level. A document longer than a window fills whole
windows first, and only its rest is placed.

Nothing moves between tasks. Memory holds the open windows alone, of which a task
keeps `most_open` at most: beyond that, a document is cut to fill the fullest one.
At the end of a task, the open windows are joined and cut into full ones. What is
left is cut into windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.llm.tables import map_batches, read_table
from adfacts.llm.words import SPACE, KnownWords, row_chunks, span_hashes, spans

TOKENIZER = "word_bpe_49k.json"
WINDOW = 2048
END = 1
MOST_OPEN = 1024
KNOWN_WORDS = 1 << 20
SPACE_BYTE = np.uint8(0x20)

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of texts, for a tokenizer that never joins what white space parts.

    Only words not seen before are encoded, joined by single spaces into one text; the
    space is made a token of its own that tells their ids apart. The first KNOWN_WORDS stay known.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.add_special_tokens([AddedToken(" ", normalized=False)])
        self.space = self.tokenizer.token_to_id(" ")
        self.known = KnownWords(KNOWN_WORDS)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        length = ends - starts + 1
        stop = np.cumsum(length)
        joined = np.append(data, SPACE_BYTE)[np.repeat(starts - stop + length, length) + np.arange(stop[-1])]
        joined[stop - 1] = SPACE_BYTE
        found = self.tokenizer.encode_batch_fast([joined.tobytes().decode("utf-8", "replace")], add_special_tokens=False)
        ids = np.array(found[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.space)
        begin = np.concatenate([[0], marks[:-1] + 1])
        return begin, marks - begin, ids

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts that `offsets` cuts `data` into, each with `end` behind, and the texts' offsets into them."""
        starts, ends, rows = spans(~SPACE[data], offsets)
        keys, first, word = np.unique(span_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
        begin, sizes, ids = self.known.ids(keys, lambda new: self._encode(data, starts[first[new]], ends[first[new]]))
        begin, sizes = np.append(begin, len(ids)), np.append(sizes, 1)
        word = np.insert(word, rows[1:], len(keys))
        count = sizes[word]
        total = np.concatenate([[0], np.cumsum(count)])
        flat = np.append(ids, np.uint32(end))[np.repeat(begin[word] - total[:-1], count) + np.arange(total[-1])]
        return flat, total[rows + np.arange(len(rows))]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


class Windows:
    """Open windows by fill level. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, size: int, most_open: int, first_id: int) -> None:
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.n_open = 0

    def level_for(self, length: int) -> int:
        """The fill level whose window takes `length` more tokens at the least sum of squared counts; ties to the fullest."""
        change = 2 * (self.counts[length:] - self.counts[: self.size - length + 1]) + 2
        change[0] -= 1  # a new window leaves no level,
        change[-1] -= 1  # and a full one enters none
        closed = self.counts[: self.size - length + 1] == 0
        closed[0] = False
        change[closed] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def _take(self, level: int) -> list[tuple]:
        if level == 0:
            return []
        self.counts[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Place a document; gives the rows of every window that this fills."""
        start, total = 0, len(ids)
        while start < total:
            left = total - start
            if left >= self.size:
                yield from self.rows([(doc_id, start, ids[start : start + self.size], total)])
                start += self.size
                continue
            level = self.level_for(left)
            if level == 0 and self.n_open >= self.most_open:
                level = int(np.flatnonzero(self.counts)[-1])
            window = self._take(level)
            length = min(left, self.size - level)
            window.append((doc_id, start, ids[start : start + length], total))
            start += length
            if level + length == self.size:
                yield from self.rows(window)
            else:
                self.counts[level + length] += 1
                self.n_open += 1
                self.open[level + length].append(window)

    def rows(self, window: Iterable[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in window:
            yield doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> Iterator[tuple]:
        """The rows of all that is still open, cut into full windows and then into powers of two."""
        pieces = [piece for level in reversed(self.open) for window in level for piece in window]
        left = sum(len(piece[2]) for piece in pieces)
        window, room = [], self._length(left)
        for doc_id, start, ids, total in pieces:
            while len(ids):
                window.append((doc_id, start, ids[:room], total))
                taken = len(window[-1][2])
                start, ids, room, left = start + taken, ids[taken:], room - taken, left - taken
                if not room:
                    yield from self.rows(window)
                    window, room = [], self._length(left)

    def _length(self, left: int) -> int:
        return self.size if left >= self.size else 1 << left.bit_length() >> 1


def packed(
    documents: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END, most_open: int = MOST_OPEN
) -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies in its sequence.

    `ids` holds the piece's token ids, little-endian and four bytes each. Every document
    ends with the id `end`; one with a null or empty text is that id alone. A row without
    a doc_id is packed like any other, and repeated rows are packed each. Other columns are
    ignored. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        windows = Windows(window, most_open, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for row, data, offsets in row_chunks(batch.column(1)):
                ids, cuts = encoder.encode(data, offsets, end)
                rows = []
                for i, doc_id in enumerate(batch.column(0).slice(row, len(offsets) - 1).to_pylist()):
                    # a copy, as an open window must not hold the whole chunk
                    rows += windows.add(doc_id, ids[cuts[i] : cuts[i + 1]].copy())
                yield _batch(rows)
        yield _batch(list(windows.finish()))

    return documents.select(F.col("doc_id").cast("long"), "text").transform(map_batches, run, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document of the `documents` table lies, with a checksum of its ids."""
    pieces = packed(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
