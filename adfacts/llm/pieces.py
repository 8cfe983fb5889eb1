"""SentencePiece encoding and decoding by a lattice of pieces over distinct words.

Pieces never reach across a space, so a text is a sequence of words that can be solved
apart. The distinct words of all texts are counted, and the most frequent ones, at most FREQUENT_WORDS,
are solved as tables (see `lattice`). Their ids go to every task, which looks up the words of its texts.
A task solves the words that it does not find there, rare or very long ones, by the same rule in
numpy. Either way the ids are those that the model's own tokenizer gives. Characters
without a piece fall back to byte pieces.

The texts never move between machines: only the piece table and the frequent words do.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfacts.llm.lattice import frequent_words, solved
from adfacts.llm.tables import map_batches, read_table
from adfacts.llm.words import KnownWords, hashes_between, prefix_sums, row_chunks, span_hashes

MODEL = "piece_bpe_32k.model"
MARK = "▁"
CHUNK = 1 << 19
SPACE, FEED = 0x20, 0x0A
UNKNOWN_COST = 10
FREQUENT_WORDS = 1 << 17
KNOWN_WORDS = 1 << 19
LONGEST = 64


def marked(texts: pa.Array) -> pa.Array:
    """Texts as the pieces spell them: a space before the first word of each, and spaces for their marks."""
    texts = pc.replace_substring(texts.cast(pa.large_string()), MARK, " ")
    none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    return pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of a chunk of rows start. A word takes the spaces before it along; a line feed stands alone."""
    cut = np.zeros(len(data), bool)
    cut[1:] = ((data[1:] == SPACE) & (data[:-1] != SPACE)) | (data[1:] == FEED) | (data[:-1] == FEED)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def counted_words(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """(word, times) for the distinct words of each chunk of texts, but for those of over LONGEST bytes."""
    for _, data, offsets in row_chunks(marked(texts)):
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        short = ends - starts <= LONGEST
        starts, ends = starts[short], ends[short]
        _, first, times = np.unique(span_hashes(data, starts, ends, fold=False), return_index=True, return_counts=True)
        size = ends[first] - starts[first]
        goal = np.cumsum(size)
        spelled = data[np.repeat(starts[first] - goal + size, size) + np.arange(size.sum())]
        places = np.append(0, goal).astype(np.int32)
        words = pa.StringArray.from_buffers(len(first), pa.py_buffer(places), pa.py_buffer(spelled))
        yield pa.RecordBatch.from_arrays([words, pa.array(times, pa.int64())], ["word", "times"])


class Pieces:
    """The piece table of a SentencePiece model file, which must fall back to bytes and keep spaces as they are."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        self.bytes_of = [
            bytes([int(model.id_to_piece(i)[3:5], 16)])
            if model.is_byte(i)
            else b""
            if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace(MARK, " ").encode()
            for i in ids
        ]
        self.byte_ids = np.zeros(256, np.int32)
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[self.bytes_of[i][0]] = i
        plain = [i for i in ids if self.bytes_of[i] and not model.is_byte(i) and not model.is_unused(i)]
        if any(b" " in self.bytes_of[i].lstrip() or b"\n" in self.bytes_of[i] for i in plain):
            raise ValueError("pieces with inner spaces or line feeds are not supported")
        joined = b"".join(self.bytes_of[i] for i in plain)
        sizes = np.array([len(self.bytes_of[i]) for i in plain])
        ends = np.cumsum(sizes)
        keys = span_hashes(np.frombuffer(joined, np.uint8), ends - sizes, ends, fold=False)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain, np.int32)[order]
        scores = np.array([model.get_score(i) for i in plain])
        self.scores, self.unknown = scores[order], scores.min() - UNKNOWN_COST
        self.known = KnownWords(KNOWN_WORDS)
        self.merges = bool((scores == np.round(scores)).all())  # ranks of merges; other models have log probabilities
        self.sizes = np.unique(sizes)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    def table(self) -> pa.Table:
        """(piece, id, score) of every piece that stands for text, with spaces as such."""
        names = [self.bytes_of[i].decode() for i in self.ids]
        return pa.table({"piece": names, "id": self.ids, "score": self.scores})

    def solved(self, words: DataFrame) -> DataFrame:
        """(word, ids) for a table of distinct words as texts hold them, with the spaces before them."""
        table = words.sparkSession.createDataFrame(self.table())
        return solved(words, table, self.byte_ids, self.unknown, self.merges)

    def knowing(self, texts: DataFrame) -> Pieces:
        """These pieces with the ids of the frequent words of `text` at hand."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from counted_words(batch.column(0))

        counted = map_batches(texts.select("text"), count, "word string, times long")
        found = self.solved(frequent_words(counted, FREQUENT_WORDS)).toArrow().combine_chunks()
        known = copy.copy(self)
        known.known = KnownWords(KNOWN_WORDS)
        if len(found):
            (_, spelled, places), = row_chunks(found["word"], found.nbytes)
            ids = found["ids"].combine_chunks()
            sizes = pc.list_value_length(ids).to_numpy()
            keys = span_hashes(spelled, places[:-1], places[1:], fold=False)
            order = np.argsort(keys)
            begins = np.cumsum(sizes) - sizes
            known.known.table = keys[order], begins[order], sizes[order].astype(np.int64), ids.flatten().to_numpy().astype(np.uint32)
        return known

    def edges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, end, id, score) of every piece within the words, and of each character without a piece (id -1)."""
        owner_end = np.repeat(ends, ends - starts)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        left = owner_end[at] - at
        found, sums = [], prefix_sums(data, fold=False)
        for size in self.sizes:
            fits = left >= size
            at, left = at[fits], left[fits]
            keys = hashes_between(sums, at, at + size)
            hit = np.flatnonzero(self.maybe[keys >> np.uint64(42)])
            row = np.minimum(np.searchsorted(self.keys, keys[hit]), len(self.keys) - 1)
            same = self.keys[row] == keys[hit]
            hit, row = hit[same], row[same]
            found.append((at[hit], at[hit] + size, self.ids[row], self.scores[row]))
        begin = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        known = np.zeros(len(data) + 1, np.int64)
        for start, end, *_ in found:
            known[start] = np.where(known[start] == 0, end, np.minimum(known[start], end))
        alone = known[begin[:-1]] != begin[1:]
        start, end = begin[:-1][alone], begin[1:][alone]
        found.append((start, end, np.full(len(start), -1, np.int32), np.full(len(start), self.unknown)))
        return tuple(map(np.concatenate, zip(*found)))

    def best_paths(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best path of every word, and the words' offsets into them. The words fill `data`."""
        start, end, ids, scores = self.edges(data, starts, ends)
        place = end - np.repeat(starts, ends - starts)[end - 1]
        order = np.lexsort((start, end, place))
        start, end, ids, scores = start[order], end[order], ids[order], scores[order]
        cuts = np.searchsorted(place[order], np.arange(1, place.max(initial=0) + 2))
        best, chosen = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64)
        first = np.zeros(len(data) + 1, bool)
        first[starts] = True
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low == high:
                continue
            here = start[low:high]
            total = np.where(first[here], 0, best[here]) + scores[low:high]
            groups = np.flatnonzero(np.append(True, np.diff(end[low:high]) != 0))
            most = np.maximum.reduceat(total, groups)
            top = np.flatnonzero(total == np.repeat(most, np.diff(np.append(groups, high - low))))
            goal = end[low:high][top]
            top = top[np.append(True, np.diff(goal) != 0)]  # of equal paths, the one with the longest last piece
            # a word's end is the next one's start, whose own value is never read
            best[end[low:high][top]], chosen[end[low:high][top]] = total[top], low + top
        return self._walk(data, starts, ends, start, ids, chosen)

    def _walk(self, data, starts, ends, start, ids, chosen) -> tuple[np.ndarray, np.ndarray]:
        words, places, out = np.arange(len(starts)), ends.copy(), []
        while len(words):
            edge = chosen[places]
            out.append((words, places, start[edge], ids[edge]))
            places = start[edge]
            more = places > starts[words]
            words, places = words[more], places[more]
        if not out:
            return np.zeros(0, np.int32), np.zeros(len(starts) + 1, np.int64)
        word, end, begin, piece = map(np.concatenate, zip(*out))
        order = np.argsort(begin, kind="stable")
        return self._spelled(data, len(starts), word[order], begin[order], end[order], piece[order])

    def _spelled(self, data, n_words, word, begin, end, piece) -> tuple[np.ndarray, np.ndarray]:
        times = np.where(piece < 0, end - begin, 1)  # a character without a piece gives one id a byte
        row = np.repeat(np.arange(len(piece)), times)
        step = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        flat = np.where(piece[row] < 0, self.byte_ids[data[begin[row] + np.where(piece[row] < 0, step, 0)]], piece[row])
        return flat.astype(np.int32), np.searchsorted(word[row], np.arange(n_words + 1))

    def _scored(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(score, id) of the piece that each span spells; -inf and -1 without one."""
        keys = hashes_between(sums, start, end)
        row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        same = self.keys[row] == keys
        return np.where(same, self.scores[row], -np.inf), np.where(same, self.ids[row], -1).astype(np.int32)

    def merged(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As `best_paths`, for a model of merges: of two neighbours that spell a piece, the pair with the best score merges first.

        All words take a step at a time, each with all places of its best pair; words without any left are done.
        """
        sums = prefix_sums(data, fold=False)
        start = np.flatnonzero((data & 0xC0) != 0x80)
        end = np.append(start[1:], len(data))
        word = np.searchsorted(starts, start, "right") - 1
        piece, done = self._scored(sums, start, end)[1], []

        def pairs(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            right = np.minimum(left + 1, len(start) - 1)
            score, found = self._scored(sums, start[left], np.maximum(end[right], end[left]))
            return np.where((right > left) & (word[left] == word[right]), score, -np.inf), found

        score, joint = pairs(np.arange(len(start)))
        while len(start):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            best = np.maximum.reduceat(score, first)
            over = np.repeat(best == -np.inf, size)
            if over.any():
                done.append((start[over], end[over], word[over], piece[over]))
                start, end, word, piece, score, joint = (x[~over] for x in (start, end, word, piece, score, joint))
                best, size = best[best > -np.inf], size[best > -np.inf]
                if not len(start):
                    break
            top = score == np.repeat(best, size)
            # pairs that overlap are alike, as in "aaa": every second one merges
            turn = np.arange(len(top))
            turn -= np.maximum.accumulate(np.where(top & ~np.append(False, top[:-1]), turn, 0))
            left = np.flatnonzero(top & (turn % 2 == 0))
            end[left], piece[left] = end[left + 1], joint[left]
            stays = np.ones(len(start), bool)
            stays[left + 1] = False
            start, end, word, piece, score, joint = (x[stays] for x in (start, end, word, piece, score, joint))
            left -= np.arange(len(left))
            near = np.zeros(len(start), bool)
            near[left] = near[np.maximum(left - 1, 0)] = True
            again = np.flatnonzero(near)
            score[again], joint[again] = pairs(again)
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(starts) + 1, np.int64)
        begin, end, word, piece = map(np.concatenate, zip(*done))
        order = np.argsort(begin)
        return self._spelled(data, len(starts), word[order], begin[order], end[order], piece[order])

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, size, ids) of words, by the model's own rule."""
        size = ends - starts
        goal = np.cumsum(size)
        own = data[np.repeat(starts - goal + size, size) + np.arange(goal[-1])]
        ids, rows = (self.merged if self.merges else self.best_paths)(own, goal - size, goal)
        return rows[:-1], np.diff(rows), ids.astype(np.uint32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; a null text gives null, an empty one an empty list."""
        flat, sizes = [], []
        for _, data, offsets in row_chunks(marked(texts), CHUNK):
            if not len(data):
                sizes.append(np.zeros(len(offsets) - 1, np.int64))
                continue
            starts = word_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            keys, first, word = np.unique(span_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
            begin, count, ids = self.known.ids(keys, lambda new: self._encode(data, starts[first[new]], ends[first[new]]))
            begin, count = begin[word], count[word]
            total = np.concatenate([[0], np.cumsum(count)])
            flat.append(ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])].astype(np.int32))
            sizes.append(np.diff(total[np.searchsorted(starts, offsets)]))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
        values = pa.array(np.concatenate(flat) if flat else [], pa.int32())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts; ids outside the table and control pieces say nothing, bytes that are no UTF-8 become U+FFFD."""
        table = np.array([*self.bytes_of, b""], object)
        out = []
        for row in range(len(ids)):
            one = ids[row].values
            if one is None:
                out.append(None)
                continue
            one = pc.fill_null(one, -1).to_numpy()
            text = b"".join(table[np.where((one >= 0) & (one < len(self.bytes_of)), one, -1)])
            out.append(text.removeprefix(b" ").decode("utf-8", "replace"))
        return pa.array(out, pa.string())


def load(folder: str | None = None) -> Pieces:
    """The piece table of MODEL in `folder`, by default the one that TOKENIZER_DIR names."""
    return Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL))


def _mapped(df: DataFrame, source: str, target: T.StructField, pieces: Pieces, method: str) -> DataFrame:
    df = df.drop(target.name) if target.name != source else df
    held = df.sparkSession.sparkContext.broadcast(pieces)
    at = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                column = getattr(held.value, method)(batch.column(at))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, target.name])

    return df.transform(map_batches, run, T.StructType([*df.schema, target]))


def encoded(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """`documents` with pieces, the ids of `text`; a column of that name is replaced.

    A null text gives null and an empty one no ids; repeated rows are encoded alike. Reads the texts twice.
    """
    known = pieces.knowing(documents)
    return _mapped(documents, "text", T.StructField("pieces", T.ArrayType(T.IntegerType())), known, "encode")


def decoded(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """`documents` with decoded, the text that the ids in `pieces` spell; a column of that name is replaced."""
    return _mapped(documents, "pieces", T.StructField("decoded", T.StringType()), pieces, "decode")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document of the `documents` table, their number, and whether they spell the text again."""
    pieces = load()
    documents = decoded(encoded(read_table(spark, folder, "documents").select("doc_id", "text"), pieces), pieces)
    return documents.select(
        "doc_id",
        "pieces",
        F.size("pieces").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.translate("text", MARK, " ")).alias("restored"),
    )
