"""Toxicity of whole texts by a recurrent network over all overlapping windows of words.

Each word enters the network as a learned vector of its own and the mean of the learned
vectors of the characters in it, taken four bytes at a time. The characters let the network
read new words that share a stem with known ones. Two numbers join them: how much more often the
word, and the most telling four bytes inside it, occur in toxic than in other labelled
documents (smoothed log odds), which a few labels are enough for. A text scores as its
worst window, so one passage is enough in a text of any length.

The model is fitted in numpy on at most EACH labelled documents of either class,
and goes to the tasks as one value of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfacts.llm import recurrent
from adfacts.llm.labelled import held_out, sample
from adfacts.llm.tables import folded, map_batches, read_table, unfolded
from adfacts.llm.words import FOLDED, SPACE, row_chunks, span_hashes, spans

EACH = 1500
LONGEST = 100_000
WINDOW, STRIDE = 32, 16
GRAM_BITS = 20
PRIOR = 5
WIDTH, TABLE_BITS = 4, 15
SEEN, DECAY = 0.2, 1e-4
ROUNDS, STEPS, BATCH = 4, 150, 96


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for the four bytes from each place, and whether they lie in one word."""
    if len(data) < 4:
        return np.zeros(len(data), np.int64), np.zeros(len(data), bool)
    code = np.zeros(len(data), np.uint32)
    inside = ~SPACE[data]
    whole = inside.copy()
    low = FOLDED.astype(np.uint32)[data]
    for i in range(4):
        code[: len(data) - i] += low[i:] << np.uint32(8 * i)
        whole[: len(data) - i] &= inside[i:]
    for i in (1, 2, 3):
        whole[np.maximum(offsets[1:] - i, 0)] = False
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64), whole


def listed(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places begin[i] .. begin[i] + size[i] - 1 of every i, one after the other."""
    ends = np.cumsum(size)
    return np.repeat(begin - ends + size, size) + np.arange(ends[-1])


class Inputs(NamedTuple):
    """The words of a chunk: log odds, place in the table of word vectors, and places of their characters.

    The characters of word i are codes[cuts[i] : cuts[i + 1]].
    """

    odds: np.ndarray
    word: np.ndarray
    codes: np.ndarray
    cuts: np.ndarray


class Model:
    """Occurrences of words and grams in labelled documents, and the network over them."""

    def __init__(self, texts: list[str | None], y: np.ndarray, seed: int = 7) -> None:
        self.share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        words, parts, owners = [], [], []
        read = list(row_chunks(pa.array(texts, pa.string())))
        for row, data, offsets in read:
            starts, ends, rows = spans(~SPACE[data], offsets)
            owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            hashes = span_hashes(data, starts, ends)
            order = np.lexsort((hashes, owner))
            first = np.ones(len(order), bool)
            first[1:] = (np.diff(hashes[order].view(np.int64)) != 0) | (np.diff(owner[order]) != 0)
            words.append(hashes[order][first])
            owners.append(row + owner[order][first])
            code, whole = grams(data, offsets)
            place = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            parts.append(np.unique(((row + place[whole]) << GRAM_BITS) + code[whole]))
        words, owners, parts = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (words, owners, parts))
        self.words, at = np.unique(words.astype(np.uint64), return_inverse=True)
        size = 1 << GRAM_BITS
        self.counts = {
            "word": _counts(at, y[owners], len(self.words)),
            "gram": _counts(parts & (size - 1), y[parts >> GRAM_BITS], size),
        }
        self._index()
        self.net = recurrent.fresh(2 + 2 * WIDTH, seed)
        # all start at zero, where those of words and characters never learned from stay
        self.net |= {table: np.zeros((WIDTH, 1 << TABLE_BITS), np.float32) for table in ("words", "chars")}
        self._train(read, y, seed)
        often = self.counts["word"][0] >= 2
        self.words, self.counts["word"] = self.words[often], [x[often] for x in self.counts["word"]]
        self._index()
        self.values = {k: self._odds(*x) for k, x in self.counts.items()}
        del self.counts

    def _index(self) -> None:
        self.known = np.zeros(1 << 22, bool)
        self.known[self.words >> np.uint64(42)] = True

    def _odds(self, n: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        p = self.share
        odds = np.log((toxic + PRIOR * p) / (n - toxic + PRIOR * (1 - p))) - np.log(p / (1 - p))
        return odds.astype(np.float32)

    def inputs(self, data: np.ndarray, offsets: np.ndarray, y: np.ndarray | None = None) -> tuple[Inputs, np.ndarray]:
        """What the network reads of each word, and the rows' offsets into the words.

        With y, the rows are those the counts come from, and each is taken out of
        its own words' counts: otherwise a word of one text would name its label.
        """
        starts, ends, rows = spans(~SPACE[data], offsets)
        out = np.zeros((len(starts), 2), np.float32)
        if not len(starts):
            return Inputs(out, *np.zeros((2, 0), np.int64), np.zeros(1, np.int64)), rows
        words = span_hashes(data, starts, ends)
        maybe = np.flatnonzero(self.known[words >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.words, words[maybe]), max(len(self.words) - 1, 0))
        hit = self.words[at] == words[maybe] if len(self.words) else np.zeros(0, bool)
        maybe, at = maybe[hit], at[hit]
        code, whole = grams(data, offsets)
        if y is None:
            out[maybe, 0] = self.values["word"][at]
            odds = self.values["gram"][code]
        else:
            own = np.repeat(y, np.diff(rows))
            n, toxic = self.counts["word"]
            out[maybe, 0] = self._odds(n[at] - 1, toxic[at] - own[maybe])
            own = np.repeat(y, np.diff(offsets))
            n, toxic = self.counts["gram"]
            odds = self._odds(np.maximum(n[code] - 1, 0), np.maximum(toxic[code] - own, 0))
        best = np.maximum.reduceat(np.where(whole, odds, np.float32(-99)), starts)
        out[:, 1] = np.where(best == -99, 0, best)
        cuts = np.append(0, np.cumsum(whole))[np.append(starts, len(data))]
        place = (words >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        return Inputs(out, place, code[whole] >> (GRAM_BITS - TABLE_BITS), cuts), rows

    def vectors(self, word: np.ndarray, codes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The learned part of each word's features: its own vector and the mean of its characters' vectors."""
        out = np.zeros((len(word), 2 * WIDTH), np.float32)
        size = np.diff(cuts)
        some = np.flatnonzero(size)
        for i in range(WIDTH):
            out[:, i] = self.net["words"][i][word]
            if len(some):
                out[some, WIDTH + i] = np.add.reduceat(self.net["chars"][i][codes], cuts[some]) / size[some]
        return out

    def features(self, inputs: Inputs) -> np.ndarray:
        return np.column_stack([inputs.odds, self.vectors(*inputs[1:])])

    def _train(self, read: list, y: np.ndarray, seed: int) -> None:
        """Each round learns from the window of each text that scores highest so far."""
        if len(np.unique(y)) < 2:
            return
        cut = []
        for row, data, offsets in read:
            inputs, rows = self.inputs(data, offsets, y[row : row + len(offsets) - 1])
            cut.append((row, inputs, *windows(rows)))
        draw, adam = np.random.default_rng(seed), recurrent.Adam(self.net, 0.01)
        for turn in range(ROUNDS):
            odds, filled = np.zeros((len(y), WINDOW, 2), np.float32), np.zeros(len(y), np.int64)
            word, begin, size = np.zeros((3, len(y), WINDOW), np.int64)
            codes, n_codes = [], 0
            for row, inputs, start, length, owner in cut:
                score = self._logits(self.features(inputs), start, length) if turn else gather(inputs.odds, start, length).max(axis=(1, 2))
                best = np.lexsort((score, owner))
                best = best[np.append(np.diff(owner[best]) != 0, True)]
                text, start, length = row + owner[best], start[best], length[best]
                odds[text], filled[text] = gather(inputs.odds, start, length), length
                slot = np.repeat(text, length), listed(np.zeros_like(length), length)
                at = listed(start, length)
                word[slot], size[slot] = inputs.word[at], np.diff(inputs.cuts)[at]
                begin[slot] = n_codes + np.cumsum(size[slot]) - size[slot]
                codes.append(inputs.codes[listed(inputs.cuts[at], size[slot])] if len(at) else inputs.codes)
                n_codes += len(codes[-1])
            flat = np.concatenate(codes)
            for _ in range(STEPS):
                part = draw.integers(0, len(y), BATCH)
                self._step(adam, draw, odds[part], word[part].ravel(), flat, begin[part].ravel(), size[part].ravel(), filled[part], y[part])

    def _step(self, adam, draw, odds, word, codes, begin, size, filled, y) -> None:
        """One step of the network and of the vectors; a share of the words shows its log odds alone, so that no vector learns a text by heart."""
        codes = codes[listed(begin, size)]
        seen = (draw.random(odds.shape[:2]) < SEEN) & (np.arange(WINDOW) < filled[:, None])
        seen = seen.reshape(-1, 1) / np.float32(SEEN)
        learned = self.vectors(word, codes, np.append(0, np.cumsum(size))) * seen
        slopes, back = recurrent.gradients(self.net, np.concatenate([odds, learned.reshape(*odds.shape[:2], -1)], axis=2), filled, y)
        back = back[:, :, 2:].reshape(len(word), -1) * seen
        each = np.repeat(back[:, WIDTH:] / np.maximum(size, 1)[:, None], size, axis=0)
        for table, at, slope in (("words", word, back[:, :WIDTH]), ("chars", codes, each)):
            slopes[table] = np.stack([np.bincount(at, x, 1 << TABLE_BITS) for x in slope.T]) + DECAY * self.net[table]
        adam.step(slopes)

    def _logits(self, features: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        parts = [slice(i, i + 4096) for i in range(0, len(start), 4096)]
        found = [recurrent.logits(self.net, gather(features, start[p], size[p]), size[p]) for p in parts]
        return np.concatenate(found) if found else np.zeros(0)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        inputs, rows = self.inputs(data, offsets)
        features = self.features(inputs)
        start, size, owner = windows(rows)
        worst = np.full(len(offsets) - 1, -np.inf)
        np.maximum.at(worst, owner, self._logits(features, start, size))
        return recurrent.sigmoid(worst.astype(np.float64))


def _counts(at: np.ndarray, y: np.ndarray, size: int) -> list[np.ndarray]:
    return [np.bincount(at, w, size).astype(np.float32) for w in (None, y)]


def windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of words and row of overlapping windows that cover every word; a row without words has an empty one."""
    words = np.diff(rows)
    number = np.maximum(-(-(words - WINDOW) // STRIDE), 0) + 1
    owner = np.repeat(np.arange(len(words)), number)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    start = rows[owner] + step * STRIDE
    return start, np.minimum(rows[owner + 1] - start, WINDOW), owner


def gather(features: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    step = np.arange(WINDOW)
    filled = step < size[:, None]
    if not len(features):
        return np.zeros((len(start), WINDOW, features.shape[1]), np.float32)
    at = np.where(filled, start[:, None] + step, 0)
    return features[at] * filled[:, :, None]


def fit(documents: DataFrame, labels: DataFrame, each: int = EACH) -> Model:
    """A model of `labels.toxic`, from at most `each` documents of either class outside the held-out fold.

    Documents of more than LONGEST characters are scored like all others, but not learned from.
    """
    rows = sample(documents.where(F.length("text") <= LONGEST), labels, "toxic", each, "text")
    return Model([r.text for r in rows], np.array([r.y for r in rows], np.float32))


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """`documents` with score, the toxicity of the whole text from 0 to 1; a column of that name is replaced.

    A text that is null or has no words scores as an empty window.
    """
    documents = documents.drop("score")
    held = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [held.value.scores(data, offsets) for _, data, offsets in row_chunks(batch.column(at))]
            score = pa.array(np.concatenate(found) if found else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, "score"])

    return documents.transform(map_batches, run, T.StructType([*documents.schema, T.StructField("score", T.DoubleType())]))


def without_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of `documents` that score below `limit`, repeated ones each; columns may have any name."""
    found = scored(folded(documents, "text"), fit(documents, labels)).where(F.col("score") < limit)
    return found.select(*unfolded(documents.columns, "text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the `documents` table, learned from `labels`."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(documents, read_table(spark, folder, "labels"))
    return scored(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
