"""Phrases repeated back to back, found on a grammar of the texts.

A run is a stretch of words that repeats with a period, at least `times` times over
and at least `least` words long, and that cannot be extended. Chunks of texts are
compressed by Re-Pair: each round gives every pair of neighbours that is more frequent
than the pairs it overlaps a symbol of its own. When hardly a pair repeats, what is
left is paired up in order, so that every text ends as one symbol.

Every run crosses the middle of the smallest symbol that spans it. Each symbol is
searched once for runs across its middle, however often it occurs, and what is found is
carried over to all its places. A run found whole at one symbol may turn up cut off at
smaller ones; of intervals with the same period, only those within no other stay.

Texts never move between machines, and a text is always searched whole.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfacts.llm.tables import map_batches
from adfacts.llm.words import SPACE, mix, row_chunks, span_hashes, spans

LEAST = 6
TIMES = 4
BLOCK = 1 << 20
RUNS = T.ArrayType(
    T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False
)


def symbol_places(words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(symbol, start, middle, end) of every place of every pair symbol, by rounds of Re-Pair.

    `words` are numbers from 0, `rows` the offsets of the texts in them. Equal symbols spell equal words.
    """
    symbols, start = words.astype(np.int64), np.arange(len(words))
    end, last = start + 1, np.zeros(len(words), bool)
    last[rows[1:][np.diff(rows) > 0] - 1] = True
    fresh, compress = int(words.max(initial=0)) + 1, True
    while True:
        left = np.flatnonzero(~last)
        if not len(left):
            return
        pairs, pair, count = np.unique(symbols[left] << 32 | symbols[left + 1], return_inverse=True, return_counts=True)
        if compress:
            rank = np.zeros(len(symbols) + 1, np.int64)  # 0 where no pair starts or it is the only one of its kind
            order = np.empty(len(pairs), np.int64)
            order[np.argsort(count, kind="stable")] = np.arange(1, len(pairs) + 1)
            rank[left] = np.where(count > 1, order, 0)[pair]
            # of equal neighbours, as in a row of one word, every second one
            turn = np.arange(len(rank))
            turn -= np.maximum.accumulate(np.where(np.diff(rank, prepend=-1) != 0, turn, 0))
            before, after = np.concatenate([[0], rank[:-1]]), np.append(rank[1:], 0)
            top = (rank > 0) & (rank >= before) & (rank >= after) & (turn % 2 == 0)
            chosen = top[left]
            compress = chosen.sum() * 16 > len(symbols)
        if not compress:
            first = np.concatenate([[True], last[:-1]])
            place = np.arange(len(symbols))
            place -= np.maximum.accumulate(np.where(first, place, 0))
            chosen = place[left] % 2 == 0
        left, symbol = left[chosen], fresh + pair[chosen]
        fresh += len(pairs)
        yield symbol, start[left], end[left], end[left + 1]
        symbols[left], end[left], last[left] = symbol, end[left + 1], last[left + 1]
        stays = np.ones(len(symbols), bool)
        stays[left + 1] = False
        symbols, start, end, last = symbols[stays], start[stays], end[stays], last[stays]


class Stretches:
    """Compares stretches of one sequence in constant time, by two prefix hashes modulo a prime."""

    PRIME = np.uint64(2**31 - 1)
    BASES = (np.uint64(1103515245), np.uint64(1402024253))

    def __init__(self, words: np.ndarray) -> None:
        self.sums, self.powers = [], []
        for seed, base in enumerate(self.BASES, 1):
            power = np.ones(1, np.uint64)
            while len(power) <= len(words):
                step = power[-1] * base % self.PRIME
                power = np.concatenate([power, power * step % self.PRIME])
            codes = mix(words.astype(np.uint64) + np.uint64(seed << 40)) % self.PRIME
            terms = codes * power[: len(words)] % self.PRIME
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]))
            self.powers.append(power)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the `length` words from `a` and from `b` are equal; b is not before a."""
        same = np.ones(len(a), bool)
        for sums, powers in zip(self.sums, self.powers):
            one, other = (sums[a + length] - sums[a]) % self.PRIME, (sums[b + length] - sums[b]) % self.PRIME
            same &= one * powers[b - a] % self.PRIME == other
        return same

    def alike(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from a and b on, or before them, are equal, up to `most`."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            shift = half if back else 0
            same = self.equal(a - shift, b - shift, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _periods(most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(item, period) for every period from 1 to each item's `most`, in blocks."""
    total = np.concatenate([[0], np.cumsum(most)])
    for begin in range(0, int(total[-1]), BLOCK):
        at = np.arange(begin, min(begin + BLOCK, int(total[-1])))
        item = np.searchsorted(total, at, "right") - 1
        yield item, at - total[item] + 1


def runs_across(
    words: np.ndarray, stretches: Stretches, start: np.ndarray, middle: np.ndarray, end: np.ndarray, least: int, times: int
) -> tuple[np.ndarray, ...]:
    """(item, start, end, period) of the runs within each span from `start` to `end` that hold both words at its middle.

    A run of `times` periods has times / 2 of them on one side of the middle, where
    the two words recur one period on.
    """
    found = []
    half = times // 2
    for ahead in (True, False):
        side = end - middle if ahead else middle - start
        for item, period in _periods(np.minimum((end - start) // times, side // half)):
            step = period if ahead else -period
            for word, far in ((-1, 1), (0, 1), (-1 if ahead else 0, half)):
                at = middle[item] + word
                same = words[at] == words[np.clip(at + far * step, 0, len(words) - 1)]
                item, period, step = item[same], period[same], step[same]
            one = middle[item] if ahead else middle[item] - period
            other = one + period
            begin = one - stretches.alike(one, other, one - start[item], back=True)
            stop = other + stretches.alike(one, other, end[item] - other)
            long = stop - begin >= np.maximum(least, times * period)
            found.append((item[long], begin[long], stop[long], period[long]))
    item, begin, stop, period = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
    # a stretch with a period also has its multiples
    order = np.lexsort((period, stop, begin, item))
    item, begin, stop, period = item[order], begin[order], stop[order], period[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (begin[1:] != begin[:-1]) | (stop[1:] != stop[:-1])
    return item[new], begin[new], stop[new], period[new]


def runs(words: np.ndarray, rows: np.ndarray, least: int = LEAST, times: int = TIMES) -> tuple[np.ndarray, ...]:
    """(start, end, period) of all runs in the texts, by start and then period; places count through all texts."""
    stretches, found = None, []
    for symbol, start, middle, end in symbol_places(words, rows):
        long = end - start >= least
        if not long.any():
            continue
        symbol, start, middle, end = symbol[long], start[long], middle[long], end[long]
        _, first, kind = np.unique(symbol, return_index=True, return_inverse=True)
        stretches = stretches or Stretches(words)
        item, begin, stop, period = runs_across(words, stretches, start[first], middle[first], end[first], least, times)
        if not len(item):
            continue
        cuts = np.searchsorted(item, np.arange(len(first) + 1))
        count = np.diff(cuts)[kind]
        total = np.cumsum(count)
        each = np.arange(total[-1]) + np.repeat(cuts[kind] - total + count, count)
        shift = np.repeat(start - start[first][kind], count)
        found.append((begin[each] + shift, stop[each] + shift, period[each]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    begin, stop, period = map(np.concatenate, zip(*found))
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reach = np.maximum.accumulate(stop + period * (len(words) + 1))
    whole = np.ones(len(begin), bool)
    whole[1:] = stop[1:] + period[1:] * (len(words) + 1) > reach[:-1]
    begin, stop, period = begin[whole], stop[whole], period[whole]
    order = np.lexsort((period, begin))
    return begin[order], stop[order], period[order]


def _collapsed(texts: pa.Array, least: int, times: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(runs, collapsed text) of successive rows."""
    for _, data, offsets in row_chunks(texts):
        starts, ends, rows = spans(~SPACE[data], offsets)
        _, words = np.unique(span_hashes(data, starts, ends, fold=False), return_inverse=True)
        begin, stop, period = runs(words, rows, least, times)
        text = np.searchsorted(rows, begin, "right") - 1
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, begin + period, 1)
        np.add.at(change, stop, -1)
        kept = np.cumsum(change[:-1]) == 0
        repeats = np.isin(np.arange(len(rows) - 1), text)
        raw, left = data.tobytes(), []
        for i in range(len(rows) - 1):
            own = raw[offsets[i] : offsets[i + 1]].split()  # at the same bytes as SPACE
            if repeats[i]:
                own = itertools.compress(own, kept[rows[i] : rows[i + 1]].tolist())
            left.append(b" ".join(own))
        columns = [pa.array(x, pa.int64()) for x in (begin - rows[text], stop - begin, period)]
        fields = [pa.field(f.name, pa.int64(), False) for f in RUNS.elementType]
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(len(rows))), pa.int32()),
            pa.StructArray.from_arrays(columns, fields=fields),
            type=pa.list_(pa.field("element", pa.struct(fields), False)),
        )
        yield lists, pa.array(left, pa.binary()).cast(pa.string())


def without_repetition(documents: DataFrame, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """`documents` with `runs`, the phrases that `text` repeats back to back, and `collapsed`, the text with each once.

    A run (start, length, period), counted in words from 0, is a stretch of at least
    `least` words and `times` periods (three or more) in which words one smallest period apart
    are equal, and which no neighbouring word extends. Runs are sorted by start, then period. Of
    each run the first period stays in `collapsed`; the words that are left stand one space
    apart. Words are compared as they are. A null or empty text has no runs and collapses to
    an empty one. Repeated rows are treated each; columns named `runs` or `collapsed` are replaced.
    """
    documents = documents.drop("runs", "collapsed")
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found, left in _collapsed(batch.column(at), least, times):
                columns = [column.slice(row, len(left)) for column in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, found, left], [*batch.schema.names, "runs", "collapsed"])
                row += len(left)

    added = [T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]
    return documents.transform(map_batches, run, T.StructType([*documents.schema, *added]))


def repetition_report(documents: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its most repeated one, and checksums of all runs and of the collapsed text.

    Of runs repeated equally often, the first counts, then the one with the least period.
    """
    found = without_repetition(documents.select("doc_id", "text"))
    none = F.lit(None).cast(RUNS.elementType)
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    top = F.reduce("runs", none, lambda best, run: F.when(best.isNull() | more(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", *[run[f.name].cast("string") for f in RUNS.elementType]), F.lit("\n"))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"top.{f.name}").alias(f.name) for f in RUNS.elementType],
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
