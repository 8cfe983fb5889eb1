"""Removal of runs of lines that an earlier document, or the same one, already holds.

A run counts as repeated once it has MIN_WORDS words, however its lines are cut:
one long line, or several short ones in the same order. MIN_WORDS is as short as
whole header and footer lines get ("All rights reserved."); a single repeated word
or pair of words is as likely part of the text, and stays.

The lines of all documents form one sequence of line ids. Prefix doubling names
the run of 2^k lines at every position from the names of its two halves, as in
the construction of a suffix array; suffixes with one name are an interval whose
common prefix has at least 2^k lines. Only equality of names is used, so the names
are 64-bit hashes, not ranks of a global sort. Positions whose run is unique
leave at once, which keeps later rounds small.

Two overlapping runs of 2^k lines name a run of any length. So each position looks
up the shortest runs of MIN_WORDS words that start or end there. Every maximal
repeated run is the union of such runs, apart from blank lines between them; all
but its first occurrence go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.llm.tables import folded, map_batches, read_table, saved, unfolded
from adfacts.llm.words import SPACE, row_chunks, span_hashes, spans

MIN_WORDS = 3

LINES = "doc long, copy long, pos int, line long, ahead int, back int"


def _lines(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc, copy, text) to lines, each with the lengths of the shortest runs of min_words from and up to it."""

    def run(batches):
        for batch in batches:
            for row, data, offsets in row_chunks(batch.column(2)):
                words, word_ends, _ = spans(~SPACE[data], offsets)
                feeds = np.flatnonzero(data == 10)
                starts = np.concatenate([offsets[:-1], feeds + 1])
                owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, feeds, "right") - 1])
                order = np.lexsort((starts, owner))
                starts, owner = starts[order], owner[order]
                firsts = np.searchsorted(owner, np.arange(len(offsets)))
                before = np.append(np.searchsorted(words, starts), len(words))  # words before each line
                count = np.diff(before)
                held = np.flatnonzero(count)
                line = np.zeros(len(starts), np.uint64)
                line[held] = span_hashes(data, words[before[held]], word_ends[before[held + 1] - 1], fold=False)
                at = np.arange(len(starts))
                ahead = np.searchsorted(before, before[:-1] + min_words) - at
                ahead[(at + ahead > firsts[owner + 1]) | (count == 0)] = 0
                back = at + 1 - (np.searchsorted(before, before[1:] - min_words, "right") - 1)
                back[(at + 1 - back < firsts[owner]) | (before[1:] < min_words) | (count == 0)] = 0
                doc, copy = (batch.column(i).slice(row, len(offsets) - 1).take(pa.array(owner)) for i in (0, 1))
                ints = [pa.array(x, pa.int32()) for x in (at - firsts[owner], ahead, back)]
                yield pa.RecordBatch.from_arrays(
                    [doc, copy, ints[0], pa.array(line.view(np.int64)), *ints[1:]],
                    ["doc", "copy", "pos", "line", "ahead", "back"],
                )

    return run


def _repeated(names: DataFrame) -> DataFrame:
    """Positions (doc, copy, pos, name) whose name occurs more than once."""
    busy = names.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    return saved(names.join(busy.select("name"), "name").select("doc", "copy", "pos", "name"))


def _at(names: DataFrame, pos: str, name: str) -> DataFrame:
    return names.select("doc", "copy", F.col("pos").alias(pos), F.col("name").alias(name))


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, copy, gone): for each text that holds later copies, the sorted numbers of their lines.

    `doc` and `copy` are those of `keyed`.
    """
    lines = saved(keyed(documents).select("doc", "copy", "text").transform(map_batches, _lines(min_words), LINES).distinct())
    runs = (
        lines.select(
            "doc",
            "copy",
            F.explode(
                F.array(
                    F.struct(F.col("pos").alias("start"), F.col("ahead").alias("size")),
                    F.struct((F.col("pos") - F.col("back") + 1).alias("start"), F.col("back").alias("size")),
                )
            ).alias("run"),
        )
        .select("doc", "copy", "run.*")
        .where("size > 0")
        .distinct()
        .withColumn("last", F.col("start") + F.col("size"))
    )
    longest = lines.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 0
    names = _repeated(lines.select("doc", "copy", "pos", F.col("line").alias("name")))
    half, named = 1, None
    while half <= longest:
        if half > 1:
            second = _at(names.withColumn("pos", F.col("pos") - half // 2), "pos", "b")
            names = _at(names, "pos", "a").join(second, ["doc", "copy", "pos"])
            names = _repeated(names.select("doc", "copy", "pos", F.xxhash64("a", "b").alias("name")))
        here = runs.where((F.col("size") >= half) & (F.col("size") < 2 * half))
        here = here.withColumn("second", F.col("last") - half)
        here = here.join(_at(names, "start", "a"), ["doc", "copy", "start"]).join(
            _at(names, "second", "b"), ["doc", "copy", "second"]
        )
        here = here.select("doc", "copy", "start", "last", F.xxhash64("size", "a", "b").alias("name"))
        named = here if named is None else named.union(here)
        half *= 2
    if named is None:
        return lines.select("doc", "copy", F.array("pos").alias("gone")).limit(0)
    named = saved(named)
    place = F.struct("doc", "copy", "start")
    first = named.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = named.join(first, "name").where(place > F.col("first"))
    gone = later.select("doc", "copy", F.explode(F.sequence("start", F.col("last") - 1)).alias("pos")).distinct()
    return gone.groupBy("doc", "copy").agg(F.sort_array(F.collect_list("pos")).alias("gone"))


def keyed(documents: DataFrame) -> DataFrame:
    """`documents` with doc (doc_id; the greatest number if null) and copy (a hash of the text), which name a text."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return documents.withColumns({"doc": doc, "copy": F.xxhash64("text")})


def _without_gone() -> Column:
    """`text` without the lines numbered in `gone`: the stretches between those are cut out and joined."""
    before = F.concat(F.array(F.lit(-1)), "gone")
    stretch = lambda lines, last, i: F.slice(
        lines, last + 2, F.coalesce(F.get("gone", i), F.size(lines)) - last - 1
    )
    left = lambda lines: F.array_join(F.flatten(F.transform(before, lambda last, i: stretch(lines, last, i))), "\n")
    return F.transform(F.array(F.split("text", "\n", -1)), left)[0]


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`documents` with later copies of repeated runs of lines taken out of `text`, and lines_removed, their number.

    Documents count in the order of doc_id, null last; lines are equal if they
    have the same text between their first and last word. Rows equal in doc_id
    and text are one document and end alike. n_chars, if there, follows the new
    text. A null text stays null. Further columns stay as they are, except one named
    lines_removed, which is replaced.
    """
    columns = [c for c in documents.columns if c != "lines_removed"]
    kept = [c for c in ("doc_id", "text", "n_chars") if c in columns]
    gone = repeated_lines(documents.select("doc_id", "text"), min_words)
    out = keyed(folded(documents, *kept)).join(gone, ["doc", "copy"], "left")
    out = out.withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without_gone()))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.col("gone").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*unfolded(columns, *kept), F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole `documents` table without later copies of repeated runs of lines."""
    return without_repeated_lines(read_table(spark, folder, "documents"))
