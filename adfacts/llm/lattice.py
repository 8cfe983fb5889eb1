"""Distinct words and their pieces, solved as tables.

Every word's substrings are joined to the piece table; a match is an edge of the word's
lattice. The edges are gathered by word, and a fold picks the path that the model's own
tokenizer takes: the best total score (Viterbi), or, for a model of merges, the result of merging
the best pair of neighbours again and again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfacts.llm.tables import saved

SUBSTRINGS = """explode(flatten(transform(sequence(0, length(word) - 1), i ->
    transform(sequence(i + 1, least(i + {longest}, length(word))), j ->
        struct(i AS low, j AS high, substr(word, i + 1, j - i) AS piece)))))"""

BYTES = """transform(sequence(0, octet_length(piece) - 1), i ->
    array({byte_ids})[int(conv(substr(hex(piece), 2 * i + 1, 2), 16, 10))])"""

# Each place holds the best way to reach it; of equal ones, that with the longest last piece.
BEST_PATH = """aggregate(
    sequence(1, length(word)),
    array(struct(0D AS total, 0 AS low, CAST(array() AS array<int>) AS ids)),
    (best, place) -> concat(best, array(array_max(transform(
        filter(edges, e -> e.high = place),
        e -> struct(best[e.low].total + e.score AS total, -e.low AS low, concat(best[e.low].ids, e.ids) AS ids))))),
    best -> element_at(best, -1).ids)"""

# ends[i] is where the part that starts at i ends, or 0 if none starts there. A step joins the best two neighbours.
MERGED = """aggregate(
    sequence(1, length(word)),
    sequence(1, length(word)),
    (ends, step) -> transform(
        array(array_max(transform(
            filter(edges, e -> ends[e.low] > 0 AND ends[e.low] < e.high AND ends[ends[e.low]] = e.high),
            e -> struct(e.score AS score, -e.low AS low, e.high AS high)))),
        top -> if(top IS NULL, ends, transform(ends, (end, i) ->
            CASE WHEN i = -top.low THEN top.high WHEN i > -top.low AND i < top.high THEN 0 ELSE end END)))[0],
    ends -> flatten(transform(filter(edges, e -> ends[e.low] = e.high), e -> e.ids)))"""


def frequent_words(counted: DataFrame, most: int) -> DataFrame:
    """The distinct words of a table of (word, times) by falling frequency class, as many whole classes as fit into `most` rows.

    Rows of the same word add up. A class holds the words that occur from 2**k to 2**(k+1) - 1 times.
    """
    words = counted.groupBy("word").agg(F.floor(F.log2(F.sum("times"))).alias("class"))
    classed = saved(words)
    least, room = math.inf, most
    for level, size in sorted(classed.groupBy("class").count().collect(), reverse=True):  # at most 63 rows
        room -= size
        if room < 0:
            break
        least = level
    return classed.where(F.col("class") >= F.lit(float(least))).select("word")


def solved(words: DataFrame, pieces: DataFrame, byte_ids: np.ndarray, unknown: float, merges: bool) -> DataFrame:
    """(word, ids) for distinct, non-empty words. `pieces` is the model's table of (piece, id, score).

    Characters without a piece become one id a byte, at the score `unknown`.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    # Words are dealt once; their edges are made, joined and gathered where they are.
    dealt = words.repartition(words.sparkSession.sparkContext.defaultParallelism, "word")
    spans = dealt.select("word", F.expr(SUBSTRINGS.format(longest=longest)).alias("span")).select("word", "span.*")
    edges = spans.join(F.broadcast(pieces), "piece", "left").where("id IS NOT NULL OR high = low + 1")
    ids = F.when(F.col("id").isNotNull(), F.array("id")).otherwise(F.expr(BYTES.format(byte_ids=", ".join(map(str, byte_ids)))))
    edge = F.struct("low", "high", F.coalesce("score", F.lit(float(unknown))).alias("score"), ids.alias("ids"))
    lattice = edges.groupBy("word").agg(F.array_sort(F.collect_list(edge)).alias("edges"))
    return lattice.select("word", F.expr(MERGED if merges else BEST_PATH).alias("ids"))
