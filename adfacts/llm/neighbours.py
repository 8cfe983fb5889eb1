"""Approximate nearest neighbours by inner product, along shifted Hilbert curves.

Vectors are projected at random to a few dimensions and placed on a Hilbert curve,
which keeps near points near. One curve cuts some neighbours apart, so there are
CURVES of them, each over another projection and shift. Each curve is cut into
PIECES ranges of equal size; a query meets the vectors of its own range and of the two
next to it. What all curves found is merged and reranked by the inner product of the
original vectors.

To rank by inner product, vectors get one more component that fills their length up to
the greatest one; queries have 0 there. Then the nearest by angle have the largest
inner product.

Ranges longer than BLOCK vectors are dealt into several tasks, and the queries go to
each, so a task's memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.llm.near_duplicates import whole_groups
from adfacts.llm.tables import map_batches, read_table, saved
from adfacts.llm.vectors import lengths, matrix, usable

CURVES, AXES, BITS = 16, 6, 10
PIECES, LEAST = 20, 100
BLOCK = 20_000


def hilbert(x: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points (rows x axes) with whole coordinates below 2 ** bits."""
    x = x.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        bit = 1 << level
        for axis in range(len(x)):
            turned = (x[axis] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(1, bits):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in x:
            place = place << 1 | axis >> level & 1
    return place


def _place(size: int, longest: float, seeking: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), size)
            length = np.linalg.norm(x, axis=1)
            if seeking:
                x = np.column_stack([x / length[:, None], np.zeros(len(x))])
            else:
                x = np.column_stack([x / longest, np.sqrt(np.maximum(1 - (length / longest) ** 2, 0))])
            draw, out = np.random.default_rng(16), np.empty((len(x), CURVES), np.int64)
            for curve in range(CURVES):
                y = x @ draw.normal(0, 1, (size + 1, AXES)) * np.sqrt(size + 1) / 8 + draw.uniform(0, 4, AXES)
                out[:, curve] = hilbert(np.clip((y + 4) / 12 * 2**BITS, 0, 2**BITS - 1), BITS)
            places = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * CURVES, pa.int32()), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, places], ["vec_id", "embedding", "places"])

    return run


def _rank(size: int, k: int):
    """Rows (curve, piece, part, seeking, vec_id, embedding) to the k best vectors of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, 3):
            seeking, name = table.column(3).to_numpy(), table.column(4).to_numpy()
            out = [[], [], []]
            for start, end in zip(cuts[:-1], cuts[1:]):
                x = matrix(table.column(5).slice(start, end - start), size)
                asked, held = np.flatnonzero(seeking[start:end]), np.flatnonzero(~seeking[start:end])
                names = name[start:end]
                for part in np.array_split(asked, -(-len(asked) // 256)) if len(held) and len(asked) else []:
                    score = x[part] @ x[held].T
                    score[names[part][:, None] == names[held]] = -np.inf
                    last = min(k, len(held))
                    least = np.partition(score, -last, axis=1)[:, -last]
                    # all near the k-th best, so that the exact order below decides
                    row, column = np.nonzero((score >= (least - 1e-9 * np.abs(least))[:, None]) & (score > -np.inf))
                    exact = np.einsum("ij,ij->i", x[part[row]], x[held[column]])
                    order = np.lexsort((names[held[column]], -exact, row))
                    row, column, exact = row[order], column[order], exact[order]
                    first = np.arange(len(row)) - np.searchsorted(row, row) < k
                    for target, values in zip(out, (names[part[row]], names[held[column]], exact)):
                        target.append(values[first])
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of `queries`, the k rows of `vectors` with the largest inner product found.

    Both have vec_id and embedding; other columns are ignored. A query never finds
    rows with its own vec_id. Equal scores rank by vec_id. Vectors that `usable` leaves
    out, and rows without vec_id, take no part; a repeated pair of vec_id and vector counts
    once. Vectors of different lengths are searched apart.
    """
    found = [_nearest(vectors, queries, size, k, block) for size in lengths(vectors.select("embedding").unionAll(queries.select("embedding")))]
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found) if found else none


def _nearest(vectors: DataFrame, queries: DataFrame, size: int, k: int, block: int) -> DataFrame:
    """`nearest_neighbours` among the vectors of one length."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    able = usable() & (F.size("embedding") == size) & F.col("vec_id").isNotNull()
    vectors, queries = (x.where(able).select(F.col("vec_id").cast("long"), "embedding").distinct() for x in (vectors, queries))
    longest, held = vectors.agg(F.max(length), F.count("*")).first()
    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = [
        saved(x.transform(map_batches, _place(size, longest or 1.0, seeking), f"vec_id long, embedding {kind}, places array<long>"))
        for x, seeking in ((vectors, False), (queries, True))
    ]
    pieces = min(PIECES, max(1, held // LEAST))
    shares = [i / pieces for i in range(1, pieces)]
    cuts = [[]] * CURVES
    if shares and held:
        cuts = placed[0].agg(*[F.percentile_approx(F.col("places")[c], shares, 10_000) for c in range(CURVES)]).first()
    # the range of a place is the number of cuts below it
    borders = F.array(*[F.array(*[F.lit(int(x)) for x in c]).cast("array<long>") for c in cuts])
    parts = max(1, -(-held // (pieces * block)))

    def ranged(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", "embedding", F.posexplode("places").alias("curve", "place"))
        below = F.size(F.filter(borders[F.col("curve")], lambda cut: cut < F.col("place")))
        return df.withColumn("piece", below)

    nearby = F.sequence(F.greatest(F.col("piece") - 1, F.lit(0)), F.least(F.col("piece") + 1, F.lit(pieces - 1)))
    asked = ranged(placed[1]).withColumn("piece", F.explode(nearby))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("seeking", F.lit(True))
    sought = ranged(placed[0]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    columns = ["curve", "piece", "part", "seeking", "vec_id", "embedding"]
    met = sought.withColumn("seeking", F.lit(False)).select(columns).union(asked.select(columns))
    met = met.repartition("curve", "piece", "part").sortWithinPartitions("curve", "piece", "part")
    found = met.transform(map_batches, _rank(size, k), "query_id long, vec_id long, score double")
    best = F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("cost"), "vec_id")))
    ranked = found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
    ranked = ranked.select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of the `embeddings` table for every twentieth vec_id."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
