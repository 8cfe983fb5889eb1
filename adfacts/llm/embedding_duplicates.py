"""Near-duplicate embeddings by lattice hashing.

Random projections take each vector to eight dimensions, where the nearest point of
the E8 lattice names its cell. Near vectors share the cell, or one next to it, so
each vector also looks into the NEAR nearest neighbouring cells; TABLES projections
make up for the rest. A pair with a cosine of 0.98 goes unseen about once in 20,000
times, closer pairs less often. Only vectors with equal labels can meet.

Equal vectors go on as one row with their number. Crowded cells are dealt into blocks
of BLOCK rows, and every two blocks meet in a task of their own. Tasks compare cosines
as matrix products and return a count a vector and stars of links, never pairs; a pair
that meets in several tables counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.llm.components import components, local_stars
from adfacts.llm.near_duplicates import whole_groups
from adfacts.llm.tables import map_batches, read_table, saved
from adfacts.llm.vectors import matrix, usable
from adfacts.llm.words import mix

TABLES, NEAR, SCALE = 8, 2, 0.8
COSINE = 0.98
BLOCK = 2000


def shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or all of a half with an even number below 0."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


def nearest(y: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: integers with an even sum, or such a point plus one half throughout."""

    def even(y):
        point = np.rint(y)
        rest, row = y - point, np.arange(len(y))
        worst = np.abs(rest).argmax(axis=1)
        point[row, worst] += np.where(point.sum(axis=1) % 2 != 0, np.where(rest[row, worst] >= 0, 1, -1), 0)
        return point

    whole, half = even(y), even(y - 0.5) + 0.5
    closer = ((y - whole) ** 2).sum(axis=1) <= ((y - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(unit: np.ndarray) -> np.ndarray:
    """Cell numbers (rows x TABLES x 1 + NEAR) of unit vectors, each vector's own cell first."""
    draw, steps = np.random.default_rng(8), shortest()
    out = np.empty((len(unit), TABLES, 1 + NEAR), np.uint64)
    for table in range(TABLES):
        y = unit @ draw.normal(0, SCALE, (unit.shape[1], 8))
        own = nearest(y)
        reach = (y - own) @ steps.T * 2 - (steps**2).sum(axis=1)  # greatest for the nearest neighbours
        turn = np.argsort(-reach, axis=1, kind="stable")[:, :NEAR]
        points = np.concatenate([own[:, None], own[:, None] + steps[turn]], axis=1) * 2
        key = np.full(points.shape[:2], table + 1, np.uint64)
        for i in range(8):
            key = mix(key + points[:, :, i].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        out[:, table] = key
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch.column(1)).to_numpy()
        for size in np.unique(sizes):
            alike = batch.filter(pa.array(sizes == size))
            for start in range(0, len(alike), 2000):
                part = alike.slice(start, 2000)
                found = cells(_unit(matrix(part.column(1), size))).view(np.int64).reshape(len(part), -1)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(part) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel())
                )
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["class", "cells"])


def _compare(cosine: float):
    """Rows (label, cell, part, role, class, n, embedding) to links counted and stars; role is 1 seeking, 2 sought, 3 both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, 3):
            role, name, n = (table.column(i).to_numpy() for i in (3, 4, 5))
            cell = table.column(1).to_numpy()
            vectors = table.column(6)
            seekers, links, a, b = [], [], [], []
            for start, end in zip(cuts[:-1], cuts[1:]):
                seeking, sought = np.flatnonzero(role[start:end] & 1), np.flatnonzero(role[start:end] & 2)
                if not len(seeking) or not len(sought):
                    continue
                unit = _unit(matrix(vectors.slice(start, end - start), len(vectors[start])))  # of one length, like the label
                x, y = np.nonzero(unit[seeking] @ unit[sought].T >= cosine)
                x, y = start + seeking[x], start + sought[y]
                apart = name[x] != name[y]
                x, y = x[apart], y[apart]
                if len(x):
                    rows, at = np.unique(np.concatenate([x, y]), return_inverse=True)
                    known = cells(unit[rows - start])
                    for part in np.array_split(np.arange(len(x)), -(-len(x) // 100_000)):
                        own, other = known[at[part]], known[at[len(x) + part], :, 0]
                        meets = (own == other[:, :, None]).any(axis=2)
                        first = own[np.arange(len(part)), meets.argmax(axis=1)]
                        new = (first == cell[start].view(np.uint64)).any(axis=1)
                        seekers.append(name[x[part][new]])
                        links.append(n[y[part][new]])
                    a.append(name[x])
                    b.append(name[y])
            if a:
                who, at = np.unique(np.concatenate(seekers), return_inverse=True)
                count = np.bincount(at, np.concatenate(links), len(who)).astype(np.int64)
                nodes, roots = local_stars(np.concatenate(a), np.concatenate(b))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([who, nodes]), pa.int64()),
                        pa.array(np.concatenate([who, roots]), pa.int64()),
                        pa.array(np.concatenate([count, np.zeros(len(nodes), np.int64)])),
                    ],
                    ["node", "root", "links"],
                )

    return run


def embedding_duplicates(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Rows are linked when their labels are equal and not null and their vectors'
    cosine is at least `cosine`. Vectors that `usable` leaves out are linked with
    nothing, as are rows without vec_id; so are vectors of different lengths. Rows that repeat a vec_id
    share its component. Other columns are ignored.
    """
    # vectors of another length are as apart as those of another label
    label = F.when(F.col("label").isNotNull(), F.concat_ws(" ", F.size("embedding"), F.col("label").cast("string")))
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", label.alias("label"))
    able = vectors.where(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    classes = saved(
        able.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("least"), F.count("*").alias("n"))
        .withColumn("class", F.xxhash64("label", "embedding"))
    )
    found = saved(classes.select("class", "embedding").transform(map_batches, _place, "class long, cells array<long>"))
    found = found.select("class", F.posexplode("cells").alias("at", "cell"))
    found = found.withColumn("role", F.when(F.col("at") % (1 + NEAR) == 0, 3).otherwise(1)).drop("at")
    found = found.join(classes.select("class", "label"), "class")
    crowds = found.groupBy("label", "cell").agg(F.count("*").alias("held"), F.max("role").alias("most"))
    found = found.join(crowds.where("held > 1 and most = 3"), ["label", "cell"])
    blocks = F.ceil(F.col("held") / block)
    row, every = F.pmod(F.xxhash64("class"), blocks), F.sequence(F.lit(0).cast("long"), blocks - 1)
    seeking = F.transform(every, lambda j: F.struct((row * blocks + j).alias("part"), F.lit(1).alias("as")))
    sought = F.transform(every, lambda i: F.struct((i * blocks + row).alias("part"), F.lit(2).alias("as")))
    found = found.withColumn(
        "meeting",
        F.when(blocks == 1, F.array(F.struct(F.lit(0).cast("long").alias("part"), F.col("role").alias("as"))))
        .when(F.col("role") == 3, F.concat(seeking, sought))
        .otherwise(seeking),
    )
    found = found.select("label", "cell", "class", F.explode("meeting").alias("m")).select("label", "cell", "m.*", "class")
    met = found.join(classes.select("class", "least", "n", "embedding"), "class")
    met = met.select(F.xxhash64("label").alias("label"), "cell", "part", "as", "class", "n", "embedding")
    met = met.repartition("label", "cell", "part").sortWithinPartitions("label", "cell", "part")
    links = saved(met.transform(map_batches, _compare(cosine), "node long, root long, links long"))

    counts = links.where("links > 0").groupBy(F.col("node").alias("class")).agg(F.sum("links").alias("others"))
    least = classes.select("class", "least")
    stars = links.where("links = 0").select("node", "root")
    named = stars.join(least.toDF("node", "a"), "node").join(least.toDF("root", "b"), "root").select("a", "b")
    members = able.join(classes.withColumnRenamed("n", "copies"), ["label", "embedding"]).select("vec_id", "class", "least", "copies")
    linked = components(named.union(members.where("vec_id != least").select("vec_id", "least"))).toDF("vec_id", "root")
    counted = members.join(counts, "class", "left").select(
        "vec_id", "class", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    )
    key = F.when(usable(), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", key.alias("class")).join(counted.distinct(), ["vec_id", "class"], "left")
    component = F.coalesce("root", "vec_id")
    return rows.join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors over the whole `embeddings` table."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"))
