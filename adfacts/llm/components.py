"""Connected components of a link table, by union-find in tasks and star contraction between them.

Every task replaces the links it holds by stars around the least node of each
group (union-find). Between tasks, rounds of "large star" and "small star" hang
every node under ever smaller neighbours until nothing changes. A node's links
are never gathered in one place: the least neighbour comes from a partial
aggregate, and goes back to the links by a join that Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfacts.llm.tables import map_batches, saved

STAR = "node long, root long"
SMALL = 1 << 20


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, roots) of the groups that links a-b form; the least node of a group is its root and is left out."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    parent = np.arange(len(nodes))
    while True:
        x, y = parent[left], parent[right]
        apart = x != y
        if not apart.any():
            break
        left, right, x, y = left[apart], right[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    hung = parent != np.arange(len(nodes))
    return nodes[hung], nodes[parent[hung]]


def star_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    nodes, roots = local_stars(a, b)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["node", "root"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield star_batch(*(np.asarray(batch.column(i)) for i in (0, 1)))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends = [[np.asarray(batch.column(i)) for i in (0, 1)] for batch in batches]
    if ends:
        yield star_batch(*map(np.concatenate, zip(*ends)))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` but the roots; root is the least node reachable.

    `links` has two non-null long columns. A link of a node with itself says
    nothing; repeated links count once. Up to SMALL links are solved by one task, more
    of them in rounds.
    """
    stars = saved(links.transform(map_batches, _contract, STAR))
    if stars.count() <= SMALL:
        return saved(stars.coalesce(1).transform(map_batches, _solve, STAR))
    before = None
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        # large star: greater neighbours hang under the least of the neighbourhood
        large = (
            both.join(least, "node")
            .where("root > node and root != least")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        # small star: so do the node itself and its lesser neighbours
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.explode(
                F.array(
                    F.struct(F.col("node"), F.col("least").alias("root")),
                    F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
                )
            ).alias("s")
        )
        stars = saved(small.select("s.*").where("node != root").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
