"""Prefix trie of conversations: what a cache of shared beginnings would save.

Every distinct beginning of a conversation is a node, named by a digest of 128 bits
that Spark computes along each conversation. Nodes that only one conversation reaches
need no tree: nothing branches below them. The shared ones are dealt into shards of whole
subtrees. A shard enumerates its nodes' digests, gives each a slot by a minimal perfect
hash that is checked against the digest, and keeps all counts in flat arrays. From the
deepest nodes up, these are added up through an array of parent slots.

A beginning so common that more than `part` turns lie below it is kept out of the shards,
which therefore stay bounded. Such nodes, at most rows / `part` at every depth, form the top of the
trie, which is added up last from one row per shard and node.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfacts.llm.near_duplicates import whole_groups
from adfacts.llm.tables import map_batches, saved
from adfacts.llm.words import mix

WORD = r"[^\x20\x09-\x0D]+"
PART = 1_000_000
KEY = ["node", "check"]
PARENT = ["parent", "parent_check"]


class Slots:
    """A minimal perfect hash of distinct pairs of 64-bit values, checked on every look-up.

    Keys that fall on a place of their own take it; the others try again on the next, smaller level.
    """

    def __init__(self, node: np.ndarray, check: np.ndarray) -> None:
        self.seed = next(s for s in itertools.count() if len(np.unique(self._keys(node, check, s))) == len(node))
        rest, self.levels, self.before = self._keys(node, check, self.seed), [], [0]
        while len(rest):
            place = self._place(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1, -1))
            self.before.append(self.before[-1] + int(alone.sum()))
            rest = rest[~alone[place]]
        self.node, self.check = np.zeros_like(node), np.zeros_like(check)
        slot = self._slot(node, check)
        self.node[slot], self.check[slot] = node, check

    @staticmethod
    def _keys(node: np.ndarray, check: np.ndarray, seed: int) -> np.ndarray:
        return mix(node.view(np.uint64) + np.uint64(seed)) ^ check.view(np.uint64)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def _slot(self, node: np.ndarray, check: np.ndarray) -> np.ndarray:
        keys = self._keys(node, check, self.seed)
        slot = np.full(len(keys), -1)
        for level, ranks in enumerate(self.levels):
            left = np.flatnonzero(slot < 0)
            rank = ranks[self._place(keys[left], level, len(ranks))]
            slot[left] = np.where(rank < 0, -1, rank + self.before[level])
        return slot

    def find(self, node: np.ndarray, check: np.ndarray) -> np.ndarray:
        """The slot of each pair, -1 for one that is not in the table."""
        slot = self._slot(node, check)
        return np.where((slot >= 0) & (self.node[slot] == node) & (self.check[slot] == check), slot, -1)


def paths(turns: DataFrame) -> DataFrame:
    """One row per turn: the node it ends at, that node's parent, its words and the turns that follow.

    A node's digest combines one hash per turn and depth, so equal beginnings have equal digests.
    """
    text = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    rows = turns.select("conv_id", "turn", *text).withColumn("depth", place.cast("long"))
    digest = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in enumerate("ab")]
    rows = rows.select("conv_id", "depth", *digest, F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    whole = Window.partitionBy("conv_id")
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = rows.select(
        "*",
        F.bit_xor("a").over(so_far).alias("node"),
        F.bit_xor("b").over(so_far).alias("check"),
        (F.max("depth").over(whole) - F.col("depth")).alias("after"),
    )
    parent = [F.col(key).bitwiseXOR(F.col(own)).alias(name) for key, own, name in zip(KEY, "ab", PARENT)]
    return named.select("conv_id", "depth", *KEY, *parent, "words", "after")


SUMS = "node long, check long, n_leaves long, saved_tokens long"
ENDS = "node long, check long, ends_sha256 string"


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtree of every node: rows (shard, node, check, parent, parent_check, depth, leaves, saved)."""
    for table, cuts in whole_groups(batches, 1):
        columns = [column.to_numpy() for column in table.columns[1:]]
        for start, end in zip(cuts[:-1], cuts[1:]):
            node, check, parent, parent_check, depth, own_leaves, own_saved = (x[start:end] for x in columns)
            slots = Slots(node, check)
            at, up = slots.find(node, check), slots.find(parent, parent_check)
            leaves, saved_tokens, parents = (np.zeros(len(node), np.int64) for _ in range(3))
            leaves[at], saved_tokens[at], parents[at] = own_leaves, own_saved, up
            order = np.argsort(-depth, kind="stable")
            for level in np.split(at[order], np.flatnonzero(np.diff(depth[order])) + 1):
                level = level[parents[level] >= 0]
                np.add.at(leaves, parents[level], leaves[level])
                np.add.at(saved_tokens, parents[level], saved_tokens[level])
            columns_out = [slots.node, slots.check, leaves, saved_tokens]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns_out], [x.split()[0] for x in SUMS.split(", ")])


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """`nodes` has the columns shard, KEY, PARENT, depth, leaves and saved; every shard fits a task."""
    columns = ["shard", *KEY, *PARENT, "depth", "leaves", "saved"]
    return nodes.select(*columns).repartition("shard").sortWithinPartitions("shard").transform(map_batches, _add_up, SUMS)


def _end_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conv_ids of each node: rows (node, check, conv_id), sorted. Keeps one digest at a time."""
    key, digest = None, None
    for batch in batches:
        node, check, conv = (np.asarray(column) for column in batch.columns)
        cuts = np.flatnonzero((node[1:] != node[:-1]) | (check[1:] != check[:-1])) + 1
        done = []
        for start, end in zip([0, *cuts], [*cuts, len(node)]):
            if start == end:
                continue
            ids = ",".join(map(str, conv[start:end].tolist())).encode()
            if key == (node[start], check[start]):
                digest.update(b"," + ids)
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (node[start], check[start]), hashlib.sha256(ids)
        yield _hashes(done)
    if key is not None:
        yield _hashes([(*key, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    node, check, digest = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(node, pa.int64()), pa.array(check, pa.int64()), pa.array(digest, pa.string())], [*KEY, "ends_sha256"]
    )


def _shards(rows: DataFrame, shared: DataFrame, part: int) -> DataFrame:
    """`shared` with `shard`, the topmost node above it (or itself) with at most `part` turns below; null for the top of the trie."""
    crowded = shared.where(F.col("below") > part).select(*KEY, F.col("depth").alias("crowded"))
    starts = rows.where("depth = 1").select("conv_id", F.xxhash64(*KEY).alias("shard"))
    if crowded.limit(1).count():
        last = rows.join(crowded, KEY).groupBy("conv_id").agg((F.max("crowded") + 1).alias("depth"))
        below = rows.join(last, ["conv_id", "depth"]).select("conv_id", F.xxhash64(*KEY).alias("shard"))
        starts = starts.join(last, "conv_id", "left_anti").union(below)
    # each node's first conversation passes all nodes above it
    placed = shared.join(starts, "conv_id", "left")
    return placed.withColumn("shard", F.when(F.col("below") <= part, F.col("shard")))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, part: int = PART) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    A conversation's turns are ordered by turn (null first), then role and text; null roles
    and texts count as empty. Repeated rows are turns of their own. The first d turns of a
    conversation are a node of depth d, and the conversation is a member of it; the root has depth 0 and
    every conversation, also those that only `conversations` (conv_id) names. Rows without a conv_id
    take no part. An empty table gives the root alone, without members.

    conv_id is a node's smallest member and parent_conv_id its parent's; n_convs counts members,
    n_children children, and n_leaves the childless nodes of its subtree, itself included.
    saved_tokens sums, over the subtree, the words of each node's last text times its members but
    one: what need not be read again. ends_sha256 is the SHA-256 of the comma-joined ids, in
    ascending order, of the conversations that end at the node.
    """
    rows = saved(paths(turns.where("conv_id is not null")))
    members = rows.where("depth = 1").select("conv_id", F.lit(True).alias("has_turns"))
    if conversations is not None:
        named = conversations.select("conv_id").where("conv_id is not null").distinct()
        members = members.join(named, "conv_id", "full")
    ends_here = {0: F.col("has_turns").isNull(), 1: F.col("after") == 0}
    size = lambda depth: [
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.count(F.when(ends_here[depth], 1)).alias("n_ends"),
    ]
    columns = ["depth", *KEY, *PARENT, "words", "n_convs", "conv_id", "n_ends", "below"]
    nodes = rows.groupBy(*KEY, *PARENT, "depth", "words").agg(*size(1), F.sum(F.col("after") + 1).alias("below"))
    # the root always belongs to the top of the trie
    fixed = {"depth": 0, "node": 0, "check": 0, "parent": -1, "parent_check": -1, "words": 0, "below": 2**62}
    root = members.agg(*size(0)).withColumns({name: F.lit(value).cast("long") for name, value in fixed.items()})
    nodes = saved(nodes.select(*columns).union(root.select(*columns)))

    # below a node that one conversation reaches, there is one leaf and nothing to save
    alone = (F.col("n_convs") < 2) & (F.col("depth") > 0)
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children"), F.count(F.when(alone, 1)).alias("leaves"))
    shared = nodes.where(~alone).join(_renamed(children), KEY, "left").na.fill(0, ["n_children", "leaves"])
    shared = shared.withColumn("leaves", F.when(F.col("n_children") == 0, F.lit(1).cast("long")).otherwise(F.col("leaves")))
    shared = shared.withColumn("saved", F.greatest(F.col("n_convs") - 1, F.lit(0)) * F.col("words"))
    placed = saved(_shards(rows, shared, part))

    sums = saved(_subtree_sums(placed.where("shard is not null")))
    heads = placed.where("shard = xxhash64(node, check)").join(sums, KEY).groupBy(*PARENT)
    heads = heads.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    top = placed.where("shard is null").join(_renamed(heads), KEY, "left").na.fill(0, ["more_leaves", "more_saved"])
    top = top.withColumns({"leaves": F.expr("leaves + more_leaves"), "saved": F.expr("saved + more_saved"), "shard": F.lit(0)})
    sums = sums.union(_subtree_sums(top))

    ends = rows.where("after = 0").join(placed.where("n_ends > 0 and depth > 0").select(*KEY), KEY).select(*KEY, "conv_id")
    zero = F.lit(0).cast("long")
    ends = ends.union(members.where("has_turns is null").select(zero, zero, "conv_id"))
    ends = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").transform(map_batches, _end_lists, ENDS)
    tree = placed.select(*KEY, "n_children").join(sums, KEY).join(ends, KEY, "left")

    first = nodes.where("depth = 0").first()["conv_id"]
    parents = nodes.where("depth > 0").select(*[F.col(k).alias(p) for k, p in zip(KEY, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.select("conv_id", "depth", "n_convs", "n_ends", *KEY, *PARENT)
    # the root has the most children; they need no join
    upper = nodes.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(first).cast("long")))
    nodes = upper.unionByName(nodes.where("depth > 1").join(parents, PARENT))
    ending = F.col("n_ends") > 0
    return nodes.join(tree, KEY, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", (~ending).cast("long")).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
        F.coalesce("saved_tokens", zero).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.when(ending, F.col("conv_id").cast("string")).otherwise(""), 256)).alias("ends_sha256"),
    )


def _renamed(by_parent: DataFrame) -> DataFrame:
    return by_parent.withColumnsRenamed(dict(zip(PARENT, KEY)))
