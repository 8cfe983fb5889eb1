"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

1. Each text becomes its set of distinct k-word shingles and a SuperMinHash
   signature. Texts with equal sets form one class, which goes on as one row.
2. Three signature slots make a band; classes that share a band meet in a
   bucket. Buckets compare signatures and keep the groups that pairs of an
   estimated similarity of CANDIDATE or more connect, as stars: never as pairs.
3. The texts of each such group meet and every pair in it is verified on the
   full shingle sets. Union-find over the links gives the components.

At a similarity of 0.75 a pair shares none of the 21 bands with a probability of
1 in 100,000. No bucket or group meets whole in one task once it has more than
`part` rows. A bucket that large, as of a passage that many unlike texts hold, is
first split by the size of the sets: linked sets differ little in size. What is
still too large is dealt into random parts, as are groups, which are verified in
further rounds until one finds nothing new. Then the documents still outside the
main component of their bucket or group are compared with all of it, part by part,
so that no link is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.llm.components import STAR, components, star_batch
from adfacts.llm.shingles import shingle_sets, super_minhash
from adfacts.llm.tables import map_batches, read_table, saved
from adfacts.llm.words import mix, row_chunks

BANDS, ROWS = 21, 3
CANDIDATE = 0.5
PART = 1000

SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def _sign(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for row, data, offsets in row_chunks(batch.column(1)):
                items, rows = shingle_sets(data, offsets, k)
                signature = super_minhash(items, rows, BANDS * ROWS)
                sizes = np.diff(rows)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (items, mix(items))]
                sets = [(s[rows[1:]] - s[rows[:-1]]).view(np.int64) for s in sums]
                bands = np.zeros((len(sizes), BANDS), np.uint64)
                for j in range(ROWS):
                    bands = mix(bands + signature[:, j::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(j == 0))
                flat = pa.array(bands.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        *map(pa.array, sets),
                        pa.array([x.tobytes() for x in signature], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), flat),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
                )

    return run


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of rows that hold whole groups, with the groups' offsets; rows come sorted by the first `keys` columns."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        cuts = _cuts(rest, keys)
        if len(cuts) > 2:
            yield rest.slice(0, cuts[-2]), cuts[:-1]
            rest = rest.slice(cuts[-2])
    if rest is not None and len(rest):
        yield rest, _cuts(rest, keys)


def _cuts(table: pa.Table, keys: int) -> np.ndarray:
    new = np.zeros(len(table), bool)
    new[:1] = True
    for i in range(keys):
        key = table.column(i).to_numpy()
        new[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(new), len(table))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars of the candidates in each bucket part: rows (key, part, doc_id, signature)."""
    for table, cuts in whole_groups(batches, 2):
        docs = table.column(2).to_numpy()
        signature = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint32).reshape(len(docs), -1)
        end = np.repeat(cuts[1:], np.diff(cuts))
        a, b = [], []
        left = np.arange(len(docs))
        for ahead in range(1, int(np.diff(cuts).max())):
            left = left[left + ahead < end[left]]
            alike = (signature[left] == signature[left + ahead]).mean(axis=1) >= CANDIDATE
            a.append(docs[left[alike]])
            b.append(docs[left[alike] + ahead])
        if a:
            yield star_batch(np.concatenate(a), np.concatenate(b))


def linked_pairs(items: np.ndarray, rows: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs with 100 * |intersection| >= similarity * |union|, from the products of blocks of the incidence matrix."""
    n, sizes = len(rows) - 1, np.diff(rows)
    _, column, count = np.unique(items, return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    owner = np.repeat(np.arange(n), sizes)
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    block = 4096
    for start in range(0, int(shared.sum()), block):
        here = slice(*np.searchsorted(column, [start, start + block]))
        held = np.zeros((n, min(block, int(shared.sum()) - start)), np.float32)
        held[owner[here], column[here] - start] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu(100 * common >= similarity * union, 1))


def _verify(k: int, similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stars of the verified links in each part of a group: rows (group, part, doc_id, text)."""

    def run(batches):
        for table, cuts in whole_groups(batches, 2):
            docs = table.column(2).to_numpy()
            sets = []
            for _, data, offsets in row_chunks(table.column(3)):
                items, rows = shingle_sets(data, offsets, k)
                sets += np.split(items, rows[1:-1])
            a, b = [], []
            for start, end in zip(cuts[:-1], cuts[1:]):
                here = sets[start:end]
                x, y = linked_pairs(np.concatenate(here), np.cumsum([0, *map(len, here)]), similarity)
                a.append(docs[start + x])
                b.append(docs[start + y])
            yield star_batch(np.concatenate(a), np.concatenate(b))

    return run


def _parts(df: DataFrame, keys: list[str], seed, part: int, *columns: str) -> DataFrame:
    """Rows of each group together and sorted, groups of more than `part` rows (column n) dealt into parts."""
    deal = F.pmod(F.xxhash64("doc_id", *keys, F.lit(seed)), F.ceil(F.col("n") / part))
    df = df.select(*keys, F.when(F.col("n") > part, deal).otherwise(0).alias("part"), "doc_id", *columns)
    return df.repartition(*keys, "part").sortWithinPartitions(*keys, "part")


def _tiles(rows: DataFrame, linked: DataFrame, part: int, content: str) -> DataFrame:
    """Rows (group, part, doc_id, `content`) in which every document outside its group's main component meets the whole group.

    `rows` has the columns group, doc_id, n (the group's size) and the one named by `content`.
    """
    linked = linked.withColumnRenamed("node", "doc_id")
    placed = rows.select("group", "doc_id", "n").join(linked, "doc_id", "left")
    placed = saved(placed.withColumn("root", F.coalesce("root", "doc_id")))
    main = placed.groupBy("group", "root").agg(F.count("*").alias("held"))
    main = main.groupBy("group").agg(F.max_by("root", "held").alias("main"), (F.sum("held") - F.max("held")).alias("astray"))
    rows_of = F.ceil(F.col("n") / part)
    columns_of = F.ceil(F.col("astray") / part)
    row, column = F.pmod(F.xxhash64("doc_id"), rows_of), F.pmod(F.xxhash64("doc_id", F.lit(1)), columns_of)
    all_rows, all_columns = (F.sequence(F.lit(0).cast("long"), n - 1) for n in (rows_of, columns_of))
    parts = F.transform(all_columns, lambda j: row * columns_of + j)
    meeting = F.transform(all_rows, lambda i: i * columns_of + column)
    parts = F.when(F.col("root") == F.col("main"), parts).otherwise(F.array_union(parts, meeting))
    placed = placed.join(main.where("astray > 0"), "group").select("group", "doc_id", F.explode(parts).alias("part"))
    tiles = placed.join(rows.select("group", "doc_id", content), ["group", "doc_id"]).select("group", "part", "doc_id", content)
    return tiles.repartition("group", "part").sortWithinPartitions("group", "part")


def _by_size(crowded: DataFrame, similarity: int) -> DataFrame:
    """Buckets (group, n_shingles, doc_id) split into overlapping ranges of n_shingles: rows (group, doc_id, n).

    A range is two steps wide and a linked pair at most one step apart, so that it shares a range.
    """
    step = F.floor(F.log("n_shingles") / (math.log(100 / similarity) + 1e-9))
    ranges = crowded.select("doc_id", "group", F.explode(F.array(step, step + 1)).alias("range"))
    ranges = ranges.select("doc_id", F.xxhash64("group", "range").alias("group"))
    return ranges.join(ranges.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "group")


def candidates(signed: DataFrame, similarity: int, part: int) -> DataFrame:
    """Groups (node, root) of documents that may be linked, from rows (doc_id, n_shingles, signature, bands)."""
    keys = signed.select("doc_id", "n_shingles", F.explode("bands").alias("group"))
    busy = saved(keys.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"))
    signatures = signed.select("doc_id", "signature")

    def stars(buckets: DataFrame) -> DataFrame:
        met = buckets.join(signatures, "doc_id")
        return _parts(met, ["group"], 0, part, "signature").transform(map_batches, _meet, STAR)

    alike = stars(keys.join(busy.where(F.col("n") <= part), "group"))
    crowds = busy.where(F.col("n") > part)
    if not crowds.limit(1).count():
        return components(alike)
    ranges = saved(_by_size(keys.join(crowds, "group"), similarity))
    groups = components(alike.union(stars(ranges)))
    crowded = ranges.where(F.col("n") > part).join(signatures, "doc_id")
    rest = _tiles(crowded, groups, part, "signature").transform(map_batches, _meet, STAR)
    return components(groups.union(rest))


def near_duplicates(documents: DataFrame, k: int = 5, similarity: int = 75, part: int = PART) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `documents`.

    Documents are linked when 100 * |intersection| >= similarity * |union| of
    their sets of k-word shingles. A-Z count as a-z. A shorter text is one
    shingle; a text that is null or has no words is linked with nothing. A row
    without a doc_id is linked with nothing, has no component_id and is kept.
    Rows that repeat a doc_id count as one document. Other columns are ignored.
    """
    signed = saved(documents.select(F.col("doc_id").cast("long"), F.col("text")).transform(map_batches, _sign(k), SIGNED))
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class"))
    classed = signed.join(classes.where("class is not null"), ["set_a", "set_b"])
    heads = classed.where("doc_id = class").select("doc_id", "n_shingles", "signature", "bands").dropDuplicates(["doc_id"])
    groups = candidates(saved(heads), similarity, part)
    groups = saved(groups.union(groups.select("root", "root").distinct()).toDF("doc_id", "group"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("n"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(groups, "doc_id").join(sizes, "group")
    texts = saved(texts)

    def links(rows: DataFrame, seed: int) -> DataFrame:
        return _parts(rows, ["group"], seed, part, "text").transform(map_batches, _verify(k, similarity), STAR)

    copies = classed.where("doc_id != class").select("doc_id", "class")
    linked = components(copies.union(links(texts, 0)))
    large = texts.where(F.col("n") > part)
    if large.limit(1).count():
        seed, hung, before = 0, linked.count(), None
        while hung != before:
            seed += 1
            linked = components(linked.union(links(large, seed)))
            hung, before = linked.count(), hung
        rest = _tiles(large, linked, part, "text").transform(map_batches, _verify(k, similarity), STAR)
        linked = components(linked.union(rest))
    component = F.coalesce("root", "doc_id")
    return signed.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole `documents` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
