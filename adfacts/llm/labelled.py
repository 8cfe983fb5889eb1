"""Labelled documents to learn from, and the fold that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels are never learned from; a row without doc_id has no label."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def sample(documents: DataFrame, labels: DataFrame, label: str, each: int, *columns) -> list:
    """Rows (y, *columns) of up to `each` labelled documents of either class, outside the held-out fold.

    Which ones depends on a hash of their doc_id alone.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).alias("y")).distinct()
    chosen = None
    for y in (0, 1):
        some = usable.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
        chosen = some if chosen is None else chosen.union(some)
    return documents.join(F.broadcast(chosen), "doc_id").select("y", *columns).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
