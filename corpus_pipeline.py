"""From raw documents to a training mix: filter, deduplicate, mix and encode.

Every stage takes (spark, documents, folder of the tables) and returns a DataFrame; its
result is written as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.llm import line_runs, mixing, near_duplicates, pieces, toxicity
from adfacts.llm.tables import folded, read_table, saved, unfolded


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, does not reject."""
    return toxicity.without_toxic(documents, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated lines; those of which nothing is left go."""
    kept = [c for c in ("doc_id", "text", "n_chars") if c in documents.columns]
    left = line_runs.without_repeated_lines(folded(documents, *kept))
    left = left.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.select(*unfolded(documents.columns, *kept))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = near_duplicates.near_duplicates(documents).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask."""
    return mixing.mixed(documents)


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents with the piece ids of their text."""
    return pieces.encoded(documents, pieces.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's `documents` table."""
    documents = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        documents = saved(stage(spark, documents, folder))
    return documents
