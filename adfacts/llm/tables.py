"""Intermediate tables of a job, written to the shared folder and read back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfacts.session import fresh_path

# Texts are long: small batches keep the Python workers' memory to a few MB of text at a time.
BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 22),
}


def saved(df: DataFrame) -> DataFrame:
    """`df` written as Parquet under the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs at most the tasks since this
    point, and Spark knows the table's true size when it plans the next join.
    """
    path = fresh_path(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def folded(df: DataFrame, *kept: str) -> DataFrame:
    """`df` as the columns `kept` and a struct `rest` of all others, so that new columns can have any name."""
    return df.select(*kept, F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in kept]).alias("rest"))


def unfolded(columns: list[str], *kept: str) -> list[Column]:
    """The original `columns` of a folded table."""
    return [F.col(c) if c in kept else F.col("rest").getField(c).alias(c) for c in columns]


def map_batches(df: DataFrame, run: Callable, schema: T.StructType | str) -> DataFrame:
    """`df.mapInArrow` with the session's Arrow batches held to BATCHES."""
    for key, value in BATCHES.items():
        df.sparkSession.conf.set(key, value)
    return df.mapInArrow(run, schema)
