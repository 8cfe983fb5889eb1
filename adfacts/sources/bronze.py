"""Readers for the raw ("bronze") tables and the published table.

A table lives at ``<base>/<name>.parquet`` (a file or a directory of part
files), or, when `base` has no slash, in the catalog namespace `base`. Reports and
creatives keep their stored types. Only the declared columns are read; one that is
absent is an error, since it would otherwise silently empty a platform.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adfacts.schemas import CREATIVES_SCHEMA, LOAD_REQUESTS_SCHEMA, SILVER_SCHEMA
from adfacts.sources.platforms import (
    CREATIVES_TABLE,
    CREATIVE_VERSIONS_TABLE,
    GOOGLE,
    LINKEDIN,
    LOAD_REQUESTS_TABLE,
    META,
    MICROSOFT,
    PLATFORMS,
    PUBLISHED_TABLE,
    Platform,
)


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def _declared(spark: SparkSession, base: str, table: str, names: list[str]) -> DataFrame:
    df = spark.read.parquet(table_path(base, table)) if "/" in base else spark.table(f"{base}.{table}")
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
    return df.select(*names)


def read_report(spark: SparkSession, base: str, platform: Platform) -> DataFrame:
    """One platform's raw report; the casts pick their rule from each column's stored type."""
    return _declared(spark, base, platform.table, platform.bronze_schema().names)


def read_creatives(spark: SparkSession, base: str) -> DataFrame:
    return _declared(spark, base, CREATIVES_TABLE, CREATIVES_SCHEMA.names)


def read_creative_versions(spark: SparkSession, base: str) -> DataFrame:
    """The change log of the LinkedIn creatives."""
    names = ["version_id", "id", "name", "intended_status", "campaign_id", "deleted", "modified_at"]
    return _declared(spark, base, CREATIVE_VERSIONS_TABLE, names)


def read_published(spark: SparkSession, base: str, table: str = PUBLISHED_TABLE) -> DataFrame:
    """A published-layout table stored as Parquet files (ten columns, in order)."""
    return spark.read.schema(SILVER_SCHEMA).parquet(table_path(base, table))


def read_load_requests(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(LOAD_REQUESTS_SCHEMA).parquet(table_path(base, LOAD_REQUESTS_TABLE))


@dataclass(frozen=True)
class Reports:
    """The five raw inputs of a load, as lazy DataFrames."""

    google: DataFrame
    linkedin: DataFrame
    meta: DataFrame
    microsoft: DataFrame
    creatives: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "Reports":
        return cls(
            google=read_report(spark, base, GOOGLE),
            linkedin=read_report(spark, base, LINKEDIN),
            meta=read_report(spark, base, META),
            microsoft=read_report(spark, base, MICROSOFT),
            creatives=read_creatives(spark, base),
        )

    def report(self, platform: Platform) -> DataFrame:
        return getattr(self, platform.key)

    def items(self):
        """(platform, raw report) pairs in the standard platform order."""
        return [(p, self.report(p)) for p in PLATFORMS]
