"""The published table: setup, staging and partition replacement.

The table is a Parquet table partitioned by ``data`` and registered in the
session catalog. Every write follows the same steps:

1. check that the target exists with the published schema (never create it
   on write);
2. write the new rows to a fresh stage folder in shared storage, so a failing
   transform leaves the target untouched and a failed replacement can be
   repeated from the stage;
3. replace the affected partitions from the stage with ``INSERT OVERWRITE``:
   a static partition spec for one day (which also empties a day with zero
   new rows), dynamic partition overwrite for a set of days, and a static
   overwrite of the whole table for a full rebuild;
4. remove the stage.

Replacement is not atomic across partitions; one writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adfacts.schemas import PARTITION_COLUMN, SILVER_COLUMNS, SILVER_FIELDS, SILVER_SCHEMA, ddl

# Storage order of the table: Spark keeps the partition column last.
STORAGE_COLUMNS = [c for c in SILVER_COLUMNS if c != PARTITION_COLUMN] + [PARTITION_COLUMN]
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class TargetTableMissing(RuntimeError):
    """A load was asked to write a table that setup has not created."""


class TargetSchemaMismatch(RuntimeError):
    """The target exists but does not have the published columns."""


@dataclass(frozen=True)
class PublishedTable:
    """Catalog name and storage folder of a published table; without a folder, the catalog places it."""

    name: str
    location: str = ""

    @property
    def database(self) -> str | None:
        """The name without its last part, so a catalog's name stays."""
        return self.name.rpartition(".")[0] or None


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace when absent; `location` places its folder, else the warehouse default."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def ensure_table(spark: SparkSession, table: PublishedTable) -> None:
    """Create the namespace and the day-partitioned table when absent.

    An existing table is left as it is: no schema check, migration or row
    change. Partitions already present in storage are registered, so a table
    declared over existing files reads its rows.
    """
    if table.database:
        ensure_database(spark, table.database)
    where = f" LOCATION '{table.location}'" if table.location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(table.name)} ({ddl(SILVER_FIELDS)}) "
        f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}){where}"
    )
    if table.location and path_exists(spark, table.location):
        spark.sql(f"ALTER TABLE {_quote(table.name)} RECOVER PARTITIONS")


def require_table(spark: SparkSession, name: str) -> None:
    """Fail, creating nothing, unless the target exists with the published columns."""
    if not spark.catalog.tableExists(name):
        raise TargetTableMissing(f"target table {name} does not exist; run setup first")
    have = [(f.name, f.dataType) for f in spark.table(name).schema.fields]
    want = [(f.name, f.dataType) for f in SILVER_SCHEMA.fields]
    if sorted(have, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        raise TargetSchemaMismatch(f"target table {name} has columns {have}, expected {want}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows in the published column order."""
    return spark.table(name).select(*SILVER_COLUMNS)


def stage(spark: SparkSession, rows: DataFrame, path: str, rebalance: bool = True) -> DataFrame:
    """Write `rows` to a fresh stage folder, partitioned by day, and read them back.

    The rebalance hint lets adaptive execution cut each day into files of the
    advisory size, so a day is never written by one task and a task does not
    write a small file for every day.
    """
    out = rows.select(*SILVER_COLUMNS)
    if rebalance:
        out = out.hint("rebalance", PARTITION_COLUMN)
    out.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)
    return spark.read.schema(SILVER_SCHEMA).option("basePath", path).parquet(path).select(*SILVER_COLUMNS)


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    old = spark.conf.get(_OVERWRITE_MODE, None)
    spark.conf.set(_OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_OVERWRITE_MODE)
        else:
            spark.conf.set(_OVERWRITE_MODE, old)


@contextmanager
def _view(df: DataFrame):
    name = f"adfacts_stage_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)


def _value_columns() -> str:
    return ", ".join(f"`{c}`" for c in STORAGE_COLUMNS if c != PARTITION_COLUMN)


_HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def staged_days(staged: DataFrame) -> set[dt.date | None]:
    """Days present in a stage, read from its partition folder names.

    This is a file listing on the driver; no job scans the staged rows.
    """
    days: set[dt.date | None] = set()
    for f in staged.inputFiles():
        m = re.search(rf"/{PARTITION_COLUMN}=([^/]+)/", f)
        if m:
            days.add(None if m.group(1) == _HIVE_NULL else dt.date.fromisoformat(m.group(1)))
    return days


def _check_days(present: set[dt.date | None], days: set[dt.date]) -> None:
    """Refuse to write staged rows of days outside the replaced set.

    A static partition spec would silently relabel such rows as the target day.
    """
    stray = present - days
    if stray:
        raise ValueError(f"staged rows fall outside the days being replaced: {sorted(stray, key=str)}")


def replace_day(spark: SparkSession, name: str, staged: DataFrame, day: dt.date) -> None:
    """Replace exactly partition `day` with the staged rows, also with zero rows."""
    _check_days(staged_days(staged), {day})
    with _view(staged) as view, _overwrite_mode(spark, "static"):
        spark.sql(
            f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION ({PARTITION_COLUMN} = DATE'{day.isoformat()}') "
            f"SELECT {_value_columns()} FROM {view}"
        )


def replace_days(spark: SparkSession, name: str, staged: DataFrame, days: Iterable[dt.date]) -> None:
    """Replace each of `days` with its staged rows; days without staged rows become empty.

    Days with rows are written in one dynamic partition overwrite; each day
    without rows is emptied by a static overwrite with no rows. Other days
    are untouched.
    """
    days = set(days)
    if not days:
        return
    present = staged_days(staged)
    _check_days(present, days)
    if present:
        with _view(staged) as view, _overwrite_mode(spark, "dynamic"):
            cols = ", ".join(f"`{c}`" for c in STORAGE_COLUMNS)
            spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} SELECT {cols} FROM {view}")
    empty = staged.limit(0)
    for day in sorted(days - present):
        with _view(empty) as view, _overwrite_mode(spark, "static"):
            spark.sql(
                f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION ({PARTITION_COLUMN} = DATE'{day.isoformat()}') "
                f"SELECT {_value_columns()} FROM {view}"
            )


def replace_all(spark: SparkSession, name: str, staged: DataFrame) -> None:
    """Replace the whole table with the staged rows; days missing from them disappear."""
    with _view(staged) as view, _overwrite_mode(spark, "static"):
        cols = ", ".join(f"`{c}`" for c in STORAGE_COLUMNS)
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} SELECT {cols} FROM {view}")


def _file_system(spark: SparkSession, path: str):
    """The cluster file system holding `path`, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, without a Spark job."""
    fs, hpath = _file_system(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, by listing folders."""
    fs, hpath = _file_system(spark, pattern)
    return [str(found.getPath().toString()) for found in fs.globStatus(hpath) or []]


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a stage folder this run created, through the cluster's file system."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)
