"""Session settings and the shared work folder.

Jobs stage rows, keep streaming progress and write side tables under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage that survives the loss of an executor. When that setting is unset,
only a local session gets a fresh temporary folder of its own; a cluster
session must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings every job relies on: UTC days, adaptive execution with skew
# handling, and Arrow for the one Pandas UDF.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session, in particular UTC as its time zone.

    Report days are UTC days, and timestamp-to-date casts follow the session
    time zone.
    """
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If unset on a local session, a fresh temporary folder becomes the
    session's checkpoint folder (``SparkContext.setCheckpointDir``, which then
    answers later calls); a cluster session without it is an error.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_SETTING} must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adfacts-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared root, for state that must survive restarts."""
    return "/".join([checkpoint_root(spark), "adfacts", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared root (for one run's stage)."""
    return work_path(spark, *parts, uuid.uuid4().hex)
