"""Command line for one run of the load job.

    python -m adfacts --bronze s3a://lake/bronze --table silver.ad_facts \\
        --location s3a://lake/silver/ad_facts [--full-load TRUE] [--reprocess-date 2024-01-15]

or, on a cluster, ``spark-submit --py-files adfacts.zip adfacts/__main__.py ...``
with the same arguments.

Settings may also come from the environment: BRONZE_PATH, TARGET_TABLE,
TARGET_LOCATION, FULL_LOAD and REPROCESS_DATE. Precedence of modes: full,
reprocess, daily (yesterday in UTC). Settings are checked before anything is
written; an invalid reprocess date fails with an error naming YYYY-MM-DD.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from pyspark.sql import SparkSession

from adfacts.plans.loads import InvalidRequest, LoadSettings, run
from adfacts.session import configure
from adfacts.sinks.table import PublishedTable

log = logging.getLogger("adfacts")


def parse(argv: list[str]) -> LoadSettings:
    env = os.environ.get
    p = argparse.ArgumentParser(prog="adfacts", description="Rebuild days of the published ad facts table.")
    p.add_argument("--bronze", default=env("BRONZE_PATH"), help="folder of the raw report tables")
    p.add_argument("--table", default=env("TARGET_TABLE"), help="catalog name of the published table")
    p.add_argument("--location", default=env("TARGET_LOCATION"), help="storage folder of the published table")
    p.add_argument("--full-load", default=env("FULL_LOAD", ""), help="TRUE (any case) rebuilds all history")
    p.add_argument("--reprocess-date", default=env("REPROCESS_DATE", ""), help="YYYY-MM-DD day to rebuild")
    a = p.parse_args(argv)
    return LoadSettings(a.bronze or "", PublishedTable(a.table or "", a.location or ""), a.full_load, a.reprocess_date)


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s [%(levelname)s] %(message)s")
    settings = parse(sys.argv[1:] if argv is None else argv)
    try:
        settings.check()
    except InvalidRequest as exc:
        log.error("%s", exc)
        return 2
    spark = configure(SparkSession.builder.appName("adfacts-load").getOrCreate())
    result = run(spark, settings)
    log.info("load finished: mode=%s days=%s table=%s", result.mode, result.days, settings.target.name)
    return 0


if __name__ == "__main__":
    sys.exit(main())
