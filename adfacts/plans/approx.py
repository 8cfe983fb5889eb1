"""Approximate answers whose error is bounded, for questions over very large report volumes.

* distinct ads per day: HyperLogLog++ sketches (`approx_count_distinct`) at a
  1% relative standard deviation, merged across tasks;
* spend quantiles: Greenwald-Khanna summaries (`percentile_approx`) with a
  rank error of 1/accuracy;
* heavy campaigns: frequent-item sketches (`approx_top_k`), whose counts are
  exact up to TRACKED campaigns per platform and off by a few rows in TRACKED beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.functions.casts import finite
from adfacts.operators.silver import with_valid_date
from adfacts.plans.build import conformed_reports, report_facts
from adfacts.session import configure
from adfacts.sources.bronze import Reports

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.05
TRACKED = 10_000


def _reports(spark: SparkSession, base: str) -> Reports:
    configure(spark)
    return Reports.read(spark, base)


def approx_distinct_ads_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct ad ids delivering per day and platform (Meta has none and never appears)."""
    rows = with_valid_date(conformed_reports(_reports(spark, base))).where(F.col("anuncio_id").isNotNull())
    return rows.groupBy(F.col("data_registro"), "plataforma").agg(
        F.approx_count_distinct("anuncio_id", rsd=DISTINCT_RSD).cast("double").alias("distinct_ads")
    )


def approx_spend_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of spend per report row, per platform."""
    facts = report_facts(_reports(spark, base)).where(F.col("data").isNotNull() & finite(F.col("spend")))
    q = F.percentile_approx("spend", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        facts.groupBy("plataforma")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("plataforma", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_heavy_campaigns(spark: SparkSession, base: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Campaigns holding at least `share` of their platform's report rows (readable dates only)."""
    facts = report_facts(_reports(spark, base)).where(F.col("data").isNotNull())
    # At most 1 / share campaigns can be that heavy; rows without a campaign take a place of their own.
    most = int(1 / share) + 1
    heavy = facts.groupBy("plataforma").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(campaign_id, {most}, {TRACKED})").alias("top")
    )
    return (
        heavy.select("plataforma", "n", F.inline("top").alias("campaign_id", "found"))
        .where(F.col("campaign_id").isNotNull())
        .select("plataforma", "campaign_id", F.col("found").cast("double").alias("estimated_rows"), "n")
        .withColumn("share", F.col("estimated_rows") / F.col("n"))
        .where(F.col("share") >= share)
        .drop("n")
    )
