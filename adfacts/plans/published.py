"""Analytics over the published daily table.

Sums skip NULL values and are NULL when a group has none; identical rows all
count; names are compared exactly (case, white space and Unicode form all
matter) except in `name_variants`, whose purpose is to find such spellings.
Windows run only over pre-aggregated rows whose count per partition is
bounded by the calendar (days or weeks), never over raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfacts.functions.text import normalize_name
from adfacts.session import configure
from adfacts.sources.bronze import read_published


def _published(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    return read_published(spark, base)


def daily_platform_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rows, impressions, clicks, spend and conversions per day and platform."""
    return _published(spark, base).groupBy("data", "plataforma").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("custo").alias("custo"),
        F.sum("conversoes").alias("conversoes"),
    )


DAILY_PLATFORM_TOTALS_SQL = """
SELECT data, plataforma, count(*) AS rows_count, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, sum(custo) AS custo, CAST(sum(conversoes) AS BIGINT) AS conversoes
FROM ad_facts_current GROUP BY 1, 2"""


def _ratio(num, den):
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), num / den)


def campaign_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Delivery per day, platform and campaign name, with CTR, CPC and CPM."""
    totals = _published(spark, base).groupBy("data", "plataforma", "campanha").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.sum("custo").alias("custo")
    )
    imp, clk, cost = F.col("impressions"), F.col("clicks"), F.col("custo")
    return totals.select(
        "data",
        "plataforma",
        "campanha",
        "impressions",
        "clicks",
        "custo",
        _ratio(clk, imp).alias("ctr"),
        _ratio(cost, clk).alias("cpc"),
        _ratio(cost * 1000, imp).alias("cpm"),
    )


CAMPAIGN_DAILY_KPIS_SQL = """
SELECT data, plataforma, campanha, impressions, clicks, custo,
       CASE WHEN impressions <> 0 AND clicks IS NOT NULL THEN clicks / impressions END AS ctr,
       CASE WHEN clicks <> 0 AND custo IS NOT NULL THEN custo / clicks END AS cpc,
       CASE WHEN impressions <> 0 AND custo IS NOT NULL THEN 1000 * custo / impressions END AS cpm
FROM (SELECT data, plataforma, campanha, CAST(sum(impressions) AS BIGINT) AS impressions,
             CAST(sum(clicks) AS BIGINT) AS clicks, sum(custo) AS custo
      FROM ad_facts_current GROUP BY 1, 2, 3)"""


def top_campaigns_by_spend(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The `k` highest-spend campaigns of each day across platforms, ties at the cut all kept."""
    groups = (
        _published(spark, base)
        .where(F.col("campanha").isNotNull())
        .groupBy("data", "plataforma", "campanha")
        .agg(F.sum("custo").alias("spend"))
        .where(F.col("spend").isNotNull())
    )
    rank = F.rank().over(Window.partitionBy("data").orderBy(F.desc("spend")))
    return groups.select("data", "plataforma", "campanha", "spend", rank.alias("rank")).where(F.col("rank") <= k)


TOP_CAMPAIGNS_BY_SPEND_SQL = """
SELECT data, plataforma, campanha, spend, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY data ORDER BY spend DESC) AS rnk FROM (
    SELECT data, plataforma, campanha, sum(custo) AS spend FROM ad_facts_current
    WHERE campanha IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(custo) IS NOT NULL))
WHERE rnk <= 10"""


def platform_spend_share(spark: SparkSession, base: str) -> DataFrame:
    """Each platform's share of the day's spend; negative spend is kept, so shares may leave [0, 1]."""
    per = _published(spark, base).groupBy("data", "plataforma").agg(F.sum("custo").alias("spend"))
    # At most one row per platform in each day's window.
    day = per.withColumn("day_spend", F.sum("spend").over(Window.partitionBy("data")))
    return day.withColumn("share", _ratio(F.col("spend"), F.col("day_spend")))


PLATFORM_SPEND_SHARE_SQL = """
SELECT data, plataforma, spend, day_spend,
       CASE WHEN spend IS NOT NULL AND day_spend IS NOT NULL AND day_spend <> 0 THEN spend / day_spend END AS share
FROM (SELECT data, plataforma, sum(custo) AS spend, sum(sum(custo)) OVER (PARTITION BY data) AS day_spend
      FROM ad_facts_current GROUP BY 1, 2)"""


def rolling_7day_spend(spark: SparkSession, base: str) -> DataFrame:
    """Per platform and day with rows: that day's spend and the spend of the seven days ending on it."""
    per = _published(spark, base).groupBy("plataforma", "data").agg(
        F.coalesce(F.sum("custo"), F.lit(0.0)).alias("day_spend")
    )
    day_no = F.datediff(F.col("data"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("plataforma").orderBy(day_no).rangeBetween(-6, 0)
    return per.withColumn("spend_7d", F.sum("day_spend").over(w))


ROLLING_7DAY_SPEND_SQL = """
SELECT plataforma, data, day_spend,
       sum(day_spend) OVER (PARTITION BY plataforma ORDER BY data
                            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS spend_7d
FROM (SELECT plataforma, data, coalesce(sum(custo), 0) AS day_spend FROM ad_facts_current GROUP BY 1, 2)"""


def cumulative_campaign_spend(spark: SparkSession, base: str) -> DataFrame:
    """Running spend per platform and campaign name over its days."""
    per = (
        _published(spark, base)
        .where(F.col("campanha").isNotNull())
        .groupBy("plataforma", "campanha", "data")
        .agg(F.coalesce(F.sum("custo"), F.lit(0.0)).alias("day_spend"))
    )
    w = Window.partitionBy("plataforma", "campanha").orderBy("data").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative_spend", F.sum("day_spend").over(w))


CUMULATIVE_CAMPAIGN_SPEND_SQL = """
SELECT plataforma, campanha, data, day_spend,
       sum(day_spend) OVER (PARTITION BY plataforma, campanha ORDER BY data
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spend
FROM (SELECT plataforma, campanha, data, coalesce(sum(custo), 0) AS day_spend
      FROM ad_facts_current WHERE campanha IS NOT NULL GROUP BY 1, 2, 3)"""


def week_over_week_change(spark: SparkSession, base: str) -> DataFrame:
    """Weekly spend per platform (weeks start on Monday) and the change against the week before."""
    weekly = (
        _published(spark, base)
        .groupBy("plataforma", F.trunc("data", "week").alias("week_start"))
        .agg(F.coalesce(F.sum("custo"), F.lit(0.0)).alias("spend"))
    )
    day = F.datediff("week_start", F.lit("1970-01-01").cast("date"))
    week_before = Window.partitionBy("plataforma").orderBy(day).rangeBetween(-7, -7)
    joined = weekly.withColumn("prev_spend", F.max("spend").over(week_before))
    change = F.when(F.col("prev_spend").isNotNull() & (F.col("prev_spend") != 0),
                    (F.col("spend") - F.col("prev_spend")) / F.col("prev_spend"))
    return joined.select("plataforma", "week_start", "spend", "prev_spend", change.alias("change"))


WEEK_OVER_WEEK_CHANGE_SQL = """
WITH w AS (SELECT plataforma, CAST(date_trunc('week', data) AS DATE) AS week_start, coalesce(sum(custo), 0) AS spend
           FROM ad_facts_current GROUP BY 1, 2)
SELECT w.plataforma, w.week_start, w.spend, p.spend AS prev_spend,
       CASE WHEN p.spend IS NOT NULL AND p.spend <> 0 THEN (w.spend - p.spend) / p.spend END AS change
FROM w LEFT JOIN w p ON p.plataforma = w.plataforma AND p.week_start = w.week_start - INTERVAL 7 DAY"""


def partition_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per published day: rows, platforms covered, and the first and last load times."""
    return _published(spark, base).groupBy("data").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.countDistinct("plataforma").alias("platforms"),
        F.min("data_atualizacao").alias("first_loaded_at"),
        F.max("data_atualizacao").alias("last_loaded_at"),
    )


PARTITION_FRESHNESS_SQL = """
SELECT data, count(*) AS rows_count, count(DISTINCT plataforma) AS platforms,
       min(data_atualizacao) AS first_loaded_at, max(data_atualizacao) AS last_loaded_at
FROM ad_facts_current GROUP BY 1"""


def spend_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Rows, impressions, clicks and spend per day and platform, per day, and overall, in one result."""
    rolled = _published(spark, base).rollup("data", "plataforma").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows_count"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("custo").alias("custo"),
    )
    level = F.when(F.col("gid") == 0, "day_platform").when(F.col("gid") == 1, "day").otherwise("total")
    return rolled.select(level.alias("level"), "data", "plataforma", "rows_count", "impressions", "clicks", "custo")


SPEND_ROLLUP_SQL = """
SELECT CASE grouping(data, plataforma) WHEN 0 THEN 'day_platform' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       data, plataforma, count(*) AS rows_count, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, sum(custo) AS custo
FROM ad_facts_current GROUP BY ROLLUP (data, plataforma)"""


def name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Campaign names that differ only by case, surrounding white space or Unicode composition.

    Rows are first counted per distinct raw name, so normalization (the one
    Python step) runs once per distinct name rather than once per row.
    """
    names = (
        _published(spark, base)
        .where(F.col("campanha").isNotNull())
        .groupBy("plataforma", "campanha")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keyed = names.withColumn("normalized", normalize_name(F.col("campanha")))
    return (
        keyed.groupBy("plataforma", "normalized")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows_count"))
        .where(F.col("variants") >= 2)
    )
