"""How to split the present daily budget among campaigns for the most conversions.

A campaign's conversions are taken to grow with yield * ln(1 + spend per day). At the best
split, one more unit of money brings equally much everywhere: campaigns get
yield / price - 1, or nothing where that is negative, at the one price at which
the amounts add up to the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.functions.casts import finite
from adfacts.operators.conform import role_expr
from adfacts.plans.campaigns import bare_id, bare_id_sql
from adfacts.plans.records import latest_rows
from adfacts.plans.sqltext import REPORT_ROWS
from adfacts.session import configure, fresh_path
from adfacts.sources.bronze import Reports
from adfacts.sources.platforms import GOOGLE, LINKEDIN

# How many units of squared log-spend a platform's average counts for beside a campaign's own days.
PRIOR = 100


def campaign_yields(reports: Reports) -> DataFrame:
    """(plataforma, campaign_id, yield, current_daily) of every campaign with spend and conversions on some day.

    The latest record of each report row counts. A campaign with few days leans on its platform's average.
    """
    frames = []
    for platform in (GOOGLE, LINKEDIN):
        raw = reports.report(platform)
        frames.append(
            latest_rows(
                raw,
                platform,
                campaign_id=bare_id(F.col(platform.column("campaign_id"))),
                spend=role_expr(raw, platform, "spend"),
                conversions=role_expr(raw, platform, "conversions"),
            )
        )
    value = lambda name: F.sum(F.when(finite(F.col(name)), F.col(name)))
    days = frames[0].unionByName(frames[1]).where("campaign_id != ''").groupBy("plataforma", "campaign_id", "data")
    days = days.agg(value("spend").alias("x"), value("conversions").alias("y")).where("x > 0 and y is not null")
    log = F.log1p("x")
    campaigns = days.groupBy("plataforma", "campaign_id").agg(
        F.sum(F.col("y") * log).alias("p"), F.sum(log * log).alias("q"), F.sum("x").alias("x")
    )
    n_dates = days.agg(F.count_distinct("data")).first()[0]
    platforms = campaigns.groupBy("plataforma").agg((F.sum("p") / F.sum("q")).alias("r"))
    return (
        campaigns.join(F.broadcast(platforms), "plataforma")  # a row per platform
        .select(
            "plataforma",
            "campaign_id",
            ((F.col("p") + PRIOR * F.col("r")) / (F.col("q") + PRIOR)).alias("yield"),
            (F.col("x") / F.lit(n_dates)).alias("current_daily"),
        )
    )


def best_price(yields: DataFrame) -> float | None:
    """The price at which the campaigns' best amounts add up to the present budget; None without a positive yield.

    Starting from all campaigns with a positive yield, those that would get less than nothing at the
    price that the others imply are left out until none is. Each round is one aggregate
    over the campaigns, and a few rounds are enough.
    """
    budget = yields.agg(F.sum("current_daily")).first()[0]
    price, left = 0.0, None
    while True:
        row = yields.where(F.col("yield") > price).agg(F.count("*").alias("n"), F.sum("yield").alias("total")).first()
        if not row["n"]:
            return None
        if row["n"] == left:
            return price
        price, left = row["total"] / (budget + row["n"]), row["n"]


def reallocated(spark: SparkSession, yields: DataFrame) -> DataFrame:
    """`yields` with recommended_daily, the split of the total of current_daily that brings the most conversions."""
    path = fresh_path(spark, "yields")
    yields.write.parquet(path)
    yields = spark.read.parquet(path)
    price = best_price(yields)
    best = F.lit(None).cast("double") if price is None else F.greatest(F.col("yield") / price - 1, F.lit(0.0))
    return yields.withColumn("recommended_daily", best)


def reallocate_campaign_budget(spark: SparkSession, base: str) -> DataFrame:
    """Present and recommended daily spend of every Google and LinkedIn campaign."""
    configure(spark)
    return reallocated(spark, campaign_yields(Reports.read(spark, base)))


# The price by trying every number of campaigns, in order of yield.
REALLOCATE_CAMPAIGN_BUDGET_SQL = f"""
WITH latest AS (
  SELECT *, {bare_id_sql('campaign_id')} AS campaign FROM ({REPORT_ROWS})
  WHERE data IS NOT NULL AND plataforma IN ('Google Ads', 'LinkedIn Ads')
  QUALIFY row_number() OVER (PARTITION BY plataforma, data, account_id, campaign_id, ad_id ORDER BY _ingested_at DESC, _record_id DESC) = 1),
days AS (
  SELECT plataforma, campaign, data, sum(spend) FILTER (isfinite(spend)) AS x, sum(conversions) FILTER (isfinite(conversions)) AS y
  FROM latest WHERE campaign <> '' GROUP BY ALL HAVING x > 0 AND y IS NOT NULL),
campaigns AS (
  SELECT plataforma, campaign AS campaign_id, sum(y * ln(1 + x)) AS p, sum(ln(1 + x) ^ 2) AS q,
         sum(x) / (SELECT count(DISTINCT data) FROM days) AS current_daily
  FROM days GROUP BY ALL),
yields AS (
  SELECT *, (p + {PRIOR} * sum(p) OVER w / sum(q) OVER w) / (q + {PRIOR}) AS yield FROM campaigns WINDOW w AS (PARTITION BY plataforma)),
prices AS (
  SELECT yield, sum(yield) OVER w / ((SELECT sum(current_daily) FROM yields) + row_number() OVER w) AS price
  FROM yields WHERE yield > 0 WINDOW w AS (ORDER BY yield DESC, plataforma, campaign_id ROWS UNBOUNDED PRECEDING))
SELECT plataforma, campaign_id, yield, current_daily,
       CASE WHEN (SELECT count(*) FROM prices) > 0
            THEN greatest(yield / (SELECT max(price) FROM prices) - 1, 0) END AS recommended_daily
FROM yields"""
