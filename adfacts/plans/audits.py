"""Audits of the raw reports and of the published table against them.

They surface what the published table hides or silently drops: unreadable
dates, broken join keys, the creative fan-out, late and duplicated landings,
restatements, rounding drift, and days a platform is missing. All are
aggregations with partial (map-side) combining, so a hot campaign or day is
reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfacts.functions.casts import round_to_long, sum_skipping_nan
from adfacts.operators.creatives import orphan_creatives as orphan_creatives_op
from adfacts.operators.creatives import unmatched_keys, with_match_count
from adfacts.operators.conform import role_expr
from adfacts.operators.silver import to_silver, with_valid_date
from adfacts.plans.build import conformed_platform, conformed_reports, report_facts
from adfacts.plans.loads import stale_days as stale_days_op
from adfacts.plans.sqltext import (
    REPORT_ROWS,
    SILVER_SELECT,
    UNION_CONFORMED,
    date_sql,
    double_sql,
    long_sql,
    nan_free_sum,
    round_sql,
)
from adfacts.schemas import RECORD_ID
from adfacts.session import configure, fresh_path
from adfacts.sinks.table import path_exists
from adfacts.sources.bronze import Reports, read_published
from adfacts.sources.platforms import GOOGLE, LINKEDIN, META, PLATFORM_LABELS, PLATFORMS

REPORT_FIRST_DAY = dt.date(2024, 1, 1)
REPORT_LAST_DAY = dt.date(2024, 3, 31)
LOAD_TIME = dt.datetime(2024, 1, 16, 6, 0, tzinfo=dt.timezone.utc)


def _reports(spark: SparkSession, base: str) -> Reports:
    configure(spark)
    return Reports.read(spark, base)


# ---------------------------------------------------------------- quarantine


def bad_date_rows(reports: Reports) -> DataFrame:
    """Report rows whose raw date is NULL or fails the date rule; every load drops them."""
    return (
        report_facts(reports)
        .where(F.col("data").isNull())
        .select("plataforma", "record_id", "raw_date", "ingested_at")
    )


def quarantine_bad_dates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the rows with unreadable dates to a quarantine table of their own and return it.

    `out` is the quarantine folder; by default a fresh folder under the
    shared work root. A further run adds only what is new there, counting the
    copies of a record. Loads are unaffected: they keep leaving these rows out.
    """
    rows = bad_date_rows(_reports(spark, base))
    path = out or fresh_path(spark, "quarantine")
    if path_exists(spark, path):
        copy = F.row_number().over(Window.partitionBy("plataforma", "record_id").orderBy("ingested_at"))
        held = spark.read.schema(rows.schema).parquet(path).withColumn("copy", copy)
        rows = rows.withColumn("copy", copy).join(held, ["plataforma", "record_id", "copy"], "left_anti").drop("copy")
    rows.write.mode("append").partitionBy("plataforma").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select("plataforma", "record_id", "raw_date", "ingested_at")


QUARANTINE_BAD_DATES_SQL = f"""
SELECT plataforma, _record_id AS record_id, raw_date, _ingested_at AS ingested_at
FROM ({REPORT_ROWS}) WHERE data IS NULL"""


# ---------------------------------------------------------------- creatives


def creative_fanout_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per day: how much the campaign-level creative join multiplies LinkedIn rows and spend."""
    reports = _reports(spark, base)
    daily, key = reports.linkedin, LINKEDIN.column("campaign_id")
    # One row per day and raw key first, so a hot campaign never reaches the join as rows.
    per_key = (
        daily.select(key, role_expr(daily, LINKEDIN, "date").alias("data"), role_expr(daily, LINKEDIN, "spend").alias("spend"))
        .where(F.col("data").isNotNull())
        .groupBy("data", key)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("spend").alias("spend"))
    )
    weight = F.greatest(F.col("matches"), F.lit(1))
    return (
        with_match_count(per_key, reports.creatives, key)
        .groupBy("data")
        .agg(
            F.sum("n").alias("report_rows"),
            F.sum(F.col("n") * weight).cast("bigint").alias("published_rows"),
            F.sum(F.when(F.col("matches") >= 2, F.col("n")).otherwise(0)).alias("inflated_rows"),
            F.sum("spend").alias("reported_spend"),
            F.sum(F.col("spend") * weight).alias("published_spend"),
        )
    )


CREATIVE_FANOUT_AUDIT_SQL = f"""
WITH counts AS (SELECT campaign_id, count(*) AS n FROM linkedinads_creatives WHERE campaign_id IS NOT NULL GROUP BY 1),
rows AS (
  SELECT {date_sql('r.Report__Date')} AS data, {double_sql('r.Cost__Amount_spend')} AS spend, coalesce(c.n, 0) AS m
  FROM linkedinads_ad_analytics_daily r LEFT JOIN counts c ON {long_sql('r.Campaign__Campaign_Id')} = c.campaign_id)
SELECT data, count(*) AS report_rows, CAST(sum(greatest(m, 1)) AS BIGINT) AS published_rows,
       count(*) FILTER (WHERE m >= 2) AS inflated_rows, sum(spend) AS reported_spend,
       sum(spend * greatest(m, 1)) AS published_spend
FROM rows WHERE data IS NOT NULL GROUP BY data"""


def unmatched_linkedin_keys(spark: SparkSession, base: str) -> DataFrame:
    """Raw LinkedIn campaign keys whose rows get no creative, with the reason and row count."""
    reports = _reports(spark, base)
    return unmatched_keys(reports.linkedin, reports.creatives, LINKEDIN.column("campaign_id"))


UNMATCHED_LINKEDIN_KEYS_SQL = f"""
SELECT r.Campaign__Campaign_Id AS campaign_id_text,
       CASE WHEN r.Campaign__Campaign_Id IS NULL THEN 'null'
            WHEN {long_sql('r.Campaign__Campaign_Id')} IS NULL THEN 'unreadable'
            ELSE 'no_creative' END AS reason,
       count(*) AS report_rows
FROM linkedinads_ad_analytics_daily r
WHERE NOT EXISTS (SELECT 1 FROM linkedinads_creatives cr WHERE cr.campaign_id = {long_sql('r.Campaign__Campaign_Id')})
GROUP BY 1, 2"""


def orphan_creatives(spark: SparkSession, base: str) -> DataFrame:
    """Creatives that no LinkedIn report row of any date joins to."""
    reports = _reports(spark, base)
    return orphan_creatives_op(reports.linkedin, reports.creatives, LINKEDIN.column("campaign_id"))


ORPHAN_CREATIVES_SQL = f"""
SELECT id AS creative_id, campaign_id, intended_status FROM linkedinads_creatives cr
WHERE NOT EXISTS (SELECT 1 FROM linkedinads_ad_analytics_daily r
                  WHERE {long_sql('r.Campaign__Campaign_Id')} = cr.campaign_id)"""


# ---------------------------------------------------------------- row checks


def clicks_exceed_impressions(spark: SparkSession, base: str) -> DataFrame:
    """Report rows whose readable clicks exceed their readable impressions (any date)."""
    facts = report_facts(_reports(spark, base))
    return facts.where(F.col("clicks") > F.col("impressions")).select(
        "plataforma", "record_id", "data", "impressions", "clicks"
    )


CLICKS_EXCEED_IMPRESSIONS_SQL = f"""
SELECT plataforma, _record_id AS record_id, data, impressions, clicks
FROM ({REPORT_ROWS}) WHERE clicks > impressions"""


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per platform and day: rows, rows that landed three or more days late, and the longest delay in days."""
    facts = report_facts(_reports(spark, base)).where(F.col("data").isNotNull())
    due = F.col("data").cast("timestamp") + F.expr("INTERVAL 3 DAYS")
    return facts.groupBy("plataforma", "data").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count(F.when(F.col("ingested_at") >= due, 1)).alias("late_rows"),
        F.max(F.datediff(F.to_date("ingested_at"), F.col("data"))).alias("max_delay_days"),
    )


LATE_ARRIVAL_REPORT_SQL = f"""
SELECT plataforma, data, count(*) AS rows_count,
       count(*) FILTER (WHERE _ingested_at >= CAST(data AS TIMESTAMP) + INTERVAL 3 DAY) AS late_rows,
       CAST(max(date_diff('day', data, CAST(_ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM ({REPORT_ROWS}) WHERE data IS NOT NULL GROUP BY 1, 2"""


def days_missing_platform(
    spark: SparkSession, base: str, first: dt.date = REPORT_FIRST_DAY, last: dt.date = REPORT_LAST_DAY
) -> DataFrame:
    """(day, platform) pairs in the range on which the platform has no readable report row."""
    facts = report_facts(_reports(spark, base)).where(F.col("data").between(F.lit(first), F.lit(last)))
    present = facts.select("data", "plataforma").distinct()
    calendar = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("data"))
        .select("data", F.explode(F.array(*[F.lit(p) for p in PLATFORM_LABELS])).alias("plataforma"))
    )
    return calendar.join(present, ["data", "plataforma"], "left_anti")


DAYS_MISSING_PLATFORM_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS data, p AS plataforma
             FROM range(DATE '{REPORT_FIRST_DAY}', DATE '{REPORT_LAST_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d),
                  (VALUES ('Google Ads'), ('LinkedIn Ads'), ('Meta Ads'), ('Microsoft Ads')) v(p))
SELECT data, plataforma FROM cal
WHERE NOT EXISTS (SELECT 1 FROM ({REPORT_ROWS}) r WHERE r.data = cal.data AND r.plataforma = cal.plataforma)"""


def duplicate_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Per report table: rows, distinct record ids, and rows that are extra copies."""
    reports = _reports(spark, base)
    frames = [
        reports.report(p)
        .agg(F.count(F.lit(1)).alias("total_rows"), F.countDistinct(RECORD_ID).alias("distinct_records"))
        .select(F.lit(p.table).alias("table_name"), "total_rows", "distinct_records")
        for p in PLATFORMS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("copy_rows", F.col("total_rows") - F.col("distinct_records"))


DUPLICATE_RECORD_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{p.table}' AS table_name, count(*) AS total_rows, count(DISTINCT _record_id) AS distinct_records, "
    f"count(*) - count(DISTINCT _record_id) AS copy_rows FROM {p.table}"
    for p in PLATFORMS
)


def conversion_rounding_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per day and platform: fractional conversions, the sum of per-row roundings, and their difference."""
    rows = with_valid_date(conformed_reports(_reports(spark, base)))
    rounded = round_to_long(F.col("conversoes"))
    usable = rounded.isNotNull()
    return (
        rows.groupBy(F.col("data_registro").alias("data"), "plataforma")
        .agg(F.sum(F.when(usable, F.col("conversoes"))).alias("fractional"), F.sum(rounded).alias("rounded"))
        .withColumn("drift", F.col("rounded") - F.col("fractional"))
    )


CONVERSION_ROUNDING_DRIFT_SQL = f"""
SELECT data_registro AS data, plataforma,
       sum(CASE WHEN ({round_sql('conversoes')}) IS NOT NULL THEN conversoes END) AS fractional,
       CAST(sum({round_sql('conversoes')}) AS BIGINT) AS rounded,
       CAST(sum({round_sql('conversoes')}) AS BIGINT)
         - sum(CASE WHEN ({round_sql('conversoes')}) IS NOT NULL THEN conversoes END) AS drift
FROM ({UNION_CONFORMED}) WHERE data_registro IS NOT NULL GROUP BY 1, 2"""


def ambiguous_ad_names(spark: SparkSession, base: str) -> DataFrame:
    """Ad names that stand for two or more ad ids on a platform, with the days they span."""
    rows = with_valid_date(conformed_reports(_reports(spark, base))).where(F.col("anuncio_nome").isNotNull())
    return (
        rows.groupBy("plataforma", "anuncio_nome")
        .agg(
            F.countDistinct("anuncio_id").alias("distinct_ids"),
            F.min("data_registro").alias("first_day"),
            F.max("data_registro").alias("last_day"),
        )
        .where(F.col("distinct_ids") >= 2)
    )


AMBIGUOUS_AD_NAMES_SQL = f"""
SELECT plataforma, anuncio_nome, count(DISTINCT anuncio_id) AS distinct_ids,
       min(data_registro) AS first_day, max(data_registro) AS last_day
FROM ({UNION_CONFORMED}) WHERE data_registro IS NOT NULL AND anuncio_nome IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT anuncio_id) >= 2"""


def campaign_lifetime_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime delivery per platform and raw campaign id, each report row once.

    The hot campaign (a tenth of all rows) is reduced inside each task by the
    partial aggregate before the shuffle; the distinct day count is planned as
    a two-level aggregation on (campaign, day).
    """
    facts = report_facts(_reports(spark, base), platforms=(GOOGLE, LINKEDIN, META))
    facts = facts.where(F.col("data").isNotNull() & F.col("campaign_id").isNotNull())
    return facts.groupBy("plataforma", "campaign_id").agg(
        F.min("data").alias("first_day"),
        F.max("data").alias("last_day"),
        F.countDistinct("data").alias("active_days"),
        F.count(F.lit(1)).alias("report_rows"),
        sum_skipping_nan(F.col("spend")).alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
    )


CAMPAIGN_LIFETIME_TOTALS_SQL = f"""
SELECT plataforma, campaign_id, min(data) AS first_day, max(data) AS last_day,
       count(DISTINCT data) AS active_days, count(*) AS report_rows, {nan_free_sum('spend')} AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks
FROM ({REPORT_ROWS}) WHERE data IS NOT NULL AND campaign_id IS NOT NULL AND plataforma <> 'Microsoft Ads'
GROUP BY 1, 2"""


def account_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly delivery per platform and account name, each report row once (no creative fan-out)."""
    reports = _reports(spark, base)
    frames = [conformed_platform(reports, p, with_creatives=False) for p in PLATFORMS]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    rows = rows.where(F.col("data_registro").isNotNull())
    return rows.groupBy("plataforma", "conta_nome", F.trunc("data_registro", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        sum_skipping_nan(F.col("investimento")).alias("spend"),
        F.sum("impressoes").alias("impressions"),
        F.sum("cliques").alias("clicks"),
        sum_skipping_nan(F.col("conversoes")).alias("conversions"),
    )


ACCOUNT_MONTHLY_SUMMARY_SQL = f"""
SELECT plataforma, account_name AS conta_nome, CAST(date_trunc('month', data) AS DATE) AS month,
       count(*) AS report_rows, {nan_free_sum('spend')} AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       {nan_free_sum('conversions')} AS conversions
FROM ({REPORT_ROWS}) WHERE data IS NOT NULL GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- published vs reports


def reconcile_published_vs_reports(
    spark: SparkSession, base: str, loaded_at: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Per day and platform: rows and spend in the published table against a fresh rebuild."""
    reports = _reports(spark, base)
    rebuilt = to_silver(with_valid_date(conformed_reports(reports)), loaded_at)
    published = read_published(spark, base)

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("data", "plataforma").agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"), F.sum("custo").alias(f"{tag}_spend")
        )

    joined = side(published, "published").join(side(rebuilt, "rebuilt"), ["data", "plataforma"], "full_outer")
    return joined.select(
        "data",
        "plataforma",
        F.coalesce("published_rows", F.lit(0)).alias("published_rows"),
        F.coalesce("rebuilt_rows", F.lit(0)).alias("rebuilt_rows"),
        "published_spend",
        "rebuilt_spend",
        (F.col("rebuilt_spend") - F.col("published_spend")).alias("spend_diff"),
    )


RECONCILE_PUBLISHED_VS_REPORTS_SQL = f"""
WITH p AS (SELECT data, plataforma, count(*) AS n, sum(custo) AS s FROM ad_facts_current GROUP BY 1, 2),
r AS (SELECT data, plataforma, count(*) AS n, sum(custo) AS s
      FROM (SELECT {SILVER_SELECT} FROM ({UNION_CONFORMED}) WHERE data_registro IS NOT NULL) GROUP BY 1, 2)
SELECT coalesce(p.data, r.data) AS data, coalesce(p.plataforma, r.plataforma) AS plataforma,
       coalesce(p.n, 0) AS published_rows, coalesce(r.n, 0) AS rebuilt_rows,
       p.s AS published_spend, r.s AS rebuilt_spend, r.s - p.s AS spend_diff
FROM p FULL OUTER JOIN r ON p.data = r.data AND p.plataforma = r.plataforma"""


def stale_days(spark: SparkSession, base: str) -> DataFrame:
    """Report days whose published partition is older than some of their report rows."""
    reports = _reports(spark, base)
    return stale_days_op(reports, read_published(spark, base))


STALE_DAYS_SQL = f"""
WITH l AS (SELECT data, max(data_atualizacao) AS last_loaded_at FROM ad_facts_current GROUP BY 1),
r AS (SELECT data, _ingested_at FROM ({REPORT_ROWS}) WHERE data IS NOT NULL)
SELECT r.data, l.last_loaded_at, max(r._ingested_at) AS newest_landing,
       count(*) FILTER (WHERE l.last_loaded_at IS NULL OR r._ingested_at > l.last_loaded_at) AS rows_after_load
FROM r LEFT JOIN l ON r.data = l.data
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE l.last_loaded_at IS NULL OR r._ingested_at > l.last_loaded_at) > 0"""



def campaign_name_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Raw campaign ids whose report rows carry two or more spellings of the campaign name.

    The published table keys campaigns by name only, so each spelling becomes
    a campaign of its own there; this maps the spellings back to one id.
    Rows with readable dates, each report row once; names compared exactly.
    """
    configure(spark)
    reports = Reports.read(spark, base)
    frames = []
    for platform in (GOOGLE, LINKEDIN, META):
        raw = reports.report(platform)
        frames.append(
            raw.where(role_expr(raw, platform, "date").isNotNull()).select(
                F.lit(platform.label).alias("plataforma"),
                F.col(platform.column("campaign_id")).alias("campaign_id"),
                F.col(platform.column("campaign_name")).alias("campaign_name"),
            )
        )
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    # One row per (id, spelling) first, so a hot campaign is reduced before the per-id count.
    spellings = (
        rows.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull())
        .groupBy("plataforma", "campaign_id", "campaign_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.groupBy("plataforma", "campaign_id")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("n").alias("report_rows"),
            F.max_by("campaign_name", F.struct("n", "campaign_name")).alias("most_used_name"),
        )
        .where(F.col("spellings") >= 2)
    )


CAMPAIGN_NAME_SPELLINGS_SQL = f"""
WITH r AS (
  SELECT 'Google Ads' AS plataforma, Campaign__Campaign_Id AS campaign_id, Campaign__Campaign_name AS campaign_name
  FROM googleads_adperformance WHERE ({date_sql('Report__Date')}) IS NOT NULL
  UNION ALL SELECT 'LinkedIn Ads', Campaign__Campaign_Id, Campaign__Campaign_name
  FROM linkedinads_ad_analytics_daily WHERE ({date_sql('Report__Date')}) IS NOT NULL
  UNION ALL SELECT 'Meta Ads', Campaign__Campaign_Id, Campaign__Campaign_name
  FROM metaads_reports WHERE ({date_sql('Report__Date')}) IS NOT NULL),
s AS (SELECT plataforma, campaign_id, campaign_name, count(*) AS n FROM r
      WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL GROUP BY 1, 2, 3)
SELECT plataforma, campaign_id, count(*) AS spellings, sum(n) AS report_rows,
       arg_max(campaign_name, (n, campaign_name)) AS most_used_name
FROM s GROUP BY 1, 2 HAVING count(*) >= 2"""


def linkedin_creative_allocation(spark: SparkSession, base: str) -> DataFrame:
    """LinkedIn delivery per day and creative, with each report row split evenly over its creatives.

    The published table repeats a campaign's metrics on every creative, so its
    LinkedIn totals are inflated. Here a report row with N matching creatives
    gives each of them 1/N of its spend, impressions, clicks and conversions,
    and a row without a match stays whole under a NULL creative; per day the
    allocated sums equal the report's own sums. Readable dates only.
    """
    reports = _reports(spark, base)
    key = LINKEDIN.column("campaign_id")
    daily = reports.linkedin
    counted = with_match_count(daily, reports.creatives, key)
    side = reports.creatives.select(
        F.col("campaign_id").alias("_creative_campaign"), F.col("id").alias("creative_id"), F.col("name").alias("creative_name")
    )
    joined = counted.join(side, counted["campaign_key"] == side["_creative_campaign"], "left")
    share = F.lit(1.0) / F.greatest(F.col("matches"), F.lit(1))
    rows = joined.select(
        role_expr(daily, LINKEDIN, "date").alias("data"),
        "creative_id",
        "creative_name",
        (role_expr(daily, LINKEDIN, "spend") * share).alias("spend"),
        (role_expr(daily, LINKEDIN, "impressions") * share).alias("impressions"),
        (role_expr(daily, LINKEDIN, "clicks") * share).alias("clicks"),
        (role_expr(daily, LINKEDIN, "conversions") * share).alias("conversions"),
    ).where(F.col("data").isNotNull())
    return rows.groupBy("data", "creative_id", "creative_name").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
    )


LINKEDIN_CREATIVE_ALLOCATION_SQL = f"""
WITH counts AS (SELECT campaign_id, count(*) AS n FROM linkedinads_creatives WHERE campaign_id IS NOT NULL GROUP BY 1),
rows AS (
  SELECT {date_sql('r.Report__Date')} AS data, cr.id AS creative_id, cr.name AS creative_name,
         1.0 / greatest(coalesce(c.n, 0), 1) AS share,
         {double_sql('r.Cost__Amount_spend')} AS spend, {long_sql('r.Performance__Impressions')} AS impressions,
         {long_sql('r.Performance__Clicks')} AS clicks, {double_sql('r.Performance__Conversions')} AS conversions
  FROM linkedinads_ad_analytics_daily r
  LEFT JOIN counts c ON {long_sql('r.Campaign__Campaign_Id')} = c.campaign_id
  LEFT JOIN linkedinads_creatives cr ON {long_sql('r.Campaign__Campaign_Id')} = cr.campaign_id)
SELECT data, creative_id, creative_name, count(*) AS report_rows, sum(spend * share) AS spend,
       sum(impressions * share) AS impressions, sum(clicks * share) AS clicks, sum(conversions * share) AS conversions
FROM rows WHERE data IS NOT NULL GROUP BY 1, 2, 3"""
