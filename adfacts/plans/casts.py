"""Jobs that show the cast rules at work on the raw text actually landed.

Each lists the distinct raw values of a family of columns with what they read
as, or counts per column how many values are missing or fail their rule.
Values are deduplicated before the cast, so the cast runs once per distinct
text; the distinct is a partial (map-side) aggregation and then one shuffle of
distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.functions.casts import round_to_long, safe_date, safe_double, safe_long, safe_string
from adfacts.plans.sqltext import date_sql, double_sql, long_sql, round_sql
from adfacts.session import configure
from adfacts.sources.bronze import Reports
from adfacts.sources.platforms import CREATIVES_TABLE, GOOGLE, LINKEDIN, MICROSOFT, PLATFORMS


def _raw_texts(reports: Reports, pairs) -> DataFrame:
    """Distinct non-NULL raw values of the given (platform, role) columns, as `raw`."""
    frames = []
    for platform, role in pairs:
        col = platform.column(role)
        if col is None:
            continue
        frames.append(reports.report(platform).select(F.col(col).alias("raw")))
    return reduce(DataFrame.unionByName, frames).where(F.col("raw").isNotNull()).distinct()


def _reports(spark: SparkSession, base: str) -> Reports:
    configure(spark)
    return Reports.read(spark, base)


def safe_cast_date(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw report date and the day it reads as (NULL unless a strict ISO day)."""
    texts = _raw_texts(_reports(spark, base), [(p, "date") for p in PLATFORMS])
    return texts.select("raw", safe_date(F.col("raw")).alias("value"))


SAFE_CAST_DATE_SQL = f"""
SELECT raw, {date_sql('raw')} AS value FROM (
  SELECT Report__Date AS raw FROM googleads_adperformance
  UNION SELECT Report__Date FROM linkedinads_ad_analytics_daily
  UNION SELECT Report__Date FROM metaads_reports
  UNION SELECT TimePeriod FROM microsoftads_ad) WHERE raw IS NOT NULL"""


def safe_cast_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw impressions or clicks value and the integer it reads as."""
    pairs = [(p, r) for p in PLATFORMS for r in ("impressions", "clicks")]
    texts = _raw_texts(_reports(spark, base), pairs)
    return texts.select("raw", safe_long(F.col("raw")).alias("value"))


SAFE_CAST_COUNTS_SQL = f"""
SELECT raw, {long_sql('raw')} AS value FROM (
  SELECT Performance__Impressions AS raw FROM googleads_adperformance
  UNION SELECT Performance__Clicks FROM googleads_adperformance
  UNION SELECT Performance__Impressions FROM linkedinads_ad_analytics_daily
  UNION SELECT Performance__Clicks FROM linkedinads_ad_analytics_daily
  UNION SELECT Performance__Impressions FROM metaads_reports
  UNION SELECT Performance__Clicks FROM metaads_reports
  UNION SELECT Impressions FROM microsoftads_ad
  UNION SELECT Clicks FROM microsoftads_ad) WHERE raw IS NOT NULL"""


def safe_cast_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw spend or conversions value and the double it reads as."""
    pairs = [(p, r) for p in PLATFORMS for r in ("spend", "conversions")]
    texts = _raw_texts(_reports(spark, base), pairs)
    return texts.select("raw", safe_double(F.col("raw")).alias("value"))


SAFE_CAST_AMOUNTS_SQL = f"""
SELECT raw, {double_sql('raw')} AS value FROM (
  SELECT Cost__Amount_spend AS raw FROM googleads_adperformance
  UNION SELECT Conversions__Conversions FROM googleads_adperformance
  UNION SELECT Cost__Amount_spend FROM linkedinads_ad_analytics_daily
  UNION SELECT Performance__Conversions FROM linkedinads_ad_analytics_daily
  UNION SELECT Cost__Amount_spend FROM metaads_reports
  UNION SELECT Spend FROM microsoftads_ad
  UNION SELECT Conversions FROM microsoftads_ad) WHERE raw IS NOT NULL"""


def safe_cast_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every id column's distinct values as the conformed layer carries them, with their source column."""
    reports = _reports(spark, base)
    frames = []
    for platform in PLATFORMS:
        raw = reports.report(platform)
        for role in ("account_id", "campaign_id", "ad_id"):
            col = platform.column(role)
            if col is None:
                continue
            frames.append(
                raw.select(
                    F.lit(f"{platform.table}.{col}").alias("source"),
                    safe_string(F.col(col), raw.schema[col].dataType).alias("id_text"),
                )
            )
    cr = reports.creatives
    frames.append(
        cr.select(
            F.lit(f"{CREATIVES_TABLE}.id").alias("source"), safe_string(F.col("id"), cr.schema["id"].dataType).alias("id_text")
        )
    )
    return reduce(DataFrame.unionByName, frames).where(F.col("id_text").isNotNull()).distinct()


SAFE_CAST_IDS_SQL = """
SELECT DISTINCT source, id_text FROM (
  SELECT 'googleads_adperformance.Account__Account_Id' AS source, Account__Account_Id AS id_text FROM googleads_adperformance
  UNION ALL SELECT 'googleads_adperformance.Campaign__Campaign_Id', Campaign__Campaign_Id FROM googleads_adperformance
  UNION ALL SELECT 'googleads_adperformance.Ad__Ad_Id', Ad__Ad_Id FROM googleads_adperformance
  UNION ALL SELECT 'linkedinads_ad_analytics_daily.Account__Account_Id', Account__Account_Id FROM linkedinads_ad_analytics_daily
  UNION ALL SELECT 'linkedinads_ad_analytics_daily.Campaign__Campaign_Id', Campaign__Campaign_Id FROM linkedinads_ad_analytics_daily
  UNION ALL SELECT 'metaads_reports.Campaign__Campaign_Id', Campaign__Campaign_Id FROM metaads_reports
  UNION ALL SELECT 'microsoftads_ad.AccountId', AccountId FROM microsoftads_ad
  UNION ALL SELECT 'microsoftads_ad.AdId', AdId FROM microsoftads_ad
  UNION ALL SELECT 'linkedinads_creatives.id', CAST(id AS VARCHAR) FROM linkedinads_creatives
) WHERE id_text IS NOT NULL"""


def round_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw conversions value, its double and its per-row rounding."""
    pairs = [(p, "conversions") for p in (GOOGLE, LINKEDIN, MICROSOFT)]
    texts = _raw_texts(_reports(spark, base), pairs)
    value = safe_double(F.col("raw"))
    return texts.select("raw", value.alias("conversions"), round_to_long(value).alias("rounded"))


ROUND_CONVERSIONS_SQL = f"""
SELECT raw, {double_sql('raw')} AS conversions, {round_sql(double_sql('raw'))} AS rounded FROM (
  SELECT Conversions__Conversions AS raw FROM googleads_adperformance
  UNION SELECT Performance__Conversions FROM linkedinads_ad_analytics_daily
  UNION SELECT Conversions FROM microsoftads_ad) WHERE raw IS NOT NULL"""


_CHECKED_ROLES = [("date", safe_date), ("spend", safe_double), ("impressions", safe_long), ("clicks", safe_long), ("conversions", safe_double)]


def cast_failure_report(spark: SparkSession, base: str) -> DataFrame:
    """Per report table and cast column: rows, missing values, and values that fail their rule.

    One aggregation pass per table computes every column's counts; `stack`
    then turns the one-row result into a row per column.
    """
    reports = _reports(spark, base)
    frames = []
    for platform in PLATFORMS:
        raw = reports.report(platform)
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        names = []
        for role, rule in _CHECKED_ROLES:
            col = platform.column(role)
            if col is None:
                continue
            names.append(col)
            c = F.col(col)
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n_{len(names)}"))
            aggs.append(F.count(F.when(c.isNotNull() & rule(c, raw.schema[col].dataType).isNull(), 1)).alias(f"f_{len(names)}"))
        stacked = ", ".join(f"'{n}', n_{i}, f_{i}" for i, n in enumerate(names, start=1))
        frames.append(
            raw.agg(*aggs)
            .selectExpr("total_rows", f"stack({len(names)}, {stacked}) AS (column_name, null_raw, failed)")
            .select(F.lit(platform.table).alias("table_name"), "column_name", "total_rows", "null_raw", "failed")
        )
    return reduce(DataFrame.unionByName, frames)


def _failure_sql(table: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for col, rule in cols:
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS total_rows, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS null_raw, "
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({rule(col)}) IS NULL) AS failed FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


CAST_FAILURE_REPORT_SQL = "\nUNION ALL ".join(
    _failure_sql(
        p.table,
        [
            (p.column(role), {"date": date_sql, "spend": double_sql, "conversions": double_sql}.get(role, long_sql))
            for role, _ in _CHECKED_ROLES
            if p.column(role) is not None
        ],
    )
    for p in PLATFORMS
)

