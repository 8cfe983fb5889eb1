"""Composition of the raw reports into conformed and published rows.

These are lazy plans. Day filters are applied twice on purpose: once on the
raw date text as an ``isin`` of the day's spellings, which Parquet can use to
skip row groups, and once on the cast date, which defines the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfacts.functions.casts import date_spellings
from adfacts.functions.dates import repaired_date
from adfacts.operators.conform import conform, conform_linkedin, conform_linkedin_rows, role_expr, union_platforms
from adfacts.operators.creatives import creative_states, join_dated_creatives
from adfacts.operators.silver import for_days, to_silver, with_valid_date
from adfacts.schemas import INGESTED_AT, RECORD_ID
from adfacts.sources.bronze import Reports
from adfacts.sources.platforms import LINKEDIN, PLATFORMS, Platform


def prefilter_days(raw: DataFrame, platform: Platform, days: Iterable[dt.date]) -> DataFrame:
    """Keep raw rows whose date text is a spelling of one of `days` (text dates only)."""
    col = platform.column("date")
    if not isinstance(raw.schema[col].dataType, T.StringType):
        return raw
    spellings = sorted({s for d in days for s in date_spellings(d)})
    return raw.where(F.col(col).isin(spellings))


def conformed_platform(
    reports: Reports,
    platform: Platform,
    days: Iterable[dt.date] | None = None,
    with_creatives: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    raw = reports.report(platform)
    if days is not None:
        raw = prefilter_days(raw, platform, days)
    if platform is LINKEDIN:
        if with_creatives:
            out = conform_linkedin(raw, reports.creatives, keep)
        else:
            out = conform_linkedin_rows(raw, keep)
    else:
        out = conform(raw, platform, keep)
    return for_days(out, days) if days is not None else out


def conformed_reports(
    reports: Reports,
    days: Iterable[dt.date] | None = None,
    valid_only: bool = False,
    platforms: Iterable[Platform] = PLATFORMS,
    with_creatives: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Union of the conformed platforms, optionally limited to some days or to readable dates."""
    days = sorted(set(days)) if days is not None else None
    frames = [conformed_platform(reports, p, days, with_creatives, keep) for p in platforms]
    out = union_platforms(*frames)
    return with_valid_date(out) if valid_only and days is None else out


def silver_rows(
    reports: Reports,
    loaded_at: dt.datetime | None,
    days: Iterable[dt.date] | None = None,
    platforms: Iterable[Platform] = PLATFORMS,
) -> DataFrame:
    """Published rows of the given days, or of every readable day when `days` is None."""
    return to_silver(conformed_reports(reports, days=days, valid_only=True, platforms=platforms), loaded_at)


def unreadable_dates(raw: DataFrame, platform: Platform) -> DataFrame:
    """(plataforma, record_id, raw_date, ingested_at, data) of rows whose date fails the rule; `data` is its repair, if any."""
    text = F.col(platform.column("date"))
    bad = raw.where(role_expr(raw, platform, "date").isNull())
    return bad.select(
        F.lit(platform.label).alias("plataforma"),
        F.col(RECORD_ID).alias("record_id"),
        text.cast("string").alias("raw_date"),
        F.col(INGESTED_AT).alias("ingested_at"),
        repaired_date(text.cast("string")).alias("data"),
    )


def reports_with_repaired_dates(reports: Reports) -> Reports:
    """The reports with every repairable date text in the form that the date rule reads; other dates stay as they are."""

    def mended(raw: DataFrame, platform: Platform) -> DataFrame:
        name = platform.column("date")
        if not isinstance(raw.schema[name].dataType, T.StringType):
            return raw
        repaired = repaired_date(F.col(name)).cast("string")
        return raw.withColumn(name, F.when(role_expr(raw, platform, "date").isNull(), repaired).otherwise(F.col(name)))

    return Reports(creatives=reports.creatives, **{p.key: mended(raw, p) for p, raw in reports.items()})


def silver_rows_with_dated_creatives(reports: Reports, versions: DataFrame, loaded_at: dt.datetime | None) -> DataFrame:
    """Published rows of every readable day; LinkedIn rows have the creatives of their own day (see `creative_states`)."""
    raw = reports.report(LINKEDIN)
    dated = raw.withColumn("report_day", role_expr(raw, LINKEDIN, "date")).where("report_day is not null")
    joined = join_dated_creatives(dated, creative_states(versions), LINKEDIN.column("campaign_id"), "report_day")
    linkedin = to_silver(conform(joined, LINKEDIN.with_creatives()), loaded_at)
    return silver_rows(reports, loaded_at, platforms=[p for p in PLATFORMS if p is not LINKEDIN]).unionByName(linkedin)


def report_facts(reports: Reports, platforms: Iterable[Platform] = PLATFORMS) -> DataFrame:
    """Each raw report row once (no creatives), with its landing metadata and cast metrics.

    Columns: plataforma, record_id, raw_date, data, ingested_at, account_id,
    account_name, campaign_id, ad_id (raw id text), spend, impressions, clicks,
    conversions (cast under their rules). Exact copies are kept.
    """
    frames = []
    for platform in platforms:
        raw = reports.report(platform)
        date_col = platform.column("date")
        frames.append(
            raw.select(
                F.lit(platform.label).alias("plataforma"),
                F.col(RECORD_ID).alias("record_id"),
                F.col(date_col).alias("raw_date"),
                role_expr(raw, platform, "date").alias("data"),
                F.col(INGESTED_AT).alias("ingested_at"),
                *[
                    (F.col(platform.column(r)) if platform.column(r) else F.lit(None).cast("string")).alias(r)
                    for r in ("account_id", "account_name", "campaign_id", "ad_id")
                ],
                role_expr(raw, platform, "spend").alias("spend"),
                role_expr(raw, platform, "impressions").alias("impressions"),
                role_expr(raw, platform, "clicks").alias("clicks"),
                role_expr(raw, platform, "conversions").alias("conversions"),
            )
        )
    return union_platforms(*frames)
