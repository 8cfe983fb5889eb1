"""A small hand-made set of raw reports with odd rows, and the published rows they give.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from adfacts.schemas import CREATIVES_SCHEMA
from adfacts.sources.platforms import GOOGLE, LINKEDIN, META, MICROSOFT, Platform

LANDED = dt.datetime(2024, 1, 16, 3, 0, tzinfo=dt.timezone.utc)

# (row id, date, campaign id, campaign name, ad name, spend, impressions, clicks, conversions)
GOOGLE_ROWS = [
    ("g1", "2024-01-15", "1", "Verão", "A", "10.50", "100", "5", "2.5"),
    ("g2", "2024-01-15", "1", "Verão", "A", "10.50", "100", "5", "2.5"),
    ("g3", "2024-01-15", "2", "Dirty", "B", "1,50", "12.5", "n/a", "NaN"),
    ("g4", "2024-01-14", "1", "Verão", "A", "3.00", "30", "1", "0.4"),
    ("g5", "15/01/2024", "1", "Verão", "A", "9.00", "9", "9", "9"),
]
LINKEDIN_ROWS = [
    ("l1", "2024-01-15", "10", "Leads", None, "60.00", "600", "6", "1"),
    ("l2", "2024-01-15", "11", "Bare", None, "5.00", "50", "2", "0"),
    ("l3", "2024-01-15", "urn:10", "BadKey", None, "7.00", "70", "3", "1.5"),
    ("l4", "2024-01-15", "012", "Padded", None, "8.00", "80", "4", "2.7"),
]
META_ROWS = [
    ("m1", "2024-01-15", "20", "Social", None, "20.25", "2000", "40", None),
    ("m2", None, "20", "Social", None, "1.00", "1", "1", None),
    ("m3", "2024-01-15 10:00:00", "20", "Social", None, "1.00", "1", "1", None),
]
MICROSOFT_ROWS = [
    ("b1", "2024-01-15", None, None, "Search", "-4.00", "0", "0", "-2.5"),
    ("b2", "2999-01-01", None, None, "Future", "2.00", "20", "2", "0.5"),
]
CREATIVES = [
    (100, "Video", "ACTIVE", 10, LANDED),
    (101, "Banner", "ARCHIVED", 10, LANDED),
    (102, "Text", "ACTIVE", 12, LANDED),
    (103, "Orphan", "ACTIVE", 99, LANDED),
    (104, "NoKey", "ACTIVE", None, LANDED),
]

# Published rows (data, plataforma, campanha, anuncio, impressions, clicks, custo, conversoes).
SILVER_JAN15 = [
    (dt.date(2024, 1, 15), "Google Ads", "Verão", "A", 100, 5, 10.5, 3),
    (dt.date(2024, 1, 15), "Google Ads", "Verão", "A", 100, 5, 10.5, 3),
    (dt.date(2024, 1, 15), "Google Ads", "Dirty", "B", None, None, None, None),
    (dt.date(2024, 1, 15), "LinkedIn Ads", "Leads", "Video", 600, 6, 60.0, 1),
    (dt.date(2024, 1, 15), "LinkedIn Ads", "Leads", "Banner", 600, 6, 60.0, 1),
    (dt.date(2024, 1, 15), "LinkedIn Ads", "Bare", None, 50, 2, 5.0, 0),
    (dt.date(2024, 1, 15), "LinkedIn Ads", "BadKey", None, 70, 3, 7.0, 2),
    (dt.date(2024, 1, 15), "LinkedIn Ads", "Padded", "Text", 80, 4, 8.0, 3),
    (dt.date(2024, 1, 15), "Meta Ads", "Social", None, 2000, 40, 20.25, None),
    (dt.date(2024, 1, 15), "Microsoft Ads", None, "Search", 0, 0, -4.0, -3),
]
SILVER_OTHER = [
    (dt.date(2024, 1, 14), "Google Ads", "Verão", "A", 30, 1, 3.0, 0),
    (dt.date(2999, 1, 1), "Microsoft Ads", None, "Future", 20, 2, 2.0, 1),
]
SILVER_ALL = SILVER_JAN15 + SILVER_OTHER


def _report_row(platform: Platform, row, landed: dt.datetime) -> tuple:
    rid, date, cid, cname, adname, spend, imp, clk, conv = row
    values = {
        "date": date,
        "account_id": "7700000001",
        "account_name": "Conta Teste",
        "campaign_id": cid,
        "campaign_name": cname,
        "campaign_status": "ENABLED",
        "ad_id": f"{rid}-ad" if adname else None,
        "ad_name": adname,
        "ad_status": "ENABLED",
        "spend": spend,
        "impressions": imp,
        "clicks": clk,
        "conversions": conv,
    }
    cols = [values[role] for role, col in platform.columns.items() if col is not None]
    return (rid, *cols, landed)


def write_reports(
    spark: SparkSession,
    base: str,
    drop: set[str] = frozenset(),
    extra: dict[str, list] | None = None,
) -> str:
    """Write the golden raw tables under `base`, leaving out row ids in `drop` and adding `extra` rows."""
    os.makedirs(base, exist_ok=True)
    extra = extra or {}
    for platform, rows in ((GOOGLE, GOOGLE_ROWS), (LINKEDIN, LINKEDIN_ROWS), (META, META_ROWS), (MICROSOFT, MICROSOFT_ROWS)):
        data = [_report_row(platform, r, LANDED) for r in rows if r[0] not in drop]
        data += [_report_row(platform, r, landed) for r, landed in extra.get(platform.key, [])]
        spark.createDataFrame(data, platform.bronze_schema()).coalesce(1).write.mode("errorifexists").parquet(
            f"{base}/{platform.table}.parquet"
        )
    spark.createDataFrame(CREATIVES, CREATIVES_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        f"{base}/linkedinads_creatives.parquet"
    )
    return base
