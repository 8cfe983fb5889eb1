"""Bag comparison of a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

REPORT_TABLES = [
    "googleads_adperformance",
    "linkedinads_ad_analytics_daily",
    "linkedinads_creatives",
    "linkedinads_creative_versions",
    "metaads_reports",
    "microsoftads_ad",
    "ad_facts_current",
    "load_requests",
]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, base: str, tables=REPORT_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_bag(df, sql: str, base: str):
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, base)
    assert s_names == d_names, (s_names, d_names)
    s_bag, d_bag = bag(s_rows), bag(d_rows)
    if s_bag != d_bag:
        only_s = list((s_bag - d_bag).items())[:5]
        only_d = list((d_bag - s_bag).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; only spark: {only_s}; only duckdb: {only_d}"
        )
