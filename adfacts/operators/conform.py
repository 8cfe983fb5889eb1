"""Conformed layer: every platform mapped onto the same fourteen columns.

`conform` is generic over a `Platform` spec; the casts are chosen from each
source column's type while the plan is built. Missing roles become typed
NULLs, never 0 or empty text. Text columns (names, statuses) are copied
unchanged: no trimming, case change or Unicode normalization.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfacts.functions.casts import (
    safe_date,
    safe_double,
    safe_long,
    safe_string,
    sql_literal,
    sql_name,
    text_rule_sql,
)
from adfacts.schemas import CONFORMED_FIELDS
from adfacts.sources.platforms import GOOGLE, LINKEDIN, META, MICROSOFT, ROLES, Platform
from adfacts.operators.creatives import join_creatives

_TYPES = dict(CONFORMED_FIELDS)
_RULES = {
    "date": safe_date,
    "string": safe_string,
    "double": safe_double,
    "long": safe_long,
}


def role_expr(df: DataFrame, platform: Platform, role: str) -> Column:
    """The conformed value of one role, read from `df` under its rule."""
    for r, rule, out in ROLES:
        if r != role:
            continue
        src = platform.column(role)
        if src is None:
            return F.lit(None).cast(_TYPES[out])
        if rule == "as_is":
            return F.col(src)
        return _RULES[rule](src, df.schema[src].dataType)
    raise KeyError(role)


def role_sql(df: DataFrame, platform: Platform, role: str) -> str | None:
    """Spark SQL text of `role_expr`, or None when a source column is not text."""
    for r, rule, out in ROLES:
        if r != role:
            continue
        src = platform.column(role)
        if src is None:
            return f"CAST(NULL AS {_TYPES[out].simpleString()})"
        if rule == "as_is":
            return sql_name(src)
        if not isinstance(df.schema[src].dataType, T.StringType):
            return None
        return sql_name(src) if rule == "string" else text_rule_sql(rule, src)
    raise KeyError(role)


def conform(df: DataFrame, platform: Platform, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map a raw report to the conformed columns, tagged with the platform.

    `keep` lists raw columns (such as ``_record_id``) to carry in front. Text
    reports are projected with one SQL select list; typed ones through
    Column expressions chosen per type.
    """
    texts = [role_sql(df, platform, role) for role, _, _ in ROLES]
    if all(t is not None for t in texts):
        exprs = [sql_name(c) for c in keep]
        for (role, _, out), text in zip(ROLES, texts):
            exprs.append(f"{text} AS {sql_name(out)}")
            if out == "data_registro":
                exprs.append(f"{sql_literal(platform.label)} AS plataforma")
        return df.selectExpr(*exprs)
    cols: list[Column] = [F.col(c) for c in keep]
    for role, _, out in ROLES:
        cols.append(role_expr(df, platform, role).alias(out))
        if out == "data_registro":
            cols.append(F.lit(platform.label).alias("plataforma"))
    return df.select(*cols)


def conform_google(report: DataFrame) -> DataFrame:
    return conform(report, GOOGLE)


def conform_meta(report: DataFrame) -> DataFrame:
    return conform(report, META)


def conform_microsoft(report: DataFrame) -> DataFrame:
    return conform(report, MICROSOFT)


def conform_linkedin(daily: DataFrame, creatives: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """LinkedIn report rows with their creatives attached.

    The join is on the campaign alone, so a campaign with N creatives repeats
    its spend, impressions, clicks and conversions on N rows. That fan-out is
    the published behaviour and is kept on purpose; sum the published table
    per LinkedIn campaign only with that in mind (see `creative_fanout_audit`).
    """
    joined = join_creatives(daily, creatives, LINKEDIN.column("campaign_id"))
    return conform(joined, LINKEDIN.with_creatives(), keep)


def conform_linkedin_rows(daily: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """LinkedIn report rows mapped alike but without creatives: one row each, NULL ad columns."""
    return conform(daily, LINKEDIN, keep)


def union_platforms(*frames: DataFrame) -> DataFrame:
    """Bag union of conformed relations, matched by column name; keeps duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
