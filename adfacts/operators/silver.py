"""Date filters and the projection onto the published columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfacts.functions.casts import round_to_long_sql


def as_utc(ts: dt.datetime) -> dt.datetime:
    """A naive datetime is taken as UTC; an aware one is converted to UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def timestamp_literal(ts: dt.datetime) -> Column:
    return F.lit(as_utc(ts)).cast(T.TimestampType())


def for_day(conformed: DataFrame, day: dt.date) -> DataFrame:
    """Rows whose report date equals `day`, as a daily load keeps them."""
    return conformed.where(F.col("data_registro") == F.lit(day))


def for_days(conformed: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Rows whose report date is one of `days`."""
    return conformed.where(F.col("data_registro").isin(sorted(set(days))))


def with_valid_date(conformed: DataFrame) -> DataFrame:
    """Rows whose report date is readable, with no upper bound, as a full load keeps them."""
    return conformed.where(F.col("data_registro").isNotNull())


def to_silver(conformed: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The ten published columns.

    Conversions round per row to the nearest integer, halves away from zero,
    so totals over rounded rows drift from fractional totals. Every row gets
    the same load time: `loaded_at` when given, else the query's current time.
    Rows are never deduplicated.
    """
    if loaded_at is not None:
        stamp = f"CAST('{as_utc(loaded_at).strftime('%Y-%m-%dT%H:%M:%S.%fZ')}' AS TIMESTAMP)"
    else:
        stamp = "current_timestamp()"
    return conformed.selectExpr(
        "data_registro AS data",
        "plataforma",
        "campanha_nome AS campanha",
        "CAST(NULL AS STRING) AS conjunto_anuncio",
        "anuncio_nome AS anuncio",
        "impressoes AS impressions",
        "cliques AS clicks",
        "investimento AS custo",
        f"{round_to_long_sql('conversoes')} AS conversoes",
        f"{stamp} AS data_atualizacao",
    )
