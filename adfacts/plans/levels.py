"""Lasting levels of what a campaign spends a day, and when it went from one to the next.

A campaign's days are cut into stretches of one spend level each, by dynamic programming
over all ways to cut them. Days count by their rank within the campaign, not by their
amount, so a single day of very high spend moves no level, and campaigns of any size are
judged alike. The daily totals come first, so a campaign is one row per day at most
when it reaches its task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.functions.casts import finite
from adfacts.session import configure
from adfacts.sources.bronze import read_published

LEAST_DAYS = 7
STRICTNESS = 4.0

LEVELS = (
    "plataforma string, campanha string, valid_from date, valid_to date, days int, daily_spend double, "
    "previous_daily_spend double"
)


def level_starts(values: np.ndarray, least: int = LEAST_DAYS, strictness: float = STRICTNESS) -> list[int]:
    """Where the stretches begin that explain the ranks of `values` best; the first begins at 0.

    A stretch has at least `least` values. It explains its length times its squared mean
    rank (from the middle, in units of the ranks' variance), and costs `strictness` times
    the logarithm of the number of values.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    ranks = pd.Series(values).rank().to_numpy() - (n + 1) / 2
    variance = ranks @ ranks / (n - 1)
    if variance == 0:
        return [0]
    sums, price = np.append(0, np.cumsum(ranks)), strictness * math.log(n)
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        total = cost[start] + price - (sums[end] - sums[start]) ** 2 / (end - start) / variance
        begin[end] = np.argmin(total)
        cost[end] = total[begin[end]]
    starts = [int(begin[n])]
    while starts[0]:
        starts.insert(0, int(begin[starts[0]]))
    return starts


def _levels(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("data", ignore_index=True)
    spend, date = days["spend"].to_numpy(), days["data"].to_numpy()
    starts = level_starts(spend)
    rows, previous = [], None
    for start, end in zip(starts, [*starts[1:], len(days)]):
        level = float(np.median(spend[start:end]))
        rows.append((days["plataforma"][0], days["campanha"][0], date[start], date[end - 1], end - start, level, previous))
        previous = level
    return pd.DataFrame(rows, columns=[field.split()[0] for field in LEVELS.split(", ")])


def spend_levels(published: DataFrame) -> DataFrame:
    """One row per campaign and level: its first and last day, the days in it, and their median spend, next to the level before.

    Days without finite spend, and rows without a campaign, do not count. A campaign with fewer
    than twice LEAST_DAYS days, or with the same spend every day, has one level.
    """
    named = published.where(F.col("campanha").isNotNull() & finite(F.col("custo")))
    # Rounded, so that the order in which a day's rows are added cannot part equal days.
    per_day = named.groupBy("plataforma", "campanha", "data").agg(F.round(F.sum("custo"), 6).alias("spend"))
    return per_day.groupBy("plataforma", "campanha").applyInPandas(_levels, LEVELS)


def campaign_spend_levels(spark: SparkSession, base: str) -> DataFrame:
    """The lasting levels of daily spend of every campaign of the published table."""
    configure(spark)
    return spend_levels(read_published(spark, base))
