"""Lasting spend levels, against all ways to cut short series and on made-up campaigns."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd

from adfacts.plans.levels import campaign_spend_levels, level_starts, spend_levels
from adfacts.sources.bronze import read_published

START = dt.date(2024, 1, 1)
PUBLISHED = "plataforma string, campanha string, data date, custo double"


def price_of(values, starts, strictness):
    """The cost of one way to cut `values`, straight from its definition."""
    n = len(values)
    ranks = pd.Series(values).rank() - (n + 1) / 2
    parts = [ranks[a:b] for a, b in zip(starts, [*starts[1:], n])]
    return sum(strictness * math.log(n) - len(p) * p.mean() ** 2 / ranks.var() for p in parts)


def test_no_other_cut_is_better():
    draw = np.random.default_rng(3)
    several = 0
    for _ in range(60):
        values = draw.integers(0, 9, 12) + np.repeat(draw.integers(0, 12, 3), 4)
        ways = [(0, *c) for k in range(4) for c in itertools.combinations(range(3, 10), k)]
        ways = [w for w in ways if all(b - a >= 3 for a, b in zip(w, w[1:]))]
        found = level_starts(values, least=3, strictness=1.0)
        assert tuple(found) in ways
        several += len(found) > 1
        assert math.isclose(price_of(values, found, 1.0), min(price_of(values, w, 1.0) for w in ways), abs_tol=1e-9)
    assert several > 10


def test_levels_of_made_up_campaigns(spark):
    draw = np.random.default_rng(4)
    series = {
        "Raised": [100 if i < 40 else 150 for i in range(80)],
        "Twice": [100 if i < 30 else 20 if i < 60 else 300 for i in range(90)],
        "Steady": [100] * 80,
        "One spike": [5000 if i == 40 else 100 for i in range(80)],
        "Short": [10] * 6 + [900] * 6,
    }
    day = lambda i: START + dt.timedelta(days=i)
    rows = [("Meta Ads", name, day(i), x + draw.normal(0, 3)) for name, xs in series.items() for i, x in enumerate(xs)]
    rows += [("Meta Ads", "Equal", day(i), 7.0) for i in range(60)]
    rows += [("Meta Ads", None, day(3), 1.0), ("Meta Ads", "Raised", day(5), math.nan), ("Meta Ads", "Raised", day(6), None)]
    levels = spend_levels(spark.createDataFrame(rows, PUBLISHED)).orderBy("campanha", "valid_from").collect()
    first = [r for r in levels if r.previous_daily_spend is None]
    assert [r.campanha for r in first] == sorted([*series, "Equal"]) and all(r.valid_from == START for r in first)
    later = [r for r in levels if r.previous_daily_spend is not None]
    assert [(r.campanha, r.valid_from, r.valid_to, r.days) for r in later] == [
        ("Raised", day(40), day(79), 40),
        ("Twice", day(30), day(59), 30),
        ("Twice", day(60), day(89), 30),
    ]
    assert [(round(r.previous_daily_spend, -1), round(r.daily_spend, -1)) for r in later] == [(100, 150), (100, 20), (20, 300)]
    assert spend_levels(spark.createDataFrame([], PUBLISHED)).count() == 0


def test_levels_cover_every_published_day(spark, odd):
    rows = campaign_spend_levels(spark, odd).collect()
    published = read_published(spark, odd).where("campanha is not null and abs(custo) < double('infinity')")
    assert sum(r.days for r in rows) == published.select("plataforma", "campanha", "data").distinct().count() > 0
