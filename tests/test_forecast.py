"""Forecast and anomaly jobs on made-up published tables with a known pattern."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from adfacts.plans import forecast
from adfacts.schemas import SILVER_SCHEMA

LOADED = dt.datetime(2024, 4, 1, 6, 0)


def _write_published(spark, base: str, rows) -> str:
    os.makedirs(base, exist_ok=True)
    spark.createDataFrame(rows, SILVER_SCHEMA).coalesce(1).write.parquet(f"{base}/ad_facts_current.parquet")
    return base


def _row(day, platform, campaign, spend, impressions=1000):
    return (day, platform, campaign, None, "ad", impressions, 10, spend, 1, LOADED)


def test_spike_is_flagged_and_steady_days_are_not(spark, scratch_dir):
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(30):
        day = start + dt.timedelta(days=i)
        # Made-up campaigns: a steady one with a small wobble, and one spike on day 25.
        wobble = 1.0 if i % 2 else -1.0
        rows.append(_row(day, "Google Ads", "Steady", 100.0 + wobble))
        rows.append(_row(day, "Google Ads", "Spiky", (500.0 if i == 25 else 50.0 + wobble)))
    base = _write_published(spark, os.path.join(scratch_dir, "pub"), rows)
    flagged = forecast.detect_spend_anomalies(spark, base).collect()
    assert {(r["campanha"], r["data"]) for r in flagged} >= {("Spiky", start + dt.timedelta(days=25))}
    assert all(r["campanha"] == "Spiky" for r in flagged)
    spike = next(r for r in flagged if r["data"] == start + dt.timedelta(days=25))
    assert spike["z_spend"] > 3 and "spend" in spike["reason"]


def test_forecast_recovers_a_trend_with_weekday_pattern(spark, scratch_dir):
    start = dt.date(2024, 1, 1)
    weekday_bump = {5: 30.0, 6: 30.0}
    rows = []
    for i in range(56):
        day = start + dt.timedelta(days=i)
        spend = 100.0 + 2.0 * i + weekday_bump.get(day.weekday(), 0.0)
        rows.append(_row(day, "Meta Ads", "c", spend))
    base = _write_published(spark, os.path.join(scratch_dir, "pub"), rows)
    out = forecast.forecast_daily_spend(spark, base).orderBy("forecast_date").collect()
    assert len(out) == forecast.HORIZON_DAYS
    assert out[0]["forecast_date"] == start + dt.timedelta(days=56)
    # Week-over-week differences cancel the weekday bump, so trend and shape are exact.
    by_day = {r["forecast_date"]: r["spend_forecast"] for r in out}
    for d, v in by_day.items():
        nxt = d + dt.timedelta(days=7)
        if nxt in by_day:
            assert math.isclose(by_day[nxt] - v, 14.0, abs_tol=1e-6)
    sat = next(d for d in by_day if d.weekday() == 5)
    fri = sat - dt.timedelta(days=1)
    assert math.isclose(by_day[sat] - by_day[fri], 32.0, abs_tol=1e-6)
    for d, v in by_day.items():
        i = (d - start).days
        assert math.isclose(v, 100.0 + 2.0 * i + weekday_bump.get(d.weekday(), 0.0), abs_tol=1e-6)


@pytest.mark.parametrize("seed", [1, 2])
def test_forecast_beats_the_last_value_on_held_out_days(spark, scratch_dir, seed):
    rnd = random.Random(seed)
    start = dt.date(2024, 1, 1)
    series = [200.0 + 3.0 * i + (40.0 if (start + dt.timedelta(days=i)).weekday() >= 5 else 0.0) + rnd.gauss(0, 5) for i in range(70)]
    history = [_row(start + dt.timedelta(days=i), "Google Ads", "c", v) for i, v in enumerate(series[:56])]
    base = _write_published(spark, os.path.join(scratch_dir, f"pub{seed}"), history)
    out = forecast.forecast_daily_spend(spark, base).orderBy("forecast_date").collect()
    held_out = series[56:]
    model_err = sum(abs(r["spend_forecast"] - a) for r, a in zip(out, held_out))
    naive_err = sum(abs(series[55] - a) for a in held_out)
    assert model_err < naive_err
    assert all(r["lower"] <= r["spend_forecast"] <= r["upper"] for r in out)


def test_steady_and_young_campaigns_that_jump_are_flagged(spark, scratch_dir):
    start = dt.date(2024, 1, 1)
    day = lambda i: start + dt.timedelta(days=i)
    # Made-up campaigns: one steady at 100 until it jumps, one always steady, one that jumps on its fourth day.
    rows = [_row(day(i), "Google Ads", "Jumps", 100_000.0 if i == 20 else 100.0) for i in range(21)]
    rows += [_row(day(i), "Google Ads", "Steady", 100.0) for i in range(21)]
    rows += [_row(day(i), "Google Ads", "Young", 5000.0 if i == 3 else 50.0) for i in range(4)]
    base = _write_published(spark, os.path.join(scratch_dir, "pub"), rows)
    flagged = {(r["campanha"], r["data"]) for r in forecast.detect_spend_anomalies(spark, base).collect()}
    assert flagged == {("Jumps", day(20)), ("Young", day(3))}


def test_forecast_uses_the_whole_history(spark, scratch_dir):
    rows = [_row(dt.date(2023, 1, 1) + dt.timedelta(days=i), "Meta Ads", "c", 10.0 if i < 200 else 80.0) for i in range(300)]
    base = _write_published(spark, os.path.join(scratch_dir, "pub"), rows)
    out = forecast.forecast_daily_spend(spark, base).collect()
    assert {r["history_days"] for r in out} == {300} and all(r["upper"] > r["spend_forecast"] for r in out)
