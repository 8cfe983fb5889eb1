"""Landed changes: booking in pieces, projection, budget alerts across restarts, and the best budget split."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from adfacts.plans import budgets
from adfacts.sources.bronze import Reports
from adfacts.sources.platforms import PLATFORMS


def _until(reports: Reports, cut: dt.datetime) -> Reports:
    return Reports(*[reports.report(p).where(F.col("_ingested_at") <= F.lit(cut)) for p in PLATFORMS], reports.creatives)


@pytest.mark.parametrize("yields", [[5.0, 3.0, 0.1, -1.0], [2.0], [0.0, -1.0]])
def test_budget_split_is_the_best(spark, yields):
    rows = [("A", str(i), y, 10.0 * (i + 1)) for i, y in enumerate(yields)]
    frame = spark.createDataFrame(rows, "plataforma string, campaign_id string, yield double, current_daily double")
    split = {r.campaign_id: r.recommended_daily for r in budgets.reallocated(spark, frame).collect()}
    if max(yields) <= 0:
        assert set(split.values()) == {None}
        return
    amounts = [split[str(i)] for i in range(len(yields))]
    assert sum(amounts) == pytest.approx(sum(r[3] for r in rows)) and min(amounts) >= 0
    worth = lambda amounts: sum(y * math.log1p(a) for y, a in zip(yields, amounts))
    for i in range(len(yields)):  # moving a little money from anywhere to anywhere gains nothing
        for j in range(len(yields)):
            moved = list(amounts)
            step = min(0.01, moved[i])
            moved[i] -= step
            moved[j] += step
            assert worth(moved) <= worth(amounts) + 1e-12
