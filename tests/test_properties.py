"""Properties of the plan that hold on any input."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adfacts.operators.creatives import join_creatives
from adfacts.plans.build import silver_rows
from adfacts.sources.bronze import Reports
from adfacts.sources.platforms import LINKEDIN

from compare import bag

LOADED = dt.datetime(2024, 1, 16, 6, tzinfo=dt.timezone.utc)
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(91)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sampled_from(DAYS), min_size=1, max_size=6, unique=True))
def test_day_loads_are_slices_of_the_full_load(spark, sf001, days):
    reports = Reports.read(spark, sf001)
    full = silver_rows(reports, LOADED).where(F.col("data").isin(days))
    assert bag(silver_rows(reports, LOADED, days).collect()) == bag(full.collect())


def test_day_loads_together_are_the_full_load(spark, sf001):
    reports = Reports.read(spark, sf001)
    full = silver_rows(reports, LOADED)
    days = [r[0] for r in full.select("data").distinct().collect()]
    assert bag(silver_rows(reports, LOADED, days).collect()) == bag(full.collect())


def test_join_gives_one_row_per_match_or_one(spark, odd):
    reports = Reports.read(spark, odd)
    key = LINKEDIN.column("campaign_id")
    joined = join_creatives(reports.linkedin, reports.creatives, key)
    per_record = dict(joined.groupBy("_record_id").count().collect())
    copies = dict(reports.linkedin.groupBy("_record_id").count().collect())
    creatives = reports.creatives.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").count().collect()
    matches = {r[0]: r[1] for r in creatives}
    keys = dict(joined.select("_record_id", "campaign_key").distinct().collect())
    assert set(per_record) == set(copies)
    for rid, n in per_record.items():
        assert n == copies[rid] * max(1, matches.get(keys[rid], 0)), rid


def test_creative_allocation_adds_back_to_the_report(spark, odd):
    import math

    from adfacts.functions.casts import finite
    from adfacts.operators.conform import role_expr
    from adfacts.plans.audits import linkedin_creative_allocation

    alloc = linkedin_creative_allocation(spark, odd)
    got = dict(alloc.where(finite(F.col("spend"))).groupBy("data").agg(F.sum("spend")).collect())
    raw = Reports.read(spark, odd).linkedin
    report = raw.select(role_expr(raw, LINKEDIN, "date").alias("data"), role_expr(raw, LINKEDIN, "spend").alias("s"))
    bad_days = {r[0] for r in alloc.where(~finite(F.col("spend")) & F.col("spend").isNotNull()).select("data").collect()}
    want = dict(report.where(F.col("data").isNotNull() & finite(F.col("s"))).groupBy("data").agg(F.sum("s")).collect())
    for day, total in want.items():
        if day in bad_days:
            continue
        assert math.isclose(got[day], total, rel_tol=1e-9, abs_tol=1e-6), day
