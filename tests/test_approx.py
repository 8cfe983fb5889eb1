"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from adfacts.functions.casts import finite
from adfacts.operators.silver import with_valid_date
from adfacts.plans import approx
from adfacts.plans.build import conformed_reports, report_facts
from adfacts.sources.bronze import Reports


def test_distinct_ads_within_five_percent(spark, sf01):
    est = {(r[0], r[1]): r[2] for r in approx.approx_distinct_ads_per_day(spark, sf01).collect()}
    rows = with_valid_date(conformed_reports(Reports.read(spark, sf01))).where(F.col("anuncio_id").isNotNull())
    exact = rows.groupBy("data_registro", "plataforma").agg(F.countDistinct("anuncio_id").alias("n")).collect()
    assert set(est) == {(r[0], r[1]) for r in exact}
    for r in exact:
        assert abs(est[(r[0], r[1])] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_within_rank_error(spark, sf01):
    facts = report_facts(Reports.read(spark, sf01)).where(F.col("data").isNotNull() & finite(F.col("spend")))
    values: dict[str, list[float]] = {}
    for r in facts.select("plataforma", "spend").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in approx.approx_spend_quantiles(spark, sf01).collect():
        vs = sorted(values[row["plataforma"]])
        n = len(vs)
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = sum(1 for v in vs if v < got)
            hi = sum(1 for v in vs if v <= got)
            # Some rank of the value lies within 0.01 * n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (row["plataforma"], q, got)


def test_heavy_campaigns_are_exactly_the_large_ones(spark, sf01):
    got = {(r[0], r[1]): r for r in approx.approx_heavy_campaigns(spark, sf01).collect()}
    facts = report_facts(Reports.read(spark, sf01)).where(F.col("data").isNotNull())
    totals = dict(facts.groupBy("plataforma").count().collect())
    counts = facts.where(F.col("campaign_id").isNotNull()).groupBy("plataforma", "campaign_id").count().collect()
    for r in counts:
        share = r["count"] / totals[r[0]]
        if share >= 0.05:
            assert (r[0], r[1]) in got
            assert math.isclose(got[(r[0], r[1])]["estimated_rows"], r["count"], abs_tol=0.01 * totals[r[0]])
        if share < 0.04:
            assert (r[0], r[1]) not in got
    assert ("Google Ads", "20000000001") in got
