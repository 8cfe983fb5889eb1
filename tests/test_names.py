"""Words in names: hand-made ads and campaigns with a known answer."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from adfacts.plans.names import matching_campaigns, word_performance
from adfacts.sources.bronze import Reports

from golden import write_reports


def test_words_of_ads_against_the_rest(spark, scratch_dir):
    # made-up ads: (name, impressions, clicks); the last three do not count
    ads = [("Free trial, FREE!", "100", "10"), ("free café", "100", "20"), ("Café", "50", "0"), ("☀", "50", "5")]
    ads += [("free", "10", "11"), ("free", "0", "0"), (None, "9", "1")]
    reports = Reports.read(spark, write_reports(spark, f"{scratch_dir}/bronze"))
    landed = dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc)
    rows = [(str(i), "2024-01-15", str(i), name, imps, clicks, landed) for i, (name, imps, clicks) in enumerate(ads)]
    names = ["_record_id", "Report__Date", "Ad__Ad_Id", "Ad__Ad_name", "Performance__Impressions", "Performance__Clicks", "_ingested_at"]
    made = spark.createDataFrame(rows, names)
    google = made.select(*[made[c] if c in names else F.lit(None).cast("string").alias(c) for c in reports.google.columns])
    found = word_performance(Reports(google, reports.linkedin, reports.meta, reports.microsoft.limit(0), reports.creatives)).collect()
    got = {r.word: (r.records, r.impressions, r.clicks, r.ctr, r.rest_ctr, r.lift) for r in found}
    assert got == {
        "free": (2, 200, 30, 0.15, 0.05, pytest.approx(3.0)),
        "trial": (1, 100, 10, 0.1, 0.125, 0.8),
        "café": (2, 150, 20, 20 / 150, 0.1, pytest.approx(4 / 3)),
    }


def test_matches_equal_comparing_every_pair(spark):
    rng = random.Random(5)
    vocabulary = ["spring", "sale", "brand", "video", "2024", "br", "leads", "é"]
    rows = {(p, " | ".join(rng.sample(vocabulary, rng.randint(1, 8)))) for p in "ABC" for _ in range(60)} | {("A", None), ("B", "--")}
    assert_matches(spark, rows)


def test_matches_of_long_names_equal_comparing_every_pair(spark):
    rng = random.Random(6)
    vocabulary = [f"word{i}" for i in range(18)]
    assert_matches(spark, {(p, " | ".join(rng.sample(vocabulary, rng.randint(7, 17)))) for p in "ABC" for _ in range(60)})


def test_names_with_common_words_are_matched_without_pairs(spark):
    # 2 x 1500 made-up campaigns with the same three words and a number of their own: each is like every one of the other platform
    rows = spark.range(3000).selectExpr("if(id % 2 = 0, 'A', 'B') AS plataforma", "concat('brand | video | br ', id) AS campanha")
    matches = matching_campaigns(rows)
    assert matches.count() == 3000
    matches.collect()
    assert most_rows_of_a_join(matches) < 100_000


def most_rows_of_a_join(df) -> int:
    """The most rows that a join in the executed plan of `df` gave."""
    most, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        if "Join" in name:
            most = max(most, plan.metrics().apply("numOutputRows").value())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return most


def assert_matches(spark, rows):
    got = {tuple(r) for r in matching_campaigns(spark.createDataFrame(sorted(rows, key=str), "plataforma string, campanha string")).collect()}
    words = {row: set(row[1].split(" | ")) for row in rows if row[1] and row[1] != "--"}
    want = set()
    for one, platform in itertools.product(words, "ABC"):
        if platform == one[0]:
            continue
        score = lambda other: len(words[one] & words[other]) / max(len(words[one]), len(words[other]))
        best = min((o for o in words if o[0] == platform), key=lambda o: (-score(o), o[1]))
        if score(best) >= 0.75:
            want.add((*one, *best, score(best)))
    assert got == want
