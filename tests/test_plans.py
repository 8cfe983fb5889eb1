"""The physical plans keep the work in the JVM and push filters and projections to the scans."""

from __future__ import annotations

import datetime as dt
import re

from adfacts.operators.silver import to_silver
from adfacts.plans.build import conformed_reports
from adfacts.plans.conformed import silver_day
from adfacts.sources.bronze import Reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_daily_plan_pushes_day_spellings_to_every_scan(spark, sf001):
    plan = _formatted(silver_day(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[In\((\w+), \[2024-01-15,2024-1-15\]\)\]", plan)
    assert sorted(pushed) == ["Report__Date", "Report__Date", "Report__Date", "TimePeriod"]


def test_dropped_columns_are_not_read(spark, sf001):
    plan = _formatted(silver_day(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert len(schemas) == 5
    for unused in ("Campaign__Campaign_status", "Account__Account_Id", "Ad__Ad_Id", "AdStatus", "_record_id", "intended_status"):
        assert all(unused not in s for s in schemas), unused


def test_projection_runs_without_python(spark, sf001):
    df = to_silver(conformed_reports(Reports.read(spark, sf001), valid_only=True), dt.datetime(2024, 1, 16, 6))
    plan = _plan(df)
    assert "WholeStageCodegen" in plan or "*(" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_hot_campaign_join_is_split_by_adaptive_execution(spark):
    from pyspark.sql import functions as F

    from adfacts.operators.creatives import join_creatives

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up rows: a third of the report rows sit on one campaign.
        daily = spark.range(900_000).select(
            F.col("id").cast("string").alias("_record_id"),
            F.when(F.col("id") % 3 == 0, F.lit("499999999"))
            .otherwise((F.col("id") % 20_000).cast("string"))
            .alias("Campaign__Campaign_Id"),
        )
        creatives = spark.range(40_000).select(
            "id",
            F.lit("c").alias("name"),
            F.lit("ACTIVE").alias("intended_status"),
            F.when(F.col("id") < 3, F.lit(499999999)).otherwise(F.col("id") % 20_000).alias("campaign_id"),
        )
        qe = join_creatives(daily, creatives, "Campaign__Campaign_Id")._jdf.queryExecution()
        rows = qe.toRdd().count()
        plan = qe.executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    creatives_of = {}
    for cid in range(40_000):
        key = 499999999 if cid < 3 else cid % 20_000
        creatives_of[key] = creatives_of.get(key, 0) + 1
    hot = "499999999"
    expected = sum(
        max(1, creatives_of.get(int(hot) if i % 3 == 0 else i % 20_000, 0)) for i in range(900_000)
    )
    assert rows == expected
    assert "SortMergeJoin(skew=true)" in plan
