"""Forward-looking views of the published table: a spend forecast and anomaly flags.

Both work on daily aggregates, whose size is bounded by the calendar, and use
only built-in aggregates, joins and windows (a week-over-week trend, weekday
levels, trailing means and standard deviations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfacts.functions.casts import finite
from adfacts.session import configure
from adfacts.sources.bronze import read_published

HORIZON_DAYS = 14
Z_INTERVAL = 1.96

BASELINE_DAYS = 14
FEW_DAYS = 7
LEAST_SPREAD = 0.05
Z_THRESHOLD = 3.0


def _day_no(col: str) -> F.Column:
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def daily_spend(published: DataFrame) -> DataFrame:
    """(plataforma, data, spend) with NaN and infinite spend left out."""
    return (
        published.where(finite(F.col("custo")))
        .groupBy("plataforma", "data")
        .agg(F.sum("custo").alias("spend"))
    )


def forecast_spend(published: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Daily spend forecast per platform for `horizon` days after its last published day.

    Model, over the platform's whole published history:

    * trend: the mean week-over-week change divided by seven (days with a
      published day seven days earlier), which cancels any weekday pattern;
      a least-squares slope when no such pair exists;
    * level: the mean of spend minus trend for each weekday, or over all days
      for a weekday without history.

    The forecast is trend plus the weekday's level; the band is plus or minus
    1.96 standard deviations of the residuals around it. The windows run over
    daily totals, one row per platform and calendar day.
    """
    whole = Window.partitionBy("plataforma")
    week_ago = whole.orderBy("x").rangeBetween(-7, -7)
    daily = daily_spend(published).withColumn("x", _day_no("data")).withColumn("dow", F.dayofweek("data"))
    daily = daily.withColumn("change", F.col("spend") - F.max("spend").over(week_ago))
    slope = F.coalesce(F.avg("change").over(whole) / 7, F.regr_slope("spend", "x").over(whole), F.lit(0.0))
    daily = daily.withColumn("slope", slope).withColumn("level", F.col("spend") - F.col("slope") * F.col("x"))
    daily = daily.withColumn("dow_level", F.avg("level").over(Window.partitionBy("plataforma", "dow")))
    fitted = daily.groupBy("plataforma").agg(
        F.max("data").alias("last_day"),
        F.max("slope").alias("slope"),
        F.avg("level").alias("mean_level"),
        F.map_from_entries(F.collect_set(F.struct("dow", "dow_level"))).alias("weekdays"),
        F.coalesce(F.stddev_samp(F.col("level") - F.col("dow_level")), F.lit(0.0)).alias("sigma"),
        F.count(F.lit(1)).alias("history_days"),
    )
    days = F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))
    level = F.coalesce(F.try_element_at("weekdays", F.dayofweek("forecast_date")), F.col("mean_level"))
    out = fitted.withColumn("forecast_date", F.explode(days)).withColumn(
        "spend_forecast", F.col("slope") * _day_no("forecast_date") + level
    )
    return out.select(
        "plataforma",
        "forecast_date",
        "spend_forecast",
        (F.col("spend_forecast") - Z_INTERVAL * F.col("sigma")).alias("lower"),
        (F.col("spend_forecast") + Z_INTERVAL * F.col("sigma")).alias("upper"),
        "history_days",
    )


def forecast_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Next fourteen days of spend per platform, from the published daily history."""
    configure(spark)
    return forecast_spend(read_published(spark, base))


def spend_anomalies(
    published: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Campaign-days whose spend or impressions are `threshold` standard deviations from the campaign's recent days.

    The baseline of a day is the campaign's previous `baseline_days` calendar
    days with rows, the day itself excluded. With fewer than FEW_DAYS of them, the
    spread is at least what is typical of the platform in proportion to the mean.
    It is never below LEAST_SPREAD of the mean, so a steady campaign that jumps is flagged.
    """
    per_day = (
        published.where(F.col("campanha").isNotNull())
        .groupBy("plataforma", "campanha", "data")
        .agg(
            F.sum(F.when(finite(F.col("custo")), F.col("custo"))).alias("spend"),
            F.sum("impressions").cast("double").alias("impressions"),
        )
    )
    w = Window.partitionBy("plataforma", "campanha").orderBy(_day_no("data")).rangeBetween(-baseline_days, -1)
    scored = per_day.select(
        "*",
        F.count("spend").over(w).alias("baseline_days"),
        F.avg("spend").over(w).alias("baseline_spend"),
        F.stddev_samp("spend").over(w).alias("sd_spend"),
        F.avg("impressions").over(w).alias("baseline_impressions"),
        F.stddev_samp("impressions").over(w).alias("sd_impressions"),
    )

    known = F.col("baseline_days") >= FEW_DAYS
    typical = scored.groupBy("plataforma").agg(
        *[
            F.coalesce(F.avg(F.when(known & (F.col(f"baseline_{v}") > 0), F.col(f"sd_{v}") / F.col(f"baseline_{v}"))), F.lit(1.0))
            .alias(f"typical_{v}")
            for v in ("spend", "impressions")
        ]
    )
    scored = scored.join(typical, "plataforma")

    def z(value: str) -> F.Column:
        mean = F.abs(F.col(f"baseline_{value}"))
        borrowed = F.when(known, LEAST_SPREAD).otherwise(F.greatest(f"typical_{value}", F.lit(LEAST_SPREAD))) * mean
        spread = F.greatest(F.coalesce(f"sd_{value}", F.lit(0.0)), borrowed)
        return F.when(spread > 0, (F.col(value) - F.col(f"baseline_{value}")) / spread)

    scored = scored.withColumn("z_spend", z("spend")).withColumn("z_impressions", z("impressions"))
    spend_flag = F.abs(F.col("z_spend")) >= threshold
    impr_flag = F.abs(F.col("z_impressions")) >= threshold
    reason = F.concat_ws(",", F.when(spend_flag, F.lit("spend")), F.when(impr_flag, F.lit("impressions")))
    return (
        scored.where(spend_flag | impr_flag)
        .withColumn("reason", reason)
        .select(
            "plataforma",
            "campanha",
            "data",
            "spend",
            "baseline_spend",
            "z_spend",
            "impressions",
            "baseline_impressions",
            "z_impressions",
            "baseline_days",
            "reason",
        )
    )


def detect_spend_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Flagged campaign-days of the published table, with the baseline they depart from."""
    configure(spark)
    return spend_anomalies(read_published(spark, base))
