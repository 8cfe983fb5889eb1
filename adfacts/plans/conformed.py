"""Jobs over the conformed layer: per-platform mapping, the creatives join,
the union, the date filters and the published projection (dry runs).

Each job takes the session and the folder holding the raw tables and returns
a lazy DataFrame. Constants ending in ``_SQL`` state the same result in
DuckDB SQL over the raw tables; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.operators import conform as ops
from adfacts.operators.creatives import join_creatives as join_creatives_op
from adfacts.operators.silver import to_silver, with_valid_date
from adfacts.plans.build import conformed_reports
from adfacts.plans.sqltext import (
    GOOGLE_CONFORMED,
    LINKEDIN_CONFORMED,
    LINKEDIN_JOIN,
    META_CONFORMED,
    MICROSOFT_CONFORMED,
    SILVER_SELECT,
    UNION_CONFORMED,
    long_sql,
)
from adfacts.schemas import RECORD_ID
from adfacts.session import configure
from adfacts.sources.bronze import Reports, read_creatives, read_report
from adfacts.sources.platforms import GOOGLE, LINKEDIN, META, MICROSOFT

REPORT_DAY = dt.date(2024, 1, 15)
LOAD_TIME = dt.datetime(2024, 1, 16, 6, 0, tzinfo=dt.timezone.utc)


def _reports(spark: SparkSession, base: str) -> Reports:
    configure(spark)
    return Reports.read(spark, base)


def conform_google(spark: SparkSession, base: str) -> DataFrame:
    """Every Google ad report row mapped to the conformed columns; nothing filtered."""
    configure(spark)
    return ops.conform_google(read_report(spark, base, GOOGLE))


CONFORM_GOOGLE_SQL = f"SELECT {GOOGLE_CONFORMED} FROM googleads_adperformance r"


def conform_linkedin(spark: SparkSession, base: str) -> DataFrame:
    """LinkedIn campaign report rows with their creatives attached (one row per pair, or one with NULL ad columns)."""
    configure(spark)
    return ops.conform_linkedin(read_report(spark, base, LINKEDIN), read_creatives(spark, base))


CONFORM_LINKEDIN_SQL = f"SELECT {LINKEDIN_CONFORMED} FROM {LINKEDIN_JOIN}"


def conform_meta(spark: SparkSession, base: str) -> DataFrame:
    """Meta campaign report rows; account id, statuses, ad columns and conversions are typed NULLs."""
    configure(spark)
    return ops.conform_meta(read_report(spark, base, META))


CONFORM_META_SQL = f"SELECT {META_CONFORMED} FROM metaads_reports r"


def conform_microsoft(spark: SparkSession, base: str) -> DataFrame:
    """Microsoft ad report rows; the three campaign columns are NULL."""
    configure(spark)
    return ops.conform_microsoft(read_report(spark, base, MICROSOFT))


CONFORM_MICROSOFT_SQL = f"SELECT {MICROSOFT_CONFORMED} FROM microsoftads_ad r"


def join_creatives(spark: SparkSession, base: str) -> DataFrame:
    """Every LinkedIn report row with the creatives of its campaign (one-to-many left join)."""
    configure(spark)
    joined = join_creatives_op(
        read_report(spark, base, LINKEDIN), read_creatives(spark, base), LINKEDIN.column("campaign_id")
    )
    return joined.select(
        F.col(RECORD_ID).alias("record_id"),
        F.col(LINKEDIN.column("campaign_id")).alias("campaign_id_text"),
        "campaign_key",
        "creative_id",
        "creative_name",
        F.col("creative_status").alias("intended_status"),
    )


JOIN_CREATIVES_SQL = f"""
SELECT r._record_id AS record_id, r.Campaign__Campaign_Id AS campaign_id_text,
       {long_sql('r.Campaign__Campaign_Id')} AS campaign_key,
       cr.id AS creative_id, cr.name AS creative_name, cr.intended_status
FROM {LINKEDIN_JOIN}"""


def union_platforms(spark: SparkSession, base: str) -> DataFrame:
    """The four conformed platforms stacked as a bag, matched by column name."""
    return conformed_reports(_reports(spark, base))


UNION_PLATFORMS_SQL = UNION_CONFORMED


def filter_valid_date(spark: SparkSession, base: str) -> DataFrame:
    """Conformed rows with a readable report date, as a full load keeps them."""
    return with_valid_date(conformed_reports(_reports(spark, base)))


FILTER_VALID_DATE_SQL = f"SELECT * FROM ({UNION_CONFORMED}) WHERE data_registro IS NOT NULL"


def filter_day(spark: SparkSession, base: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Conformed rows of one report day, as a daily load keeps them."""
    return conformed_reports(_reports(spark, base), days=[day])


FILTER_DAY_SQL = f"SELECT * FROM ({UNION_CONFORMED}) WHERE data_registro = DATE '{REPORT_DAY.isoformat()}'"


def silver_projection(spark: SparkSession, base: str, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Published rows of every readable day, conversions rounded, one load time."""
    return to_silver(with_valid_date(conformed_reports(_reports(spark, base))), loaded_at)


_LOAD_TIME_SQL = "TIMESTAMPTZ '2024-01-16 06:00:00+00'"
SILVER_PROJECTION_SQL = (
    f"SELECT {SILVER_SELECT}, {_LOAD_TIME_SQL} AS data_atualizacao "
    f"FROM ({UNION_CONFORMED}) WHERE data_registro IS NOT NULL"
)


def silver_day(
    spark: SparkSession, base: str, day: dt.date = REPORT_DAY, loaded_at: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Dry run of the daily load: the published rows of one day, not written."""
    return to_silver(conformed_reports(_reports(spark, base), days=[day]), loaded_at)


SILVER_DAY_SQL = (
    f"SELECT {SILVER_SELECT}, {_LOAD_TIME_SQL} AS data_atualizacao "
    f"FROM ({UNION_CONFORMED}) WHERE data_registro = DATE '{REPORT_DAY.isoformat()}'"
)


def dedupe_report_records(spark: SparkSession, base: str) -> DataFrame:
    """Conformed rows with batches landed twice removed: one row per landed record.

    Copies of a record are identical, so any one survives. Each report is
    reduced to distinct record ids before the creatives join, so the join and
    everything after it see each record once; LinkedIn fan-out still applies.
    """
    reports = _reports(spark, base)
    deduped = Reports(
        google=reports.google.dropDuplicates([RECORD_ID]),
        linkedin=reports.linkedin.dropDuplicates([RECORD_ID]),
        meta=reports.meta.dropDuplicates([RECORD_ID]),
        microsoft=reports.microsoft.dropDuplicates([RECORD_ID]),
        creatives=reports.creatives,
    )
    return conformed_reports(deduped, keep=(RECORD_ID,)).withColumnRenamed(RECORD_ID, "record_id")


_DEDUPED = """(SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY _record_id) = 1)"""
DEDUPE_REPORT_RECORDS_SQL = f"""
    SELECT r._record_id AS record_id, {GOOGLE_CONFORMED} FROM {_DEDUPED.format(t='googleads_adperformance')} r
    UNION ALL SELECT r._record_id, {LINKEDIN_CONFORMED}
      FROM {_DEDUPED.format(t='linkedinads_ad_analytics_daily')} r
      LEFT JOIN linkedinads_creatives cr ON {long_sql('r.Campaign__Campaign_Id')} = cr.campaign_id
    UNION ALL SELECT r._record_id, {META_CONFORMED} FROM {_DEDUPED.format(t='metaads_reports')} r
    UNION ALL SELECT r._record_id, {MICROSOFT_CONFORMED} FROM {_DEDUPED.format(t='microsoftads_ad')} r"""
