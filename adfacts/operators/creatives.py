"""The LinkedIn report to creatives join and its audits.

The join key is the report's campaign id text read under the integer rule
(``'0123'`` and ``' 123 '`` match 123; ``'urn:...'``, ``'123.0'`` and NULL match
nothing). No join strategy is forced: Catalyst broadcasts the creatives only
when their measured size is under the broadcast threshold and otherwise
sort-merge joins; adaptive execution splits a hot campaign's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfacts.functions.casts import safe_long

CAMPAIGN_KEY = "campaign_key"


def _creative_side(creatives: DataFrame, *more: str) -> DataFrame:
    return creatives.select(
        *more,
        F.col("campaign_id").alias("_creative_campaign"),
        F.col("id").alias("creative_id"),
        F.col("name").alias("creative_name"),
        F.col("intended_status").alias("creative_status"),
    )


def with_campaign_key(daily: DataFrame, key_column: str) -> DataFrame:
    return daily.withColumn(CAMPAIGN_KEY, safe_long(F.col(key_column), daily.schema[key_column].dataType))


def join_creatives(daily: DataFrame, creatives: DataFrame, key_column: str) -> DataFrame:
    """Left outer one-to-many join of report rows to the creatives of their campaign.

    Adds `campaign_key`, `creative_id`, `creative_name` and `creative_status`.
    A report row gives max(1, matching creatives) rows; creatives without a
    report row never appear.
    """
    keyed = with_campaign_key(daily, key_column)
    side = _creative_side(creatives)
    joined = keyed.join(side, keyed[CAMPAIGN_KEY] == side["_creative_campaign"], "left")
    return joined.drop("_creative_campaign")


def creative_states(versions: DataFrame) -> DataFrame:
    """The creatives by day, from their change log: one row per creative and span of days on which nothing changed.

    The last change of a day counts for the whole day. `until` is the first day after the span, NULL for
    the current state. Days before a creation and after a deletion have no row.
    """
    state = F.struct("campaign_id", "name", "intended_status", "deleted")
    days = versions.groupBy("id", F.to_date("modified_at").alias("since")).agg(
        F.max_by(state, F.struct("modified_at", "version_id")).alias("state")
    )
    until = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    return days.withColumn("until", until).where("not state.deleted").select("id", "state.*", "since", "until").drop("deleted")


def join_dated_creatives(daily: DataFrame, states: DataFrame, key_column: str, day_column: str) -> DataFrame:
    """`join_creatives` with the creatives that a row's campaign had on the row's day."""
    keyed = with_campaign_key(daily, key_column)
    side = _creative_side(states, "since", "until")
    on_day = (side["since"] <= keyed[day_column]) & (side["until"].isNull() | (keyed[day_column] < side["until"]))
    joined = keyed.join(side, (keyed[CAMPAIGN_KEY] == side["_creative_campaign"]) & on_day, "left")
    return joined.drop("_creative_campaign", "since", "until")


def creatives_per_campaign(creatives: DataFrame) -> DataFrame:
    """(campaign_id, creatives): how many creatives each campaign has."""
    return (
        creatives.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("creatives"))
    )


def with_match_count(daily: DataFrame, creatives: DataFrame, key_column: str) -> DataFrame:
    """Report rows with `matches`, the number of creatives they join to.

    Joins to per-campaign counts (at most one row per key), so unlike the
    real join it never multiplies rows.
    """
    keyed = with_campaign_key(daily, key_column)
    counts = creatives_per_campaign(creatives)
    joined = keyed.join(counts, keyed[CAMPAIGN_KEY] == counts["campaign_id"], "left")
    return joined.drop(counts["campaign_id"]).withColumn("matches", F.coalesce(F.col("creatives"), F.lit(0))).drop("creatives")


def orphan_creatives(daily: DataFrame, creatives: DataFrame, key_column: str) -> DataFrame:
    """Creatives no report row joins to, of any date. NULL campaign ids always qualify."""
    # Distinct keys first: the partial aggregate collapses a hot campaign inside each task.
    keys = with_campaign_key(daily, key_column).select(CAMPAIGN_KEY).where(F.col(CAMPAIGN_KEY).isNotNull()).distinct()
    return creatives.join(keys, creatives["campaign_id"] == keys[CAMPAIGN_KEY], "left_anti").select(
        F.col("id").alias("creative_id"), "campaign_id", "intended_status"
    )


def unmatched_keys(daily: DataFrame, creatives: DataFrame, key_column: str) -> DataFrame:
    """Raw campaign keys of report rows that get no creative, with the reason.

    reason: 'null' for a NULL key, 'unreadable' when the text is not an
    integer, else 'no_creative'. Raw text is compared exactly.
    """
    # One row per raw key first, so a hot campaign never reaches the join as rows.
    counted = daily.groupBy(key_column).agg(F.count(F.lit(1)).alias("report_rows"))
    keyed = with_campaign_key(counted, key_column)
    unmatched = keyed.join(creatives, keyed[CAMPAIGN_KEY] == creatives["campaign_id"], "left_anti")
    reason = (
        F.when(F.col(key_column).isNull(), "null")
        .when(F.col(CAMPAIGN_KEY).isNull(), "unreadable")
        .otherwise("no_creative")
    )
    return unmatched.select(F.col(key_column).alias("campaign_id_text"), reason.alias("reason"), "report_rows")
