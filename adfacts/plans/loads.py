"""Load jobs that rebuild days of the published table from the raw reports.

Modes, in order of precedence:

* full: rebuild every readable day; days the reports no longer hold disappear;
* reprocess: rebuild one named day (``YYYY-MM-DD``);
* daily: rebuild yesterday (UTC) of the run date.

Every job validates its settings before any side effect, fails when the target
table is missing, stages the new rows in shared storage, and only then
replaces partitions (see `adfacts.sinks.table`). Reruns give the same rows
apart from the load time. Rows are never deduplicated; a LinkedIn row repeats
once per creative of its campaign; rows with unreadable dates never load.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfacts.functions.casts import WHITESPACE_CHARS
from adfacts.operators.conform import role_expr, union_platforms
from adfacts.operators.silver import timestamp_literal
from adfacts.plans.build import (
    reports_with_repaired_dates,
    silver_rows,
    silver_rows_with_dated_creatives,
    unreadable_dates,
)
from adfacts.schemas import INGESTED_AT, SILVER_COLUMNS, SILVER_SCHEMA
from adfacts.session import configure, fresh_path, work_path
from adfacts.sinks.table import (
    PublishedTable,
    path_exists,
    ensure_table,
    matching_paths,
    read_table,
    read_text,
    remove_stage,
    replace_all,
    replace_day,
    replace_days,
    require_table,
    stage,
    write_text,
)
from adfacts.sources.bronze import Reports, read_load_requests
from adfacts.sources.platforms import Platform

FULL = "full"
REPROCESS = "reprocess"
DAILY = "daily"

_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class InvalidRequest(ValueError):
    """A run request whose settings cannot be acted on."""


@dataclass(frozen=True)
class LoadPlan:
    mode: str
    day: dt.date | None


def is_full_load(setting: str | None) -> bool:
    """On only for TRUE, in any letter case, after trimming white space."""
    return (setting or "").strip(WHITESPACE_CHARS).upper() == "TRUE"


def parse_day(text: str | None) -> dt.date | None:
    """A reprocess day: blank means none; otherwise exactly YYYY-MM-DD naming a real day."""
    value = (text or "").strip(WHITESPACE_CHARS)
    if not value:
        return None
    if _ISO_DAY.fullmatch(value):
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            pass
    raise InvalidRequest(f"invalid reprocess date {value!r}; use the format YYYY-MM-DD")


def resolve_mode(full_load: str | None, reprocess_date: str | None, run_date: dt.date) -> LoadPlan:
    """Which load a request asks for. Precedence: full, reprocess, daily."""
    if is_full_load(full_load):
        return LoadPlan(FULL, None)
    day = parse_day(reprocess_date)
    if day is not None:
        return LoadPlan(REPROCESS, day)
    return LoadPlan(DAILY, run_date - dt.timedelta(days=1))


@dataclass(frozen=True)
class LoadSettings:
    """Everything one run needs: where the reports are, the target, and the raw mode settings."""

    bronze: str
    target: PublishedTable
    full_load: str | None = None
    reprocess_date: str | None = None

    def check(self) -> None:
        missing = [
            n
            for n, v in (("bronze", self.bronze), ("target name", self.target.name))
            if not v
        ]
        if missing:
            raise InvalidRequest(f"missing required settings: {', '.join(missing)}")


@dataclass(frozen=True)
class LoadResult:
    mode: str
    days: tuple[dt.date, ...] | None
    loaded_at: dt.datetime | None


def collected_utc(time: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp, which Spark gives in the machine's own time zone without naming it, in UTC."""
    return time.astimezone(dt.timezone.utc) if time else None


def _utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _replace(spark: SparkSession, table: str, staged: DataFrame, days: Sequence[dt.date] | None) -> None:
    if days is None:
        replace_all(spark, table, staged)
    elif len(days) == 1:
        replace_day(spark, table, staged, days[0])
    else:
        replace_days(spark, table, staged, days)


def finish_replacements(spark: SparkSession, table: str) -> None:
    """Finish what an earlier load of `table` had staged in full but not put in place.

    Such a load may have emptied the days it was replacing, and its stage may hold
    the only copy of rows it meant to keep. Doing a replacement again changes nothing.
    Every write calls this first, so an old stage never replaces newer rows.
    """
    notes = work_path(spark, "replacements", table)
    found = matching_paths(spark, f"{notes}/*")
    done = {path.removesuffix(".done") for path in found if path.endswith(".done")}
    for path in sorted(set(found) - done):
        if path.endswith(".json"):
            note = json.loads(read_text(spark, path))
            days = note["days"] and [dt.date.fromisoformat(day) for day in note["days"]]
            _replace(spark, table, spark.read.schema(SILVER_SCHEMA).parquet(note["stage"]), days)
            write_text(spark, f"{path}.done", "")


def _write_days(
    spark: SparkSession, table: str, rows: DataFrame, days: Sequence[dt.date] | None
) -> None:
    """Stage `rows`, then replace the given days, or the whole table when `days` is None."""
    path = fresh_path(spark, "stage")
    _publish(spark, table, path, stage(spark, rows, path), days)


def _publish(spark: SparkSession, table: str, path: str, staged: DataFrame, days: Sequence[dt.date] | None) -> None:
    """Put a complete stage in place, on record so that a later load can finish it."""
    finish_replacements(spark, table)
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    note = work_path(spark, "replacements", table, f"{started}-{uuid.uuid4().hex}.json")
    write_text(spark, note, json.dumps({"stage": path, "days": days and [day.isoformat() for day in days]}))
    _replace(spark, table, staged, days)
    write_text(spark, f"{note}.done", "")
    remove_stage(spark, path)


def load_days(
    spark: SparkSession, reports: Reports, table: str, days: Iterable[dt.date], loaded_at: dt.datetime | None = None
) -> LoadResult:
    """Rebuild each of `days` from the reports; a day without report rows becomes empty."""
    days = tuple(sorted(set(days)))
    require_table(spark, table)
    finish_replacements(spark, table)
    if days:
        _write_days(spark, table, silver_rows(reports, loaded_at, days), days)
    return LoadResult(REPROCESS, days, loaded_at)


def load_day(
    spark: SparkSession, reports: Reports, table: str, day: dt.date, loaded_at: dt.datetime | None = None
) -> LoadResult:
    """Rebuild exactly partition `day`, leaving every other day untouched."""
    return load_days(spark, reports, table, [day], loaded_at)


def load_full(spark: SparkSession, reports: Reports, table: str, loaded_at: dt.datetime | None = None) -> LoadResult:
    """Rebuild the whole table from all report history, past or future days."""
    require_table(spark, table)
    finish_replacements(spark, table)
    _write_days(spark, table, silver_rows(reports, loaded_at), None)
    return LoadResult(FULL, None, loaded_at)


def load_with_repaired_dates(
    spark: SparkSession, reports: Reports, table: str, report_path: str, loaded_at: dt.datetime | None = None
) -> LoadResult:
    """Full load that also takes rows whose date text fails the date rule but still names one day.

    `report_path` must be a new folder for each run. Its `repairs` hold the raw text and the day of every repaired row, its
    `quarantine` the rows that stay unreadable and do not load. Both are written before the
    table is replaced.
    """
    require_table(spark, table)
    finish_replacements(spark, table)
    path = fresh_path(spark, "stage")
    staged = stage(spark, silver_rows(reports_with_repaired_dates(reports), loaded_at), path)
    bad = union_platforms(*[unreadable_dates(report, platform) for platform, report in reports.items()])
    repaired = F.col("data").isNotNull()
    bad.where(repaired).select("plataforma", "record_id", "raw_date", "data").write.parquet(f"{report_path}/repairs")
    bad.where(~repaired).drop("data").write.parquet(f"{report_path}/quarantine")
    _publish(spark, table, path, staged, None)
    return LoadResult(FULL, None, loaded_at)


def load_with_dated_creatives(
    spark: SparkSession, reports: Reports, versions: DataFrame, table: str, loaded_at: dt.datetime | None = None
) -> LoadResult:
    """Full load in which LinkedIn rows get the creatives that their campaign had on the day, not those it has now.

    `versions` is the change log of the creatives.
    """
    require_table(spark, table)
    finish_replacements(spark, table)
    _write_days(spark, table, silver_rows_with_dated_creatives(reports, versions, loaded_at), None)
    return LoadResult(FULL, None, loaded_at)


def publish_audited(
    spark: SparkSession, reports: Reports, table: str, report_path: str, loaded_at: dt.datetime | None = None
) -> LoadResult:
    """Rebuild all days, but publish only those that lose no platform.

    A day fails when a platform has fewer staged rows than half its published ones; it
    then keeps its published rows. The failing pairs of day and platform go to
    `report_path` with both counts. The audit ends before anything is replaced.
    """
    require_table(spark, table)
    finish_replacements(spark, table)
    path = fresh_path(spark, "stage")
    staged = stage(spark, silver_rows(reports, loaded_at), path)
    sides = [
        df.groupBy("data", "plataforma").agg(F.count(F.lit(1)).alias(name))
        for df, name in ((staged, "staged_rows"), (read_table(spark, table), "published_rows"))
    ]
    counts = sides[0].join(sides[1], ["data", "plataforma"], "full").na.fill(0)
    audited = counts.withColumn("failed", 2 * F.col("staged_rows") < F.col("published_rows"))
    audited.where("failed").drop("failed").coalesce(1).write.mode("append").parquet(report_path)
    # one row per calendar day
    verdicts = audited.groupBy("data").agg(F.max("failed").alias("failed")).collect()
    for row in verdicts:
        if row["failed"]:
            remove_stage(spark, f"{path}/data={row['data']}")
    days = tuple(sorted(row["data"] for row in verdicts if not row["failed"]))
    if days:
        _publish(spark, table, path, spark.read.schema(SILVER_SCHEMA).parquet(path), days)
    return LoadResult(REPROCESS, days, loaded_at)


def backfill_days(
    spark: SparkSession, reports: Reports, table: str, first: dt.date, last: dt.date, loaded_at: dt.datetime | None = None
) -> LoadResult:
    """Rebuild every day from `first` to `last` inclusive, as reprocessing each would."""
    if last < first:
        raise InvalidRequest(f"empty day range {first} to {last}")
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return load_days(spark, reports, table, days, loaded_at)


def reprocess_platform_day(
    spark: SparkSession,
    reports: Reports,
    table: str,
    day: dt.date,
    platform: Platform,
    loaded_at: dt.datetime | None = None,
) -> LoadResult:
    """Rebuild one platform's rows of one day; other platforms' rows of that day keep their values and stamps."""
    require_table(spark, table)
    finish_replacements(spark, table)
    kept = read_table(spark, table).where((F.col("data") == F.lit(day)) & (F.col("plataforma") != F.lit(platform.label)))
    fresh = silver_rows(reports, loaded_at, [day], platforms=[platform])
    _write_days(spark, table, kept.unionByName(fresh), [day])
    return LoadResult(REPROCESS, (day,), loaded_at)


def run(
    spark: SparkSession,
    settings: LoadSettings,
    run_date: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
) -> LoadResult:
    """Entry point: check settings, set up the target, then run the one load asked for."""
    settings.check()
    resolve_mode(settings.full_load, settings.reprocess_date, run_date or _utc_today())
    configure(spark)
    reports = Reports.read(spark, settings.bronze)
    ensure_table(spark, settings.target)
    return load(spark, settings, run_date, loaded_at, reports)


def load(
    spark: SparkSession,
    settings: LoadSettings,
    run_date: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
    reports: Reports | None = None,
) -> LoadResult:
    """The one load that the settings ask for, into a target that must exist; nothing is created.

    `reports` are those of the settings, if they have been read already.
    """
    settings.check()
    plan = resolve_mode(settings.full_load, settings.reprocess_date, run_date or _utc_today())
    configure(spark)
    reports = reports or Reports.read(spark, settings.bronze)
    if plan.mode == FULL:
        return load_full(spark, reports, settings.target.name, loaded_at)
    result = load_day(spark, reports, settings.target.name, plan.day, loaded_at)
    return LoadResult(plan.mode, result.days, loaded_at)


# ---------------------------------------------------------------- landing-based loads


def landings(reports: Reports) -> DataFrame:
    """(plataforma, data, _ingested_at) of every report row of the four platforms.

    `data` is the date under the date rule and may be NULL. One row per
    report row, exact copies included; creatives are not attached.
    """
    frames = [
        raw.select(
            F.lit(platform.label).alias("plataforma"),
            role_expr(raw, platform, "date").alias("data"),
            F.col(INGESTED_AT),
        )
        for platform, raw in reports.items()
    ]
    return union_platforms(*frames)


def landed_after(reports: Reports, after: dt.datetime) -> DataFrame:
    """Landings after `after`, unreadable dates included. The time filter reaches the Parquet scan."""
    return landings(reports).where(F.col(INGESTED_AT) > timestamp_literal(after))


def incremental_load(
    spark: SparkSession,
    reports: Reports,
    table: str,
    watermark: dt.datetime,
    loaded_at: dt.datetime | None = None,
    state_path: str | None = None,
) -> tuple[LoadResult, dt.datetime]:
    """Rebuild the days touched by report rows that landed after `watermark`.

    Returns the load result and the next watermark, the greatest landing time
    seen (the old one when nothing landed). When `state_path` is given the
    next watermark is appended there as a one-row record.
    """
    require_table(spark, table)
    landed = landed_after(reports, watermark)
    summary = landed.groupBy("data").agg(F.max(INGESTED_AT).alias("newest")).collect()
    days = sorted(r["data"] for r in summary if r["data"] is not None)
    newest = [collected_utc(r["newest"]) for r in summary if r["newest"] is not None]
    next_mark = max(newest) if newest else watermark
    result = load_days(spark, reports, table, days, loaded_at)
    if state_path:
        record_watermark(spark, state_path, watermark, next_mark)
    return result, next_mark


def incremental_load_from_state(
    spark: SparkSession,
    reports: Reports,
    table: str,
    state_path: str,
    first_watermark: dt.datetime,
    loaded_at: dt.datetime | None = None,
) -> tuple[LoadResult, dt.datetime]:
    """Incremental load that starts from the last recorded watermark (or `first_watermark`)."""
    mark = read_watermark(spark, state_path) if path_exists(spark, state_path) else None
    if mark is None:
        mark = first_watermark
    return incremental_load(spark, reports, table, mark, loaded_at, state_path)


def record_watermark(spark: SparkSession, state_path: str, previous: dt.datetime, current: dt.datetime) -> None:
    """Append one (previous, current) watermark record; the latest current one wins on read."""
    spark.createDataFrame(
        [(previous, current)], "previous timestamp, current timestamp"
    ).write.mode("append").parquet(state_path)


def read_watermark(spark: SparkSession, state_path: str) -> dt.datetime | None:
    row = spark.read.parquet(state_path).agg(F.max("current").alias("m")).collect()[0]
    return collected_utc(row["m"])


def stale_days(reports: Reports, published: DataFrame) -> DataFrame:
    """Report days whose published partition is older than some of their report rows.

    A day is stale when it has no published rows, or a report row of that day
    landed after the day's newest load time.
    """
    landed = landings(reports).where(F.col("data").isNotNull())
    loaded = published.groupBy("data").agg(F.max("data_atualizacao").alias("last_loaded_at"))
    # One row per published calendar day: small by construction, so the landings
    # are joined in place instead of being shuffled by day.
    joined = landed.join(F.broadcast(loaded), "data", "left")
    after = F.col("last_loaded_at").isNull() | (F.col(INGESTED_AT) > F.col("last_loaded_at"))
    return (
        joined.groupBy("data", "last_loaded_at")
        .agg(
            F.max(INGESTED_AT).alias("newest_landing"),
            F.count(F.when(after, F.lit(1))).alias("rows_after_load"),
        )
        .where(F.col("rows_after_load") > 0)
        .select("data", "last_loaded_at", "newest_landing", "rows_after_load")
    )


def reprocess_stale(
    spark: SparkSession, reports: Reports, table: str, loaded_at: dt.datetime | None = None
) -> LoadResult:
    """Rebuild exactly the stale days of the table in one run."""
    require_table(spark, table)
    days = [r["data"] for r in stale_days(reports, read_table(spark, table)).select("data").collect()]
    return load_days(spark, reports, table, days, loaded_at)


# ---------------------------------------------------------------- request replay


@dataclass(frozen=True)
class Request:
    request_id: int
    requested_at: dt.datetime
    run_date: dt.date
    full_load: str | None
    reprocess_date: str | None


def read_requests(df: DataFrame) -> list[Request]:
    """Run requests as values; the list is a small control table, not data."""
    rows = df.orderBy("requested_at", "request_id").collect()
    return [Request(**(r.asDict() | {"requested_at": collected_utc(r["requested_at"])})) for r in rows]


def net_effect(requests: Sequence[Request]) -> tuple[dt.datetime | None, dict[dt.date, dt.datetime]]:
    """What applying the valid requests in order leaves behind.

    Returns the load time of the last full load (None if there is none) and,
    for each day rebuilt by a daily or reprocess request after it, the load
    time of the last such request. Invalid requests change nothing.
    """
    full_at: dt.datetime | None = None
    day_stamp: dict[dt.date, dt.datetime] = {}
    for req in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        try:
            plan = resolve_mode(req.full_load, req.reprocess_date, req.run_date)
        except InvalidRequest:
            continue
        if plan.mode == FULL:
            full_at = req.requested_at
            day_stamp.clear()
        else:
            day_stamp[plan.day] = req.requested_at
    return full_at, day_stamp


def replay_requests(spark: SparkSession, reports: Reports, table: str, requests: Sequence[Request]) -> LoadResult:
    """Apply run requests in order, each stamped with its own request time.

    Every request rebuilds whole days from the same reports, so the table
    after the sequence is fixed by the last valid request that touched each
    day. That net effect is computed first and written in one staged pass,
    instead of re-reading the reports once per request.
    """
    require_table(spark, table)
    finish_replacements(spark, table)
    full_at, day_stamp = net_effect(requests)
    if full_at is None and not day_stamp:
        return LoadResult(DAILY, (), None)
    days = None if full_at is not None else sorted(day_stamp)
    rows = silver_rows(reports, None, days)
    stamps = F.create_map(*[x for d, t in sorted(day_stamp.items()) for x in (F.lit(d), timestamp_literal(t))]) if day_stamp else None
    default = timestamp_literal(full_at) if full_at is not None else F.lit(None).cast("timestamp")
    stamp = F.coalesce(F.element_at(stamps, F.col("data")), default) if stamps is not None else default
    rows = rows.withColumn("data_atualizacao", stamp).select(*SILVER_COLUMNS)
    _write_days(spark, table, rows, days)
    return LoadResult(FULL if full_at is not None else REPROCESS, tuple(days) if days else None, full_at)


# ---------------------------------------------------------------- request modes as a table


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Mode, day and validity of every run request, as `resolve_mode` decides them.

    The same rules as built-in expressions, so a whole request log resolves in
    one pass: full when the trimmed full-load setting is TRUE in any case;
    otherwise reprocess when the trimmed reprocess date is not blank (valid
    only for an exact YYYY-MM-DD naming a real day); otherwise daily for the
    day before the run date.
    """
    full = F.upper(F.btrim(F.col("full_load"), F.lit(WHITESPACE_CHARS))) == F.lit("TRUE")
    text = F.btrim(F.coalesce(F.col("reprocess_date"), F.lit("")), F.lit(WHITESPACE_CHARS))
    iso = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~text.startswith("0000")
    day = F.when(iso, text.try_cast("date"))
    is_full = F.coalesce(full, F.lit(False))
    mode = F.when(is_full, F.lit(FULL)).when(text != "", F.lit(REPROCESS)).otherwise(F.lit(DAILY))
    target = (
        F.when(is_full, F.lit(None).cast("date"))
        .when(text != "", day)
        .otherwise(F.date_sub(F.col("run_date"), 1))
    )
    valid = F.when(is_full | (text == ""), F.lit(True)).otherwise(day.isNotNull())
    return requests.select("request_id", mode.alias("mode"), target.alias("target_day"), valid.alias("valid"))


def resolve_load_mode(spark: SparkSession, base: str) -> DataFrame:
    """Which load each recorded run request asks for, and whether it is valid."""
    configure(spark)
    return resolve_requests(read_load_requests(spark, base))


_WS_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_TRIMMED_SQL = f"trim(coalesce(reprocess_date, ''), {_WS_SQL})"
RESOLVE_LOAD_MODE_SQL = f"""
SELECT request_id,
       CASE WHEN coalesce(upper(trim(full_load, {_WS_SQL})) = 'TRUE', false) THEN 'full'
            WHEN {_TRIMMED_SQL} <> '' THEN 'reprocess' ELSE 'daily' END AS mode,
       CASE WHEN coalesce(upper(trim(full_load, {_WS_SQL})) = 'TRUE', false) THEN CAST(NULL AS DATE)
            WHEN {_TRIMMED_SQL} <> '' THEN
              CASE WHEN regexp_full_match({_TRIMMED_SQL}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                        AND NOT starts_with({_TRIMMED_SQL}, '0000')
                   THEN try_cast({_TRIMMED_SQL} AS DATE) END
            ELSE CAST(run_date - INTERVAL 1 DAY AS DATE) END AS target_day,
       CASE WHEN coalesce(upper(trim(full_load, {_WS_SQL})) = 'TRUE', false) OR {_TRIMMED_SQL} = '' THEN true
            ELSE (CASE WHEN regexp_full_match({_TRIMMED_SQL}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            AND NOT starts_with({_TRIMMED_SQL}, '0000')
                       THEN try_cast({_TRIMMED_SQL} AS DATE) END) IS NOT NULL END AS valid
FROM load_requests"""
