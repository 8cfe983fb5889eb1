"""Golden rows and load scenarios on a small hand-made set of reports."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import time
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adfacts.plans import audits, loads
from adfacts.functions.dates import repaired_date
from adfacts.plans.build import conformed_reports, silver_rows, silver_rows_with_dated_creatives
from adfacts.plans.loads import InvalidRequest, LoadSettings, Request
from adfacts.sinks.table import PublishedTable, TargetTableMissing, ensure_table, read_table
from adfacts.sources.bronze import Reports
from adfacts.sources.platforms import META, PLATFORMS

from compare import bag
from golden import SILVER_ALL, SILVER_JAN15, write_reports

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 1, 16, 6, 0, tzinfo=UTC)
T2 = dt.datetime(2024, 1, 17, 6, 0, tzinfo=UTC)


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def _published(df):
    """Rows without the load time, for comparison with the golden list."""
    return _bag(
        df.select("data", "plataforma", "campanha", "anuncio", "impressions", "clicks", "custo", "conversoes").collect()
    )


@pytest.fixture()
def bronze(spark, scratch_dir):
    return write_reports(spark, os.path.join(scratch_dir, "bronze"))


def _table(scratch_dir) -> PublishedTable:
    return PublishedTable(f"golden.t_{uuid.uuid4().hex[:12]}", os.path.join(scratch_dir, "silver"))


@pytest.fixture()
def loaded(spark, bronze, scratch_dir):
    """A target table after a full load of the golden reports."""
    table = _table(scratch_dir)
    loads.run(spark, LoadSettings(bronze, table, full_load="TRUE"), loaded_at=T1)
    return table


def test_day_gives_the_golden_rows(spark, bronze):
    rows = silver_rows(Reports.read(spark, bronze), T1, [dt.date(2024, 1, 15)])
    assert _published(rows) == _bag(SILVER_JAN15)
    assert {r[0] for r in rows.select("data_atualizacao").distinct().collect()} == {T1.replace(tzinfo=None)}
    assert rows.where(F.col("conjunto_anuncio").isNotNull()).count() == 0


def test_full_load_gives_all_golden_rows(spark, loaded):
    assert _published(read_table(spark, loaded.name)) == _bag(SILVER_ALL)


def test_linkedin_fans_out_once_per_creative(spark, bronze):
    conf = conformed_reports(Reports.read(spark, bronze)).where(F.col("plataforma") == "LinkedIn Ads")
    per_campaign = Counter(r["campanha_id"] for r in conf.collect())
    # '10' has two creatives; '012' matches campaign 12 as a number and keeps its text.
    assert per_campaign == Counter({"10": 2, "11": 1, "urn:10": 1, "012": 1})


def test_setup_again_keeps_rows(spark, loaded):
    ensure_table(spark, loaded)
    assert read_table(spark, loaded.name).count() == 12


def test_daily_load_twice_restamps_only_yesterday(spark, bronze, loaded):
    settings = LoadSettings(bronze, loaded)
    loads.run(spark, settings, run_date=dt.date(2024, 1, 16), loaded_at=T2)
    loads.run(spark, settings, run_date=dt.date(2024, 1, 16), loaded_at=T2)
    rows = read_table(spark, loaded.name)
    assert _published(rows) == _bag(SILVER_ALL)
    stamps = Counter((r["data"], r["data_atualizacao"]) for r in rows.collect())
    assert stamps[(dt.date(2024, 1, 15), T2.replace(tzinfo=None))] == 10
    assert stamps[(dt.date(2024, 1, 14), T1.replace(tzinfo=None))] == 1


def test_reprocess_of_an_emptied_day_empties_it(spark, scratch_dir, loaded):
    smaller = write_reports(spark, os.path.join(scratch_dir, "bronze-without-g4"), drop={"g4"})
    loads.run(spark, LoadSettings(smaller, loaded, reprocess_date="2024-01-14"), loaded_at=T2)
    rows = read_table(spark, loaded.name)
    assert rows.count() == 11
    assert rows.where(F.col("data") == dt.date(2024, 1, 14)).count() == 0


def test_late_row_waits_for_reprocess(spark, scratch_dir, loaded):
    late = ("g6", "2024-01-14", "1", "Verão", "A", "1.00", "1", "1", "1")
    landed = dt.datetime(2024, 1, 20, tzinfo=UTC)
    bronze = write_reports(spark, os.path.join(scratch_dir, "bronze-late"), extra={"google": [(late, landed)]})
    loads.run(spark, LoadSettings(bronze, loaded), run_date=dt.date(2024, 1, 16), loaded_at=T2)
    assert read_table(spark, loaded.name).where(F.col("data") == dt.date(2024, 1, 14)).count() == 1
    loads.run(spark, LoadSettings(bronze, loaded, reprocess_date="2024-01-14"), loaded_at=T2)
    assert read_table(spark, loaded.name).where(F.col("data") == dt.date(2024, 1, 14)).count() == 2


def test_full_load_removes_days_without_reports(spark, scratch_dir, loaded):
    smaller = write_reports(spark, os.path.join(scratch_dir, "bronze-without-b2"), drop={"b2"})
    loads.run(spark, LoadSettings(smaller, loaded, full_load=" true "), loaded_at=T2)
    rows = read_table(spark, loaded.name)
    assert rows.count() == 11
    assert rows.where(F.col("data") == dt.date(2999, 1, 1)).count() == 0


def test_full_load_ignores_an_invalid_reprocess_date(spark, bronze, loaded):
    result = loads.run(spark, LoadSettings(bronze, loaded, full_load="TRUE", reprocess_date="15/01/2024"), loaded_at=T2)
    assert result.mode == loads.FULL


@pytest.mark.parametrize("text", ["15/01/2024", "2024-1-5", "20240115", "2024-W03-1", "2024-02-30"])
def test_invalid_reprocess_date_fails_before_any_write(spark, bronze, loaded, text):
    with pytest.raises(InvalidRequest, match="YYYY-MM-DD"):
        loads.run(spark, LoadSettings(bronze, loaded, reprocess_date=text), loaded_at=T2)
    assert _published(read_table(spark, loaded.name)) == _bag(SILVER_ALL)


def test_blank_reprocess_date_means_yesterday():
    plan = loads.resolve_mode(None, "   ", dt.date(2024, 1, 16))
    assert plan == loads.LoadPlan(loads.DAILY, dt.date(2024, 1, 15))
    assert loads.resolve_mode("TRUE\n", "x", dt.date(2024, 1, 16)).mode == loads.FULL
    for off in ("1", "yes", "tru", "", None, "FALSE"):
        assert loads.resolve_mode(off, None, dt.date(2024, 1, 16)).mode == loads.DAILY


def test_load_without_target_creates_nothing(spark, bronze, scratch_dir):
    name = f"golden.missing_{uuid.uuid4().hex[:8]}"
    with pytest.raises(TargetTableMissing):
        loads.load_day(spark, Reports.read(spark, bronze), name, dt.date(2024, 1, 15), T1)
    assert not spark.catalog.tableExists(name)


def test_failing_transform_keeps_old_rows(spark, bronze, loaded):
    reports = Reports.read(spark, bronze)
    # A spend value that the stage cannot write forces the job to fail mid-way.
    broken = reports.google.withColumn(
        "Cost__Amount_spend", F.when(F.col("_record_id") == "g1", F.raise_error(F.lit("broken feed"))).otherwise(F.col("Cost__Amount_spend"))
    )
    bad = Reports(broken, reports.linkedin, reports.meta, reports.microsoft, reports.creatives)
    with pytest.raises(Exception, match="broken feed"):
        loads.load_day(spark, bad, loaded.name, dt.date(2024, 1, 15), T2)
    assert _published(read_table(spark, loaded.name)) == _bag(SILVER_ALL)


def test_platform_day_reload_keeps_other_platforms(spark, bronze, loaded):
    before = {r["plataforma"]: r["data_atualizacao"] for r in read_table(spark, loaded.name).collect()}
    loads.reprocess_platform_day(spark, Reports.read(spark, bronze), loaded.name, dt.date(2024, 1, 15), META, T2)
    rows = read_table(spark, loaded.name).where(F.col("data") == dt.date(2024, 1, 15)).collect()
    assert {r["data_atualizacao"] for r in rows if r["plataforma"] == "Meta Ads"} == {T2.replace(tzinfo=None)}
    assert {r["data_atualizacao"] for r in rows if r["plataforma"] != "Meta Ads"} == {before["Google Ads"]}
    assert _published(read_table(spark, loaded.name)) == _bag(SILVER_ALL)


def test_backfill_equals_reprocessing_each_day(spark, bronze, loaded):
    loads.backfill_days(spark, Reports.read(spark, bronze), loaded.name, dt.date(2024, 1, 13), dt.date(2024, 1, 15), T2)
    rows = read_table(spark, loaded.name)
    assert _published(rows) == _bag(SILVER_ALL)
    assert rows.where(F.col("data_atualizacao") == F.lit(T2)).count() == 11


def test_replay_equals_applying_requests_one_by_one(spark, bronze, scratch_dir):
    requests = [
        Request(1, dt.datetime(2024, 1, 10, tzinfo=UTC), dt.date(2024, 1, 10), "TRUE", None),
        Request(2, dt.datetime(2024, 1, 15, 6, tzinfo=UTC), dt.date(2024, 1, 15), None, None),
        Request(3, dt.datetime(2024, 1, 16, 6, tzinfo=UTC), dt.date(2024, 1, 16), None, " 2024-01-14 "),
        Request(4, dt.datetime(2024, 1, 16, 7, tzinfo=UTC), dt.date(2024, 1, 16), "no", "15/01/2024"),
        Request(5, dt.datetime(2024, 1, 17, 6, tzinfo=UTC), dt.date(2024, 1, 17), None, ""),
    ]
    one_by_one = _table(scratch_dir + "-a")
    ensure_table(spark, one_by_one)
    for r in requests:
        try:
            loads.run(spark, LoadSettings(bronze, one_by_one, r.full_load, r.reprocess_date), r.run_date, r.requested_at)
        except InvalidRequest:
            pass
    replayed = _table(scratch_dir + "-b")
    ensure_table(spark, replayed)
    loads.replay_requests(spark, Reports.read(spark, bronze), replayed.name, requests)
    assert _bag(read_table(spark, replayed.name).collect()) == _bag(read_table(spark, one_by_one.name).collect())


def test_incremental_load_records_the_next_watermark(spark, scratch_dir, loaded):
    late = ("g7", "2024-01-13", "1", "Verão", "A", "1.00", "1", "1", "1")
    landed = dt.datetime(2024, 2, 1, tzinfo=UTC)
    bronze = write_reports(spark, os.path.join(scratch_dir, "bronze-incr"), extra={"google": [(late, landed)]})
    state = os.path.join(scratch_dir, "watermarks")
    result, mark = loads.incremental_load(
        spark, Reports.read(spark, bronze), loaded.name, dt.datetime(2024, 1, 20, tzinfo=UTC), T2, state
    )
    assert result.days == (dt.date(2024, 1, 13),)
    assert mark == landed.replace(tzinfo=None) or mark == landed
    assert loads.read_watermark(spark, state) is not None
    assert read_table(spark, loaded.name).count() == 13


def test_stage_with_a_stray_day_is_refused(spark, bronze, loaded, scratch_dir):
    from adfacts.sinks.table import replace_day, stage, staged_days

    rows = silver_rows(Reports.read(spark, bronze), T2, [dt.date(2024, 1, 14), dt.date(2024, 1, 15)])
    staged = stage(spark, rows, os.path.join(scratch_dir, "stage"))
    assert staged_days(staged) == {dt.date(2024, 1, 14), dt.date(2024, 1, 15)}
    with pytest.raises(ValueError, match="outside the days"):
        replace_day(spark, loaded.name, staged, dt.date(2024, 1, 15))
    assert _published(read_table(spark, loaded.name)) == _bag(SILVER_ALL)


def _python_resolution(r):
    try:
        plan = loads.resolve_mode(r["full_load"], r["reprocess_date"], r["run_date"])
        return (r["request_id"], plan.mode, plan.day, True)
    except InvalidRequest:
        return (r["request_id"], loads.REPROCESS, None, False)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_request_table_resolution_matches_the_runner(spark, request, folder):
    from adfacts.sources.bronze import read_load_requests

    requests = read_load_requests(spark, request.getfixturevalue(folder))
    got = {tuple(r) for r in loads.resolve_requests(requests).collect()}
    assert got == {_python_resolution(r) for r in requests.collect()}


def test_request_resolution_on_odd_settings(spark):
    run = dt.date(2024, 3, 1)
    cases = [
        (1, "TRUE", "junk"), (2, " true ", None), (3, "True\n", ""), (4, "1", None), (5, "yes", "2024-01-05"),
        (6, "tru", " 2024-02-29 "), (7, None, "2024-1-5"), (8, "", "20240115"), (9, None, "2024-W03-1"),
        (10, None, "2024-02-30"), (11, None, "0000-01-01"), (12, None, "\t"), (13, "FALSE", "15/01/2024"),
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 3, 1, 6, tzinfo=UTC), run, f, r) for i, f, r in cases],
        "request_id bigint, requested_at timestamp, run_date date, full_load string, reprocess_date string",
    )
    got = {tuple(r) for r in loads.resolve_requests(df).collect()}
    assert got == {_python_resolution(r) for r in df.collect()}
    assert (12, loads.DAILY, dt.date(2024, 2, 29), True) in got
    assert (6, loads.REPROCESS, dt.date(2024, 2, 29), True) in got


def test_typed_reports_on_disk_give_the_same_rows(spark, bronze, scratch_dir):
    """Reports stored with typed columns read back and publish exactly like the text ones."""
    from adfacts.functions.casts import safe_date, safe_double, safe_long
    from adfacts.sources.platforms import PLATFORMS

    typed_base = os.path.join(scratch_dir, "typed")
    rules = {"date": safe_date, "spend": safe_double, "conversions": safe_double, "impressions": safe_long, "clicks": safe_long}
    text = Reports.read(spark, bronze)
    for p in PLATFORMS:
        raw = text.report(p)
        cols = []
        for name in raw.columns:
            role = next((r for r, c in p.columns.items() if c == name), None)
            cols.append((rules[role](F.col(name)) if role in rules else F.col(name)).alias(name))
        raw.select(*cols).write.parquet(os.path.join(typed_base, f"{p.table}.parquet"))
    text.creatives.write.parquet(os.path.join(typed_base, "linkedinads_creatives.parquet"))
    typed = Reports.read(spark, typed_base)
    assert dict(typed.google.dtypes)["Report__Date"] == "date"
    assert bag(silver_rows(typed, T1).collect()) == bag(silver_rows(text, T1).collect())


def test_incremental_loads_chain_through_the_recorded_watermark(spark, scratch_dir, loaded):
    late = ("g8", "2024-01-12", "1", "Verão", "A", "1.00", "1", "1", "1")
    bronze = write_reports(
        spark, os.path.join(scratch_dir, "bronze-chain"), extra={"google": [(late, dt.datetime(2024, 2, 1, tzinfo=UTC))]}
    )
    state = os.path.join(scratch_dir, "marks")
    reports = Reports.read(spark, bronze)
    first, mark = loads.incremental_load_from_state(spark, reports, loaded.name, state, dt.datetime(2024, 1, 20, tzinfo=UTC), T2)
    assert first.days == (dt.date(2024, 1, 12),)
    # Nothing landed after the recorded watermark, so the next run touches no day.
    second, mark2 = loads.incremental_load_from_state(spark, reports, loaded.name, state, dt.datetime(2024, 1, 20, tzinfo=UTC), T2)
    assert second.days == ()
    assert mark2.replace(tzinfo=None) == mark.replace(tzinfo=None)


def test_an_absent_column_fails_before_any_write(spark, bronze, loaded):
    before = bag(read_table(spark, loaded.name).collect())
    path = f"{bronze}/googleads_adperformance.parquet"
    renamed = spark.read.parquet(path).withColumnRenamed("Report__Date", "Report_Date")
    renamed.write.parquet(f"{bronze}/renamed/googleads_adperformance.parquet")
    for name in os.listdir(bronze):
        if name.endswith(".parquet") and "googleads" not in name:
            os.symlink(f"{bronze}/{name}", f"{bronze}/renamed/{name}")
    with pytest.raises(ValueError, match="Report__Date"):
        loads.run(spark, LoadSettings(f"{bronze}/renamed", loaded, full_load="TRUE"), loaded_at=T2)
    assert bag(read_table(spark, loaded.name).collect()) == before


def test_load_creates_nothing(spark, bronze, scratch_dir):
    table = _table(scratch_dir)
    for full, day in (("TRUE", None), (None, "2024-01-15"), (None, None)):
        with pytest.raises(TargetTableMissing):
            loads.load(spark, LoadSettings(bronze, table, full, day), loaded_at=T2)
    assert not os.path.exists(table.location)


def test_reports_from_catalog_tables(spark, bronze, loaded, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS landed")
    for name in os.listdir(bronze):
        if name.endswith(".parquet"):
            spark.read.parquet(f"{bronze}/{name}").write.mode("overwrite").saveAsTable(f"landed.{name.removesuffix('.parquet')}")
    loads.run(spark, LoadSettings("landed", loaded, full_load="TRUE"), loaded_at=T1)
    assert _published(read_table(spark, loaded.name)) == _bag(SILVER_ALL)


def test_times_do_not_follow_the_machines_clock(spark, scratch_dir, monkeypatch):
    state = os.path.join(scratch_dir, "state")
    loads.record_watermark(spark, state, T1, T2)
    requests = spark.createDataFrame([(1, T1, T1.date(), None, None)], "request_id long, requested_at timestamp, run_date date, full_load string, reprocess_date string")
    for zone in ("UTC", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        try:
            assert loads.read_watermark(spark, state) == T2
            assert loads.read_requests(requests)[0].requested_at == T1
        finally:
            monkeypatch.undo()
            time.tzset()


def test_quarantine_runs_repeat_and_clean_feeds_are_empty(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "quarantine")
    first = bag(audits.quarantine_bad_dates(spark, sf001, out).collect())
    assert first and bag(audits.quarantine_bad_dates(spark, sf001, out).collect()) == first
    golden = write_reports(spark, os.path.join(scratch_dir, "golden"))
    for platform in PLATFORMS:
        report = spark.read.parquet(f"{golden}/{platform.table}.parquet")
        report = report.withColumn(platform.column("date"), F.lit("2024-01-15"))
        report.write.parquet(f"{scratch_dir}/clean/{platform.table}.parquet")
    os.symlink(f"{golden}/linkedinads_creatives.parquet", f"{scratch_dir}/clean/linkedinads_creatives.parquet")
    assert audits.quarantine_bad_dates(spark, f"{scratch_dir}/clean").count() == 0


def test_a_failed_replacement_is_finished_by_the_next_load(spark, bronze, loaded, monkeypatch):
    day, reports = dt.date(2024, 1, 15), Reports.read(spark, bronze)
    before = bag(read_table(spark, loaded.name).drop("data_atualizacao").collect())

    def emptied(spark, name, staged, day):
        loads_replace_day(spark, name, staged.limit(0), day)
        raise RuntimeError("stopped midway")

    loads_replace_day = loads.replace_day
    monkeypatch.setattr(loads, "replace_day", emptied)
    with pytest.raises(RuntimeError):
        loads.reprocess_platform_day(spark, reports, loaded.name, day, META, T2)
    assert read_table(spark, loaded.name).where(F.col("data") == day).count() == 0
    monkeypatch.undo()
    loads.reprocess_platform_day(spark, reports, loaded.name, day, META, T2)
    assert bag(read_table(spark, loaded.name).drop("data_atualizacao").collect()) == before


def test_a_replay_after_a_failed_replacement_stays(spark, bronze, loaded, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(loads, "replace_all", fail)
        with pytest.raises(RuntimeError):
            loads.run(spark, LoadSettings(bronze, loaded, full_load="TRUE"), loaded_at=T1)
    request = Request(1, T2, dt.date(2024, 1, 17), "TRUE", None)
    loads.replay_requests(spark, Reports.read(spark, bronze), loaded.name, [request])
    day = LoadSettings(bronze, loaded, reprocess_date="2024-01-14")
    loads.run(spark, day, loaded_at=T1)
    stamps = read_table(spark, loaded.name).select("data", F.unix_timestamp("data_atualizacao").alias("t")).distinct().collect()
    assert {(r.data == dt.date(2024, 1, 14), r.t) for r in stamps} == {(True, T1.timestamp()), (False, T2.timestamp())}


def test_repaired_dates_load_with_a_log(spark, bronze, loaded, scratch_dir):
    report = os.path.join(scratch_dir, "dates")
    loads.load_with_repaired_dates(spark, Reports.read(spark, bronze), loaded.name, report, T2)
    repairs = {(r.record_id, r.raw_date, r.data) for r in spark.read.parquet(f"{report}/repairs").collect()}
    assert repairs == {("g5", "15/01/2024", dt.date(2024, 1, 15)), ("m3", "2024-01-15 10:00:00", dt.date(2024, 1, 15))}
    assert [r.record_id for r in spark.read.parquet(f"{report}/quarantine").collect()] == ["m2"]
    assert read_table(spark, loaded.name).count() == len(SILVER_ALL) + 2


@pytest.mark.parametrize(
    "text,day",
    [
        (" 2024-1-5\t", "2024-01-05"),
        ("2024-01-15T23:59:59Z", "2024-01-15"),
        ("2024-01-15 24:00:00", None),
        ("2024-01-15  10:00:00", None),
        ("20240229", "2024-02-29"),
        ("20230229", None),
        ("13/1/2024", "2024-01-13"),
        ("1/13/2024", "2024-01-13"),
        ("05/02/2024", None),
        ("3/3/2024", "2024-03-03"),
        ("31/31/2024", None),
        ("2024-01", None),
        ("", None),
        (None, None),
    ],
)
def test_dates_are_repaired_only_if_they_name_one_day(spark, text, day):
    row = spark.createDataFrame([(text,)], "x string").select(repaired_date(F.col("x")).cast("string")).first()
    assert row[0] == day


def test_creatives_of_their_own_day(spark, bronze):
    # made-up change log of one campaign's creatives
    at = lambda day, hour=12: dt.datetime(2024, 1, day, hour, tzinfo=UTC)
    log = [
        (1, 7, "Old", "ACTIVE", 10, False, at(10)),
        (2, 7, "Noon", "ACTIVE", 10, False, at(15)),
        (3, 7, "New", "PAUSED", 10, False, at(15)),
        (4, 7, "Late", "ACTIVE", 10, False, at(16, 0)),
        (5, 8, "Gone", "ACTIVE", 10, False, at(11)),
        (6, 8, None, None, None, True, at(15, 23)),
        (7, 9, "Moved", "ACTIVE", 11, False, at(14)),
    ]
    versions = spark.createDataFrame(
        log, "version_id long, id long, name string, intended_status string, campaign_id long, deleted boolean, modified_at timestamp"
    )
    rows = silver_rows_with_dated_creatives(Reports.read(spark, bronze), versions, T1).where("plataforma = 'LinkedIn Ads'")
    found = {(r.campanha, r.anuncio) for r in rows.where("data = '2024-01-15'").collect()}
    assert found == {("Leads", "New"), ("Bare", "Moved"), ("BadKey", None), ("Padded", None)}


def test_audited_days_keep_platforms_that_the_reports_lost(spark, bronze, loaded, scratch_dir):
    reports = Reports.read(spark, bronze)
    without_meta = dataclasses.replace(reports, meta=reports.meta.limit(0))
    before = read_table(spark, loaded.name).collect()
    failing = {r["data"] for r in before if r["plataforma"] == "Meta Ads"}
    assert failing and failing != {r["data"] for r in before}
    report = os.path.join(scratch_dir, "failed")
    result = loads.publish_audited(spark, without_meta, loaded.name, report, T2)
    after = read_table(spark, loaded.name).collect()
    assert _bag(r for r in after if r["data"] in failing) == _bag(r for r in before if r["data"] in failing)
    assert {r["data_atualizacao"] for r in after if r["data"] not in failing} == {T2.replace(tzinfo=None)}
    assert set(result.days) == {r["data"] for r in before} - failing
    pairs = {(r["data"], r["plataforma"], r["staged_rows"]) for r in spark.read.parquet(report).collect()}
    assert pairs == {(day, "Meta Ads", 0) for day in failing}


def test_target_named_with_its_catalog(spark, bronze):
    table = PublishedTable(f"spark_catalog.named_{uuid.uuid4().hex[:12]}.facts")
    loads.run(spark, LoadSettings(bronze, table, full_load="TRUE"), loaded_at=T1)
    assert _published(read_table(spark, table.name)) == _bag(SILVER_ALL)
