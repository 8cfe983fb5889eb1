"""The command line checks its settings before touching Spark or storage."""

from __future__ import annotations

from adfacts.__main__ import main, parse


def test_missing_settings_fail_before_anything_runs(monkeypatch):
    for name in ("BRONZE_PATH", "TARGET_TABLE", "TARGET_LOCATION", "FULL_LOAD", "REPROCESS_DATE"):
        monkeypatch.delenv(name, raising=False)
    assert main(["--bronze", "/lake/bronze"]) == 2


def test_settings_come_from_arguments_or_environment(monkeypatch):
    monkeypatch.setenv("TARGET_TABLE", "silver.ad_facts")
    monkeypatch.setenv("TARGET_LOCATION", "/lake/silver/ad_facts")
    monkeypatch.setenv("REPROCESS_DATE", " 2024-01-15 ")
    settings = parse(["--bronze", "/lake/bronze", "--full-load", "TRUE"])
    assert settings.bronze == "/lake/bronze"
    assert settings.target.name == "silver.ad_facts"
    assert settings.target.location == "/lake/silver/ad_facts"
    assert settings.full_load == "TRUE"
    assert settings.reprocess_date == " 2024-01-15 "
    settings.check()
