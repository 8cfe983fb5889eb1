"""Every job with reference SQL, compared as a bag with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from adfacts.plans import  loads, names, published


def test_name_variants_groups_spellings(spark, odd):
    from adfacts.functions.text import normalize_name_text

    rows = published.name_variants(spark, odd).collect()
    assert rows
    raw = published._published(spark, odd).where("campanha IS NOT NULL").select("plataforma", "campanha").collect()
    expected: dict = {}
    for r in raw:
        key = (r["plataforma"], normalize_name_text(r["campanha"]))
        names, n = expected.get(key, (set(), 0))
        names.add(r["campanha"])
        expected[key] = (names, n + 1)
    want = {(k[0], k[1], len(v[0]), v[1]) for k, v in expected.items() if len(v[0]) >= 2}
    assert {tuple(r) for r in rows} == want
