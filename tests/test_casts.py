"""The tolerant cast rules, value by value, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfacts.functions.casts import date_spellings, round_to_long, safe_date, safe_double, safe_long, safe_string
from adfacts.functions.text import normalize_name_text

DATES = [
    ("2024-1-5", dt.date(2024, 1, 5)),
    ("2024-01-15", dt.date(2024, 1, 15)),
    ("2999-12-31", dt.date(2999, 12, 31)),
    ("2024", None),
    ("2024-01", None),
    ("2024-01-15 junk", None),
    ("2024-01-15 00:00:00", None),
    ("2024-01-15T03:00:00Z", None),
    (" 2024-01-15 ", None),
    ("2024-01-15\n", None),
    ("2024/01/15", None),
    ("0000-01-01", None),
    ("20240115", None),
    ("15/01/2024", None),
    ("1/15/2024", None),
    ("2024-02-30", None),
    ("n/a", None),
    ("", None),
    (None, None),
]
COUNTS = [
    (" 12 ", 12),
    ("+12", 12),
    ("-1", -1),
    ("0123", 123),
    ("\t7\n", 7),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("12.0", None),
    ("12.5", None),
    ("1e3", None),
    ("0x1F", None),
    ("1,5", None),
    ("n/a", None),
    ("", None),
    (None, None),
]
AMOUNTS = [
    ("10.50", 10.5),
    (" 12 ", 12.0),
    ("-4.00", -4.0),
    ("1e3", 1000.0),
    ("1.", 1.0),
    (".5", 0.5),
    ("+2.5E-1", 0.25),
    ("inf", math.inf),
    ("Infinity", math.inf),
    ("-inf", -math.inf),
    ("+INF", math.inf),
    ("NaN", math.nan),
    ("-nan", math.nan),
    ("1,50", None),
    ("1.5d", None),
    ("1_0.5", None),
    ("0x1F", None),
    ("0x1p3", None),
    ("n/a", None),
    ("", None),
    (None, None),
]
ROUNDING = [
    (0.4, 0),
    (0.5, 1),
    (2.5, 3),
    (-2.5, -3),
    (2.7, 3),
    (0.49999999999999994, 0),
    (-9.223372036854775808e18, -9223372036854775808),
    (9.223372036854775808e18, None),
    (1e19, None),
    (math.nan, None),
    (math.inf, None),
    (-math.inf, None),
    (None, None),
]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _apply(spark, values, dtype, fn, by_name=False):
    """Apply a rule to `values`; `by_name` passes the column name (the SQL-text form) instead of a Column."""
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))
    if fn is round_to_long:
        expr = fn(F.col("x"))
    else:
        expr = fn("x" if by_name else F.col("x"), dtype)
    return [r[0] for r in df.select(expr).collect()]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


@pytest.mark.parametrize(
    "cases,fn,dtype",
    [
        (DATES, safe_date, T.StringType()),
        (COUNTS, safe_long, T.StringType()),
        (AMOUNTS, safe_double, T.StringType()),
        (ROUNDING, round_to_long, T.DoubleType()),
    ],
    ids=["date", "integer", "double", "rounding"],
)
@pytest.mark.parametrize("by_name", [False, True], ids=["column", "name"])
def test_rule_table(spark, ansi, cases, fn, dtype, by_name):
    got = _apply(spark, [c[0] for c in cases], dtype, fn, by_name)
    for (raw, want), value in zip(cases, got):
        assert _same(value, want), (raw, value, want)


def test_typed_columns_pass_through(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 23, 30, tzinfo=dt.timezone.utc), 7, 2.5, 20000000001.0)],
        "d date, ts timestamp, n bigint, x double, idd double",
    )
    row = df.select(
        safe_date(F.col("d"), T.DateType()),
        safe_date(F.col("ts"), T.TimestampType()),
        safe_long(F.col("n"), T.LongType()),
        safe_long(F.col("x"), T.DoubleType()),
        safe_double(F.col("n"), T.LongType()),
        safe_string(F.col("n"), T.LongType()),
        safe_string(F.col("idd"), T.DoubleType()),
    ).first()
    assert tuple(row) == (dt.date(2024, 1, 5), dt.date(2024, 1, 5), 7, 3, 7.0, "7", "20000000001")


def test_impossible_cast_is_an_error():
    with pytest.raises(TypeError):
        safe_date(F.col("x"), T.LongType())


def test_date_spellings_cover_every_accepted_text():
    assert date_spellings(dt.date(2024, 1, 5)) == ["2024-01-05", "2024-01-5", "2024-1-05", "2024-1-5"]
    assert date_spellings(dt.date(2024, 11, 25)) == ["2024-11-25"]


# Plain-Python statements of the rules, for property tests on generated text.
_INT = re.compile(r"[ \t\n\r\x0b\x0c]*([+-]?[0-9]+)[ \t\n\r\x0b\x0c]*")
_DEC = re.compile(r"[ \t\n\r\x0b\x0c]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\r\x0b\x0c]*")
_SPECIAL = re.compile(r"[ \t\n\r\x0b\x0c]*([+-]?)(inf|infinity|nan)[ \t\n\r\x0b\x0c]*", re.IGNORECASE)


def python_long(text):
    m = _INT.fullmatch(text) if text is not None else None
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def python_double(text):
    if text is None:
        return None
    m = _DEC.fullmatch(text)
    if m:
        return float(m.group(1))
    m = _SPECIAL.fullmatch(text)
    if not m:
        return None
    if m.group(2).lower() == "nan":
        return math.nan
    return -math.inf if m.group(1) == "-" else math.inf


_numeric_text = st.text(alphabet=" \t\n+-.0123456789eEinfatyINFATY,_xd", max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(_numeric_text, min_size=1, max_size=40))
def test_integer_rule_matches_statement(spark, texts):
    got = _apply(spark, texts, T.StringType(), safe_long)
    by_name = _apply(spark, texts, T.StringType(), safe_long, by_name=True)
    for text, value, named in zip(texts, got, by_name):
        assert value == named == python_long(text), repr(text)


@settings(max_examples=40, deadline=None)
@given(st.lists(_numeric_text, min_size=1, max_size=40))
def test_double_rule_matches_statement(spark, texts):
    got = _apply(spark, texts, T.StringType(), safe_double)
    by_name = _apply(spark, texts, T.StringType(), safe_double, by_name=True)
    for text, value, named in zip(texts, got, by_name):
        assert _same(value, python_double(text)) and _same(named, value), repr(text)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=1, max_size=30))
def test_every_spelling_reads_back_as_its_day(spark, days):
    texts = [s for d in days for s in date_spellings(d)]
    want = [d for d in days for _ in date_spellings(d)]
    assert _apply(spark, texts, T.StringType(), safe_date) == want
    assert _apply(spark, texts, T.StringType(), safe_date, by_name=True) == want


def test_name_normalization_laws():
    composed = "Ver\u00e3o Campanha"
    decomposed = "Vera\u0303o Campanha"
    assert composed != decomposed
    assert normalize_name_text(decomposed) == normalize_name_text(composed) == "ver\u00e3o campanha"
    assert normalize_name_text("  VER\u00c3O CAMPANHA\t\n") == "ver\u00e3o campanha"
    assert normalize_name_text(None) is None


def test_long_from_decimal_keeps_every_digit(spark):
    df = spark.sql("SELECT explode(array(9007199254740993.0BD, 2.5BD, -2.5BD, 99999999999999999999.0BD)) AS x")
    got = [r[0] for r in df.select(safe_long("x", df.schema["x"].dataType)).collect()]
    assert got == [9007199254740993, 3, -3, None]
