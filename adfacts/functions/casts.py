"""Tolerant casts: a value that does not read under its rule becomes NULL.

Every function takes the source column (a Column, or a column name) and its
Spark type, chosen while the plan is built, and returns a built-in expression,
so all work stays inside whole-stage code generation and no Python runs per
row. Given a column name, a text rule is built as one SQL expression.

Text rules (white space means spaces, tabs and line breaks):

* date: the whole text is ``YYYY-M[M]-D[D]``, years 0001 to 9999, naming a
  real calendar day, with nothing before or after it;
* integer: optional white space, an optional sign, ASCII digits, optional
  white space, within the signed 64-bit range;
* double: optional white space, an optional sign, digits with at most one
  decimal point and at least one digit, an optional exponent, optional white
  space; or ``inf``, ``infinity`` or ``nan`` in any case with an optional sign.

Spark's own casts are looser (they take ``'2024-01'``, ``'2024-01-15 junk'``,
``'1.5d'`` and year 0, and saturate at 2**63), so text is matched against the
rule first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space accepted around numbers: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITESPACE_CHARS = " \t\n\r\x0b\x0c"
_WS = r"[ \t\n\r\x0B\f]"

# Strict ISO day; \A and \z anchor the whole text, so a trailing line break fails.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Group 1 is the signed integer without its surrounding white space.
INTEGER_PATTERN = rf"\A{_WS}*([+-]?[0-9]+){_WS}*\z"
# Group 1 is the decimal number without its surrounding white space.
DECIMAL_PATTERN = rf"\A{_WS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*\z"
# Group 1 is the sign, group 2 the special value name.
SPECIAL_PATTERN = rf"(?i)\A{_WS}*([+-]?)(infinity|inf|nan){_WS}*\z"

# Doubles in [-2**63, 2**63) round to a value that fits a signed 64-bit integer.
LONG_UPPER_EXCLUSIVE = 9223372036854775808.0
LONG_LOWER_INCLUSIVE = -9223372036854775808.0

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def _sql_literal(text: str) -> str:
    """A Spark SQL string literal for `text` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# The text rules as Spark SQL, for callers that pass a column name: one parsed
# expression instead of many small expression objects built one by one.
_DATE_SQL = (
    "CASE WHEN {c} RLIKE " + _sql_literal(DATE_PATTERN) + " AND NOT startswith({c}, '0000') "
    "THEN try_cast({c} AS DATE) END"
)
_LONG_SQL = "try_cast(regexp_extract({c}, " + _sql_literal(INTEGER_PATTERN) + ", 1) AS BIGINT)"
_SPECIAL_NAME_SQL = "lower(regexp_extract({c}, " + _sql_literal(SPECIAL_PATTERN) + ", 2))"
_DOUBLE_SQL = (
    "coalesce(try_cast(regexp_extract({c}, " + _sql_literal(DECIMAL_PATTERN) + ", 1) AS DOUBLE), "
    "CASE WHEN " + _SPECIAL_NAME_SQL + " = 'nan' THEN double('NaN') "
    "WHEN " + _SPECIAL_NAME_SQL + " != '' THEN CASE WHEN regexp_extract({c}, " + _sql_literal(SPECIAL_PATTERN)
    + ", 1) = '-' THEN double('-Infinity') ELSE double('Infinity') END END)"
)


_TEXT_RULES_SQL = {"date": _DATE_SQL, "long": _LONG_SQL, "double": _DOUBLE_SQL}
_ROUND_SQL = (
    "CASE WHEN {c} >= -9.223372036854775808E18 AND {c} < 9.223372036854775808E18 AND NOT isnan({c}) "
    "THEN try_cast(round({c}, 0) AS BIGINT) END"
)


def sql_name(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return _sql_name(name)


def sql_literal(text: str) -> str:
    """A string quoted as a Spark SQL literal."""
    return _sql_literal(text)


def text_rule_sql(rule: str, name: str) -> str:
    """Spark SQL text of a text rule ("date", "long" or "double") applied to column `name`."""
    return _TEXT_RULES_SQL[rule].replace("{c}", _sql_name(name))


def round_to_long_sql(name: str) -> str:
    """Spark SQL text of `round_to_long` applied to column `name`."""
    return _ROUND_SQL.replace("{c}", _sql_name(name))


def _text_rule(template: str, name: str) -> Column:
    return F.expr(template.replace("{c}", _sql_name(name)))


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_date(col: Column | str, dtype: T.DataType = T.StringType()) -> Column:
    """Report day as a date, or NULL.

    Text must pass the strict ISO rule. A date column passes through and a
    timestamp gives its day in the session time zone (UTC for every job here).
    Other types are an error, as an impossible cast should be.
    """
    if _is_text(dtype) and isinstance(col, str):
        return _text_rule(_DATE_SQL, col)
    col = _as_column(col)
    if _is_text(dtype):
        return F.when(col.rlike(DATE_PATTERN) & ~col.startswith("0000"), col.try_cast("date"))
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    raise TypeError(f"cannot read a date from a {dtype.simpleString()} column")


def safe_long(col: Column | str, dtype: T.DataType = T.StringType()) -> Column:
    """Count or join key as a 64-bit integer, or NULL.

    Text must be a plain signed integer; ``'12.0'``, ``'1e3'`` and ``'0x1F'``
    give NULL and nothing is rounded. Fractional columns round halves away from
    zero, as ``round_to_long`` does.
    """
    if _is_text(dtype) and isinstance(col, str):
        return _text_rule(_LONG_SQL, col)
    col = _as_column(col)
    if _is_text(dtype):
        return F.regexp_extract(col, INTEGER_PATTERN, 1).try_cast("bigint")
    if isinstance(dtype, _INTEGRAL):
        return col.cast("bigint")
    if isinstance(dtype, T.DecimalType):
        return F.round(col, 0).try_cast("bigint")
    if isinstance(dtype, _FRACTIONAL):
        return round_to_long(col.cast("double"))
    raise TypeError(f"cannot read an integer from a {dtype.simpleString()} column")


def safe_double(col: Column | str, dtype: T.DataType = T.StringType()) -> Column:
    """Spend or conversions as a double, or NULL.

    Plain decimals and exponents read as the nearest double; ``inf``,
    ``infinity`` and ``nan`` (any case, optional sign) give the special values.
    ``'1,50'``, ``'1.5d'``, ``'1_0.5'`` and ``'0x1F'`` give NULL.
    """
    if _is_text(dtype) and isinstance(col, str):
        return _text_rule(_DOUBLE_SQL, col)
    col = _as_column(col)
    if _is_text(dtype):
        number = F.regexp_extract(col, DECIMAL_PATTERN, 1).try_cast("double")
        name = F.lower(F.regexp_extract(col, SPECIAL_PATTERN, 2))
        sign = F.regexp_extract(col, SPECIAL_PATTERN, 1)
        special = F.when(name == "nan", F.lit(float("nan"))).when(
            name != "",
            F.when(sign == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        # coalesce stops at the first non-NULL child, so the special-value
        # patterns only run for text that is not a plain number.
        return F.coalesce(number, special)
    if isinstance(dtype, _INTEGRAL + _FRACTIONAL):
        return col.cast("double")
    raise TypeError(f"cannot read a double from a {dtype.simpleString()} column")


def safe_string(col: Column | str, dtype: T.DataType = T.StringType()) -> Column:
    """Id as text. Text is copied unchanged; numbers print as decimal digits.

    A whole-valued fractional id prints without an exponent or ``.0``.
    """
    col = _as_column(col)
    if _is_text(dtype):
        return col
    if isinstance(dtype, _INTEGRAL):
        return col.cast("string")
    if isinstance(dtype, _FRACTIONAL):
        whole = col.cast("double") == F.floor(col.cast("double"))
        return F.when(whole, col.try_cast("decimal(38,0)").cast("string")).otherwise(col.cast("string"))
    return col.cast("string")


def round_to_long(col: Column | str) -> Column:
    """Round a double to the nearest integer, halves away from zero.

    NULL for NULL, NaN, infinities and values outside the signed 64-bit range.
    Spark's ``round`` on a double rounds half up on the exact decimal value,
    which is halves away from zero.
    """
    if isinstance(col, str):
        return F.expr(round_to_long_sql(col))
    in_range = (col >= F.lit(LONG_LOWER_INCLUSIVE)) & (col < F.lit(LONG_UPPER_EXCLUSIVE))
    return F.when(in_range & ~F.isnan(col), F.round(col, 0).try_cast("bigint"))



def finite(col: Column) -> Column:
    """True for a double that is neither NULL, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def sum_skipping_nan(col: Column) -> Column:
    """Sum of a double column that skips NULL and NaN; NULL when none remain."""
    return F.sum(F.when(~F.isnan(col), col))


def date_spellings(day) -> list[str]:
    """Every text that reads as `day` under the date rule.

    The rule allows one- or two-digit months and days, so a day has at most
    four spellings. Filtering raw text with ``isin`` on them is pushed into
    the Parquet scan (row-group statistics and dictionaries), which the cast
    expression itself cannot be.
    """
    months = {f"{day.month:02d}", str(day.month)}
    days = {f"{day.day:02d}", str(day.day)}
    return sorted(f"{day.year:04d}-{m}-{d}" for m in months for d in days)
