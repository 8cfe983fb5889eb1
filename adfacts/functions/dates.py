"""Repair of report dates that fail the date rule but still name one day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfacts.functions.casts import WHITESPACE_CHARS, safe_date

_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# A date under the rule with a clock time behind it.
DAY_AND_TIME = rf"\A([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})[T ]{_CLOCK}Z?\z"
COMPACT = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
SLASHED = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def repaired_date(text: Column) -> Column:
    """The one day that a text names, or NULL.

    White space around it is ignored. A clock time behind the day is dropped, and eight digits read as
    YYYYMMDD. With slashes, day and month may stand in either order, so the text counts
    only if one order gives no real day or both give the same.
    """
    text = F.btrim(text, F.lit(WHITESPACE_CHARS))
    plain = F.regexp_replace(F.regexp_replace(text, DAY_AND_TIME, "$1"), COMPACT, "$1-$2-$3")
    day_first, month_first = (F.regexp_replace(text, SLASHED, form) for form in ("$3-$2-$1", "$3-$1-$2"))
    # Arrays hold each reading once; written out, the date rule would repeat them many times over.
    dates = F.transform(F.array(plain, day_first, month_first), lambda reading: safe_date(reading))
    one = lambda d: F.when(d[1].isNull() | d[2].isNull() | (d[1] == d[2]), F.coalesce(d[0], d[1], d[2]))
    return F.transform(F.array(dates), one)[0]
