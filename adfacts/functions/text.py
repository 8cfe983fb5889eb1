"""Name normalization for matching spellings of the same campaign.

Spark has no Unicode composition function, so this is the one place where
Python runs inside tasks: an Arrow-batched Pandas UDF over name values. Callers
apply it to distinct names or to one row per campaign and day, never to every fact row.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from adfacts.functions.casts import WHITESPACE_CHARS


def normalize_name_text(value: str | None) -> str | None:
    """NFC composition, then white space removed at both ends, then lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip(WHITESPACE_CHARS).lower()


@pandas_udf(T.StringType())
def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def normalize_name(col: Column) -> Column:
    """Column form of `normalize_name_text`."""
    return _normalize_batch(col)


def with_normalized_name(rows: DataFrame, column: str) -> DataFrame:
    """`rows` with one name column normalized.

    Spark moves `normalize_name` below a distinct when another follows, and so runs it on every fact
    row. It leaves this step where it is.
    """

    def normalized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{column: batch[column].map(normalize_name_text, na_action="ignore")})

    return rows.mapInPandas(normalized, rows.schema)
