"""Mixing of sources to target weights.

Every source gets a share of all words by its weight, but no more than MOST times
its own words; what is over goes to the other sources, again by weight. A source's
repetition rate is its target over its own words. Each of its documents is taken
floor(rate) times, and once more with a probability equal to the fraction, by a hash
of the document, so reruns agree.

One long document can make or break a small source's total. So the documents that hold at least
1 / FINE of their source's words, which are at most FINE a source, are drawn evenly in order of
size: every one still with the same probability, but their total is off by one of them at most.

Only one row a source and those few documents are joined to the table, which is never
shuffled unless they are too many to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfacts.llm.tables import folded, read_table, saved, unfolded

WEIGHTS = (1, 2, 3)
MOST = 3
FINE = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str = "text") -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rates(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """(source, source_size, target, rate), one row per source.

    The weights go to the sources in code point order, null last, and repeat.
    Filling starts with the source that reaches its limit first: a source is full if,
    with those before it full, an equal share by weight of the rest is over its limit.
    """
    sources = documents.groupBy("source").agg(F.sum(words()).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    here_on = filling.rowsBetween(0, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("limit").over(before), F.lit(0))
    total = F.sum("source_size").over(Window.partitionBy())
    # the share of one unit of weight, if all before are full and this one and those after are not
    sources = sources.withColumn("level", (total - taken) / F.sum("weight").over(here_on))
    full = F.col("limit") <= F.col("weight") * F.col("level")
    level = F.min(F.when(~full, F.struct("limit_order", "level"))).over(Window.partitionBy())["level"]
    sources = sources.withColumn("limit_order", F.row_number().over(filling))
    target = F.when(full, F.col("limit")).otherwise(F.col("weight") * level).cast("double")
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(most))))
        .otherwise(0.0)
        .alias("rate"),
    )


def _uniform(*columns) -> Column:
    """A number from 0 to 1 that hangs on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _rated(documents: DataFrame, weights: tuple[int, ...], most: int, seed: int) -> DataFrame:
    """`documents` (doc_id, text, source, rest) with size, source_size, target and copies."""
    found = saved(rates(documents, weights, most)).withColumnRenamed("source", "rated_source")
    sized = documents.withColumns({"size": words(), "key": F.xxhash64("doc_id", "text", F.lit(seed))})
    rated = sized.join(found, F.col("source").eqNullSafe(F.col("rated_source")))
    fraction = F.col("rate") - F.floor("rate")

    large = rated.where((F.col("size") > 0) & (F.col("size") * FINE >= F.col("source_size")))
    large = large.select("rated_source", "key", "size", fraction.alias("fraction")).distinct()
    place = F.row_number().over(Window.partitionBy("rated_source").orderBy(F.desc("size"), "key"))
    shift = _uniform("rated_source", F.lit(seed))
    up_to = lambda n: F.floor(n * F.col("fraction") + shift)
    drawn = saved(large.withColumn("place", place).select("key", (up_to(F.col("place")) - up_to(F.col("place") - 1)).alias("drawn")))

    own_draw = (_uniform("key") < fraction).cast("long")
    copies = F.floor("rate") + F.coalesce("drawn", own_draw)
    return rated.join(drawn.dropDuplicates(["key"]), "key", "left").withColumn("copies", copies)


def mix_report(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row: its words, its source's, and those the mix takes.

    Null and empty texts have size 0 and add nothing. Rows equal in doc_id and text share one draw. A null source is
    a source. An empty table gives no rows.
    """
    rated = _rated(documents.select("doc_id", "text", "source"), weights, most, seed)
    return rated.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 0) -> DataFrame:
    """The rows of `documents`, each as often as the mix takes it; a text without words is never repeated or lost.

    Rows equal in doc_id and text share one draw. Columns may have any name. An empty table stays empty.
    """
    kept = "doc_id", "text", "source"
    rated = _rated(folded(documents, *kept), weights, most, seed)
    times = F.when(F.col("size") == 0, 1).otherwise(F.col("copies")).cast("int")
    return rated.select(*kept, "rest", F.explode(F.array_repeat(F.lit(0), times))).select(*unfolded(documents.columns, *kept))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of the `documents` table the mix takes."""
    return mix_report(read_table(spark, folder, "documents"))
