"""Jobs over the words of names: which words in ads go with clicks, and which campaigns belong together.

The words of a name are the longest runs of Unicode letters, marks and digits after
composing and lower-casing it, each counted once. So case, composition and punctuation do not
matter, and accents do. Python normalizes each distinct name once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfacts.functions.text import normalize_name, with_normalized_name
from adfacts.operators.conform import role_expr
from adfacts.plans.records import latest_rows
from adfacts.plans.sqltext import date_sql, long_sql
from adfacts.session import configure
from adfacts.sources.bronze import Reports, read_published
from adfacts.sources.platforms import GOOGLE, MICROSOFT

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Two campaigns belong together from this share of words on, in hundredths.
SIMILAR = 75
# Names are matched by their parts if at most this many words can be missing: up to 11 words, with up to 67 parts.
FEW = 2
# The sorted words of a name, and what is left without any one or two of them, if so many can be missing.
PARTS = """
concat(
  array(words),
  if(missing >= 1, transform(words, x -> array_remove(words, x)), array()),
  if(missing >= 2, flatten(transform(words, x -> transform(filter(words, y -> y > x), y -> array_remove(array_remove(words, x), y)))), array()))"""


def words(normalized: Column) -> Column:
    """The distinct words of a normalized name."""
    return F.array_distinct(F.regexp_extract_all(normalized, F.lit(WORD), F.lit(0)))


def word_performance(reports: Reports) -> DataFrame:
    """Clicks per impression of the ads whose name has a word, against the platform's other ads.

    The latest record of each report row counts, if it has an ad name, impressions, and no more
    clicks than impressions. Rows are summed per name before names are split into words. What the other
    ads had is the platform's total less the word's own, so no second pass over the rows is needed.
    """
    frames = []
    for platform in (GOOGLE, MICROSOFT):
        raw = reports.report(platform)
        columns = {role: role_expr(raw, platform, role) for role in ("ad_name", "impressions", "clicks")}
        frames.append(latest_rows(raw, platform, **columns))
    rows = frames[0].unionByName(frames[1]).where("ad_name is not null and impressions > 0 and clicks between 0 and impressions")
    sums = [F.sum(c).alias(c) for c in ("records", "impressions", "clicks")]
    names = rows.withColumn("records", F.lit(1)).groupBy("plataforma", "ad_name").agg(*sums)
    # a name is spelt in few ways, so few rows are left for the words
    names = names.withColumn("name", normalize_name(F.col("ad_name"))).groupBy("plataforma", "name").agg(*sums)
    per_word = names.withColumn("word", F.explode(words(F.col("name")))).groupBy("plataforma", "word").agg(*sums)
    totals = names.groupBy("plataforma").agg(F.sum("impressions").alias("all_impressions"), F.sum("clicks").alias("all_clicks"))
    ctr = F.col("clicks") / F.col("impressions")
    others = F.col("all_impressions") - F.col("impressions")
    rest = F.when(others > 0, (F.col("all_clicks") - F.col("clicks")) / others)
    rated = per_word.join(F.broadcast(totals), "plataforma").withColumn("ctr", ctr).withColumn("rest_ctr", rest)  # a row per platform
    lift = F.when(F.col("rest_ctr") != 0, F.col("ctr") / F.col("rest_ctr"))
    return rated.select("plataforma", "word", "records", "impressions", "clicks", "ctr", "rest_ctr", lift.alias("lift"))


def ad_word_performance(spark: SparkSession, base: str) -> DataFrame:
    """How the ads with each word in their name do against the platform's other ads."""
    configure(spark)
    return word_performance(Reports.read(spark, base))


def _likeness(shared: Column, n: Column, m: Column, campaign: Column) -> Column:
    """Sorts the most similar campaign first, then by name."""
    return F.struct((-shared / F.greatest(n, m)).alias("unlike"), campaign.alias("campanha"))


def _alike_by_parts(sets: DataFrame, similar: int) -> DataFrame:
    """The best match of each set of words on each platform, where at most `FEW` words of either set can be missing.

    Two sets share `shared` words or more if both contain the same part of that size. So each
    set is looked up by its parts, and a part needs only its least campaign name for each platform and
    set size. No pairs are formed, and the work grows with the number of names.
    """
    apart = sets.where(F.col("n") * (100 - similar) < 100 * (FEW + 1)).withColumn("missing", F.floor(F.col("n") * (100 - similar) / 100))
    apart = apart.select("*", F.explode(F.expr(PARTS)).alias("part")).withColumn("shared", F.size("part"))
    apart = apart.withColumn("part", F.array_join("part", " "))
    least = apart.groupBy("part", F.col("plataforma").alias("match_plataforma"), F.col("n").alias("m")).agg(F.min("campanha").alias("match_campanha"))
    enough = 100 * F.col("shared") >= similar * F.greatest("n", "m")
    found = apart.join(least, "part").where(enough & (F.col("plataforma") != F.col("match_plataforma")))
    best = F.min(_likeness(F.col("shared"), F.col("n"), F.col("m"), F.col("match_campanha")))
    return found.groupBy("plataforma", "words", "match_plataforma").agg(best.alias("best"))


def _alike_by_comparing(sets: DataFrame, similar: int) -> DataFrame:
    """The best match of each set of words on each platform, where more than `FEW` words can be missing.

    Such long sets have too many parts. Two that are similar enough must share one of their rarest words: of n words,
    at most n - ceil(n * similar / 100) can be missing on the other side, so that many and one
    more are enough to meet. Only sets that meet on such a word are compared, and none is missed.
    """
    many = 100 * (FEW + 1)
    sets = sets.where(F.floor(100 * F.col("n") / similar) * (100 - similar) >= many)  # long, or like a long one
    apart = sets.select("plataforma", "words", "campanha", "n", F.explode("words").alias("word"))
    uses = apart.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    rarest = Window.partitionBy("plataforma", "words").orderBy("uses", "word")
    missing = F.col("n") - F.ceil(F.col("n") * F.lit(similar) / 100)
    keys = apart.join(uses, "word").withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= missing + 1)
    keys = keys.select("word", "n", F.struct("plataforma", "campanha", "words").alias("one"))
    other = keys.select("word", F.col("n").alias("m"), F.col("one").alias("other"))
    close = (100 * F.least("n", "m") >= similar * F.greatest("n", "m")) & (F.greatest("n", "m") * (100 - similar) >= many)
    pairs = keys.join(other, "word").where(close & (F.col("one.plataforma") != F.col("other.plataforma")))
    pairs = pairs.withColumn("shared", F.size(F.array_intersect("one.words", "other.words")))
    pairs = pairs.where(100 * F.col("shared") >= similar * F.greatest("n", "m"))
    best = F.min(_likeness(F.col("shared"), F.col("n"), F.col("m"), F.col("other.campanha")))
    return pairs.groupBy("one.plataforma", "one.words", F.col("other.plataforma").alias("match_plataforma")).agg(best.alias("best"))


def matching_campaigns(published: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """The most similar campaign on each other platform, for campaigns that have one.

    Similarity is the number of shared words over the number of words of the longer name. Names of
    a platform that have the same words are matched once.
    """
    distinct = published.where("campanha is not null").select("plataforma", "campanha").distinct()
    names = with_normalized_name(distinct, "campanha").distinct()
    names = names.withColumn("words", F.array_sort(words(F.col("campanha")))).where(F.size("words") > 0)
    sets = names.groupBy("plataforma", "words").agg(F.min("campanha").alias("campanha")).withColumn("n", F.size("words"))
    found = _alike_by_parts(sets, similar).unionByName(_alike_by_comparing(sets, similar))
    best = found.groupBy("plataforma", "words", "match_plataforma").agg(F.min("best").alias("best"))
    return names.join(best, ["plataforma", "words"]).select(
        "plataforma", "campanha", "match_plataforma", F.col("best.campanha").alias("match_campanha"), (-F.col("best.unlike")).alias("similarity")
    )


def match_campaigns_across_platforms(spark: SparkSession, base: str) -> DataFrame:
    """Counterparts of the published table's campaigns on the other platforms."""
    configure(spark)
    return matching_campaigns(read_published(spark, base))


_WORDS_SQL = r"list_distinct(regexp_extract_all(lower(nfc_normalize({x})), '[\p{{L}}\p{{M}}\p{{Nd}}]+'))"
_ADS_SQL = " UNION ALL ".join(
    f"""
SELECT '{p.label}' AS plataforma, {p.column('ad_name')} AS name, {long_sql(p.column('impressions'))} AS impressions, {long_sql(p.column('clicks'))} AS clicks
FROM {p.table} WHERE {date_sql(p.column('date'))} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {date_sql(p.column('date'))}, {', '.join(p.column(k) for k in p.natural_key)}
                           ORDER BY _ingested_at DESC, _record_id DESC) = 1"""
    for p in (GOOGLE, MICROSOFT)
)
AD_WORD_PERFORMANCE_SQL = f"""
WITH ads AS (
  SELECT *, {_WORDS_SQL.format(x='name')} AS words FROM ({_ADS_SQL})
  WHERE name IS NOT NULL AND impressions > 0 AND clicks BETWEEN 0 AND impressions),
vocabulary AS (SELECT DISTINCT plataforma, unnest(words) AS word FROM ads),
sides AS (
  SELECT v.plataforma, v.word, count(*) FILTER (list_contains(words, word)) AS records,
         CAST(sum(impressions) FILTER (list_contains(words, word)) AS BIGINT) AS impressions,
         CAST(sum(clicks) FILTER (list_contains(words, word)) AS BIGINT) AS clicks,
         sum(clicks) FILTER (NOT list_contains(words, word)) / sum(impressions) FILTER (NOT list_contains(words, word)) AS rest_ctr
  FROM vocabulary v JOIN ads USING (plataforma) GROUP BY ALL)
SELECT plataforma, word, records, impressions, clicks, clicks / impressions AS ctr, rest_ctr,
       CASE WHEN rest_ctr <> 0 THEN clicks / impressions / rest_ctr END AS lift
FROM sides"""

# Every campaign against every campaign of the other platforms.
MATCH_CAMPAIGNS_ACROSS_PLATFORMS_SQL = f"""
WITH names AS (
  SELECT DISTINCT plataforma, lower(trim(nfc_normalize(campanha), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS campanha
  FROM ad_facts_current),
campaigns AS (SELECT *, {_WORDS_SQL.format(x='campanha')} AS words FROM names WHERE campanha IS NOT NULL),
pairs AS (
  SELECT a.plataforma, a.campanha, b.plataforma AS match_plataforma, b.campanha AS match_campanha,
         len(list_intersect(a.words, b.words)) / greatest(len(a.words), len(b.words)) AS similarity
  FROM campaigns a JOIN campaigns b ON a.plataforma <> b.plataforma WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT * FROM pairs WHERE similarity >= {SIMILAR / 100}
QUALIFY row_number() OVER (PARTITION BY plataforma, campanha, match_plataforma ORDER BY similarity DESC, match_campanha) = 1"""
