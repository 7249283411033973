"""Serving queries over the marts: dashboard filters, chart data, search.

Parameters may be Python values or Columns (for example a scalar subquery),
so a default such as "the day of the latest feed run" stays lazy. The
run_* functions apply the dashboard's defaults: today is the UTC day of the
latest feed run and ranges cover the 30 days before it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.columns import day_bucket, utc_midnight, week_start
from newslens.operators.graph import staged
from newslens.operators.ranking import top_k
from newslens.plans import marts
from newslens.plans.articles import ARTICLES_SQL, ENTITY_ROWS_SQL, TOPIC_ROWS_SQL, model, shared_model
from newslens.sources.warehouse import latest_version

DAY = "published_date"
ANY_SOURCE = "All"
ANY_LABEL = "ALL"
SEARCH_COLUMNS = ("title", "link", "author", "published", "summary", "source")


def _p(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _in_range(col: str, start, end) -> Column:
    return F.col(col).between(_p(start), _p(end))


def _label_ok(label) -> Column:
    lab = _p(label)
    return (lab == F.lit(ANY_LABEL)) | (F.col("entity_label") == lab)


def stored_mart(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    """The mart ``name`` as the last refresh below ``warehouse_root`` wrote it.

    The functions of this module take it as they take a mart just built, so a
    dashboard reads only the mart's own files.
    """
    path = latest_version(spark, f"{warehouse_root.rstrip('/')}/gold/{name}")
    if path is None:
        raise FileNotFoundError(f"no refresh has written {name} below {warehouse_root}")
    rows = spark.read.parquet(path)
    return rows.select(DAY, *(c for c in rows.columns if c != DAY))


# -- dashboard filters over the marts ---------------------------------------

def summary_for_day(summary: DataFrame, day) -> DataFrame:
    """The summary row of ``day``, or no row; a NULL day matches nothing."""
    return summary.where(F.col(DAY) == _p(day)).orderBy(DAY)


def dashboard_rows(summary: DataFrame, topics: DataFrame, entities: DataFrame, sources: DataFrame, start, end) -> DataFrame:
    """(mart, published_date, item, item_label, amount, dominant_sentiment) for the rows of all four marts from start to end."""
    none = F.lit(None).cast("string")
    parts = (("daily_summary", summary, none, none, "total_articles", none),
             ("topic_trends", topics, F.col("topic"), none, "article_count", F.col("dominant_sentiment")),
             ("entity_trends", entities, F.col("entity_text"), F.col("entity_label"), "mention_count", F.col("dominant_sentiment")),
             ("source_profiles", sources, F.col("source"), none, "article_count", F.col("dominant_sentiment")))
    rows = [mart.where(_in_range(DAY, start, end)).select(
        F.lit(name).alias("mart"), DAY, item.alias("item"), label.alias("item_label"), F.col(amount).alias("amount"),
        sentiment.alias("dominant_sentiment")) for name, mart, item, label, amount, sentiment in parts]
    return reduce(DataFrame.unionByName, rows)


def sentiment_breakdown(summary: DataFrame, day) -> DataFrame:
    """The day's two percentages as one row per series, for a bar chart."""
    row = summary_for_day(summary, day).select(DAY, "pct_positive", "pct_negative")
    return row.unpivot([DAY], ["pct_positive", "pct_negative"], "series", "pct")


def topics_between(trends: DataFrame, start, end) -> DataFrame:
    """Topic trend rows with start <= day <= end, by day then topic."""
    return trends.where(_in_range(DAY, start, end)).orderBy(DAY, "topic")


def sources_between(profiles: DataFrame, start, end) -> DataFrame:
    """Source profile rows with start <= day <= end, by day then source."""
    return profiles.where(_in_range(DAY, start, end)).orderBy(DAY, "source")


def entities_for_day(trends: DataFrame, day, label=ANY_LABEL, min_mentions=5) -> DataFrame:
    """A day's entities with at least ``min_mentions``; label ``ALL`` keeps every label."""
    return trends.where(
        (F.col(DAY) == _p(day)) & (F.col("mention_count") >= _p(min_mentions)) & _label_ok(label)
    ).orderBy("mention_count")


def entity_totals(trends: DataFrame) -> DataFrame:
    """Each entity's mentions summed over all dates, the undated day included."""
    return trends.groupBy("entity_label", "entity_text").agg(
        F.sum("mention_count").alias("total_mention_count")
    )


def entities_between(trends: DataFrame, start, end, label=ANY_LABEL, min_mentions=5, totals: str = "all_time") -> DataFrame:
    """Daily entity rows in range with each entity's total, thresholded on that total.

    ``totals="all_time"`` sums over every date (the dashboard's behaviour);
    ``totals="period"`` sums over the range only.
    """
    in_range = trends.where(_in_range(DAY, start, end) & _label_ok(label))
    source = trends if totals == "all_time" else in_range
    if totals not in ("all_time", "period"):
        raise ValueError("totals must be 'all_time' or 'period'")
    sums = entity_totals(source)
    return (
        in_range.join(sums, ["entity_label", "entity_text"], "inner")
        .where(F.col("total_mention_count") >= _p(min_mentions))
        .select(DAY, "entity_label", "entity_text", "mention_count", "dominant_sentiment", "total_mention_count")
        .orderBy("total_mention_count")
    )


def topic_sentiment_totals(trends: DataFrame, start, end) -> DataFrame:
    """Articles per topic and daily dominant sentiment over a range."""
    return topics_between(trends, start, end).groupBy("topic", "dominant_sentiment").agg(
        F.sum("article_count").alias("article_count")
    )


def entity_sentiment_totals(trends: DataFrame, start, end, label=ANY_LABEL, min_mentions=5) -> DataFrame:
    """Mentions per entity text and dominant sentiment over a range, labels merged."""
    return entities_between(trends, start, end, label, min_mentions).groupBy("entity_text", "dominant_sentiment").agg(
        F.sum("mention_count").alias("mention_count")
    )


def source_sentiment_totals(profiles: DataFrame, start, end) -> DataFrame:
    """Articles per source and daily dominant sentiment over a range."""
    return sources_between(profiles, start, end).groupBy("source", "dominant_sentiment").agg(
        F.sum("article_count").alias("article_count")
    )


def topic_trend_series(trends: DataFrame, start, end) -> DataFrame:
    """One daily count series per topic; days without articles have no point."""
    return topics_between(trends, start, end).select("topic", DAY, "article_count").orderBy("topic", DAY)


def entity_trend_series(trends: DataFrame, start, end, label=ANY_LABEL, min_mentions=5) -> DataFrame:
    """One daily mention series per entity text (a text under two labels gives two points)."""
    return (
        entities_between(trends, start, end, label, min_mentions)
        .select("entity_text", "entity_label", DAY, "mention_count")
        .orderBy("entity_text", DAY)
    )


# -- top-k reports ---------------------------------------------------------

def top_sources_per_day(articles: DataFrame, k: int = 1) -> DataFrame:
    """The k sources with most articles per dated day, ties to the smaller name."""
    counts = (
        articles.withColumn(DAY, day_bucket("published")).where(F.col(DAY).isNotNull())
        .groupBy(DAY, "source").agg(F.count(F.lit(1)).alias("article_count"))
    )
    ranked = top_k(counts, [DAY], [F.desc("article_count"), F.asc("source")], k, salt_by=["source"])
    return ranked.select(DAY, "rank", "source", "article_count")


def top_entities_per_day(entity_rows: DataFrame, k: int = 1) -> DataFrame:
    """The k most mentioned entities per dated day, ties by text then label."""
    counts = (
        entity_rows.withColumn(DAY, day_bucket("published")).where(F.col(DAY).isNotNull())
        .groupBy(DAY, "entity_label", "entity_text").agg(F.count(F.lit(1)).alias("mention_count"))
    )
    ranked = top_k(counts, [DAY], [F.desc("mention_count"), F.asc("entity_text"), F.asc("entity_label")], k,
                   salt_by=["entity_label", "entity_text"])
    return ranked.select(DAY, "rank", "entity_label", "entity_text", "mention_count")


def source_topic_mix(topic_rows: DataFrame) -> DataFrame:
    """Per source and ISO week (Monday start): each topic's share of the source's topic rows.

    Undated rows are left out. Shares of one (source, week) sum to 100.
    """
    rows = topic_rows.where(F.col("published").isNotNull()).withColumn(
        "week_start", week_start(day_bucket("published")))
    counts = rows.groupBy("source", "week_start", "topic").agg(F.count(F.lit(1)).alias("topic_rows"))
    totals = counts.groupBy("source", "week_start").agg(F.sum("topic_rows").alias("source_rows"))
    return counts.join(totals, ["source", "week_start"]).select(
        "source", "week_start", "topic", "topic_rows",
        F.round(F.col("topic_rows") / F.col("source_rows") * F.lit(100), 2).alias("share_pct"),
    )


def topic_momentum_leaders(trends: DataFrame, k: int = 3) -> DataFrame:
    """The k topics with the highest momentum per dated day (ties by topic name)."""
    ranked = top_k(trends.where(F.col(DAY).isNotNull() & F.col("momentum").isNotNull()), [DAY],
                   [F.desc("momentum"), F.asc("topic")], k)
    return ranked.select(DAY, "rank", "topic", "article_count", "prev_7d_avg_articles", "momentum")


# -- article search ----------------------------------------------------------

def _source_ok(source) -> Column:
    s = _p(source)
    return (s == F.lit(ANY_SOURCE)) | (F.col("source") == s)


def like_pattern(phrase) -> Column:
    """'%' + phrase + '%' with backslashes made literal; % and _ stay wildcards."""
    return F.concat(F.lit("%"), F.replace(_p(phrase), F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def _phrase_like(phrase) -> Column:
    pat = like_pattern(phrase)
    return F.ilike(F.col("title"), pat) | F.ilike(F.col("summary"), pat)


def _phrase_literal(phrase) -> Column:
    p = F.lower(_p(phrase))
    return F.contains(F.lower(F.col("title")), p) | F.contains(F.lower(F.col("summary")), p)


def _midnight(day) -> Column:
    return utc_midnight(_p(day))


def search_articles_day(articles: DataFrame, source, day, phrase) -> DataFrame:
    """Articles of a source (``All`` for any) stamped exactly at ``day`` 00:00 UTC whose
    title or summary matches ``%phrase%`` case-insensitively."""
    cond = _source_ok(source) & (F.col("published") == _midnight(day)) & _phrase_like(phrase)
    return articles.where(cond).select(*SEARCH_COLUMNS)


def search_articles_between(articles: DataFrame, source, start, end, phrase) -> DataFrame:
    """As :func:`search_articles_day` with start 00:00 <= published <= end 00:00."""
    cond = (
        _source_ok(source)
        & (F.col("published") >= _midnight(start)) & (F.col("published") <= _midnight(end))
        & _phrase_like(phrase)
    )
    return articles.where(cond).select(*SEARCH_COLUMNS)


def search_articles_whole_days(articles: DataFrame, source, start, end, phrase) -> DataFrame:
    """Whole publication days start..end and a literal, case-insensitive phrase."""
    cond = (
        _source_ok(source)
        & (F.col("published") >= _midnight(start))
        & (F.col("published") < _midnight(F.date_add(_p(end).cast("date"), 1)))
        & _phrase_literal(phrase)
    )
    return articles.where(cond).select(*SEARCH_COLUMNS)


def search_days(searches: DataFrame) -> DataFrame:
    """One row per saved search and calendar day of its range; broken ranges give none."""
    valid = searches.where(
        F.col("start_day").isNotNull() & F.col("end_day").isNotNull() & (F.col("end_day") >= F.col("start_day"))
    )
    return valid.withColumn("day", F.explode(F.sequence("start_day", "end_day")))


#: Characters of a phrase by which it is joined to the texts.
ANCHOR = 4


def _longest_literal(phrase: Column) -> Column:
    """Longest run of the lower-cased phrase between ``%``/``_`` wildcards ('' if none).

    Every text that matches ``%phrase%`` case-insensitively contains it.
    """
    parts = F.split(F.lower(phrase), "[%_]")
    return F.aggregate(parts, F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc))


def run_saved_article_searches(articles: DataFrame, searches: DataFrame) -> DataFrame:
    """Every saved search's matches as in :func:`search_articles_between`, in one job.

    Searches are expanded to their days, so no search meets articles outside
    its range, and articles of other days are left out at once. Each phrase has a
    key: its longest literal run between wildcards, which every match contains.
    Keys meet the texts in an equi-join on those four characters of theirs that are
    rarest in the texts; the phrase pattern is then checked on these texts. Phrases with a
    shorter key, or none, meet the articles of their days (and source, if they
    name one). NULL source means any source and a NULL phrase acts as ''.
    """
    s = search_days(searches).select(
        "search_id", "day", "end_day",
        F.coalesce("source", F.lit(ANY_SOURCE)).alias("want_source"),
        F.coalesce("phrase", F.lit("")).alias("phrase"),
    ).withColumn("key", _longest_literal(F.col("phrase")))
    a = staged(articles.select(*SEARCH_COLUMNS, day_bucket("published").alias("day")).join(
        s.select("day").distinct(), "day", "left_semi"), "searched-articles")
    keyed = F.length("key") >= ANCHOR
    return _pairwise_search(a, s.where(~keyed).drop("key")).unionByName(_keyed_search(a, s.where(keyed)))


def source_match(s: DataFrame, a: DataFrame, extra=None) -> DataFrame:
    """Rows of ``a`` (day, source, ...) with the searches ``s`` (day, want_source, ...) for their day, source and ``extra`` columns."""
    any_src = s.where(F.col("want_source") == ANY_SOURCE).join(a, "day" if extra is None else ["day", *extra])
    keys = (s["day"] == a["day"]) & (s["want_source"] == a["source"])
    for k in extra or []:
        keys = keys & (s[k] == a[k])
    one_src = s.where(F.col("want_source") != ANY_SOURCE).join(a, keys)
    one_src = one_src.drop(a["day"])
    for k in extra or []:
        one_src = one_src.drop(a[k])
    return any_src.unionByName(one_src)


def _matches_phrase() -> Column:
    pat = like_pattern(F.col("phrase"))
    return F.ilike(F.col("title"), pat) | F.ilike(F.col("summary"), pat)


def _pairwise_search(a: DataFrame, s: DataFrame) -> DataFrame:
    both = source_match(s, a)
    return both.where(
        (F.col("published") <= _midnight(F.col("end_day"))) & _matches_phrase()
    ).select("search_id", *SEARCH_COLUMNS)


def _runs(text: Column) -> Column:
    """ARRAY<STRING>: the run of ``ANCHOR`` characters at each place of ``text``, in one pass."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{ANCHOR}}}))"), F.lit(1))


def phrase_candidates(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """(text_id, key) for each text (text_id, text) that holds the rarest run of a key (of ``ANCHOR`` characters or more)."""
    asked = keys.select("key", F.explode(_runs(F.col("key"))).alias("run"))
    runs = staged(texts.select("text_id", F.explode(_runs(F.col("text"))).alias("run")).join(asked.select("run").distinct(), "run", "left_semi").distinct(), "phrase-runs")
    seen = asked.join(runs.groupBy("run").agg(F.count("*").alias("n")), "run", "left")
    rarest = seen.groupBy("key").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "run")).alias("rarest"))
    return runs.join(rarest.where("rarest.n > 0").select("key", "rarest.run"), "run").select("text_id", "key")


def _keyed_search(a: DataFrame, s: DataFrame) -> DataFrame:
    text = F.lower(F.concat_ws("\n", "title", "summary"))
    marked = a.withColumn("text_id", F.xxhash64(text))
    candidates = marked.join(
        phrase_candidates(marked.select("text_id", text.alias("text")), s.select("key").distinct()), "text_id")
    both = source_match(s, candidates, extra=["key"])
    return both.where(
        (F.col("published") <= _midnight(F.col("end_day"))) & _matches_phrase()
    ).select("search_id", *SEARCH_COLUMNS)


def run_saved_entity_search_rows(trends: DataFrame, searches: DataFrame) -> DataFrame:
    """Every saved entity search's rows as in :func:`entities_between` (all-time totals)."""
    s = search_days(searches).select(
        "search_id", F.col("day").alias(DAY),
        F.coalesce("entity_label", F.lit(ANY_LABEL)).alias("want_label"), "min_mentions",
    )
    t = trends.where(F.col(DAY).isNotNull()).join(entity_totals(trends), ["entity_label", "entity_text"])
    any_label = s.where(F.col("want_label") == ANY_LABEL).join(t, DAY)
    one_label = (
        s.where(F.col("want_label") != ANY_LABEL)
        .join(t, (s[DAY] == t[DAY]) & (s["want_label"] == t["entity_label"]))
        .drop(t[DAY])
    )
    return (
        any_label.unionByName(one_label)
        .where(F.col("total_mention_count") >= F.col("min_mentions"))
        .select("search_id", DAY, "entity_label", "entity_text", "mention_count", "dominant_sentiment", "total_mention_count")
    )


# -- runners with the dashboard's defaults --------------------------------------

DEFAULT_RANGE_DAYS = 30
DEFAULT_MIN_MENTIONS = 5
DEFAULT_TOP_K = 3


def latest_run_day(spark: SparkSession, root: str) -> Column:
    """UTC day of the latest feed run, as a lazy scalar subquery (reads one column)."""
    return model(spark, root).tables.feed_entries.agg(F.max(day_bucket("ingested_at"))).scalar()


def _range(spark, root, start=None, end=None):
    end = latest_run_day(spark, root) if end is None else end
    start = F.date_sub(_p(end), DEFAULT_RANGE_DAYS) if start is None else start
    return start, end


def _summary(spark, root):
    m = shared_model(spark, root)
    return marts.daily_summary(m.articles, m.topic_rows, m.entity_rows)


def _topic_trends(spark, root):
    return marts.topic_trends(shared_model(spark, root).topic_rows)


def _entity_trends(spark, root):
    return marts.entity_trends(shared_model(spark, root).entity_rows)


def _profiles(spark, root):
    m = model(spark, root)
    return marts.source_profiles(m.articles, m.tables.nlp_enrichment)


def run_summary_for_day(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Summary row of ``day`` (default: the latest feed run day)."""
    return summary_for_day(_summary(spark, root), latest_run_day(spark, root) if day is None else day)


def run_sentiment_breakdown(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Sentiment shares of ``day`` as two chart rows."""
    return sentiment_breakdown(_summary(spark, root), latest_run_day(spark, root) if day is None else day)


def run_topics_between(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Topic trend rows over the range (default: the 30 days up to the latest run day)."""
    return topics_between(_topic_trends(spark, root), *_range(spark, root, start, end))


def run_sources_between(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Source profile rows over the range."""
    return sources_between(_profiles(spark, root), *_range(spark, root, start, end))


def run_entities_for_day(spark: SparkSession, root: str, day=None, label: str = ANY_LABEL, min_mentions: int = DEFAULT_MIN_MENTIONS) -> DataFrame:
    """Entities of one day with at least ``min_mentions`` mentions."""
    return entities_for_day(_entity_trends(spark, root), latest_run_day(spark, root) if day is None else day, label, min_mentions)


def run_entities_between(spark: SparkSession, root: str, start=None, end=None, label: str = ANY_LABEL, min_mentions: int = DEFAULT_MIN_MENTIONS) -> DataFrame:
    """Entity rows in range, thresholded on all-time totals."""
    return entities_between(_entity_trends(spark, root), *_range(spark, root, start, end), label, min_mentions)


def run_entities_between_period_totals(spark: SparkSession, root: str, start=None, end=None, label: str = ANY_LABEL, min_mentions: int = DEFAULT_MIN_MENTIONS) -> DataFrame:
    """Entity rows in range, thresholded on totals over the range."""
    return entities_between(_entity_trends(spark, root), *_range(spark, root, start, end), label, min_mentions, totals="period")


def run_entity_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time mentions per entity."""
    return entity_totals(_entity_trends(spark, root))


def run_topic_sentiment_totals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return topic_sentiment_totals(_topic_trends(spark, root), *_range(spark, root, start, end))


def run_entity_sentiment_totals(spark: SparkSession, root: str, start=None, end=None, label: str = ANY_LABEL, min_mentions: int = DEFAULT_MIN_MENTIONS) -> DataFrame:
    return entity_sentiment_totals(_entity_trends(spark, root), *_range(spark, root, start, end), label, min_mentions)


def run_source_sentiment_totals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return source_sentiment_totals(_profiles(spark, root), *_range(spark, root, start, end))


def run_topic_trend_series(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return topic_trend_series(_topic_trends(spark, root), *_range(spark, root, start, end))


def run_entity_trend_series(spark: SparkSession, root: str, start=None, end=None, label: str = ANY_LABEL, min_mentions: int = DEFAULT_MIN_MENTIONS) -> DataFrame:
    return entity_trend_series(_entity_trends(spark, root), *_range(spark, root, start, end), label, min_mentions)


def run_top_sources_per_day(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The k most active sources of every publication day."""
    return top_sources_per_day(model(spark, root).articles, k)


def run_top_entities_per_day(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The k most mentioned entities of every publication day."""
    return top_entities_per_day(model(spark, root).entity_rows, k)


def run_source_topic_mix(spark: SparkSession, root: str) -> DataFrame:
    """Weekly topic mix of every source."""
    return source_topic_mix(model(spark, root).topic_rows)


def run_topic_momentum_leaders(spark: SparkSession, root: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k fastest-rising topics of every day."""
    return topic_momentum_leaders(_topic_trends(spark, root), k)


def run_search_articles_day(spark: SparkSession, root: str, source: str = ANY_SOURCE, day=None, phrase: str = "") -> DataFrame:
    """Search one day, matching only articles stamped at its midnight (the dashboard's comparison)."""
    return search_articles_day(model(spark, root).articles, source, latest_run_day(spark, root) if day is None else day, phrase)


def run_search_articles_between(spark: SparkSession, root: str, source: str = ANY_SOURCE, start=None, end=None, phrase: str = "") -> DataFrame:
    """Search a range from start midnight to end midnight inclusive (the dashboard's comparison)."""
    return search_articles_between(model(spark, root).articles, source, *_range(spark, root, start, end), phrase)


def run_search_articles_whole_days(spark: SparkSession, root: str, source: str = ANY_SOURCE, start=None, end=None, phrase: str = "") -> DataFrame:
    """Search whole days for a literal phrase."""
    return search_articles_whole_days(model(spark, root).articles, source, *_range(spark, root, start, end), phrase)


def run_saved_searches(spark: SparkSession, root: str) -> DataFrame:
    """All saved article searches under ``root`` in one job."""
    m = model(spark, root)
    return run_saved_article_searches(m.articles, m.tables.saved_searches)


def run_saved_entity_searches(spark: SparkSession, root: str) -> DataFrame:
    """All saved entity searches under ``root`` in one job."""
    m = shared_model(spark, root)
    return run_saved_entity_search_rows(marts.entity_trends(m.entity_rows), m.tables.saved_searches)


# SQL statements (DuckDB dialect) for the runners above with their defaults.

_TODAY = "(SELECT max(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) FROM feed_entries)"
_START = f"({_TODAY} - {DEFAULT_RANGE_DAYS})"
_ART = f"articles AS ({ARTICLES_SQL})"

SUMMARY_FOR_DAY_SQL = f"SELECT * FROM ({marts.DAILY_SUMMARY_SQL}) WHERE published_date = {_TODAY}"

SENTIMENT_BREAKDOWN_SQL = f"""
WITH s AS ({SUMMARY_FOR_DAY_SQL})
SELECT published_date, 'pct_positive' AS series, pct_positive AS pct FROM s
UNION ALL SELECT published_date, 'pct_negative', pct_negative FROM s
"""

TOPICS_BETWEEN_SQL = f"SELECT * FROM ({marts.TOPIC_TRENDS_SQL}) WHERE published_date BETWEEN {_START} AND {_TODAY}"

SOURCES_BETWEEN_SQL = f"SELECT * FROM ({marts.SOURCE_PROFILES_SQL}) WHERE published_date BETWEEN {_START} AND {_TODAY}"

ENTITIES_FOR_DAY_SQL = f"""
SELECT * FROM ({marts.ENTITY_TRENDS_SQL})
WHERE published_date = {_TODAY} AND mention_count >= {DEFAULT_MIN_MENTIONS}
"""

ENTITY_TOTALS_SQL = f"""
SELECT entity_label, entity_text, CAST(sum(mention_count) AS BIGINT) AS total_mention_count
FROM ({marts.ENTITY_TRENDS_SQL}) GROUP BY 1, 2
"""

ENTITIES_BETWEEN_SQL = f"""
WITH t AS ({marts.ENTITY_TRENDS_SQL}),
tot AS (SELECT entity_label, entity_text, CAST(sum(mention_count) AS BIGINT) AS total_mention_count FROM t GROUP BY 1, 2)
SELECT t.published_date, t.entity_label, t.entity_text, t.mention_count, t.dominant_sentiment, tot.total_mention_count
FROM t JOIN tot USING (entity_label, entity_text)
WHERE t.published_date BETWEEN {_START} AND {_TODAY} AND tot.total_mention_count >= {DEFAULT_MIN_MENTIONS}
"""

ENTITIES_BETWEEN_PERIOD_TOTALS_SQL = f"""
WITH t AS (SELECT * FROM ({marts.ENTITY_TRENDS_SQL}) WHERE published_date BETWEEN {_START} AND {_TODAY}),
tot AS (SELECT entity_label, entity_text, CAST(sum(mention_count) AS BIGINT) AS total_mention_count FROM t GROUP BY 1, 2)
SELECT t.published_date, t.entity_label, t.entity_text, t.mention_count, t.dominant_sentiment, tot.total_mention_count
FROM t JOIN tot USING (entity_label, entity_text)
WHERE tot.total_mention_count >= {DEFAULT_MIN_MENTIONS}
"""

TOPIC_SENTIMENT_TOTALS_SQL = f"""
SELECT topic, dominant_sentiment, CAST(sum(article_count) AS BIGINT) AS article_count
FROM ({TOPICS_BETWEEN_SQL}) GROUP BY 1, 2
"""

ENTITY_SENTIMENT_TOTALS_SQL = f"""
SELECT entity_text, dominant_sentiment, CAST(sum(mention_count) AS BIGINT) AS mention_count
FROM ({ENTITIES_BETWEEN_SQL}) GROUP BY 1, 2
"""

SOURCE_SENTIMENT_TOTALS_SQL = f"""
SELECT source, dominant_sentiment, CAST(sum(article_count) AS BIGINT) AS article_count
FROM ({SOURCES_BETWEEN_SQL}) GROUP BY 1, 2
"""

TOPIC_TREND_SERIES_SQL = f"SELECT topic, published_date, article_count FROM ({TOPICS_BETWEEN_SQL})"

ENTITY_TREND_SERIES_SQL = f"SELECT entity_text, entity_label, published_date, mention_count FROM ({ENTITIES_BETWEEN_SQL})"

TOP_SOURCES_PER_DAY_SQL = f"""
WITH {_ART},
c AS (SELECT CAST(published AT TIME ZONE 'UTC' AS DATE) AS published_date, source, count(*) AS article_count
      FROM articles WHERE published IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY published_date ORDER BY article_count DESC, source) AS INTEGER) AS rank FROM c)
SELECT published_date, rank, source, article_count FROM r WHERE rank <= 1
"""

TOP_ENTITIES_PER_DAY_SQL = f"""
WITH e AS ({ENTITY_ROWS_SQL}),
c AS (SELECT CAST(published AT TIME ZONE 'UTC' AS DATE) AS published_date, entity_label, entity_text, count(*) AS mention_count
      FROM e WHERE published IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY published_date ORDER BY mention_count DESC, entity_text, entity_label) AS INTEGER) AS rank FROM c)
SELECT published_date, rank, entity_label, entity_text, mention_count FROM r WHERE rank <= 1
"""

_MIDNIGHT_TODAY = f"CAST({_TODAY} AS TIMESTAMP) AT TIME ZONE 'UTC'"
_MIDNIGHT_START = f"CAST({_START} AS TIMESTAMP) AT TIME ZONE 'UTC'"
_MIDNIGHT_AFTER = f"CAST({_TODAY} + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'"

SEARCH_ARTICLES_DAY_SQL = f"""
WITH {_ART}
SELECT title, link, author, published, summary, source FROM articles
WHERE published = {_MIDNIGHT_TODAY} AND (title ILIKE '%%' ESCAPE '\\' OR summary ILIKE '%%' ESCAPE '\\')
"""

SEARCH_ARTICLES_BETWEEN_SQL = f"""
WITH {_ART}
SELECT title, link, author, published, summary, source FROM articles
WHERE published >= {_MIDNIGHT_START} AND published <= {_MIDNIGHT_TODAY}
  AND (title ILIKE '%%' ESCAPE '\\' OR summary ILIKE '%%' ESCAPE '\\')
"""

SEARCH_ARTICLES_WHOLE_DAYS_SQL = f"""
WITH {_ART}
SELECT title, link, author, published, summary, source FROM articles
WHERE published >= {_MIDNIGHT_START} AND published < {_MIDNIGHT_AFTER}
  AND (contains(lower(title), '') OR contains(lower(summary), ''))
"""

SAVED_SEARCHES_SQL = f"""
WITH {_ART},
s AS (
  SELECT search_id, coalesce(source, 'All') AS want_source, start_day, end_day,
         '%' || replace(coalesce(phrase, ''), '\\', '\\\\') || '%' AS pat
  FROM saved_searches WHERE end_day IS NOT NULL AND end_day >= start_day
)
SELECT s.search_id, a.title, a.link, a.author, a.published, a.summary, a.source
FROM s JOIN articles a
  ON (s.want_source = 'All' OR a.source = s.want_source)
 AND a.published >= CAST(s.start_day AS TIMESTAMP) AT TIME ZONE 'UTC'
 AND a.published <= CAST(s.end_day AS TIMESTAMP) AT TIME ZONE 'UTC'
WHERE a.title ILIKE s.pat ESCAPE '\\' OR a.summary ILIKE s.pat ESCAPE '\\'
"""

SAVED_ENTITY_SEARCHES_SQL = f"""
WITH t AS ({marts.ENTITY_TRENDS_SQL}),
tot AS (SELECT entity_label, entity_text, CAST(sum(mention_count) AS BIGINT) AS total_mention_count FROM t GROUP BY 1, 2),
s AS (SELECT search_id, coalesce(entity_label, 'ALL') AS want_label, start_day, end_day, min_mentions
      FROM saved_searches WHERE end_day IS NOT NULL AND end_day >= start_day)
SELECT s.search_id, t.published_date, t.entity_label, t.entity_text, t.mention_count, t.dominant_sentiment, tot.total_mention_count
FROM s JOIN t ON t.published_date BETWEEN s.start_day AND s.end_day AND (s.want_label = 'ALL' OR t.entity_label = s.want_label)
JOIN tot ON t.entity_label = tot.entity_label AND t.entity_text = tot.entity_text
WHERE tot.total_mention_count >= s.min_mentions
"""

SOURCE_TOPIC_MIX_SQL = f"""
WITH t AS ({TOPIC_ROWS_SQL}),
c AS (SELECT source, CAST(date_trunc('week', published AT TIME ZONE 'UTC') AS DATE) AS week_start, topic, count(*) AS topic_rows
      FROM t WHERE published IS NOT NULL GROUP BY 1, 2, 3)
SELECT source, week_start, topic, topic_rows,
       {marts._r2("topic_rows / sum(topic_rows) OVER (PARTITION BY source, week_start) * 100")} AS share_pct
FROM c
"""

TOPIC_MOMENTUM_LEADERS_SQL = f"""
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY published_date ORDER BY momentum DESC, topic) AS INTEGER) AS rank
  FROM ({marts.TOPIC_TRENDS_SQL}) WHERE published_date IS NOT NULL AND momentum IS NOT NULL
)
SELECT published_date, rank, topic, article_count, prev_7d_avg_articles, momentum FROM r WHERE rank <= {DEFAULT_TOP_K}
"""
