"""The four daily marts and their variants.

Every mart aggregates before it ranks or joins: detail rows are reduced to
one row per (day, key[, sentiment]) with map-side combine, and winners are
joined onto those small aggregates, never onto detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.columns import day_bucket, round2, word_count
from newslens.operators.ranking import (
    calendar_average,
    dominant_value,
    top_one,
    trailing_average,
    with_trend_columns,
)
from newslens.plans.articles import ARTICLES_SQL, ENTITY_ROWS_SQL, TOPIC_ROWS_SQL, model, shared_model
from newslens.sources.warehouse import materialize

DAY = "published_date"


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, day_bucket("published"))


def _share(n: str, total: str):
    """Percentage n / total * 100, half-up to two decimals."""
    return round2(F.lit(100) * F.col(n) / F.col(total))


def daily_summary(articles: DataFrame, topic_rows: DataFrame, entity_rows: DataFrame) -> DataFrame:
    """Per day present in topic rows: distinct articles, sentiment shares and three winners.

    Shares weigh an article once per topic row. The most active source is
    counted over all articles, enriched or not; the top topic includes
    ``Other``; the top entity is NULL for a day without entity rows. The
    undated day gets a row with all winners NULL.
    """
    per_article = (
        _with_day(topic_rows)
        .groupBy(DAY, "article_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("sentiment") == "POSITIVE").alias("pos"),
            F.count_if(F.col("sentiment") == "NEGATIVE").alias("neg"),
        )
    )
    base = per_article.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.sum("rows").alias("rows"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
    ).select(DAY, "total_articles", _share("pos", "rows").alias("pct_positive"), _share("neg", "rows").alias("pct_negative"))

    sources = _with_day(articles).where(F.col(DAY).isNotNull()).groupBy(DAY, "source").agg(F.count(F.lit(1)).alias("n"))
    top_source = top_one(sources, [DAY], "n", ["source"]).select(DAY, F.col("source").alias("most_active_source"))

    topics = _with_day(topic_rows).where(F.col(DAY).isNotNull()).groupBy(DAY, "topic").agg(F.count(F.lit(1)).alias("n"))
    top_topic = top_one(topics, [DAY], "n", ["topic"]).select(DAY, F.col("topic").alias("top_topic"))

    ents = (
        _with_day(entity_rows).where(F.col(DAY).isNotNull())
        .groupBy(DAY, "entity_label", "entity_text").agg(F.count(F.lit(1)).alias("n"))
    )
    top_entity = top_one(ents, [DAY], "n", ["entity_text", "entity_label"]).select(
        DAY, F.col("entity_label").alias("top_entity_label"), F.col("entity_text").alias("top_entity_text")
    )
    return (
        base.join(top_source, DAY, "left")
        .join(top_topic, DAY, "left")
        .join(top_entity, DAY, "left")
        .select(DAY, "total_articles", "pct_positive", "pct_negative", "most_active_source",
                "top_topic", "top_entity_label", "top_entity_text")
    )


def daily_summary_article_weighted(topic_rows: DataFrame) -> DataFrame:
    """Daily shares over distinct (article, sentiment) pairs: an article counts once."""
    pairs = _with_day(topic_rows).select(DAY, "article_id", "sentiment").distinct()
    per_article = pairs.groupBy(DAY, "article_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("sentiment") == "POSITIVE").alias("pos"),
        F.count_if(F.col("sentiment") == "NEGATIVE").alias("neg"),
    )
    return per_article.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.sum("pairs").alias("pairs"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
    ).select(DAY, "total_articles", _share("pos", "pairs").alias("pct_positive"), _share("neg", "pairs").alias("pct_negative"))


def _topic_counts(topic_rows: DataFrame) -> DataFrame:
    """(day, topic) -> article_count and dominant sentiment (NULL on the undated day)."""
    by_sentiment = _with_day(topic_rows).groupBy(DAY, "topic", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    counts = by_sentiment.groupBy(DAY, "topic").agg(
        F.sum("n").alias("article_count"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("sentiment"))).alias("_best"),
    )
    return counts.select(
        DAY, "topic", "article_count",
        F.when(F.col(DAY).isNotNull(), F.col("_best.sentiment")).alias("dominant_sentiment"),
    )


_TREND_COLUMNS = (DAY, "topic", "article_count", "prev_7d_avg_articles", "momentum", "dominant_sentiment")


def topic_trends(topic_rows: DataFrame) -> DataFrame:
    """Per day and topic: count, trailing seven-row average, momentum, dominant sentiment.

    The average sums the up to seven preceding rows of the topic whatever
    the gaps and always divides by seven; both it and momentum are NULL on
    the earliest dated day of the whole result.
    """
    counts = _topic_counts(topic_rows)
    first_day = counts.agg(F.min(DAY)).scalar()
    avg = trailing_average(counts, ["topic"], DAY, "article_count", 7)
    return with_trend_columns(counts, avg, "article_count", DAY, first_day).select(*_TREND_COLUMNS)


def topic_trends_calendar(topic_rows: DataFrame) -> DataFrame:
    """Topic trends whose average covers calendar days d-7..d-1, empty days counting 0."""
    counts = _topic_counts(topic_rows)
    first_day = counts.agg(F.min(DAY)).scalar()
    avg = calendar_average(counts, ["topic"], DAY, "article_count", 7)
    return with_trend_columns(counts, avg, "article_count", DAY, first_day, mask_null_day=True).select(*_TREND_COLUMNS)


_ENTITY_KEYS = (DAY, "entity_label", "entity_text")


def entity_trends(entity_rows: DataFrame) -> DataFrame:
    """Per day and entity, with the dashboard's unfiltered sentiment join.

    For a dated group of m mentions with s distinct sentiments the count is
    m x s and the sentiment is the greatest present (POSITIVE if any is);
    the undated group keeps m and a NULL sentiment.
    """
    by_sentiment = _with_day(entity_rows).groupBy(*_ENTITY_KEYS, "sentiment").agg(F.count(F.lit(1)).alias("n"))
    g = by_sentiment.groupBy(*_ENTITY_KEYS).agg(
        F.sum("n").alias("m"), F.count(F.lit(1)).alias("s"), F.max("sentiment").alias("top")
    )
    dated = F.col(DAY).isNotNull()
    return g.select(
        *_ENTITY_KEYS,
        F.when(dated, F.col("m") * F.col("s")).otherwise(F.col("m")).alias("mention_count"),
        F.when(dated, F.col("top")).alias("dominant_sentiment"),
    )


def entity_trends_true_counts(entity_rows: DataFrame) -> DataFrame:
    """Per day and entity: plain mention count and majority sentiment (ties to NEGATIVE)."""
    by_sentiment = _with_day(entity_rows).groupBy(*_ENTITY_KEYS, "sentiment").agg(F.count(F.lit(1)).alias("n"))
    g = by_sentiment.groupBy(*_ENTITY_KEYS).agg(
        F.sum("n").alias("mention_count"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("sentiment"))).alias("_best"),
    )
    return g.select(
        *_ENTITY_KEYS, "mention_count",
        F.when(F.col(DAY).isNotNull(), F.col("_best.sentiment")).alias("dominant_sentiment"),
    )


def source_profiles(articles: DataFrame, nlp: DataFrame) -> DataFrame:
    """Per day and source: article count, mean word count and dominant sentiment.

    Each articles row is paired with every row of its id, as a word-count
    self-join would; this is computed from per-id totals instead
    of materialising the pairs. With unique ids the figures are the plain
    row count and mean.
    """
    groups = (
        _with_day(articles)
        .groupBy("article_id", DAY, "source")
        .agg(F.count(F.lit(1)).alias("c"), F.sum(word_count("content")).alias("w"))
    )
    per_id = groups.groupBy("article_id").agg(F.sum("c").alias("k"), F.sum("w").alias("kw"))
    paired = groups.join(per_id, "article_id")
    profile = paired.groupBy(DAY, "source").agg(
        F.sum(F.col("c") * F.col("k")).alias("article_count"),
        F.sum(F.col("c") * F.col("kw")).alias("_words"),
    ).select(DAY, "source", "article_count", round2(F.col("_words") / F.col("article_count")).alias("avg_word_count"))

    sentiments = nlp.groupBy("article_id", "sentiment").agg(F.count(F.lit(1)).alias("e"))
    pairs = (
        groups.where(F.col(DAY).isNotNull()).select("article_id", DAY, "source", "c")
        .join(sentiments, "article_id")
        .groupBy(DAY, "source", "sentiment").agg(F.sum(F.col("c") * F.col("e")).alias("n"))
    )
    dominant = dominant_value(pairs, [DAY, "source"], "sentiment")
    return profile.join(dominant, [DAY, "source"], "left").select(
        DAY, "source", "article_count", "avg_word_count", "dominant_sentiment"
    )


def run_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored daily summary by one over the tables under ``root``."""
    m = shared_model(spark, root)
    return materialize(daily_summary(m.articles, m.topic_rows, m.entity_rows), "gold", "daily_summary")


def run_daily_summary_article_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Daily sentiment shares weighing each article once."""
    return daily_summary_article_weighted(model(spark, root).topic_rows)


def run_topic_trends(spark: SparkSession, root: str) -> DataFrame:
    """Topic momentum mart (trailing seven-row average)."""
    return materialize(topic_trends(shared_model(spark, root).topic_rows), "gold", "topic_trends")


def run_topic_trends_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Topic momentum over the seven calendar days before each day."""
    return topic_trends_calendar(shared_model(spark, root).topic_rows)


def run_entity_trends(spark: SparkSession, root: str) -> DataFrame:
    """Entity trend mart as the dashboard defines it (counts multiplied by the sentiments present)."""
    return materialize(entity_trends(model(spark, root).entity_rows), "gold", "entity_trends")


def run_entity_trends_true_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entity trends with plain counts and majority sentiment."""
    return entity_trends_true_counts(model(spark, root).entity_rows)


def run_source_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Source profile mart."""
    m = model(spark, root)
    return materialize(source_profiles(m.articles, m.tables.nlp_enrichment), "gold", "source_profiles")


# SQL statements (DuckDB dialect) stating what each mart returns. Rounding
# goes through DECIMAL so that it is half-up on the shortest decimal form,
# as Spark's ROUND is.

def _r2(x: str) -> str:
    return f"CAST(ROUND(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


_DAY_SQL = "CAST(published AT TIME ZONE 'UTC' AS DATE)"

DAILY_SUMMARY_SQL = f"""
WITH articles AS ({ARTICLES_SQL}),
topics AS ({TOPIC_ROWS_SQL}),
ents AS ({ENTITY_ROWS_SQL}),
base AS (
  SELECT {_DAY_SQL} AS published_date, count(DISTINCT article_id) AS total_articles,
         {_r2("100 * count_if(sentiment = 'POSITIVE') / count(*)")} AS pct_positive,
         {_r2("100 * count_if(sentiment = 'NEGATIVE') / count(*)")} AS pct_negative
  FROM topics GROUP BY 1
),
src AS (
  SELECT published_date, source FROM (
    SELECT published_date, source, row_number() OVER (PARTITION BY published_date ORDER BY n DESC, source) AS rn
    FROM (SELECT {_DAY_SQL} AS published_date, source, count(*) AS n FROM articles GROUP BY 1, 2))
  WHERE rn = 1
),
tt AS (
  SELECT published_date, topic FROM (
    SELECT published_date, topic, row_number() OVER (PARTITION BY published_date ORDER BY n DESC, topic) AS rn
    FROM (SELECT {_DAY_SQL} AS published_date, topic, count(*) AS n FROM topics GROUP BY 1, 2))
  WHERE rn = 1
),
te AS (
  SELECT published_date, entity_label, entity_text FROM (
    SELECT published_date, entity_label, entity_text,
           row_number() OVER (PARTITION BY published_date ORDER BY n DESC, entity_text, entity_label) AS rn
    FROM (SELECT {_DAY_SQL} AS published_date, entity_label, entity_text, count(*) AS n FROM ents GROUP BY 1, 2, 3))
  WHERE rn = 1
)
SELECT b.published_date, b.total_articles, b.pct_positive, b.pct_negative,
       src.source AS most_active_source, tt.topic AS top_topic,
       te.entity_label AS top_entity_label, te.entity_text AS top_entity_text
FROM base b
LEFT JOIN src ON b.published_date = src.published_date
LEFT JOIN tt ON b.published_date = tt.published_date
LEFT JOIN te ON b.published_date = te.published_date
"""

DAILY_SUMMARY_ARTICLE_WEIGHTED_SQL = f"""
WITH topics AS ({TOPIC_ROWS_SQL}),
p AS (SELECT DISTINCT {_DAY_SQL} AS published_date, article_id, sentiment FROM topics)
SELECT published_date, count(DISTINCT article_id) AS total_articles,
       {_r2("100 * count_if(sentiment = 'POSITIVE') / count(*)")} AS pct_positive,
       {_r2("100 * count_if(sentiment = 'NEGATIVE') / count(*)")} AS pct_negative
FROM p GROUP BY 1
"""

_TOPIC_COUNTS_SQL = f"""
WITH topics AS ({TOPIC_ROWS_SQL}),
bs AS (SELECT {_DAY_SQL} AS published_date, topic, sentiment, count(*) AS n FROM topics GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY published_date, topic ORDER BY n DESC, sentiment) AS rn,
         sum(n) OVER (PARTITION BY published_date, topic) AS article_count
  FROM bs
)
SELECT published_date, topic, CAST(article_count AS BIGINT) AS article_count,
       CASE WHEN published_date IS NOT NULL THEN sentiment END AS dominant_sentiment
FROM ranked WHERE rn = 1
"""

TOPIC_TRENDS_SQL = f"""
WITH c AS ({_TOPIC_COUNTS_SQL}),
w AS (
  SELECT *, sum(article_count) OVER (PARTITION BY topic ORDER BY published_date ASC NULLS FIRST
                                     ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 7.0 AS avg7
  FROM c
),
f AS (SELECT min(published_date) AS first_day FROM c)
SELECT published_date, topic, article_count,
       CASE WHEN published_date = f.first_day THEN NULL ELSE {_r2("avg7")} END AS prev_7d_avg_articles,
       CASE WHEN published_date = f.first_day OR avg7 IS NULL OR avg7 = 0 THEN NULL
            ELSE {_r2("(article_count - avg7) / avg7")} END AS momentum,
       dominant_sentiment
FROM w, f
"""

TOPIC_TRENDS_CALENDAR_SQL = f"""
WITH c AS ({_TOPIC_COUNTS_SQL}),
w AS (
  SELECT c1.*, coalesce((SELECT sum(c2.article_count) FROM c c2 WHERE c2.topic = c1.topic
                           AND c2.published_date BETWEEN c1.published_date - 7 AND c1.published_date - 1), 0) / 7.0 AS avg7
  FROM c c1
),
f AS (SELECT min(published_date) AS first_day FROM c)
SELECT published_date, topic, article_count,
       CASE WHEN published_date IS NULL OR published_date = f.first_day THEN NULL ELSE {_r2("avg7")} END AS prev_7d_avg_articles,
       CASE WHEN published_date IS NULL OR published_date = f.first_day OR avg7 = 0 THEN NULL
            ELSE {_r2("(article_count - avg7) / avg7")} END AS momentum,
       dominant_sentiment
FROM w, f
"""

ENTITY_TRENDS_SQL = f"""
WITH ents AS ({ENTITY_ROWS_SQL}),
g AS (SELECT {_DAY_SQL} AS published_date, entity_label, entity_text, count(*) AS m,
             count(DISTINCT sentiment) AS s, max(sentiment) AS top
      FROM ents GROUP BY 1, 2, 3)
SELECT published_date, entity_label, entity_text,
       CAST(CASE WHEN published_date IS NULL THEN m ELSE m * s END AS BIGINT) AS mention_count,
       CASE WHEN published_date IS NOT NULL THEN top END AS dominant_sentiment
FROM g
"""

ENTITY_TRENDS_TRUE_COUNTS_SQL = f"""
WITH ents AS ({ENTITY_ROWS_SQL}),
bs AS (SELECT {_DAY_SQL} AS published_date, entity_label, entity_text, sentiment, count(*) AS n FROM ents GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY published_date, entity_label, entity_text ORDER BY n DESC, sentiment) AS rn,
             sum(n) OVER (PARTITION BY published_date, entity_label, entity_text) AS total FROM bs)
SELECT published_date, entity_label, entity_text, CAST(total AS BIGINT) AS mention_count,
       CASE WHEN published_date IS NOT NULL THEN sentiment END AS dominant_sentiment
FROM r WHERE rn = 1
"""

SOURCE_PROFILES_SQL = f"""
WITH articles AS ({ARTICLES_SQL}),
wc AS (SELECT article_id, length(content) - length(replace(content, ' ', '')) + 1 AS words FROM articles),
p AS (
  SELECT {_DAY_SQL} AS published_date, a.source, count(*) AS article_count,
         {_r2("sum(wc.words) / count(*)")} AS avg_word_count
  FROM articles a JOIN wc ON a.article_id = wc.article_id GROUP BY 1, 2
),
s AS (
  SELECT published_date, source, sentiment FROM (
    SELECT *, row_number() OVER (PARTITION BY published_date, source ORDER BY n DESC, sentiment) AS rn FROM (
      SELECT {_DAY_SQL} AS published_date, a.source, n.sentiment, count(*) AS n
      FROM articles a JOIN nlp_enrichment n ON a.article_id = n.article_id GROUP BY 1, 2, 3))
  WHERE rn = 1
)
SELECT p.published_date, p.source, CAST(p.article_count AS BIGINT) AS article_count, p.avg_word_count,
       s.sentiment AS dominant_sentiment
FROM p LEFT JOIN s ON p.published_date = s.published_date AND p.source = s.source
"""
