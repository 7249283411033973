"""Trends of all words in the article texts, to spot subjects that no taxonomy names yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.columns import day_bucket
from newslens.operators.graph import staged
from newslens.operators.ranking import calendar_average
from newslens.plans.articles import ARTICLES_UNIQUE_SQL, model

DAY = "published_date"
WORD = r"[\p{L}\p{N}]+"


def all_terms(text: Column) -> Column:
    """ARRAY<STRING>: the lower-cased runs of letters and digits in ``text``, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def distinct_terms(text: Column) -> Column:
    """ARRAY<STRING>: the terms of ``text``, each once."""
    return F.array_distinct(all_terms(text))


def term_counts(articles: DataFrame) -> DataFrame:
    """(published_date, term, article_count) over dated articles, one row per id.

    An article counts once for each of its words, which are made distinct inside its row. Counts are then
    combined in every task, so that a word of most articles is no burden to any.
    """
    return articles.select(day_bucket("published").alias(DAY), F.explode(distinct_terms(F.col("content"))).alias("term")).where(
        F.col(DAY).isNotNull()).groupBy(DAY, "term").agg(F.count("*").alias("article_count"))


def term_trends(counts: DataFrame) -> DataFrame:
    """``counts`` with the average of the seven calendar days before and the momentum against it.

    A term without articles in these days has average 0 and no momentum; the
    first day of all has neither. A term has at most one row a day, so no
    window partition outgrows the number of days.
    """
    average = calendar_average(counts, ["term"], DAY, "article_count", 7)
    later = F.col(DAY) > counts.agg(F.min(DAY)).scalar()
    return counts.withColumn("average", average).select(
        DAY, "term", "article_count", F.when(later, F.col("average")).alias("prev_7d_avg_articles"),
        F.when(later, F.try_divide(F.col("article_count") - F.col("average"), F.col("average"))).alias("momentum"))


def run_term_trends(spark: SparkSession, root: str) -> DataFrame:
    """Trend of every word in the articles under ``root``."""
    return term_trends(staged(term_counts(model(spark, root).articles_unique), "term-counts"))


# SQL statement (DuckDB dialect) stating what the query above returns.
TERM_TRENDS_SQL = f"""
WITH counts AS (
  SELECT published_date, term, count(DISTINCT article_id) AS article_count
  FROM (SELECT article_id, CAST(published AT TIME ZONE 'UTC' AS DATE) AS published_date,
               unnest(regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}]+')) AS term
        FROM ({ARTICLES_UNIQUE_SQL}) WHERE published IS NOT NULL)
  GROUP BY ALL
), averages AS (
  SELECT c.published_date, c.term, c.article_count, coalesce(sum(p.article_count), 0) / 7.0 AS average
  FROM counts c LEFT JOIN counts p ON p.term = c.term AND p.published_date BETWEEN c.published_date - 7 AND c.published_date - 1
  GROUP BY ALL
)
SELECT published_date, term, article_count,
       CASE WHEN published_date > (SELECT min(published_date) FROM counts) THEN CAST(average AS DOUBLE) END AS prev_7d_avg_articles,
       CASE WHEN published_date > (SELECT min(published_date) FROM counts) AND average > 0
            THEN (article_count - CAST(average AS DOUBLE)) / CAST(average AS DOUBLE) END AS momentum
FROM averages
"""
