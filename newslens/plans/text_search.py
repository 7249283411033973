"""Full-text search: the articles whose whole text fits each saved search best."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions.columns import day_bucket
from newslens.operators.graph import staged
from newslens.plans.articles import ARTICLES_UNIQUE_SQL, model
from newslens.plans.serving import ANY_SOURCE
from newslens.plans.terms import all_terms, distinct_terms
from newslens.sources.tables import NewsTables

TOP_ARTICLES = 10


def search_texts(articles: DataFrame, searches: DataFrame, k: int = TOP_ARTICLES) -> DataFrame:
    """(search_id, position, article_id, score): the ``k`` best articles of each search by BM25.

    ``articles`` has one row per id. A search admits articles of its source and
    days. How rare a term is counts over all articles, admitted or not. Only
    terms that somebody searches for are counted. The searches go to the
    articles, which lie together by day: a score is summed up where its article
    is, and only the best of each task leave it.
    """
    texts = staged(articles.select(
        "article_id", "source", day_bucket("published").alias("day"), all_terms(F.col("content")).alias("terms")), "article-terms")
    size = texts.agg(F.count("*").alias("articles"), F.avg(F.size("terms")).alias("length")).first()
    asked = searches.select("search_id", "start_day", "end_day", F.coalesce("source", F.lit(ANY_SOURCE)).alias("want_source"),
                            F.explode(distinct_terms(F.col("phrase"))).alias("term"))
    held = staged(
        texts.select("article_id", "source", "day", F.size("terms").alias("length"), F.explode("terms").alias("term"))
        .join(asked.select("term").distinct(), "term", "left_semi")
        .groupBy("article_id", "source", "day", "length", "term").agg(F.count("*").alias("f")), "searched-terms")
    rarity = held.groupBy("term").agg(F.count("*").alias("n")).select(
        "term", F.log(1 + (size.articles - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    # Written, so that Spark knows how small it is and doesn't shuffle the articles to meet it.
    weighed = staged(asked.join(rarity, "term"), "weighed-terms")
    part = F.col("weight") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(size.length))
    scores = (
        held.where("day is not null").repartitionByRange("day", "article_id").join(weighed, "term")
        .where(F.col("day").between(F.col("start_day"), F.col("end_day")) & F.col("want_source").isin(F.lit(ANY_SOURCE), F.col("source")))
        .groupBy("search_id", "day", "article_id").agg(F.sum(part).alias("score"))
    )
    # Sums of the same parts can differ in their last digits.
    best = Window.partitionBy("search_id").orderBy(F.round("score", 9).desc(), "article_id")
    return scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "search_id", "position", "article_id", "score")


def run_search_texts(spark: SparkSession, root: str, k: int = TOP_ARTICLES) -> DataFrame:
    """The best articles under ``root`` for every saved search."""
    return search_texts(model(spark, root).articles_unique, NewsTables(spark, root).saved_searches, k)


# SQL statement (DuckDB dialect) stating what the query above returns with its default parameter.
SEARCH_TEXTS_SQL = f"""
WITH texts AS (
  SELECT article_id, source, CAST(published AT TIME ZONE 'UTC' AS DATE) AS day,
         regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}]+') AS terms
  FROM ({ARTICLES_UNIQUE_SQL})
), held AS (
  SELECT article_id, source, day, length, term, count(*) AS f
  FROM (SELECT article_id, source, day, len(terms) AS length, unnest(terms) AS term FROM texts) GROUP BY ALL
), rarity AS (
  SELECT term, count(*) AS n FROM held GROUP BY term
), asked AS (
  SELECT DISTINCT search_id, source AS want, start_day, end_day, unnest(regexp_extract_all(lower(phrase), '[\\p{{L}}\\p{{N}}]+')) AS term
  FROM saved_searches
), scores AS (
  SELECT search_id, article_id, sum(ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5)) * 2.2 * f
                                    / (f + 0.3 + 0.9 * length / (SELECT avg(len(terms)) FROM texts))) AS score
  FROM asked JOIN held USING (term) JOIN rarity USING (term)
  WHERE (want IS NULL OR want = '{ANY_SOURCE}' OR want = source) AND day BETWEEN start_day AND end_day
  GROUP BY ALL
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, article_id) AS position, article_id, score
FROM scores QUALIFY position <= {TOP_ARTICLES}
"""
