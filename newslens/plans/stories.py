"""Story threads: the articles of all sources that report the same event.

Each article is described by the terms that set it apart in its days: words and
names that several articles use just then and hardly any at other times.
Articles that share enough of these terms tell the same story, and a story goes
on as long as a new article joins one of the last days. Articles meet through
equal sets of terms, so no step compares them in pairs, however many tell a story.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.columns import day_bucket
from newslens.operators.graph import connected_components, staged
from newslens.plans.articles import model
from newslens.plans.terms import distinct_terms

#: Articles up to this many days apart can join; those twice as far apart never do directly.
WINDOW_DAYS = 3
#: An article's terms, and how many of them two articles must share.
PROFILE_TERMS = 8
SHARED_TERMS = 5
#: Of all articles that ever use a term, this share must do so in the window; other terms are ordinary words.
CONCENTRATED = 0.2
SHORTEST_TERM = 3


def article_terms(articles: DataFrame, nlp: DataFrame) -> DataFrame:
    """(article_id, term, window) for dated articles: each distinct word of title and text and each recognised name.

    Windows overlap by half, and every article is in two of them.
    """
    dated = articles.where(F.col("published").isNotNull())
    window = F.floor(F.unix_date(day_bucket("published")) / WINDOW_DAYS)
    words = dated.select("article_id", window.alias("w"), F.explode(distinct_terms(F.concat_ws(" ", "title", "content"))).alias("term"))
    named = nlp.select("article_id", F.explode("entities.text").alias("term")).select("article_id", F.lower(F.trim("term")).alias("term"))
    names = dated.select("article_id", window.alias("w")).join(named.where(F.contains("term", F.lit(" "))).distinct(), "article_id")
    return words.unionByName(names).where(F.length("term") >= SHORTEST_TERM).withColumn(
        "window", F.explode(F.array("w", F.col("w") + 1))).drop("w")


def article_profiles(terms: DataFrame) -> DataFrame:
    """(article_id, window, profile): the ``PROFILE_TERMS`` terms that best set an article apart in the window.

    A term weighs more the rarer it is in the window, the more of its articles
    lie there, and the less it hangs on a single other article.
    """
    here = terms.groupBy("window", "term").agg(F.count("*").alias("n"))
    ever = here.groupBy("term").agg(F.sum("n").alias("n_ever"))
    size = terms.select("window", "article_id").distinct().groupBy("window").agg(F.count("*").alias("n_articles"))
    weight = F.pow(F.col("n") / F.col("n_ever"), 2) * F.log(1 + F.col("n_articles") / F.col("n")) * (1 - 1 / F.col("n"))
    weights = here.where("n > 1").join(ever, "term").where(F.col("n") >= CONCENTRATED * F.col("n_ever")).join(size, "window").select("window", "term", F.round(weight, 9).alias("weight"))
    best = F.slice(F.sort_array(F.collect_list(F.struct("weight", "term")), asc=False), 1, PROFILE_TERMS)
    return terms.join(weights, ["window", "term"]).groupBy("article_id", "window").agg(best.alias("best")).select(
        "article_id", "window", F.sort_array("best.term").alias("profile"))


def story_links(profiles: DataFrame, articles: DataFrame) -> DataFrame:
    """(a, b) links between articles that share ``SHARED_TERMS`` terms of their profiles, or the whole text, in a window.

    Every set of so many terms is a key; all articles of a key are linked to its smallest id.
    """
    sets = F.array(*(F.array(*map(F.lit, c)) for c in combinations(range(PROFILE_TERMS), SHARED_TERMS)))
    whole = F.filter(sets, lambda c: c[SHARED_TERMS - 1] < F.size("profile"))
    shared = profiles.select("article_id", F.explode(F.transform(
        whole, lambda c: F.xxhash64("window", *(F.get("profile", c[k]) for k in range(SHARED_TERMS))))).alias("key"))
    window = F.floor(F.unix_date(day_bucket("published")) / WINDOW_DAYS)
    copied = articles.where(F.col("published").isNotNull()).select(
        "article_id", F.explode(F.array(window, window + 1)).alias("window"), F.md5("content").alias("text")).select(
        "article_id", F.xxhash64("window", "text").alias("key"))
    keys = shared.unionByName(copied)
    first = keys.groupBy("key").agg(F.min("article_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return keys.join(first, "key").where("article_id != b").select(F.col("article_id").alias("a"), "b").distinct()


def story_threads(articles: DataFrame, nlp: DataFrame) -> DataFrame:
    """One row for each dated article (one per id) with the story it belongs to.

    thread_id is the article_id of the story's first article. A story that one
    article tells has one row. Undated articles belong to no story and are left out.
    """
    terms = staged(article_terms(articles, nlp), "story-terms")
    linked = connected_components(story_links(staged(article_profiles(terms), "story-profiles"), articles))
    told = articles.where(F.col("published").isNotNull()).select("article_id", "source", "published", "title").join(
        linked.withColumnRenamed("id", "article_id"), "article_id", "left").withColumn("component", F.coalesce("component", "article_id"))
    threads = told.groupBy("component").agg(
        F.min(F.struct("published", "article_id")).alias("first"), F.max("published").alias("last_published"),
        F.count("*").alias("thread_articles"), F.count_distinct("source").alias("thread_sources"))
    return told.join(threads, "component").select(
        F.col("first.article_id").alias("thread_id"), "article_id", "source", "published", "title", "thread_articles", "thread_sources",
        F.col("first.published").alias("first_published"), "last_published")


def run_story_threads(spark: SparkSession, root: str) -> DataFrame:
    """Stories of all dated articles under ``root``."""
    m = model(spark, root)
    return story_threads(staged(m.articles_unique, "articles"), m.tables.nlp_enrichment)
