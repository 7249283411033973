"""The derived tables under their own names in the catalog, and what is read from them.

    silver.articles
    intermediate.int_articles_topics, intermediate.int_articles_entities
    gold.daily_summary, gold.topic_trends, gold.entity_trends, gold.source_profiles

Each is replaced in full, in one step, and built from the stored tables before it.
Dashboards read the gold tables alone, so what has landed since doesn't show until they are stored again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.columns import day_bucket
from newslens.operators.lookups import load_taxonomy
from newslens.operators.topics import classify_topics
from newslens.plans import marts, serving
from newslens.plans.articles import ARTICLES_SQL, ENTITY_ROWS_SQL, TOPIC_ROWS_SQL, article_entities, article_topics, build_articles, build_articles_unique
from newslens.sources.tables import NewsTables
from newslens.sources.warehouse import materialize

TABLES = (
    ("silver", "articles"), ("intermediate", "int_articles_topics"), ("intermediate", "int_articles_entities"),
    ("gold", "daily_summary"), ("gold", "topic_trends"), ("gold", "entity_trends"), ("gold", "source_profiles"),
)


def store_tables(feed: DataFrame, content: DataFrame, nlp: DataFrame, root: str | None = None) -> dict[str, DataFrame]:
    """Build and store the seven tables; returns them by name, as read back."""
    articles = materialize(build_articles(feed, content), "silver", "articles", root)
    topics = materialize(article_topics(articles, nlp), "intermediate", "int_articles_topics", root)
    entities = materialize(article_entities(articles, nlp), "intermediate", "int_articles_entities", root)
    gold = {
        "daily_summary": marts.daily_summary(articles, topics, entities), "topic_trends": marts.topic_trends(topics),
        "entity_trends": marts.entity_trends(entities), "source_profiles": marts.source_profiles(articles, nlp),
    }
    return {"articles": articles, "int_articles_topics": topics, "int_articles_entities": entities} | {
        name: materialize(mart, "gold", name, root, marts.DAY) for name, mart in gold.items()}


def landed_before(tables: NewsTables, cut) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feed, content and enrichment rows that were there before ``cut``."""
    cut = F.lit(cut).cast("timestamp")
    return (tables.feed_entries.where(F.col("ingested_at") < cut), tables.article_content.where(F.col("ingested_at") < cut),
            tables.nlp_enrichment.where(F.col("processed_at") < cut))


def last_run(tables: NewsTables):
    """Time of the latest feed run, after which nothing but that run is new."""
    return tables.feed_entries.agg(F.max("ingested_at").alias("at")).first().at


def stored_counts(spark: SparkSession) -> DataFrame:
    """(layer, table_name, stored_rows) of each stored table, by a plain read of its name."""
    return reduce(DataFrame.unionByName, [
        spark.table(f"{layer}.{name}").agg(F.count("*").alias("stored_rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "stored_rows")
        for layer, name in TABLES])


def reclassify_log(log: DataFrame, articles_unique: DataFrame, taxonomy) -> DataFrame:
    """``log`` with the topics that ``taxonomy`` gives each row's article now.

    Rows without an article keep theirs. All other columns pass as they are: nothing else is scored again.
    """
    now = classify_topics(articles_unique, taxonomy).withColumnRenamed("topics", "_now")
    columns = [F.coalesce("_now", "topics").alias("topics") if c == "topics" else F.col(c) for c in log.columns]
    return log.join(now, "article_id", "left").select(*columns)


# -- runners -------------------------------------------------------------------

def run_rebuild_stored_tables(spark: SparkSession, root: str, cut=None) -> DataFrame:
    """Store the tables as of ``cut`` (default: the latest feed run), then over everything that has landed; rows of each at the end."""
    t = NewsTables(spark, root)
    store_tables(*landed_before(t, last_run(t) if cut is None else cut))
    store_tables(t.feed_entries, t.article_content, t.nlp_enrichment)
    return stored_counts(spark)


def run_dashboard_from_stored_marts(spark: SparkSession, root: str, start=None, end=None, cut=None) -> DataFrame:
    """The dashboard's rows from start to end (default: the 30 days up to the latest feed run) as of the refresh at ``cut`` (default: that run)."""
    t = NewsTables(spark, root)
    store_tables(*landed_before(t, last_run(t) if cut is None else cut))
    end = t.feed_entries.agg(F.max(day_bucket("ingested_at")).alias("d")).first().d if end is None else end
    start = F.date_sub(F.lit(end), serving.DEFAULT_RANGE_DAYS) if start is None else start
    return serving.dashboard_rows(
        *(spark.table(f"gold.{name}") for name in ("daily_summary", "topic_trends", "entity_trends", "source_profiles")), start, end)


def run_reclassify_enrichment_log(spark: SparkSession, root: str) -> DataFrame:
    """Store the enrichment log anew, with topics by the present taxonomy."""
    t = NewsTables(spark, root)
    articles = build_articles_unique(t.feed_entries, t.article_content)
    return materialize(reclassify_log(t.nlp_enrichment, articles, load_taxonomy(t.topic_keywords)), "silver", "nlp_articles")


# SQL statements (DuckDB dialect) stating what the queries above return with their default parameters.

STORED_COUNTS_SQL = f"""
SELECT 'silver' AS layer, 'articles' AS table_name, count(*) AS stored_rows FROM ({ARTICLES_SQL})
UNION ALL SELECT 'intermediate', 'int_articles_topics', count(*) FROM ({TOPIC_ROWS_SQL})
UNION ALL SELECT 'intermediate', 'int_articles_entities', count(*) FROM ({ENTITY_ROWS_SQL})
UNION ALL SELECT 'gold', 'daily_summary', count(*) FROM ({marts.DAILY_SUMMARY_SQL})
UNION ALL SELECT 'gold', 'topic_trends', count(*) FROM ({marts.TOPIC_TRENDS_SQL})
UNION ALL SELECT 'gold', 'entity_trends', count(*) FROM ({marts.ENTITY_TRENDS_SQL})
UNION ALL SELECT 'gold', 'source_profiles', count(*) FROM ({marts.SOURCE_PROFILES_SQL})
"""
