"""The rule set over every built table, and the individual check reports.

Rules follow the data model: required columns, unique keys, accepted
topics (the taxonomy plus ``Other``), sentiments and labels, the content to
feed relationship and the numeric ranges of the marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.quality import (
    RowRule,
    between,
    count_row_rules,
    duplicate_keys,
    expression,
    non_negative,
    not_null,
    orphans,
    rejected_values,
)
from newslens.plans import marts
from newslens.plans.articles import (
    ARTICLES_SQL,
    ENTITY_ROWS_SQL,
    TOPIC_ROWS_SQL,
    ArticleModel,
    article_entities,
    article_topics,
    model,
)
from newslens.sources.tables import NewsTables

SENTIMENTS = ("POSITIVE", "NEGATIVE")
LABELS = ("ORG", "PERSON", "PRODUCT")
OTHER = "Other"
PCT_SUM_TOLERANCE = 0.011


class BuiltTables:
    """Every table the refresh builds: those given, such as stored ``gold`` marts by name, and the others built from the inputs."""

    def __init__(self, tables: NewsTables, articles: DataFrame | None = None, feed: DataFrame | None = None,
                 content: DataFrame | None = None, nlp: DataFrame | None = None,
                 topic_rows: DataFrame | None = None, entity_rows: DataFrame | None = None,
                 gold: dict[str, DataFrame] | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.feed = tables.feed_entries if feed is None else feed
        self.content = tables.article_content if content is None else content
        self.nlp = tables.nlp_enrichment if nlp is None else nlp
        self.articles = articles if articles is not None else ArticleModel(tables).articles
        self.topic_rows = article_topics(self.articles, self.nlp) if topic_rows is None else topic_rows
        self.entity_rows = article_entities(self.articles, self.nlp) if entity_rows is None else entity_rows
        gold = gold or {
            "daily_summary": marts.daily_summary(self.articles, self.topic_rows, self.entity_rows),
            "topic_trends": marts.topic_trends(self.topic_rows),
            "entity_trends": marts.entity_trends(self.entity_rows),
            "source_profiles": marts.source_profiles(self.articles, self.nlp),
        }
        self.daily_summary, self.topic_trends = gold["daily_summary"], gold["topic_trends"]
        self.entity_trends, self.source_profiles = gold["entity_trends"], gold["source_profiles"]

    def accepted_topics(self) -> DataFrame:
        t = self.tables.topic_keywords.select(F.col("topic").alias("value"))
        return t.unionByName(t.sparkSession.range(1).select(F.lit(OTHER).alias("value"))).distinct()


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


REQUIRED = {
    "feed_entries": ("article_id",),
    "article_content": ("article_id",),
    "articles": ("article_id", "title", "link", "source", "feed_ingestion", "content", "content_ingestion"),
    "nlp_enrichment": ("article_id", "sentiment", "sentiment_score", "topics", "entities", "processed_at"),
}


def required_fields(b: BuiltTables) -> DataFrame:
    """NULL counts of every required column: 15 rows, always all of them."""
    frames = {"feed_entries": b.feed, "article_content": b.content, "articles": b.articles, "nlp_enrichment": b.nlp}
    out = [count_row_rules(frames[t], [not_null(t, c) for c in cols]) for t, cols in REQUIRED.items()]
    return _union(out).select("table_name", "column_name", "failures")


def unique_keys(b: BuiltTables) -> DataFrame:
    """Key values occurring more than once in tables whose key must be unique."""
    return _union([
        duplicate_keys(b.articles, "articles", ["article_id"]),
        duplicate_keys(b.nlp, "nlp_enrichment", ["article_id"]),
        duplicate_keys(b.daily_summary, "daily_summary", ["published_date"]),
        duplicate_keys(b.topic_trends, "topic_trends", ["published_date", "topic"]),
        duplicate_keys(b.entity_trends, "entity_trends", ["published_date", "entity_label", "entity_text"]),
    ])


def accepted_values(b: BuiltTables) -> DataFrame:
    """Values outside the accepted topic, sentiment and label sets."""
    topics = b.accepted_topics()
    return _union([
        rejected_values(b.topic_rows, "article_topics", "topic", topics),
        rejected_values(b.topic_rows, "article_topics", "sentiment", SENTIMENTS),
        rejected_values(b.entity_rows, "article_entities", "entity_label", LABELS),
        rejected_values(b.entity_rows, "article_entities", "sentiment", SENTIMENTS),
        rejected_values(b.daily_summary, "daily_summary", "top_topic", topics),
        rejected_values(b.daily_summary, "daily_summary", "top_entity_label", LABELS),
        rejected_values(b.topic_trends, "topic_trends", "topic", topics),
        rejected_values(b.topic_trends, "topic_trends", "dominant_sentiment", SENTIMENTS),
        rejected_values(b.entity_trends, "entity_trends", "entity_label", LABELS),
        rejected_values(b.entity_trends, "entity_trends", "dominant_sentiment", SENTIMENTS),
    ])


def content_orphans(feed: DataFrame, content: DataFrame) -> DataFrame:
    """Content ids that never appear in the feed, with their content row counts."""
    return orphans(content, "article_id", feed, count_name="content_rows")


def enrichment_orphans(articles: DataFrame, nlp: DataFrame) -> DataFrame:
    """Enrichment ids without an article; they silently drop out of every mart."""
    return orphans(nlp, "article_id", articles, count_name="enrichment_rows")


def _pct_sum_holds():
    return F.abs(F.col("pct_positive") + F.col("pct_negative") - F.lit(100)) <= F.lit(PCT_SUM_TOLERANCE)


def mart_ranges(b: BuiltTables) -> DataFrame:
    """Failures of the eight numeric range rules (three non-negative, four 0-100, one sum)."""
    return _union([
        count_row_rules(b.daily_summary, [
            non_negative("daily_summary", "total_articles"),
            between("daily_summary", "pct_positive"),
            between("daily_summary", "pct_negative"),
            expression("daily_summary", "pct_sum", "pct_positive+pct_negative", _pct_sum_holds()),
        ]),
        count_row_rules(b.topic_trends, [non_negative("topic_trends", "article_count")]),
        count_row_rules(b.entity_trends, [non_negative("entity_trends", "mention_count")]),
        count_row_rules(b.topic_rows, [between("article_topics", "sentiment_score")]),
        count_row_rules(b.entity_rows, [between("article_entities", "sentiment_score")]),
    ])


# Row rules of the full rule set, per built table.
def _nn(table: str, columns: list[str]) -> list[RowRule]:
    return [not_null(table, c) for c in columns]


def _row_rules(b: BuiltTables) -> list[tuple[DataFrame, list[RowRule]]]:
    nn = _nn  # short name keeps the rule table readable
    return [
        (b.feed, nn("feed_entries", ["article_id"])),
        (b.content, nn("article_content", ["article_id"])),
        (b.articles, nn("articles", list(REQUIRED["articles"]))),
        (b.nlp, nn("nlp_enrichment", list(REQUIRED["nlp_enrichment"]))),
        (b.topic_rows, nn("article_topics", ["article_id", "title", "link", "source", "topic", "sentiment", "sentiment_score"])
         + [between("article_topics", "sentiment_score")]),
        (b.entity_rows, nn("article_entities", ["article_id", "title", "link", "source", "entity_label", "sentiment", "sentiment_score"])
         + [between("article_entities", "sentiment_score")]),
        (b.daily_summary, nn("daily_summary", ["published_date", "total_articles", "pct_positive", "pct_negative",
                                               "most_active_source", "top_topic", "top_entity_label", "top_entity_text"])
         + [non_negative("daily_summary", "total_articles"), between("daily_summary", "pct_positive"),
            between("daily_summary", "pct_negative"),
            expression("daily_summary", "pct_sum", "pct_positive+pct_negative", _pct_sum_holds())]),
        (b.topic_trends, nn("topic_trends", ["published_date", "topic", "article_count", "dominant_sentiment"])
         + [non_negative("topic_trends", "article_count")]),
        (b.entity_trends, nn("entity_trends", ["published_date", "entity_label", "entity_text", "mention_count", "dominant_sentiment"])
         + [non_negative("entity_trends", "mention_count")]),
    ]


def data_check_report(b: BuiltTables) -> DataFrame:
    """Every rule with its failure count: (table_name, rule, column_name, failures)."""
    rows = [count_row_rules(df, rules) for df, rules in _row_rules(b)]
    uniq = unique_keys(b).groupBy("table_name").agg(F.sum("occurrences").alias("failures"))
    uniq_rules = b.spark.createDataFrame(
        [("articles", "article_id"), ("nlp_enrichment", "article_id"), ("daily_summary", "published_date"),
         ("topic_trends", "published_date,topic"), ("entity_trends", "published_date,entity_label,entity_text")],
        "table_name string, column_name string",
    )
    uniq_report = uniq_rules.join(uniq, "table_name", "left").select(
        "table_name", F.lit("unique").alias("rule"), "column_name",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    )
    acc = accepted_values(b).groupBy("table_name", "column_name").agg(F.sum("occurrences").alias("failures"))
    acc_rules = b.spark.createDataFrame(
        [("article_topics", "topic"), ("article_topics", "sentiment"), ("article_entities", "entity_label"),
         ("article_entities", "sentiment"), ("daily_summary", "top_topic"), ("daily_summary", "top_entity_label"),
         ("topic_trends", "topic"), ("topic_trends", "dominant_sentiment"), ("entity_trends", "entity_label"),
         ("entity_trends", "dominant_sentiment")],
        "table_name string, column_name string",
    )
    acc_report = acc_rules.join(acc, ["table_name", "column_name"], "left").select(
        "table_name", F.lit("accepted_values").alias("rule"), "column_name",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    )
    rel = content_orphans(b.feed, b.content).agg(F.coalesce(F.sum("content_rows"), F.lit(0)).alias("failures")).select(
        F.lit("article_content").alias("table_name"), F.lit("relationship").alias("rule"),
        F.lit("article_id").alias("column_name"), F.col("failures").cast("bigint"),
    )
    return _union([*rows, uniq_report, acc_report, rel])


def _built(spark: SparkSession, root: str) -> BuiltTables:
    m = model(spark, root).staged(with_text=True)
    return BuiltTables(m.tables, articles=m.articles, topic_rows=m.topic_rows, entity_rows=m.entity_rows)


def run_check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every required column."""
    return required_fields(_built(spark, root))


def run_check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values of the tables with unique keys."""
    return unique_keys(_built(spark, root))


def run_check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Topic, sentiment and label values outside their accepted sets."""
    return accepted_values(_built(spark, root))


def run_check_content_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Content rows whose id never appears in the feed."""
    t = NewsTables(spark, root)
    return content_orphans(t.feed_entries, t.article_content)


def run_check_enrichment_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment rows whose id has no article."""
    m = model(spark, root)
    return enrichment_orphans(m.articles, m.tables.nlp_enrichment)


def run_check_mart_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Failures of the numeric range rules of the marts."""
    return mart_ranges(_built(spark, root))


def run_data_checks(spark: SparkSession, root: str) -> DataFrame:
    """The whole rule set over every built table, one row per rule."""
    return data_check_report(_built(spark, root))


# SQL statements (DuckDB dialect) for the check reports.

CHECK_REQUIRED_FIELDS_SQL = f"""
WITH articles AS ({ARTICLES_SQL})
SELECT 'feed_entries' AS table_name, 'article_id' AS column_name, count_if(article_id IS NULL) AS failures FROM feed_entries
UNION ALL SELECT 'article_content', 'article_id', count_if(article_id IS NULL) FROM article_content
""" + "".join(
    f"UNION ALL SELECT 'articles', '{c}', count_if({c} IS NULL) FROM articles\n" for c in REQUIRED["articles"]
) + "".join(
    f"UNION ALL SELECT 'nlp_enrichment', '{c}', count_if({c} IS NULL) FROM nlp_enrichment\n" for c in REQUIRED["nlp_enrichment"]
)

_BUILT_CTES = f"""
articles AS ({ARTICLES_SQL}),
topics AS ({TOPIC_ROWS_SQL}),
ents AS ({ENTITY_ROWS_SQL}),
ds AS ({marts.DAILY_SUMMARY_SQL}),
tt AS ({marts.TOPIC_TRENDS_SQL}),
et AS ({marts.ENTITY_TRENDS_SQL})
"""

CHECK_UNIQUE_KEYS_SQL = f"""
WITH {_BUILT_CTES}
SELECT 'articles' AS table_name, [article_id] AS key_values, count(*) AS occurrences
  FROM articles WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
UNION ALL SELECT 'nlp_enrichment', [article_id], count(*)
  FROM nlp_enrichment WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
UNION ALL SELECT 'daily_summary', [CAST(published_date AS VARCHAR)], count(*)
  FROM ds WHERE published_date IS NOT NULL GROUP BY published_date HAVING count(*) > 1
UNION ALL SELECT 'topic_trends', [CAST(published_date AS VARCHAR), topic], count(*)
  FROM tt GROUP BY published_date, topic HAVING count(*) > 1
UNION ALL SELECT 'entity_trends', [CAST(published_date AS VARCHAR), entity_label, entity_text], count(*)
  FROM et GROUP BY published_date, entity_label, entity_text HAVING count(*) > 1
"""

_ACCEPTED_TOPICS = "(SELECT topic FROM topic_keywords UNION SELECT 'Other')"

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {_BUILT_CTES}
SELECT 'article_topics' AS table_name, 'topic' AS column_name, topic AS value, count(*) AS occurrences
  FROM topics WHERE topic IS NOT NULL AND topic NOT IN {_ACCEPTED_TOPICS} GROUP BY topic
UNION ALL SELECT 'article_topics', 'sentiment', sentiment, count(*) FROM topics
  WHERE sentiment NOT IN ('POSITIVE', 'NEGATIVE') GROUP BY sentiment
UNION ALL SELECT 'article_entities', 'entity_label', entity_label, count(*) FROM ents
  WHERE entity_label NOT IN ('ORG', 'PERSON', 'PRODUCT') GROUP BY entity_label
UNION ALL SELECT 'article_entities', 'sentiment', sentiment, count(*) FROM ents
  WHERE sentiment NOT IN ('POSITIVE', 'NEGATIVE') GROUP BY sentiment
UNION ALL SELECT 'daily_summary', 'top_topic', top_topic, count(*) FROM ds
  WHERE top_topic NOT IN {_ACCEPTED_TOPICS} GROUP BY top_topic
UNION ALL SELECT 'daily_summary', 'top_entity_label', top_entity_label, count(*) FROM ds
  WHERE top_entity_label NOT IN ('ORG', 'PERSON', 'PRODUCT') GROUP BY top_entity_label
UNION ALL SELECT 'topic_trends', 'topic', topic, count(*) FROM tt
  WHERE topic NOT IN {_ACCEPTED_TOPICS} GROUP BY topic
UNION ALL SELECT 'topic_trends', 'dominant_sentiment', dominant_sentiment, count(*) FROM tt
  WHERE dominant_sentiment NOT IN ('POSITIVE', 'NEGATIVE') GROUP BY dominant_sentiment
UNION ALL SELECT 'entity_trends', 'entity_label', entity_label, count(*) FROM et
  WHERE entity_label NOT IN ('ORG', 'PERSON', 'PRODUCT') GROUP BY entity_label
UNION ALL SELECT 'entity_trends', 'dominant_sentiment', dominant_sentiment, count(*) FROM et
  WHERE dominant_sentiment NOT IN ('POSITIVE', 'NEGATIVE') GROUP BY dominant_sentiment
"""

CHECK_CONTENT_ORPHANS_SQL = """
SELECT article_id, count(*) AS content_rows FROM article_content c
WHERE article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feed_entries f WHERE f.article_id = c.article_id)
GROUP BY article_id
"""

CHECK_ENRICHMENT_ORPHANS_SQL = f"""
WITH articles AS ({ARTICLES_SQL})
SELECT article_id, count(*) AS enrichment_rows FROM nlp_enrichment n
WHERE article_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM articles a WHERE a.article_id = n.article_id)
GROUP BY article_id
"""

CHECK_MART_RANGES_SQL = f"""
WITH {_BUILT_CTES}
SELECT 'daily_summary' AS table_name, 'non_negative' AS rule, 'total_articles' AS column_name,
       count_if(total_articles < 0) AS failures FROM ds
UNION ALL SELECT 'daily_summary', 'between_0_100', 'pct_positive', count_if(pct_positive < 0 OR pct_positive > 100) FROM ds
UNION ALL SELECT 'daily_summary', 'between_0_100', 'pct_negative', count_if(pct_negative < 0 OR pct_negative > 100) FROM ds
UNION ALL SELECT 'daily_summary', 'pct_sum', 'pct_positive+pct_negative',
  count_if(abs(pct_positive + pct_negative - 100) > {PCT_SUM_TOLERANCE}) FROM ds
UNION ALL SELECT 'topic_trends', 'non_negative', 'article_count', count_if(article_count < 0) FROM tt
UNION ALL SELECT 'entity_trends', 'non_negative', 'mention_count', count_if(mention_count < 0) FROM et
UNION ALL SELECT 'article_topics', 'between_0_100', 'sentiment_score',
  count_if(sentiment_score < 0 OR sentiment_score > 100) FROM topics
UNION ALL SELECT 'article_entities', 'between_0_100', 'sentiment_score',
  count_if(sentiment_score < 0 OR sentiment_score > 100) FROM ents
"""
