"""The silver article table and the per-topic and per-entity rows built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.dedup import earliest_one_per_key, earliest_per_key
from newslens.schemas import ARTICLE_COLUMNS
from newslens.session import fresh_work_dir
from newslens.sources.tables import NewsTables
from newslens.sources.warehouse import materialize, stage

ENTITY_LABELS = ("ORG", "PERSON", "PRODUCT")
FEED_TIEBREAK = ("title", "link", "author", "summary", "source", "published_parsed")


def _feed_side(feed: DataFrame) -> DataFrame:
    return feed.select(
        "article_id", "title", "link", "author",
        F.col("published_parsed").alias("published"), "summary", "source",
        F.col("ingested_at").alias("feed_ingestion"),
    )


def _content_side(content: DataFrame) -> DataFrame:
    return content.select("article_id", "content", F.col("ingested_at").alias("content_ingestion"))


def build_articles(feed: DataFrame, content: DataFrame) -> DataFrame:
    """Earliest feed row joined to earliest content row of each article id.

    The two sides are chosen independently; first-run ties all survive, so an
    entry listed twice in its first run gives two rows. Ids lacking either
    side are absent and later versions are ignored.
    """
    f = _feed_side(earliest_per_key(feed, "article_id", "ingested_at"))
    c = _content_side(earliest_per_key(content, "article_id", "ingested_at"))
    return f.join(c, "article_id", "inner").select(*ARTICLE_COLUMNS)


def build_articles_unique(feed: DataFrame, content: DataFrame) -> DataFrame:
    """As :func:`build_articles` with exactly one row per id.

    Feed ties go to the smallest (title, link, author, summary, source,
    published) and content ties to the smallest text, NULL first.
    """
    f = earliest_one_per_key(feed, "article_id", "ingested_at", FEED_TIEBREAK)
    c = earliest_one_per_key(content, "article_id", "ingested_at", ("content",))
    return _feed_side(f).join(_content_side(c), "article_id", "inner").select(*ARTICLE_COLUMNS)


_META = ("article_id", "title", "link", "author", "published", "source")


def article_topics(articles: DataFrame, nlp: DataFrame) -> DataFrame:
    """One row per (article row, enrichment row, topic element), repeats kept."""
    joined = articles.select(*_META).join(
        nlp.select("article_id", "topics", "sentiment", "sentiment_score"), "article_id", "inner"
    )
    return joined.select(*_META, F.explode("topics").alias("topic"), "sentiment", "sentiment_score")


def article_entities(articles: DataFrame, nlp: DataFrame, labels=ENTITY_LABELS, min_len: int = 3) -> DataFrame:
    """One row per qualifying entity mention with the article's sentiment.

    Labels must be exactly one of ``labels``; the text needs ``min_len``
    characters or more. Texts are kept as stored, not trimmed or folded.
    """
    joined = articles.select(*_META).join(
        nlp.select("article_id", "entities", "sentiment", "sentiment_score"), "article_id", "inner"
    )
    mentions = joined.select(*_META, F.explode("entities").alias("e"), "sentiment", "sentiment_score")
    return mentions.select(
        *_META,
        F.col("e.label").alias("entity_label"),
        F.col("e.text").alias("entity_text"),
        "sentiment", "sentiment_score",
    ).where(F.col("entity_label").isin(*labels) & (F.length("entity_text") >= min_len))


class ArticleModel:
    """The article table and its topic and entity rows over one set of tables."""

    def __init__(self, tables: NewsTables, articles: DataFrame | None = None, stage_dir: str | None = None):
        self.tables = tables
        self._articles = articles
        self._stage_dir = stage_dir
        self._staged: dict[str, DataFrame] = {}

    @property
    def articles(self) -> DataFrame:
        if self._articles is not None:
            return self._articles
        return build_articles(self.tables.feed_entries, self.tables.article_content)

    def staged(self, with_text: bool = False) -> "ArticleModel":
        """The same model over an article table written once and read back, by default without the text.

        Jobs that use the article table in several branches (the daily
        summary's shares and winners, a mart and its first-day mask) would
        otherwise re-derive it per branch, since column pruning gives every
        branch a different plan.
        """
        root = fresh_work_dir(self.tables.spark, "articles")
        return ArticleModel(self.tables, stage(self.articles if with_text else self.articles.drop("content"), f"{root}/articles"), stage_dir=root)

    def _maybe_staged(self, name: str, build) -> DataFrame:
        """Build a derived table; in a staged model write it once on first use."""
        if self._stage_dir is None:
            return build()
        if name not in self._staged:
            self._staged[name] = stage(build(), f"{self._stage_dir}/{name}")
        return self._staged[name]

    @property
    def articles_unique(self) -> DataFrame:
        return build_articles_unique(self.tables.feed_entries, self.tables.article_content)

    @property
    def topic_rows(self) -> DataFrame:
        return self._maybe_staged("topic_rows", lambda: article_topics(self.articles, self.tables.nlp_enrichment))

    @property
    def entity_rows(self) -> DataFrame:
        return self._maybe_staged("entity_rows", lambda: article_entities(self.articles, self.tables.nlp_enrichment))


def model(spark: SparkSession, root: str) -> ArticleModel:
    return ArticleModel(NewsTables(spark, root))


def shared_model(spark: SparkSession, root: str) -> ArticleModel:
    """Model whose article table is written once, for jobs that read it in several branches."""
    return model(spark, root).staged()


def run_build_articles(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored article table by one over the feed and content tables under ``root``."""
    return materialize(model(spark, root).articles, "silver", "articles")


def run_build_articles_unique(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored article table by one with one row per id."""
    return materialize(model(spark, root).articles_unique, "silver", "articles")


def articles_with_enrichment(articles: DataFrame, nlp: DataFrame) -> DataFrame:
    """Article text beside its stored analysis: one row per pair of an article row and a log row of its id."""
    return articles.select("article_id", "title", "link", "published", "content").join(
        nlp.select("article_id", "sentiment", "sentiment_score", "topics", "entities"), "article_id")


def run_articles_with_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched article with its text, sentiment, topics and entities."""
    m = model(spark, root)
    return articles_with_enrichment(m.articles, m.tables.nlp_enrichment)


def run_article_topics(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored topic rows: article metadata and sentiment per stored topic."""
    return materialize(model(spark, root).topic_rows, "intermediate", "int_articles_topics")


def run_article_entities(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored entity rows: article metadata and sentiment per qualifying mention."""
    return materialize(model(spark, root).entity_rows, "intermediate", "int_articles_entities")


# SQL statements (DuckDB dialect, tables registered under their own names)
# stating what each query above returns; tests compare the queries with it.

ARTICLES_SQL = """
WITH ff AS (
  SELECT article_id, min(ingested_at) AS ingested_at FROM feed_entries
  WHERE article_id IS NOT NULL AND ingested_at IS NOT NULL GROUP BY article_id
), f AS (
  SELECT e.* FROM feed_entries e JOIN ff ON e.article_id = ff.article_id AND e.ingested_at = ff.ingested_at
), cf AS (
  SELECT article_id, min(ingested_at) AS ingested_at FROM article_content
  WHERE article_id IS NOT NULL AND ingested_at IS NOT NULL GROUP BY article_id
), c AS (
  SELECT x.* FROM article_content x JOIN cf ON x.article_id = cf.article_id AND x.ingested_at = cf.ingested_at
)
SELECT f.article_id, f.title, f.link, f.author, f.published_parsed AS published, f.summary, f.source,
       f.ingested_at AS feed_ingestion, c.content, c.ingested_at AS content_ingestion
FROM f JOIN c ON f.article_id = c.article_id
"""

ARTICLES_UNIQUE_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at, title NULLS FIRST,
      link NULLS FIRST, author NULLS FIRST, summary NULLS FIRST, source NULLS FIRST,
      published_parsed NULLS FIRST) AS rn
    FROM feed_entries WHERE article_id IS NOT NULL AND ingested_at IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at, content NULLS FIRST) AS rn
    FROM article_content WHERE article_id IS NOT NULL AND ingested_at IS NOT NULL) WHERE rn = 1
)
SELECT f.article_id, f.title, f.link, f.author, f.published_parsed AS published, f.summary, f.source,
       f.ingested_at AS feed_ingestion, c.content, c.ingested_at AS content_ingestion
FROM f JOIN c ON f.article_id = c.article_id
"""

TOPIC_ROWS_SQL = f"""
WITH articles AS ({ARTICLES_SQL})
SELECT a.article_id, a.title, a.link, a.author, a.published, a.source,
       unnest(n.topics) AS topic, n.sentiment, n.sentiment_score
FROM articles a JOIN nlp_enrichment n ON a.article_id = n.article_id
"""

ENTITY_ROWS_SQL = f"""
WITH articles AS ({ARTICLES_SQL}),
m AS (
  SELECT a.article_id, a.title, a.link, a.author, a.published, a.source,
         unnest(n.entities) AS e, n.sentiment, n.sentiment_score
  FROM articles a JOIN nlp_enrichment n ON a.article_id = n.article_id
)
SELECT article_id, title, link, author, published, source, e.label AS entity_label, e.text AS entity_text,
       sentiment, sentiment_score
FROM m WHERE e.label IN ('ORG', 'PERSON', 'PRODUCT') AND length(e.text) >= 3
"""

ARTICLES_WITH_ENRICHMENT_SQL = f"""
SELECT a.article_id, title, link, published, content, sentiment, sentiment_score, topics, entities
FROM ({ARTICLES_SQL}) a JOIN nlp_enrichment n ON a.article_id = n.article_id
"""
