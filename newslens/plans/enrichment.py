"""Enrichment: sentiment, topics and entities per article, and the enrichment log.

Scoring is row-local (JVM expressions, or a supplied model in Arrow
batches), so enrichment adds no shuffle. The log is append-only: new rows
are anti-joined on the stored ids before they are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens import schemas
from newslens.functions.columns import day_bucket, decode_entities_json, decode_topics_json
from newslens.operators.dedup import without_stored_keys
from newslens.operators.entities import extract_entities, gazetteer_mentions, with_entities
from newslens.operators.lookups import Taxonomy, load_gazetteer, load_taxonomy
from newslens.operators.models import ModelSpec
from newslens.operators.sentiment import score_sentiment, sentiment_column
from newslens.operators.topics import classify_topics, score_topics, with_topics
from newslens.plans.articles import model
from newslens.session import fresh_work_dir
from newslens.sources.tables import NewsTables
from newslens.sources.warehouse import append_rows, ensure_table, read_stored

NLP_COLUMNS = [f.name for f in schemas.NLP.fields]


def _p(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


class Enricher:
    """Sentiment, topic and entity scorers for one taxonomy and gazetteer."""

    def __init__(self, taxonomy: Taxonomy, gazetteer: dict[str, str] | DataFrame, sentiment_model: ModelSpec | None = None,
                 entity_model: ModelSpec | None = None):
        self.taxonomy = taxonomy
        self.gazetteer = gazetteer
        self.sentiment_model = sentiment_model
        self.entity_model = entity_model

    @classmethod
    def from_tables(cls, tables: NewsTables, **models) -> "Enricher":
        return cls(load_taxonomy(tables.topic_keywords), load_gazetteer(tables.entity_gazetteer), **models)

    def enrich(self, articles: DataFrame, run_ts, text_col: str = "content") -> DataFrame:
        """One enrichment row per input row, stamped with ``run_ts``."""
        text = F.col(text_col)
        topics = with_entities(with_topics(articles, self.taxonomy, text_col), self.gazetteer, self.entity_model, text_col)
        s = sentiment_column(text, self.sentiment_model)
        return topics.select(
            "article_id",
            s["label"].alias("sentiment"), s["score"].alias("sentiment_score"),
            "topics",
            "entities",
            _p(run_ts).cast("timestamp").alias("processed_at"),
        )


class EnrichmentLog:
    """The append-only enrichment table: optional stored base rows plus appended files."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark, self.path, self.base = spark, path, base

    def ensure(self) -> "EnrichmentLog":
        ensure_table(self.spark, self.path, schemas.NLP)
        return self

    def appended(self) -> DataFrame:
        return read_stored(self.spark, self.path, schemas.NLP)

    def read(self) -> DataFrame:
        rows = self.appended()
        return rows if self.base is None else self.base.select(*NLP_COLUMNS).unionByName(rows)

    def append(self, rows: DataFrame) -> None:
        """Append as given, with no key check (a rerun appends again)."""
        append_rows(rows.select(*NLP_COLUMNS), self.path)

    def append_new(self, rows: DataFrame) -> None:
        """Append only rows whose article id is not stored yet; repeats among new rows stay."""
        append_rows(without_stored_keys(rows, self.read(), "article_id").select(*NLP_COLUMNS), self.path)


def enrich_articles_for_day(articles: DataFrame, day, enricher: Enricher, run_ts) -> DataFrame:
    """Enrichment rows for articles whose content was first ingested on ``day`` (repeats repeat)."""
    todays = articles.where(day_bucket("content_ingestion") == _p(day)).select("article_id", "content")
    return enricher.enrich(todays, run_ts)


def unenriched_candidates(articles_unique: DataFrame, log: DataFrame) -> DataFrame:
    """One row per article id with no enrichment row yet."""
    return articles_unique.join(log.select("article_id"), "article_id", "left_anti").select("article_id", "content")


def decode_enrichment(df: DataFrame, topics_col: str = "topics_json", entities_col: str = "entities_json") -> DataFrame:
    """Enrichment results serialised as JSON text back to topic and entity arrays."""
    return df.select("article_id", decode_topics_json(topics_col).alias("topics"),
                     decode_entities_json(entities_col).alias("entities"))


# -- runners -------------------------------------------------------------------

def _enricher(spark: SparkSession, root: str) -> tuple[Enricher, NewsTables]:
    tables = NewsTables(spark, root)
    return Enricher.from_tables(tables), tables


def latest_content_run(tables: NewsTables) -> Column:
    """Time of the latest content batch: the clock of an enrichment run."""
    return tables.article_content.agg(F.max("ingested_at")).scalar()


def run_score_topics(spark: SparkSession, root: str) -> DataFrame:
    """Keyword score of every article for every taxonomy topic."""
    m = model(spark, root)
    return score_topics(m.articles_unique, load_taxonomy(m.tables.topic_keywords))


def run_classify_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topics of every article (score >= 3, taxonomy order, else Other)."""
    m = model(spark, root)
    return classify_topics(m.articles_unique, load_taxonomy(m.tables.topic_keywords))


def run_score_sentiment(spark: SparkSession, root: str, sentiment_model: ModelSpec | None = None) -> DataFrame:
    """Sentiment of every article's first 512 characters."""
    return score_sentiment(model(spark, root).articles_unique, sentiment_model)


def run_extract_entities(spark: SparkSession, root: str, entity_model: ModelSpec | None = None) -> DataFrame:
    """Entity mentions of every article (gazetteer unless a model is supplied)."""
    m = model(spark, root)
    return extract_entities(m.articles_unique, load_gazetteer(m.tables.entity_gazetteer), entity_model)


def run_gazetteer_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every gazetteer name occurrence with its character position."""
    m = model(spark, root)
    return gazetteer_mentions(m.articles_unique, load_gazetteer(m.tables.entity_gazetteer))


def run_enrich_articles_for_day(spark: SparkSession, root: str, day=None, run_ts=None) -> DataFrame:
    """Enrich the articles first ingested on ``day`` into a new log; return the log.

    Defaults: the day of the latest feed run, stamped with the latest content run time.
    """
    enricher, tables = _enricher(spark, root)
    m = model(spark, root)
    day = tables.feed_entries.agg(F.max(day_bucket("ingested_at"))).scalar() if day is None else day
    run_ts = latest_content_run(tables) if run_ts is None else run_ts
    log = EnrichmentLog(spark, fresh_work_dir(spark, "enrichment")).ensure()
    log.append(enrich_articles_for_day(m.articles, day, enricher, run_ts))
    return log.read()


def run_enrich_new_articles(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Enrich every article missing from the stored log, append, and return the appended rows.

    A second pass right after finds no candidates and appends nothing.
    """
    enricher, tables = _enricher(spark, root)
    m = model(spark, root)
    run_ts = latest_content_run(tables) if run_ts is None else run_ts
    log = EnrichmentLog(spark, fresh_work_dir(spark, "enrichment"), base=tables.nlp_enrichment).ensure()
    for _ in range(2):
        log.append_new(enricher.enrich(unenriched_candidates(m.articles_unique, log.read()), run_ts))
    return log.appended()
