"""Incremental maintenance of the article table and the topic trend mart.

All state is append-only. Each batch writes its rows into new folders
``<dataset>/batch=<id>/attempt=<uuid>`` and then appends one commit record;
readers only see committed attempts. So

* a batch that fails half-way leaves nothing visible and can simply run again,
* a batch that is merged again is recognised from its commit and skipped,
* first-seen rows already stored are never rewritten or removed, and
* each article pair is stored once, by the batch of its later side.

The topic trend mart is rebuilt from the additive per-(day, topic,
sentiment) counts, which are tiny, and written as a new version per batch;
the commit record names the version that is current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens import schemas
from newslens.functions.columns import day_bucket
from newslens.operators.dedup import earliest_per_key, restrict_to_keys, without_stored_keys
from newslens.operators.ranking import trailing_average, with_trend_columns
from newslens.plans.articles import _content_side, _feed_side, article_topics
from newslens.schemas import ARTICLE_COLUMNS
from newslens.sources.warehouse import append_rows, path_exists, write_new_version

BATCH, ATTEMPT = "batch", "attempt"
FEED_FIRST_COLUMNS = [f.name for f in schemas.FEED.fields]
CONTENT_FIRST_COLUMNS = [f.name for f in schemas.CONTENT.fields]
NLP_COLUMNS = [f.name for f in schemas.NLP.fields]
COUNTS = T.StructType([
    T.StructField("published_date", T.DateType()), T.StructField("topic", T.StringType()),
    T.StructField("sentiment", T.StringType()), T.StructField("n", T.LongType()),
])
TRENDS = T.StructType([
    T.StructField("published_date", T.DateType()), T.StructField("topic", T.StringType()),
    T.StructField("article_count", T.LongType()), T.StructField("prev_7d_avg_articles", T.DoubleType()),
    T.StructField("momentum", T.DoubleType()), T.StructField("dominant_sentiment", T.StringType()),
])
_TREND_COLUMNS = [f.name for f in TRENDS.fields]


def batch_id(ts) -> str:
    """Sortable text id of a batch from its latest ingestion time."""
    return ts.strftime("%Y%m%dT%H%M%S%f")


def _with_keys(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.StringType()), T.StructField(ATTEMPT, T.StringType())])


class CommittedStore:
    """Datasets written per (batch, attempt) and a commit log naming the attempts that count."""

    COMMITS = T.StructType([
        T.StructField(BATCH, T.StringType()), T.StructField(ATTEMPT, T.StringType()),
        T.StructField("mart_version", T.StringType()),
    ])

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commits(self) -> DataFrame:
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.COMMITS)
        return self.spark.read.schema(self.COMMITS).parquet(path)

    def is_committed(self, bid: str) -> bool:
        return self.commits().where(F.col(BATCH) == bid).limit(1).count() > 0

    def commit(self, bid: str, attempt: str, mart_version: str | None = None) -> None:
        row = self.spark.createDataFrame([(bid, attempt, mart_version)], self.COMMITS)
        append_rows(row.coalesce(1), f"{self.root}/_commits")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Committed rows of a dataset, with their batch id."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _with_keys(schema)).drop(ATTEMPT)
        rows = self.spark.read.schema(_with_keys(schema)).parquet(path)
        return rows.join(self.commits().select(BATCH, ATTEMPT), [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)

    def write(self, name: str, df: DataFrame, bid: str, attempt: str) -> DataFrame:
        """Write one attempt's rows of a dataset and return them read back."""
        path = f"{self.root}/{name}/{BATCH}={bid}/{ATTEMPT}={attempt}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class ArticleStore(CommittedStore):
    """First-seen feed rows, first-seen content rows and the article table, by batch."""

    def feed_first(self) -> DataFrame:
        return self.read("feed_first", schemas.FEED)

    def content_first(self) -> DataFrame:
        return self.read("content_first", schemas.CONTENT)

    def articles_by_batch(self) -> DataFrame:
        return self.read("articles", schemas.ARTICLES)

    def articles(self) -> DataFrame:
        return self.articles_by_batch().select(*ARTICLE_COLUMNS)

    def merge(self, feed_batch: DataFrame, content_batch: DataFrame, bid: str) -> bool:
        """Merge one batch; returns False when the batch was already merged."""
        if self.is_committed(bid):
            return False
        attempt = uuid.uuid4().hex
        f_old, c_old = self.feed_first().drop(BATCH), self.content_first().drop(BATCH)
        new_f = without_stored_keys(earliest_per_key(feed_batch, "article_id", "ingested_at"), f_old, "article_id")
        new_c = without_stored_keys(earliest_per_key(content_batch, "article_id", "ingested_at"), c_old, "article_id")
        f_new = self.write("feed_first", new_f.select(*FEED_FIRST_COLUMNS), bid, attempt)
        c_new = self.write("content_first", new_c.select(*CONTENT_FIRST_COLUMNS), bid, attempt)
        c_for_new = restrict_to_keys(c_old, f_new, "article_id").unionByName(c_new)
        f_for_new = restrict_to_keys(f_old, c_new, "article_id")
        delta = _feed_side(f_new).join(_content_side(c_for_new), "article_id").unionByName(
            _feed_side(f_for_new).join(_content_side(c_new), "article_id")
        ).select(*ARTICLE_COLUMNS)
        self.write("articles", delta, bid, attempt)
        self.commit(bid, attempt)
        return True


class TopicTrendStore(CommittedStore):
    """Additive topic counts by batch and the topic trend mart, one version per batch."""

    def __init__(self, spark: SparkSession, root: str, articles: ArticleStore):
        super().__init__(spark, root)
        self.articles = articles

    def trends(self) -> DataFrame:
        versions = self.commits().where(F.col("mart_version").isNotNull()).orderBy(F.desc(BATCH)).limit(1).collect()
        if not versions:
            return self.spark.createDataFrame([], TRENDS)
        return self.spark.read.schema(TRENDS).parquet(versions[0].mart_version).select(*_TREND_COLUMNS)

    def merge(self, nlp_batch: DataFrame, bid: str) -> bool:
        """Add one batch (after the article store merged it); False when already merged."""
        if self.is_committed(bid):
            return False
        attempt = uuid.uuid4().hex
        n_old = self.read("nlp", schemas.NLP).drop(BATCH)
        n_new = self.write("nlp", nlp_batch.select(*NLP_COLUMNS), bid, attempt)
        arts = self.articles.articles_by_batch()
        a_new = arts.where(F.col(BATCH) == bid).drop(BATCH)
        a_old = arts.where(F.col(BATCH) != bid).drop(BATCH)
        n_for_new = restrict_to_keys(n_old, a_new, "article_id").unionByName(n_new)
        a_for_new = restrict_to_keys(a_old, n_new, "article_id")
        rows = article_topics(a_new, n_for_new).unionByName(article_topics(a_for_new, n_new))
        counts = rows.groupBy(day_bucket("published").alias("published_date"), "topic", "sentiment").agg(
            F.count(F.lit(1)).alias("n"))
        c_new = self.write("counts", counts, bid, attempt)
        all_counts = self.read("counts", COUNTS).drop(BATCH).unionByName(c_new)
        version = write_new_version(trends_from_counts(all_counts), f"{self.root}/topic_trends")
        self.commit(bid, attempt, version)
        return True


def trends_from_counts(counts: DataFrame) -> DataFrame:
    """Topic trends from (published_date, topic, sentiment, n) counts."""
    c = counts.groupBy("published_date", "topic", "sentiment").agg(F.sum("n").alias("n"))
    g = c.groupBy("published_date", "topic").agg(
        F.sum("n").alias("article_count"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("sentiment"))).alias("_best"),
    ).select("published_date", "topic", "article_count",
             F.when(F.col("published_date").isNotNull(), F.col("_best.sentiment")).alias("dominant_sentiment"))
    first_day = g.agg(F.min("published_date")).scalar()
    avg = trailing_average(g, ["topic"], "published_date", "article_count", 7)
    return with_trend_columns(g, avg, "article_count", "published_date", first_day).select(*_TREND_COLUMNS)
