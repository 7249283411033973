"""Alerts of saved searches, as feed batches land.

A file stream over the landed feed batches drives ``foreachBatch``: articles
that match a search for the first time are appended to the alert table. The
anti-join on stored alerts makes later sightings, and a batch that is replayed
after a failure, add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.columns import day_bucket
from newslens.operators.dedup import restrict_to_keys
from newslens.operators.graph import staged
from newslens.plans.serving import ANCHOR, ANY_SOURCE, phrase_candidates, search_days, source_match
from newslens.session import fresh_work_dir
from newslens.sources.batches import dataset_path, ensure_landed, landed_schema, write_daily_batch
from newslens.sources.tables import NewsTables
from newslens.sources.warehouse import append_rows, ensure_table, read_stored

ALERTS = T.StructType([T.StructField("search_id", T.LongType()), T.StructField("article_id", T.StringType()),
                       T.StructField("alerted_at", T.TimestampType())])


def first_matches(feed: DataFrame, searches: DataFrame) -> DataFrame:
    """(search_id, article_id, alerted_at): when a row of each article first matched each search.

    A row matches if it is of the search's source and days, and its title or
    summary holds the phrase literally, in any case. A NULL phrase acts as ''.
    Rows without a link are no articles. Phrases of some length meet the
    texts through their rarest characters, shorter ones those of their days.
    Each article then has one row for each phrase that it holds, and the searches
    of the phrase go there, so that the many alerts needn't be shuffled.
    """
    asked = search_days(searches).select(
        "search_id", "day", F.coalesce("source", F.lit(ANY_SOURCE)).alias("want_source"), F.lower(F.coalesce("phrase", F.lit(""))).alias("key"))
    title, summary = F.lower("title").alias("title"), F.lower("summary").alias("summary")
    rows = staged(
        feed.where("link != ''").groupBy("article_id", "source", day_bucket("published_parsed").alias("day"), title, summary)
        .agg(F.min("ingested_at").alias("ingested_at")).join(asked.select("day").distinct(), "day", "left_semi")
        .withColumn("text_id", F.xxhash64("title", "summary")), "alert-rows")
    long = F.length("key") >= ANCHOR
    candidates = phrase_candidates(
        rows.select("text_id", F.concat_ws("\n", "title", "summary").alias("text")), asked.where(long).select("key").distinct())
    both = rows.join(asked.where(~long).select("day", "key").distinct(), "day").unionByName(rows.join(candidates, "text_id"))
    held = both.where(F.contains("title", "key") | F.contains("summary", "key")).select("article_id", "key", "source", "day", "ingested_at")
    versions = F.count("*").over(Window.partitionBy("article_id", "key"))
    held = staged(
        held.repartition("article_id", "key").groupBy("article_id", "key", "source", "day").agg(F.min("ingested_at").alias("alerted_at"))
        .withColumn("versions", versions), "held-phrases")
    # A search has one phrase, so it can only meet an article twice if that changed its source or day.
    once, often = (source_match(asked, held.where(c), extra=["key"]).select("search_id", "article_id", "alerted_at")
                   for c in ("versions = 1", "versions > 1"))
    return once.unionByName(often.groupBy("search_id", "article_id").agg(F.min("alerted_at").alias("alerted_at")))


def stream_search_alerts(spark: SparkSession, landing_root: str, searches: DataFrame, alerts: str, checkpoint: str) -> DataFrame:
    """Alert to every landed feed file not yet seen by ``checkpoint``, then stop; returns the alert table at ``alerts``."""
    ensure_landed(spark, landing_root, "feed")
    ensure_table(spark, alerts, ALERTS)

    def process(batch: DataFrame, epoch_id: int) -> None:
        found = first_matches(batch, searches)
        # Only alerts to articles of this batch can come again.
        stored = restrict_to_keys(read_stored(spark, alerts, ALERTS), staged(batch.select("article_id").distinct(), "batch-articles"), "article_id")
        append_rows(found.join(stored, ["search_id", "article_id"], "left_anti"), alerts)

    feed = spark.readStream.schema(landed_schema("feed")).option("basePath", dataset_path(landing_root, "feed")).parquet(
        dataset_path(landing_root, "feed"))
    feed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return read_stored(spark, alerts, ALERTS)


def run_stream_search_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed runs but the latest and alert to them, then do so for the latest run; all alerts at the end."""
    t = NewsTables(spark, root)
    landing, work = fresh_work_dir(spark, "landing"), fresh_work_dir(spark, "alerts")
    latest = t.feed_entries.agg(F.max("ingested_at")).scalar()
    write_daily_batch(t.feed_entries.where(F.col("ingested_at") < latest), landing, "feed")
    stream_search_alerts(spark, landing, t.saved_searches, f"{work}/alerts", f"{work}/checkpoint")
    write_daily_batch(t.feed_entries, landing, "feed")
    return stream_search_alerts(spark, landing, t.saved_searches, f"{work}/alerts", f"{work}/checkpoint")


# SQL statement (DuckDB dialect) stating what the query above returns.
SEARCH_ALERTS_SQL = f"""
SELECT s.search_id, f.article_id, min(f.ingested_at) AS alerted_at
FROM saved_searches s JOIN feed_entries f
  ON (s.source IS NULL OR s.source = '{ANY_SOURCE}' OR s.source = f.source)
 AND CAST(f.published_parsed AT TIME ZONE 'UTC' AS DATE) BETWEEN s.start_day AND s.end_day
 AND (contains(lower(f.title), lower(coalesce(s.phrase, ''))) OR contains(lower(f.summary), lower(coalesce(s.phrase, ''))))
WHERE f.link <> ''
GROUP BY ALL
"""
