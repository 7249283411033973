"""The end-to-end refresh: landed batches to checked marts, all written as tables.

Steps: the arrival check for the day (the refresh stops if nothing
landed), the bronze streams, the article table (one row per id), the
enrichment of every article not yet in the log, the topic and entity rows,
the four marts and the data-check report. Every table is written once, under its
own name in the catalog, and later steps read the written table, so no step recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.columns import day_bucket
from newslens.plans import marts
from newslens.plans.articles import article_entities, article_topics, build_articles_unique
from newslens.plans.checks import BuiltTables, data_check_report
from newslens.plans.enrichment import Enricher, EnrichmentLog, unenriched_candidates
from newslens.plans.monitoring import check_batch_arrived
from newslens.session import fresh_work_dir
from newslens.sources import batches
from newslens.sources.tables import NewsTables
from newslens.sources.warehouse import materialize
from newslens.streaming.bronze import stream_content_bronze, stream_feed_bronze
from newslens.streaming.enrich import enrich_stream


class BatchNotArrived(RuntimeError):
    """The day's content batch has not landed; the refresh does not run."""


def refresh_marts(spark: SparkSession, landing_root: str, warehouse_root: str, day, enricher: Enricher,
                  run_ts, taxonomy_table: DataFrame, stored_enrichment: DataFrame | None = None) -> DataFrame:
    """Run the whole refresh for ``day`` and return the data-check report (also written)."""
    # Only the day's partition of the landed content is read.
    arrived = check_batch_arrived(batches.read_batch(spark, landing_root, "content", day), day).first()
    if not arrived.arrived:
        raise BatchNotArrived(f"no content batch landed for {arrived.ingest_date}")
    w = warehouse_root.rstrip("/")
    feed = stream_feed_bronze(spark, landing_root, f"{w}/bronze/feed", f"{w}/_checkpoints/feed")
    content = stream_content_bronze(spark, landing_root, f"{w}/bronze/content", f"{w}/_checkpoints/content")
    articles = materialize(build_articles_unique(feed, content), "silver", "articles", w)

    log = EnrichmentLog(spark, f"{w}/silver/nlp_articles", base=stored_enrichment).ensure()
    log.append_new(enricher.enrich(unenriched_candidates(articles, log.read()), run_ts))
    nlp = log.read()

    topic_rows = materialize(article_topics(articles, nlp), "intermediate", "int_articles_topics", w)
    entity_rows = materialize(article_entities(articles, nlp), "intermediate", "int_articles_entities", w)
    gold = {
        "daily_summary": materialize(marts.daily_summary(articles, topic_rows, entity_rows), "gold", "daily_summary", w, marts.DAY),
        "topic_trends": materialize(marts.topic_trends(topic_rows), "gold", "topic_trends", w, marts.DAY),
        "entity_trends": materialize(marts.entity_trends(entity_rows), "gold", "entity_trends", w, marts.DAY),
        "source_profiles": materialize(marts.source_profiles(articles, nlp), "gold", "source_profiles", w, marts.DAY),
    }

    inputs = NewsTables(spark, w)
    inputs.topic_keywords = taxonomy_table
    built = BuiltTables(inputs, articles=articles, feed=feed, content=content, nlp=nlp,
                        topic_rows=topic_rows, entity_rows=entity_rows, gold=gold)
    report = data_check_report(built)
    return materialize(report, "checks", "report", w)


def run_refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed and content runs under ``root``, then refresh for the latest content day."""
    t = NewsTables(spark, root)
    landing, warehouse = fresh_work_dir(spark, "landing"), fresh_work_dir(spark, "warehouse")
    batches.write_daily_batch(t.feed_entries, landing, "feed")
    batches.write_daily_batch(t.article_content, landing, "content")
    last = t.article_content.agg(F.max("ingested_at").alias("ts"), F.max(day_bucket("ingested_at")).alias("day")).first()
    return refresh_marts(spark, landing, warehouse, last.day, Enricher.from_tables(t), last.ts, t.topic_keywords,
                         t.nlp_enrichment)


def run_stream_enrich_content(spark: SparkSession, root: str) -> DataFrame:
    """Land feed and content runs, enrich content as a stream into a new log, return the log."""
    t = NewsTables(spark, root)
    landing, work = fresh_work_dir(spark, "landing"), fresh_work_dir(spark, "stream-enrich")
    batches.write_daily_batch(t.feed_entries, landing, "feed")
    batches.write_daily_batch(t.article_content, landing, "content")
    log = EnrichmentLog(spark, f"{work}/nlp_articles")
    enrich_stream(spark, landing, t.feed_entries, Enricher.from_tables(t), log, f"{work}/_checkpoint")
    return log.read()
