"""Continuous enrichment: enrich content as it lands.

A file stream over the landed content batches drives ``foreachBatch``:
each micro-batch keeps the first content row per new article id, pairs it
with the article's first feed row, enriches it and appends it to the log
unless the id is already stored. The anti-join on stored ids makes a
replayed micro-batch (after a failure) a no-op. Content without a feed row
waits in a table beside the log until a later run finds its feed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.operators.dedup import earliest_one_per_key
from newslens.plans.enrichment import Enricher, EnrichmentLog
from newslens.sources.batches import dataset_path, ensure_landed, landed_schema
from newslens.sources.warehouse import append_rows, ensure_table, read_stored

WAITING = ("article_id", "content", "ingested_at")


def enrich_stream(spark: SparkSession, landing_root: str, feed: DataFrame, enricher: Enricher, log: EnrichmentLog,
                  checkpoint: str) -> None:
    """Process every landed content file not yet seen by ``checkpoint``, then stop."""
    ensure_landed(spark, landing_root, "content")
    log.ensure()
    waiting = f"{log.path.rstrip('/')}_waiting"
    schema = T.StructType([f for f in landed_schema("content").fields if f.name in WAITING])
    ensure_table(spark, waiting, schema)
    feed_ids = feed.where(F.col("article_id").isNotNull()).select("article_id").distinct()

    def process(batch: DataFrame, epoch_id: int) -> None:
        firsts = earliest_one_per_key(batch, "article_id", "ingested_at", ("content",))
        # The micro-batch's ids are few: find which have a feed row with a
        # (broadcastable) semi-join that scans the feed ids without shuffling them.
        known = feed_ids.join(firsts.select("article_id"), "article_id", "left_semi")
        with_feed = firsts.join(known, "article_id", "left_semi")
        append_rows(firsts.join(known, "article_id", "left_anti").select(*WAITING), waiting)
        rows = enricher.enrich(with_feed, F.col("ingested_at"))
        log.append_new(rows)

    content = (
        spark.readStream.schema(landed_schema("content"))
        .option("basePath", dataset_path(landing_root, "content"))
        .parquet(dataset_path(landing_root, "content"))
        .select("article_id", "content", "ingested_at")
    )
    query = content.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    # Content that landed before its feed row; the log keeps it from being enriched twice.
    pending = earliest_one_per_key(read_stored(spark, waiting, schema), "article_id", "ingested_at", ("content",))
    log.append_new(enricher.enrich(pending.join(feed_ids, "article_id", "left_semi"), F.col("ingested_at")))
