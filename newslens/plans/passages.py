"""Which sources reuse passages that another source published first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.textbytes import mix
from newslens.operators.graph import staged
from newslens.plans.articles import ARTICLES_UNIQUE_SQL, model
from newslens.plans.terms import all_terms

PASSAGE_TERMS = 12
#: Articles whose passages one task combines before they are shuffled.
ARTICLES_AT_ONCE = 5000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _hash_runs(n: int):
    """Two hashes, of 64 and 32 bits, for each run of ``n`` terms, from the hashes of the terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(1).value_lengths().to_numpy()
            terms = batch.column(1).flatten().to_numpy().view(np.uint64)
            begins = np.flatnonzero(np.repeat(np.cumsum(size), size) - np.arange(len(terms)) >= n)
            sums = np.zeros((2, len(begins)), dtype=np.uint64)
            for k in range(n):
                sums = mix(sums * _FACTORS[:, None] + terms[begins + k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), size)[begins]), pa.array(sums[0].view(np.int64)),
                 pa.array((sums[1] >> np.uint64(32)).astype(np.uint32).view(np.int32))], names=["place", "a", "b"])

    return run


def article_passages(articles: DataFrame, n: int = PASSAGE_TERMS) -> DataFrame:
    """(place, a, b) for each run of ``n`` consecutive terms in ``articles`` (place, terms).

    A passage is known by two hashes of its terms and an article by its place,
    so that a row stays small however long the words and ids are.
    """
    tasks = -(-articles.count() // ARTICLES_AT_ONCE)
    return articles.select("place", "terms").repartition(max(tasks, articles.sparkSession.sparkContext.defaultParallelism)).mapInArrow(
        _hash_runs(n), "place long, a long, b int")


def passage_reuse(articles: DataFrame, n: int = PASSAGE_TERMS) -> DataFrame:
    """(source, origin_source, passages, articles): what each source reuses of another one's passages.

    A passage comes from the earliest article that holds it (ties: the smallest
    id). Later articles of other sources reuse it. Only passages of several
    articles are joined back, each with its one origin, so articles that share a
    passage never meet in pairs.
    """
    dated = articles.where(F.col("published").isNotNull()).orderBy("published", "article_id")
    # Places ascend with time and id. They are written, so that they stay.
    placed = staged(dated.select(
        F.monotonically_increasing_id().alias("place"), "published", "source",
        F.transform(F.coalesce(all_terms(F.col("content")), F.array()), lambda t: F.xxhash64(t)).alias("terms")), "placed-articles")
    about = placed.select("place", "published", "source")
    passages = article_passages(placed, n)
    # Written, so that the join has a shuffle of its own, in which a passage of very many articles can be split.
    origins = staged(
        passages.groupBy("a", "b").agg(F.min("place").alias("place"), F.max("place").alias("last")).where("place < last")
        .join(about, "place").select("a", "b", F.col("published").alias("first_published"), F.col("source").alias("origin_source")), "passage-origins")
    reused = passages.join(origins, ["a", "b"]).join(about, "place").where("published > first_published and source != origin_source")
    return reused.groupBy("source", "origin_source").agg(
        F.count_distinct("a", "b").alias("passages"), F.count_distinct("place").alias("articles"))


def run_passage_reuse(spark: SparkSession, root: str, n: int = PASSAGE_TERMS) -> DataFrame:
    """Reuse between the sources of all articles under ``root``."""
    return passage_reuse(model(spark, root).articles_unique, n)


# SQL statement (DuckDB dialect) stating what the query above returns with its default parameter.
PASSAGE_REUSE_SQL = f"""
WITH texts AS (
  SELECT article_id, published, source, regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}]+') AS terms
  FROM ({ARTICLES_UNIQUE_SQL}) WHERE published IS NOT NULL
), passages AS (
  SELECT DISTINCT article_id, published, source, array_to_string(terms[i:i + {PASSAGE_TERMS - 1}], ' ') AS passage
  FROM (SELECT *, unnest(range(1, len(terms) - {PASSAGE_TERMS - 2})) AS i FROM texts)
), origins AS (
  SELECT passage, published AS first_published, source AS origin_source FROM passages
  QUALIFY row_number() OVER (PARTITION BY passage ORDER BY published, article_id) = 1
)
SELECT source, origin_source, count(DISTINCT passage) AS passages, count(DISTINCT article_id) AS articles
FROM passages JOIN origins USING (passage)
WHERE published > first_published AND source <> origin_source
GROUP BY ALL
"""
