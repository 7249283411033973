"""Ingestion monitoring and corpus analysis over the landed tables.

These reports watch the feeds (freshness, run statistics, fetch success,
publication lag), the identity rules (ids, dates, duplicates) and what a
late batch means for the marts (late articles, days to rebuild).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions.columns import article_id as article_id_of
from newslens.functions.columns import day_bucket, parse_published, utc_midnight, word_count
from newslens.operators.dedup import earliest_per_key, first_seen
from newslens.plans.articles import ARTICLES_SQL, ARTICLES_UNIQUE_SQL, ENTITY_ROWS_SQL, TOPIC_ROWS_SQL, model, shared_model
from newslens.sources.tables import NewsTables

DAY = "published_date"
MICROS_PER_HOUR = 3_600_000_000.0


def _p(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, microseconds included; negative when reversed."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_HOUR)


def verify_article_ids(feed: DataFrame) -> DataFrame:
    """Feed rows whose id is not the MD5 of their link (a NULL link hashes '')."""
    expected = article_id_of("link")
    return feed.where(~F.col("article_id").eqNullSafe(expected)).select(
        "article_id", "link", expected.alias("expected_id")
    )


def parse_published_dates(feed: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw date text with its UTC timestamp, or NULL."""
    texts = feed.where(F.col("published").isNotNull()).select("published").distinct()
    return texts.select("published", parse_published("published").alias("parsed"))


def article_sightings(feed: DataFrame, content: DataFrame) -> DataFrame:
    """First and last feed and content times per id, and how often each was seen.

    Both tables are unioned and aggregated once, instead of being joined.
    """
    f = feed.select("article_id", F.col("ingested_at").alias("f_ts"), F.lit(None).cast("timestamp").alias("c_ts"), F.lit(1).alias("is_feed"))
    c = content.select("article_id", F.lit(None).cast("timestamp").alias("f_ts"), F.col("ingested_at").alias("c_ts"), F.lit(0).alias("is_feed"))
    return (
        f.unionByName(c).where(F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(
            F.min("f_ts").alias("first_feed_at"), F.max("f_ts").alias("last_feed_at"),
            F.count_if(F.col("is_feed") == 1).alias("feed_rows"),
            F.min("c_ts").alias("first_content_at"), F.max("c_ts").alias("last_content_at"),
            F.count_if(F.col("is_feed") == 0).alias("content_rows"),
        )
    )


def run_ingestion_stats(feed: DataFrame) -> DataFrame:
    """Per feed run and source: rows landed, distinct articles, articles seen for the first time."""
    per_id = feed.groupBy("ingested_at", "source", "article_id").agg(F.count(F.lit(1)).alias("rows"))
    firsts = first_seen(feed, "article_id", "ingested_at").withColumn("is_new", F.lit(True))
    flagged = per_id.join(firsts, ["article_id", "ingested_at"], "left")
    return flagged.groupBy("ingested_at", "source").agg(
        F.sum("rows").alias("entry_rows"),
        F.count("article_id").alias("distinct_articles"),
        F.count_if(F.col("is_new").isNotNull() & F.col("article_id").isNotNull()).alias("new_articles"),
    )


def fetch_success_by_source(feed: DataFrame, content: DataFrame) -> DataFrame:
    """Per source: linked articles, how many ever got text, and the share."""
    linked = feed.where(F.col("link") != "").select("source", "article_id").where(F.col("article_id").isNotNull()).distinct()
    fetched_ids = content.select("article_id").where(F.col("article_id").isNotNull()).distinct().withColumn("fetched", F.lit(True))
    per_source = linked.join(fetched_ids, "article_id", "left").groupBy("source").agg(
        F.count(F.lit(1)).alias("linked_articles"), F.count_if(F.col("fetched").isNotNull()).alias("fetched_articles")
    )
    sources = feed.select("source").distinct()
    return sources.join(per_source, "source", "left").select(
        "source",
        F.coalesce("linked_articles", F.lit(0)).alias("linked_articles"),
        F.coalesce("fetched_articles", F.lit(0)).alias("fetched_articles"),
        F.try_divide(F.col("fetched_articles").cast("double"), F.col("linked_articles")).alias("fetch_rate"),
    )


def source_freshness(registry: DataFrame, feed: DataFrame, as_of, max_silence_hours: float = 48.0) -> DataFrame:
    """Per registered feed: last delivery up to ``as_of`` and whether it has gone silent."""
    last = feed.where(F.col("ingested_at") <= _p(as_of)).groupBy("source").agg(F.max("ingested_at").alias("last_ingested_at"))
    joined = registry.select("source").join(last, "source", "left")
    return joined.select(
        "source", "last_ingested_at",
        (F.col("last_ingested_at").isNull() | (hours_between(_p(as_of), F.col("last_ingested_at")) > F.lit(max_silence_hours))).alias("silent"),
    )


def publication_lags(feed: DataFrame) -> DataFrame:
    """(source, lag_hours) of each article's first feed appearance, dated articles only."""
    first_rows = earliest_per_key(feed, "article_id", "ingested_at").where(F.col("published_parsed").isNotNull())
    distinct = first_rows.select("article_id", "ingested_at", "source", "published_parsed").distinct()
    return distinct.select("source", hours_between(F.col("ingested_at"), F.col("published_parsed")).alias("lag_hours"))


def source_latency_percentiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of publication-to-feed lag per source (rank error <= n/accuracy)."""
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    return publication_lags(feed).groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_entities_per_day(entity_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per dated day: exact mention rows and a HyperLogLog++ estimate of distinct entities."""
    e = entity_rows.withColumn(DAY, day_bucket("published")).where(F.col(DAY).isNotNull())
    return e.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("mention_rows"),
        F.approx_count_distinct(F.struct("entity_label", "entity_text"), rsd).cast("double").alias("distinct_entities"),
    )


def heavy_hitter_entities(entity_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Entities holding at least ``share`` of all qualifying mentions.

    Counts come from a grouped count with map-side combine (exact, so well
    within the allowed error); the threshold is a scalar subquery on the total.
    """
    counts = entity_rows.groupBy("entity_label", "entity_text").agg(F.count(F.lit(1)).alias("est_mentions"))
    total = entity_rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_mentions") >= total * F.lit(share))


def topic_cooccurrence(topic_rows: DataFrame) -> DataFrame:
    """Per day and topic pair (a < b), the number of articles carrying both.

    Pairs are generated inside each article's own topic set, which the
    taxonomy bounds, so no join pairs articles or rows with each other.
    """
    sets = (
        topic_rows.withColumn(DAY, day_bucket("published")).where(F.col(DAY).isNotNull())
        .groupBy(DAY, "article_id").agg(F.array_sort(F.collect_set("topic")).alias("t"))
    )
    pairs = sets.select(
        DAY,
        F.explode(F.flatten(F.transform("t", lambda a: F.transform(F.filter("t", lambda b: b > a), lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b")))))).alias("p"),
    )
    return pairs.groupBy(DAY, F.col("p.topic_a").alias("topic_a"), F.col("p.topic_b").alias("topic_b")).agg(
        F.count(F.lit(1)).alias("articles")
    )


def duplicate_content_across_links(articles_unique: DataFrame) -> DataFrame:
    """Texts shared byte for byte by two or more article ids, such as syndicated copies.

    Candidates are found on (md5, length) with only ids shuffled; full texts
    of candidate groups are then grouped exactly, so a hash collision can
    never merge different texts.
    """
    a = articles_unique.where(F.col("content").isNotNull()).withColumn("content_md5", F.md5("content")).withColumn("len", F.length("content"))
    candidates = a.groupBy("content_md5", "len").agg(F.count_distinct("article_id").alias("ids")).where(F.col("ids") >= 2)
    dup = a.join(candidates.select("content_md5", "len"), ["content_md5", "len"], "left_semi")
    g = dup.groupBy("content_md5", "content").agg(
        F.count_distinct("article_id").alias("copies"),
        F.array_sort(F.collect_set("article_id")).alias("article_ids"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.min("published").alias("first_published"),
    )
    return g.where(F.col("copies") >= 2).select("content_md5", "copies", "article_ids", "sources", "first_published")


def late_articles(articles: DataFrame, min_lag_hours: float = 24.0) -> DataFrame:
    """Articles first seen at least ``min_lag_hours`` after publication."""
    d = articles.where(F.col("published").isNotNull()).select("article_id", "published", "feed_ingestion").distinct()
    lag = hours_between(F.col("feed_ingestion"), F.col("published"))
    return d.select("article_id", "published", "feed_ingestion", lag.alias("lag_hours"), day_bucket("published").alias(DAY)).where(
        F.col("lag_hours") >= F.lit(min_lag_hours)
    )


def days_to_rebuild(articles: DataFrame, nlp: DataFrame, cut) -> DataFrame:
    """Publication days (NULL included) whose marts change when batches after ``cut`` are added."""
    c = _p(cut)
    new_rows = articles.where((F.col("feed_ingestion") >= c) | (F.col("content_ingestion") >= c)).select("article_id", "published")
    enriched_ids = nlp.where(F.col("processed_at") >= c).select("article_id")
    newly_enriched = articles.join(enriched_ids, "article_id", "left_semi").select("article_id", "published")
    both = new_rows.unionByName(newly_enriched).withColumn(DAY, day_bucket("published"))
    return both.groupBy(DAY).agg(F.count_distinct("article_id").alias("new_articles"))


def article_word_counts(articles: DataFrame) -> DataFrame:
    """Word count of each articles row: U+0020 spaces + 1."""
    return articles.select("article_id", word_count("content").alias("word_count"))


def select_ingested_on(articles: DataFrame, day) -> DataFrame:
    """(article_id, content) of articles whose content was first ingested on ``day``."""
    return articles.where(day_bucket("content_ingestion") == _p(day)).select("article_id", "content")


def select_unenriched_articles(articles_unique: DataFrame, nlp: DataFrame) -> DataFrame:
    """Articles with no row in the enrichment log yet, whatever their day."""
    return articles_unique.join(nlp.select("article_id"), "article_id", "left_anti").select(
        "article_id", "content", "content_ingestion"
    )


def check_batch_arrived(content: DataFrame, day) -> DataFrame:
    """Exactly one row: the day, its content row count and whether any arrived."""
    counted = content.where(day_bucket("ingested_at") == _p(day)).agg(F.count(F.lit(1)).alias("content_rows"))
    return counted.select(_p(day).cast("date").alias("ingest_date"), "content_rows", (F.col("content_rows") > 0).alias("arrived"))


# -- runners -------------------------------------------------------------------

DEFAULT_REBUILD_DAYS = 7


def latest_run(feed: DataFrame) -> Column:
    """Time of the latest feed run, as a lazy scalar subquery."""
    return feed.agg(F.max("ingested_at")).scalar()


def latest_run_day(feed: DataFrame) -> Column:
    return feed.agg(F.max(day_bucket("ingested_at"))).scalar()


def run_verify_article_ids(spark: SparkSession, root: str) -> DataFrame:
    return verify_article_ids(NewsTables(spark, root).feed_entries)


def run_parse_published_dates(spark: SparkSession, root: str) -> DataFrame:
    return parse_published_dates(NewsTables(spark, root).feed_entries)


def run_article_sightings(spark: SparkSession, root: str) -> DataFrame:
    t = NewsTables(spark, root)
    return article_sightings(t.feed_entries, t.article_content)


def run_run_ingestion_stats(spark: SparkSession, root: str) -> DataFrame:
    return run_ingestion_stats(NewsTables(spark, root).feed_entries)


def run_fetch_success_by_source(spark: SparkSession, root: str) -> DataFrame:
    t = NewsTables(spark, root)
    return fetch_success_by_source(t.feed_entries, t.article_content)


def run_source_freshness(spark: SparkSession, root: str, as_of=None, max_silence_hours: float = 48.0) -> DataFrame:
    """Freshness as of the latest feed run (by default)."""
    t = NewsTables(spark, root)
    return source_freshness(t.feed_sources, t.feed_entries, latest_run(t.feed_entries) if as_of is None else as_of, max_silence_hours)


def run_source_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return source_latency_percentiles(NewsTables(spark, root).feed_entries)


def run_approx_distinct_entities_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_entities_per_day(model(spark, root).entity_rows)


def run_approx_top_entities(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_entities(model(spark, root).entity_rows)


def run_topic_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return topic_cooccurrence(model(spark, root).topic_rows)


def run_duplicate_content_across_links(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_content_across_links(model(spark, root).articles_unique)


def run_duplicate_links_same_run(spark: SparkSession, root: str) -> DataFrame:
    """Article ids listed more than once within one feed run."""
    feed = NewsTables(spark, root).feed_entries
    return feed.groupBy("article_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("entry_rows"), F.array_sort(F.collect_set("source")).alias("sources")
    ).where(F.col("entry_rows") > 1)


def run_late_articles(spark: SparkSession, root: str, min_lag_hours: float = 24.0) -> DataFrame:
    return late_articles(model(spark, root).articles, min_lag_hours)


def default_cut(feed: DataFrame) -> Column:
    """Midnight UTC a week before the latest feed run day."""
    return utc_midnight(F.date_sub(latest_run_day(feed), DEFAULT_REBUILD_DAYS))


def run_days_to_rebuild(spark: SparkSession, root: str, cut=None) -> DataFrame:
    m = shared_model(spark, root)
    return days_to_rebuild(m.articles, m.tables.nlp_enrichment, default_cut(m.tables.feed_entries) if cut is None else cut)


def run_article_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return article_word_counts(model(spark, root).articles)


def run_select_ingested_on(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Articles first ingested on ``day`` (default: the latest feed run day)."""
    m = model(spark, root)
    return select_ingested_on(m.articles, latest_run_day(m.tables.feed_entries) if day is None else day)


def run_select_unenriched_articles(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return select_unenriched_articles(m.articles_unique, m.tables.nlp_enrichment)


def run_check_batch_arrived(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Whether the content batch of ``day`` (default: the latest feed run day) has landed."""
    t = NewsTables(spark, root)
    return check_batch_arrived(t.article_content, latest_run_day(t.feed_entries) if day is None else day)


# SQL statements (DuckDB dialect) for the runners with their defaults.

_DAY_OF = "CAST({} AT TIME ZONE 'UTC' AS DATE)"
_LATEST_RUN = "(SELECT max(ingested_at) FROM feed_entries)"
_LATEST_RUN_DAY = f"(SELECT max({_DAY_OF.format('ingested_at')}) FROM feed_entries)"
_HOURS = "((epoch_us({0}) - epoch_us({1})) / 3600000000.0)"

VERIFY_ARTICLE_IDS_SQL = """
SELECT article_id, link, md5(coalesce(link, '')) AS expected_id FROM feed_entries
WHERE article_id IS DISTINCT FROM md5(coalesce(link, ''))
"""

ARTICLE_SIGHTINGS_SQL = """
WITH f AS (SELECT article_id, min(ingested_at) AS first_feed_at, max(ingested_at) AS last_feed_at, count(*) AS feed_rows
           FROM feed_entries WHERE article_id IS NOT NULL GROUP BY 1),
c AS (SELECT article_id, min(ingested_at) AS first_content_at, max(ingested_at) AS last_content_at, count(*) AS content_rows
      FROM article_content WHERE article_id IS NOT NULL GROUP BY 1)
SELECT coalesce(f.article_id, c.article_id) AS article_id, first_feed_at, last_feed_at, coalesce(feed_rows, 0) AS feed_rows,
       first_content_at, last_content_at, coalesce(content_rows, 0) AS content_rows
FROM f FULL OUTER JOIN c ON f.article_id = c.article_id
"""

RUN_INGESTION_STATS_SQL = """
WITH firsts AS (SELECT article_id, min(ingested_at) AS t FROM feed_entries WHERE article_id IS NOT NULL GROUP BY 1)
SELECT e.ingested_at, e.source, count(*) AS entry_rows, count(DISTINCT e.article_id) AS distinct_articles,
       count(DISTINCT CASE WHEN f.t = e.ingested_at THEN e.article_id END) AS new_articles
FROM feed_entries e LEFT JOIN firsts f ON e.article_id = f.article_id
GROUP BY 1, 2
"""

FETCH_SUCCESS_BY_SOURCE_SQL = """
WITH l AS (SELECT DISTINCT source, article_id FROM feed_entries WHERE link <> '' AND article_id IS NOT NULL),
agg AS (SELECT l.source, count(*) AS linked_articles,
               count_if(l.article_id IN (SELECT article_id FROM article_content)) AS fetched_articles
        FROM l GROUP BY 1)
SELECT s.source, coalesce(linked_articles, 0) AS linked_articles, coalesce(fetched_articles, 0) AS fetched_articles,
       CASE WHEN linked_articles > 0 THEN fetched_articles / linked_articles END AS fetch_rate
FROM (SELECT DISTINCT source FROM feed_entries) s LEFT JOIN agg ON s.source IS NOT DISTINCT FROM agg.source
"""

SOURCE_FRESHNESS_SQL = f"""
WITH last AS (SELECT source, max(ingested_at) AS last_ingested_at FROM feed_entries
              WHERE ingested_at <= {_LATEST_RUN} GROUP BY 1)
SELECT r.source, l.last_ingested_at,
       l.last_ingested_at IS NULL OR {_HOURS.format(_LATEST_RUN, 'l.last_ingested_at')} > 48.0 AS silent
FROM feed_sources r LEFT JOIN last l ON r.source = l.source
"""

TOPIC_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT DISTINCT {_DAY_OF.format('published')} AS published_date, article_id, topic
           FROM ({TOPIC_ROWS_SQL}) WHERE published IS NOT NULL)
SELECT a.published_date, a.topic AS topic_a, b.topic AS topic_b, count(DISTINCT a.article_id) AS articles
FROM t a JOIN t b ON a.published_date = b.published_date AND a.article_id = b.article_id AND a.topic < b.topic
GROUP BY 1, 2, 3
"""

DUPLICATE_CONTENT_ACROSS_LINKS_SQL = f"""
SELECT md5(content) AS content_md5, count(DISTINCT article_id) AS copies,
       list_sort(list(DISTINCT article_id)) AS article_ids, list_sort(list(DISTINCT source)) AS sources,
       min(published) AS first_published
FROM ({ARTICLES_UNIQUE_SQL}) WHERE content IS NOT NULL
GROUP BY content HAVING count(DISTINCT article_id) >= 2
"""

DUPLICATE_LINKS_SAME_RUN_SQL = """
SELECT article_id, ingested_at, count(*) AS entry_rows, list_sort(list(DISTINCT source)) AS sources
FROM feed_entries GROUP BY 1, 2 HAVING count(*) > 1
"""

LATE_ARTICLES_SQL = f"""
WITH d AS (SELECT DISTINCT article_id, published, feed_ingestion FROM ({ARTICLES_SQL}) WHERE published IS NOT NULL)
SELECT article_id, published, feed_ingestion, {_HOURS.format('feed_ingestion', 'published')} AS lag_hours,
       {_DAY_OF.format('published')} AS published_date
FROM d WHERE {_HOURS.format('feed_ingestion', 'published')} >= 24.0
"""

_CUT = f"(CAST({_LATEST_RUN_DAY} - {DEFAULT_REBUILD_DAYS} AS TIMESTAMP) AT TIME ZONE 'UTC')"

DAYS_TO_REBUILD_SQL = f"""
WITH a AS ({ARTICLES_SQL}),
x AS (
  SELECT article_id, published FROM a WHERE feed_ingestion >= {_CUT} OR content_ingestion >= {_CUT}
  UNION ALL
  SELECT article_id, published FROM a WHERE article_id IN (SELECT article_id FROM nlp_enrichment WHERE processed_at >= {_CUT})
)
SELECT {_DAY_OF.format('published')} AS published_date, count(DISTINCT article_id) AS new_articles FROM x GROUP BY 1
"""

ARTICLE_WORD_COUNTS_SQL = f"""
SELECT article_id, length(content) - length(replace(content, ' ', '')) + 1 AS word_count FROM ({ARTICLES_SQL})
"""

SELECT_INGESTED_ON_SQL = f"""
SELECT article_id, content FROM ({ARTICLES_SQL}) WHERE {_DAY_OF.format('content_ingestion')} = {_LATEST_RUN_DAY}
"""

SELECT_UNENRICHED_ARTICLES_SQL = f"""
SELECT article_id, content, content_ingestion FROM ({ARTICLES_UNIQUE_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM nlp_enrichment n WHERE n.article_id = a.article_id)
"""

CHECK_BATCH_ARRIVED_SQL = f"""
SELECT {_LATEST_RUN_DAY} AS ingest_date, count(*) AS content_rows, count(*) > 0 AS arrived
FROM article_content WHERE {_DAY_OF.format('ingested_at')} = {_LATEST_RUN_DAY}
"""

APPROX_TOP_ENTITIES_SQL = f"""
WITH e AS ({ENTITY_ROWS_SQL})
SELECT entity_label, entity_text, count(*) AS est_mentions FROM e
GROUP BY 1, 2 HAVING count(*) >= 0.01 * (SELECT count(*) FROM e)
"""


def entity_cooccurrence(entity_rows: DataFrame) -> DataFrame:
    """Per day, how many articles mention each pair of different entities together.

    An article's repeated mentions, rows and log rows count once; undated rows
    are left out. The first entity of a pair has the smaller (text, label).
    """
    e = entity_rows.select(
        day_bucket("published").alias("published_date"), "article_id", F.struct("entity_text", "entity_label").alias("e"),
    ).where("published_date is not null").distinct()
    pairs = e.withColumnRenamed("e", "a").join(e.withColumnRenamed("e", "b"), ["published_date", "article_id"]).where("a < b")
    return pairs.groupBy("published_date", "a", "b").agg(F.count("*").alias("articles")).select(
        "published_date", F.col("a.entity_label").alias("label_a"), F.col("a.entity_text").alias("text_a"),
        F.col("b.entity_label").alias("label_b"), F.col("b.entity_text").alias("text_b"), "articles")


def run_entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of entities that articles mention together, by publication day."""
    return entity_cooccurrence(model(spark, root).entity_rows)


def article_revisions(feed: DataFrame, content: DataFrame) -> DataFrame:
    """Each wording of an article's title and text, and from when to when it stood.

    The entries without a link share one id, so their titles are left out. If
    the rows of one run differ, the smallest value counts for that run.
    """
    values = feed.where("link != ''").select("article_id", F.lit("title").alias("field"), "ingested_at", F.col("title").alias("value")).union(
        content.select("article_id", F.lit("content"), "ingested_at", "content"))
    runs = values.groupBy("article_id", "field", "ingested_at").agg(F.min("value").alias("value"))
    w = Window.partitionBy("article_id", "field").orderBy("ingested_at")
    first = runs.withColumn("new", (F.row_number().over(w) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(w))).where("new")
    return first.select(
        "article_id", "field", F.row_number().over(w).alias("revision"), "value",
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(w).alias("valid_to"))


def run_article_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The edit history of every article."""
    t = model(spark, root).tables
    return article_revisions(t.feed_entries, t.article_content)


ENTITY_COOCCURRENCE_SQL = f"""
WITH e AS (SELECT DISTINCT published::DATE AS d, article_id, entity_label AS l, entity_text AS t
           FROM ({ENTITY_ROWS_SQL}) WHERE published IS NOT NULL)
SELECT a.d AS published_date, a.l AS label_a, a.t AS text_a, b.l AS label_b, b.t AS text_b, count(*) AS articles
FROM e a JOIN e b ON a.d = b.d AND a.article_id = b.article_id AND (a.t < b.t OR (a.t = b.t AND a.l < b.l))
GROUP BY ALL
"""

ARTICLE_REVISIONS_SQL = """
WITH v AS (
  SELECT article_id, 'title' AS field, ingested_at, min(title) AS value FROM feed_entries WHERE link <> '' GROUP BY ALL
  UNION ALL
  SELECT article_id, 'content', ingested_at, min(content) FROM article_content GROUP BY ALL),
n AS (SELECT *, lag(value) OVER w AS old, row_number() OVER w AS k FROM v
      WINDOW w AS (PARTITION BY article_id, field ORDER BY ingested_at)),
r AS (SELECT * FROM n WHERE k = 1 OR value IS DISTINCT FROM old)
SELECT article_id, field, row_number() OVER w AS revision, value, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM r WINDOW w AS (PARTITION BY article_id, field ORDER BY ingested_at)
"""
