"""Properties of the jobs: partitioning does not change results, plans stay JVM-side,
a repeated refresh changes nothing, and a late article revises its old day."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from newslens.operators.lookups import load_taxonomy
from newslens.operators.topics import classify_topics, score_topics
from newslens.plans import marts
from newslens.plans.articles import article_entities, article_topics, build_articles, model
from newslens.sources.tables import NewsTables
from tests.compare import assert_same_rows, rows_of_spark


def _marts(feed, content, nlp):
    a = build_articles(feed, content)
    t, e = article_topics(a, nlp), article_entities(a, nlp)
    return {
        "daily_summary": marts.daily_summary(a, t, e),
        "topic_trends": marts.topic_trends(t),
        "entity_trends": marts.entity_trends(e),
        "source_profiles": marts.source_profiles(a, nlp),
    }


def test_results_survive_repartitioning(spark, odd):
    t = NewsTables(spark, odd)
    base = _marts(t.feed_entries, t.article_content, t.nlp_enrichment)
    shuffled = _marts(t.feed_entries.repartition(7, "source"), t.article_content.repartition(5),
                      t.nlp_enrichment.repartition(3, "sentiment"))
    for name in base:
        assert_same_rows(rows_of_spark(shuffled[name]), rows_of_spark(base[name]), name)


def _python_nodes(plan: str) -> int:
    return len(re.findall(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan))


def _unpartitioned_windows(plan: str) -> int:
    return len(re.findall(r"Window \[[^\n]*\], \[\], \[", plan))


@pytest.mark.parametrize("name", ["daily_summary", "topic_trends", "entity_trends", "source_profiles", "classify", "score"])
def test_plans_stay_in_the_jvm(spark, sf001, name):
    m = model(spark, sf001)
    if name in ("classify", "score"):
        tax = load_taxonomy(m.tables.topic_keywords)
        df = (classify_topics if name == "classify" else score_topics)(m.articles_unique, tax)
    else:
        df = _marts(m.tables.feed_entries, m.tables.article_content, m.tables.nlp_enrichment)[name]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert _python_nodes(plan) == 0
    assert _unpartitioned_windows(plan) == 0


def test_late_article_revises_its_day(spark, sf001):
    t = NewsTables(spark, sf001)
    feed, content, nlp = t.feed_entries, t.article_content, t.nlp_enrichment
    before = {(r.published_date, r.topic): r.article_count for r in _marts(feed, content, nlp)["topic_trends"].collect()}
    day = sorted(d for d, _ in before if d is not None)[0]
    late_ts = dt.datetime.combine(day, dt.time(8)) + dt.timedelta(days=40)
    # A made-up article published on the first day but first seen forty days later.
    feed_row = feed.limit(1).select(
        F.lit("late-article").alias("article_id"), *[c for c in feed.columns if c not in ("article_id", "published_parsed", "ingested_at")],
        F.lit(dt.datetime.combine(day, dt.time(9))).alias("published_parsed"), F.lit(late_ts).alias("ingested_at"),
    ).select(*feed.columns)
    content_row = spark.createDataFrame([("late-article", "late text", late_ts)], content.schema)
    nlp_row = spark.createDataFrame([("late-article", "POSITIVE", 0.9, ["Space"], [], late_ts)], nlp.schema)
    after = {(r.published_date, r.topic): r.article_count for r in _marts(
        feed.unionByName(feed_row), content.unionByName(content_row), nlp.unionByName(nlp_row))["topic_trends"].collect()}
    assert after[(day, "Space")] == before.get((day, "Space"), 0) + 1
    assert {k: v for k, v in after.items() if k != (day, "Space")} == {k: v for k, v in before.items() if k != (day, "Space")}


def test_two_stage_top_k_equals_one_stage(spark):
    from newslens.operators.ranking import top_k

    # A made-up hot day holding most rows, with many tied counts.
    rows = [("hot", f"e{i:04d}", i % 7) for i in range(3000)] + [("cold", f"e{i}", i % 3) for i in range(5)]
    counts = spark.createDataFrame(rows, "day string, name string, n long")
    order = [F.desc("n"), F.asc("name")]
    for k in (1, 3, 50):
        one = sorted(top_k(counts, ["day"], order, k).collect())
        two = sorted(top_k(counts, ["day"], order, k, salt_by=["name"], buckets=16).collect())
        assert one == two


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from newslens.plans import serving

    def run():
        t = NewsTables(spark, sf001)
        out = {k: rows_of_spark(v) for k, v in _marts(t.feed_entries, t.article_content, t.nlp_enrichment).items()}
        a = build_articles(t.feed_entries, t.article_content)
        out["search"] = rows_of_spark(serving.search_articles_between(a, "All", dt.date(2026, 4, 1), dt.date(2026, 4, 30), ""))
        out["mix"] = rows_of_spark(serving.source_topic_mix(article_topics(a, t.nlp_enrichment)))
        return out

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name in utc:
        assert_same_rows(shifted[name], utc[name], name)
