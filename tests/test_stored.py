"""Stored tables: replaced in one step, read by name, and read alone by the dashboard."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslens.plans import marts, stored
from newslens.plans.articles import ARTICLES_SQL, ENTITY_ROWS_SQL, TOPIC_ROWS_SQL
from newslens.plans.serving import dashboard_rows
from newslens.sources.tables import NewsTables
from newslens.sources.warehouse import materialize
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

SQL = {
    "silver.articles": ARTICLES_SQL, "intermediate.int_articles_topics": TOPIC_ROWS_SQL, "intermediate.int_articles_entities": ENTITY_ROWS_SQL,
    "gold.daily_summary": marts.DAILY_SUMMARY_SQL, "gold.topic_trends": marts.TOPIC_TRENDS_SQL,
    "gold.entity_trends": marts.ENTITY_TRENDS_SQL, "gold.source_profiles": marts.SOURCE_PROFILES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuilt_tables_equal_their_statements(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    counts = rows_of_spark(stored.run_rebuild_stored_tables(spark, root))
    assert_same_rows(counts, rows_of_duck(con, stored.STORED_COUNTS_SQL), "counts")
    for name, sql in SQL.items():
        want = con.execute(sql)
        columns = [c[0] for c in want.description]
        assert_same_rows(rows_of_spark(spark.table(name).select(*columns)), rows_of_duck(con, sql), name)
    assert rows_of_spark(stored.run_rebuild_stored_tables(spark, root, cut=dt.datetime(2026, 4, 1))) == counts


def test_dashboard_reads_only_its_days_of_the_stored_marts(spark, sf001):
    t = NewsTables(spark, sf001)
    cut = dt.datetime(2026, 5, 1)
    start, end = dt.date(2026, 4, 10), dt.date(2026, 4, 12)
    got = stored.run_dashboard_from_stored_marts(spark, sf001, start, end, cut)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(published_date") == 4 and "feed_entries" not in plan and "article_content" not in plan
    feed, content, nlp = stored.landed_before(t, cut)
    from newslens.plans.articles import article_entities, article_topics, build_articles

    articles = build_articles(feed, content)
    topics, entities = article_topics(articles, nlp), article_entities(articles, nlp)
    want = dashboard_rows(marts.daily_summary(articles, topics, entities), marts.topic_trends(topics), marts.entity_trends(entities),
                          marts.source_profiles(articles, nlp), start, end)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), "dashboard")
    assert {r.mart for r in got.collect()} == {"daily_summary", "topic_trends", "entity_trends", "source_profiles"}
    assert stored.run_dashboard_from_stored_marts(spark, sf001, end, start, cut).count() == 0


def test_replacing_a_table_of_days(spark):
    rows = [(dt.date(2026, 1, 1), 1), (dt.date(2026, 1, 2), 2), (None, 3)]
    df = spark.createDataFrame(rows, "d date, n int")
    before = materialize(df, "gold_test", "days", day="d")
    materialize(df.where("n = 2"), "gold_test", "days", day="d")
    assert spark.table("gold_test.days").select("d", "n").collect() == [(dt.date(2026, 1, 2), 2)]
    assert sorted(before.collect(), key=lambda r: r.n) == rows  # a reader that began earlier keeps its rows
    assert materialize(df.where("n > 9"), "gold_test", "days", day="d").collect() == []
    assert materialize(df.withColumn("m", F.lit("x")), "gold_test", "days", day="d").count() == 3
    for day in (None, "d", None):  # another layout
        assert sorted(materialize(df, "gold_test", "days", day=day).collect(), key=lambda r: r.n) == rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reclassified_log(spark, folder):
    from newslens.plans.enrichment import run_classify_topics

    root = data_dir(folder)
    topics = {r.article_id: r.topics for r in run_classify_topics(spark, root).collect()}
    log = NewsTables(spark, root).nlp_enrichment
    place = log.columns.index("topics")
    want = [tuple(topics.get(r.article_id, r.topics) if k == place else v for k, v in enumerate(r)) for r in log.collect()]
    got = stored.run_reclassify_enrichment_log(spark, root)
    assert got.columns == log.columns
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert sorted(map(repr, map(tuple, spark.table("silver.nlp_articles").collect()))) == sorted(map(repr, want))
