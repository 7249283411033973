"""Reused passages, full-text search and search alerts: against their statements and on small rows."""

import datetime as dt
import re

import pytest
from newslens.plans import passages, text_search
from newslens.streaming import alerts
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

DAY = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("run", "sql"), [
    (passages.run_passage_reuse, passages.PASSAGE_REUSE_SQL), (text_search.run_search_texts, text_search.SEARCH_TEXTS_SQL),
    (alerts.run_stream_search_alerts, alerts.SEARCH_ALERTS_SQL)], ids=["passages", "search", "alerts"])
def test_results_match_their_statements(spark, folder, run, sql):
    root = data_dir(folder)
    want = rows_of_duck(duck(root), sql)
    assert_same_rows(rows_of_spark(run(spark, root)), want, folder)


def articles(spark, rows):
    return spark.createDataFrame(rows, "article_id string, source string, published timestamp, content string")


def test_passages_come_from_the_earliest_article(spark):
    rows = [("a", "X", DAY, "One two, three four."), ("b", "Y", DAY + dt.timedelta(hours=1), "zero ONE two three four five"),
            ("c", "X", DAY + dt.timedelta(hours=2), "two three four five"), ("d", "Z", DAY, "two three"), ("e", "Z", None, "one two three"), ("f", "Z", DAY, None)]
    got = {tuple(r) for r in passages.passage_reuse(articles(spark, rows), 3).collect()}
    assert got == {("Y", "X", 2, 1), ("X", "Y", 1, 1)}


def test_best_texts_first(spark):
    rows = [("a", "X", DAY, "rain rain sun"), ("b", "Y", DAY, "rain wind sun"), ("c", "Y", DAY, "RAIN wind sun"), ("d", "X", DAY + dt.timedelta(days=1), "rain"), ("e", "X", DAY, "")]
    searches = spark.createDataFrame(
        [(1, None, DAY.date(), DAY.date(), "Rain rain"), (2, "Y", DAY.date(), DAY.date(), "sun, rain"), (3, "All", DAY.date(), None, "rain"), (4, None, DAY.date(), DAY.date(), None)],
        "search_id long, source string, start_day date, end_day date, phrase string")
    got = [tuple(r)[:3] for r in text_search.search_texts(articles(spark, rows), searches, 2).orderBy("search_id", "position").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 1, "b"), (2, 2, "c")]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_passages_are_shuffled_as_numbers(spark):
    rows = spark.createDataFrame([(7, [1, 2, 3, 4]), (8, []), (9, [5, 2, 3, 4]), (10, [1, 2])], "place long, terms array<long>")
    found = passages.article_passages(rows, 3)
    assert {kind for _, kind in found.dtypes} <= {"bigint", "int"}
    places = {}
    for r in found.collect():
        places.setdefault((r.a, r.b), set()).add(r.place)
    assert sorted(map(sorted, places.values())) == [[7], [7, 9], [9]]


def test_scores_are_summed_where_the_articles_are(spark):
    searches = spark.createDataFrame([(1, None, DAY.date(), DAY.date(), "rain")], "search_id long, source string, start_day date, end_day date, phrase string")
    plan = plan_of(text_search.search_texts(articles(spark, [("a", "X", DAY, "rain")]), searches))
    assert not re.search(r"hashpartitioning\(search_id#\d+L?, article_id", plan)


def test_an_article_with_several_sources_and_days(spark):
    searches = spark.createDataFrame(
        [(1, None, DAY.date(), DAY.date(), "rain"), (2, "Y", DAY.date(), dt.date(2026, 3, 9), "rain"), (3, None, DAY.date(), dt.date(2026, 3, 9), "")],
        "search_id long, source string, start_day date, end_day date, phrase string")
    sightings = [("X", 0, 5), ("Y", 1, 3), ("Y", 0, 4), ("X", 1, 2)]
    feed = spark.createDataFrame(
        [("p", "l", s, "Rain", "", DAY + dt.timedelta(days=d), DAY + dt.timedelta(hours=h)) for s, d, h in sightings] + [("q", "l", "X", "rain", "", DAY, DAY)],
        "article_id string, link string, source string, title string, summary string, published_parsed timestamp, ingested_at timestamp")
    found = alerts.first_matches(feed, searches)
    assert sorted((r.search_id, r.article_id, r.alerted_at.hour) for r in found.collect()) == [(1, "p", 4), (1, "q", 0), (2, "p", 3), (3, "p", 2), (3, "q", 0)]
    plan = plan_of(found)
    assert plan.index("Union") < plan.index("hashpartitioning(search_id"), "alerts to articles of one source and day need no shuffle"
