"""Serving queries with their default parameters agree with their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newslens.plans import serving as S
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = [
    (S.run_summary_for_day, S.SUMMARY_FOR_DAY_SQL),
    (S.run_sentiment_breakdown, S.SENTIMENT_BREAKDOWN_SQL),
    (S.run_topics_between, S.TOPICS_BETWEEN_SQL),
    (S.run_sources_between, S.SOURCES_BETWEEN_SQL),
    (S.run_entities_for_day, S.ENTITIES_FOR_DAY_SQL),
    (S.run_entity_totals, S.ENTITY_TOTALS_SQL),
    (S.run_entities_between, S.ENTITIES_BETWEEN_SQL),
    (S.run_entities_between_period_totals, S.ENTITIES_BETWEEN_PERIOD_TOTALS_SQL),
    (S.run_topic_sentiment_totals, S.TOPIC_SENTIMENT_TOTALS_SQL),
    (S.run_entity_sentiment_totals, S.ENTITY_SENTIMENT_TOTALS_SQL),
    (S.run_source_sentiment_totals, S.SOURCE_SENTIMENT_TOTALS_SQL),
    (S.run_topic_trend_series, S.TOPIC_TREND_SERIES_SQL),
    (S.run_entity_trend_series, S.ENTITY_TREND_SERIES_SQL),
    (S.run_top_sources_per_day, S.TOP_SOURCES_PER_DAY_SQL),
    (S.run_top_entities_per_day, S.TOP_ENTITIES_PER_DAY_SQL),
    (S.run_search_articles_day, S.SEARCH_ARTICLES_DAY_SQL),
    (S.run_search_articles_between, S.SEARCH_ARTICLES_BETWEEN_SQL),
    (S.run_search_articles_whole_days, S.SEARCH_ARTICLES_WHOLE_DAYS_SQL),
    (S.run_saved_searches, S.SAVED_SEARCHES_SQL),
    (S.run_saved_entity_searches, S.SAVED_ENTITY_SEARCHES_SQL),
    (S.run_source_topic_mix, S.SOURCE_TOPIC_MIX_SQL),
    (S.run_topic_momentum_leaders, S.TOPIC_MOMENTUM_LEADERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, run, sql):
    root = data_dir(folder)
    got = rows_of_spark(run(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert_same_rows(got, want, run.__name__)


def test_keyed_search_equals_pairwise(spark, monkeypatch):
    import datetime as dt

    # Made-up articles and saved searches for the test.
    arts = spark.createDataFrame([
        ("a1", "Chip Shortage Ends", "l1", "x", dt.datetime(2026, 3, 2, 0, 0), "Fabs reopen; 50% more chips", "A"),
        ("a2", "Back\\slash story", "l2", "x", dt.datetime(2026, 3, 3, 9, 0), "Zürich ÉTÉ report", "B"),
        ("a3", "Nothing", "l3", "x", dt.datetime(2026, 3, 4, 0, 0), None, "A"),
        ("a4", None, "l4", "x", dt.datetime(2026, 3, 5, 12, 0), "chipset news", "B"),
        ("a5", "Undated chip", "l5", "x", None, "chip", "A"),
    ], "article_id string, title string, link string, author string, published timestamp, summary string, source string")
    searches = spark.createDataFrame([
        (1, "All", dt.date(2026, 3, 1), dt.date(2026, 3, 6), "chip"),
        (2, "A", dt.date(2026, 3, 1), dt.date(2026, 3, 6), "CHIP"),
        (3, None, dt.date(2026, 3, 1), dt.date(2026, 3, 4), "50%"),
        (4, "B", dt.date(2026, 3, 1), dt.date(2026, 3, 6), "k\\s"),
        (5, "All", dt.date(2026, 3, 1), dt.date(2026, 3, 6), "été"),
        (6, "All", dt.date(2026, 3, 1), dt.date(2026, 3, 6), "c_ip"),
        (7, "All", dt.date(2026, 3, 2), dt.date(2026, 3, 2), None),
        (8, "All", dt.date(2026, 3, 6), dt.date(2026, 3, 1), "chip"),
        (9, "All", dt.date(2026, 3, 1), None, "chip"),
        (10, "All", dt.date(2026, 3, 1), dt.date(2026, 3, 5), "chipset"),
        (11, "All", dt.date(2026, 3, 1), dt.date(2026, 3, 6), "%"),
        (12, "All", dt.date(2026, 3, 1), dt.date(2026, 3, 6), "sh%ends"),
        (13, "All", dt.date(2026, 3, 1), dt.date(2026, 3, 6), "Z_RICH"),
        (14, "B", dt.date(2026, 3, 1), dt.date(2026, 3, 6), "__"),
    ], "search_id long, source string, start_day date, end_day date, phrase string")
    searches = searches.select("search_id", "source", "start_day", "end_day", "phrase",
                               F.lit(None).cast("string").alias("entity_label"), F.lit(1).alias("min_mentions"))
    fast = rows_of_spark(S.run_saved_article_searches(arts, searches))
    monkeypatch.setattr(S, "ANCHOR", 10_000)
    assert_same_rows(fast, rows_of_spark(S.run_saved_article_searches(arts, searches)), "keyed search")
    got = {(r[0], r[2]) for r in fast}
    # a4 (5 March, noon) is inside search 1's range but after search 10's end at 5 March, midnight.
    assert (1, "l4") in got and (10, "l4") not in got
    assert {(1, "l1"), (2, "l1"), (3, "l1"), (4, "l2"), (5, "l2"), (6, "l1"), (7, "l1")} <= got
    assert not {sid for sid, _ in got} & {8, 9}
    assert {(12, "l1"), (13, "l2"), (11, "l1"), (14, "l2")} <= got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyed_search_equals_pairwise_on_saved_searches(spark, folder, monkeypatch):
    from newslens.plans.articles import model

    m = model(spark, data_dir(folder))
    fast = rows_of_spark(S.run_saved_article_searches(m.articles, m.tables.saved_searches))
    monkeypatch.setattr(S, "ANCHOR", 10_000)
    assert_same_rows(fast, rows_of_spark(S.run_saved_article_searches(m.articles, m.tables.saved_searches)), folder)
