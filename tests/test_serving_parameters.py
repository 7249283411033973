"""Serving queries with values that occur in the tables, and over marts that a refresh has stored."""

from __future__ import annotations

import datetime as dt

import pytest
from newslens.plans import marts
from newslens.plans import serving as S
from newslens.plans.articles import ARTICLES_SQL
from newslens.sources.tables import NewsTables
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

MIDNIGHT = "CAST(DATE '{}' AS TIMESTAMP) AT TIME ZONE 'UTC'"


@pytest.fixture(scope="module")
def con():
    con = duck(data_dir("sf0.01"))
    con.execute(f"CREATE TABLE trends AS {marts.ENTITY_TRENDS_SQL}")
    con.execute(f"CREATE TABLE articles AS {ARTICLES_SQL}")
    return con


def check(df, con, sql):
    want = rows_of_duck(con, sql)
    assert want
    assert_same_rows(rows_of_spark(df), want)


def test_entities_of_a_label(spark, con):
    root = data_dir("sf0.01")
    day, label = con.execute("""SELECT published_date, entity_label FROM trends WHERE published_date IS NOT NULL
                                GROUP BY ALL ORDER BY sum(mention_count) DESC, 1, 2 LIMIT 1""").fetchone()
    start = day - dt.timedelta(days=6)
    check(S.run_entities_for_day(spark, root, day, label, 2), con,
          f"SELECT * FROM trends WHERE published_date = DATE '{day}' AND entity_label = '{label}' AND mention_count >= 2")
    check(S.run_entities_between(spark, root, start, day, label, 20), con, f"""
          SELECT * FROM (SELECT *, CAST(sum(mention_count) OVER (PARTITION BY entity_label, entity_text) AS BIGINT) AS total FROM trends)
          WHERE published_date BETWEEN DATE '{start}' AND DATE '{day}' AND entity_label = '{label}' AND total >= 20""")


def test_search_of_a_source_and_phrase(spark, con):
    root = data_dir("sf0.01")
    day, source, title = con.execute("""
        SELECT CAST(published AT TIME ZONE 'UTC' AS DATE), source, title FROM articles
        WHERE CAST(published AT TIME ZONE 'UTC' AS TIME) = TIME '00:00:00' AND length(title) > 8 AND source IS NOT NULL
        ORDER BY published, title LIMIT 1""").fetchone()
    phrase = max(title.split(), key=len).strip(".,:;!?'").upper()
    start, after = day - dt.timedelta(days=20), day + dt.timedelta(days=1)
    rows = f"""SELECT title, link, author, published, summary, source FROM articles
               WHERE source = '{source}' AND (contains(lower(title), lower('{phrase}')) OR contains(lower(summary), lower('{phrase}')))"""
    check(S.run_search_articles_day(spark, root, source, day, phrase), con, f"{rows} AND published = {MIDNIGHT.format(day)}")
    check(S.run_search_articles_between(spark, root, source, start, day, phrase), con,
          f"{rows} AND published BETWEEN {MIDNIGHT.format(start)} AND {MIDNIGHT.format(day)}")
    check(S.run_search_articles_whole_days(spark, root, source, start, day, phrase), con,
          f"{rows} AND published >= {MIDNIGHT.format(start)} AND published < {MIDNIGHT.format(after)}")
