"""The article table, topic and entity rows and the marts agree with their SQL statements."""

from __future__ import annotations

import pytest

from newslens.plans import articles as A
from newslens.plans import marts as M
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = [
    (A.run_build_articles, A.ARTICLES_SQL),
    (A.run_build_articles_unique, A.ARTICLES_UNIQUE_SQL),
    (A.run_article_topics, A.TOPIC_ROWS_SQL),
    (A.run_article_entities, A.ENTITY_ROWS_SQL),
    (M.run_daily_summary, M.DAILY_SUMMARY_SQL),
    (M.run_daily_summary_article_weighted, M.DAILY_SUMMARY_ARTICLE_WEIGHTED_SQL),
    (M.run_topic_trends, M.TOPIC_TRENDS_SQL),
    (M.run_topic_trends_calendar, M.TOPIC_TRENDS_CALENDAR_SQL),
    (M.run_entity_trends, M.ENTITY_TRENDS_SQL),
    (M.run_entity_trends_true_counts, M.ENTITY_TRENDS_TRUE_COUNTS_SQL),
    (M.run_source_profiles, M.SOURCE_PROFILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, run, sql):
    root = data_dir(folder)
    got = rows_of_spark(run(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert want, "the statement should return rows on these tables"
    assert_same_rows(got, want, run.__name__)
