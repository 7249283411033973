"""Monitoring and analysis reports: SQL statements where exact, tolerances where approximate."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from newslens.functions.columns import parse_published
from newslens.plans import monitoring as Mo
from newslens.plans.articles import ARTICLES_WITH_ENRICHMENT_SQL, run_articles_with_enrichment
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = [
    (Mo.run_verify_article_ids, Mo.VERIFY_ARTICLE_IDS_SQL),
    (Mo.run_article_sightings, Mo.ARTICLE_SIGHTINGS_SQL),
    (Mo.run_run_ingestion_stats, Mo.RUN_INGESTION_STATS_SQL),
    (Mo.run_fetch_success_by_source, Mo.FETCH_SUCCESS_BY_SOURCE_SQL),
    (Mo.run_source_freshness, Mo.SOURCE_FRESHNESS_SQL),
    (Mo.run_topic_cooccurrence, Mo.TOPIC_COOCCURRENCE_SQL),
    (Mo.run_duplicate_content_across_links, Mo.DUPLICATE_CONTENT_ACROSS_LINKS_SQL),
    (Mo.run_duplicate_links_same_run, Mo.DUPLICATE_LINKS_SAME_RUN_SQL),
    (Mo.run_late_articles, Mo.LATE_ARTICLES_SQL),
    (Mo.run_days_to_rebuild, Mo.DAYS_TO_REBUILD_SQL),
    (Mo.run_article_word_counts, Mo.ARTICLE_WORD_COUNTS_SQL),
    (Mo.run_select_ingested_on, Mo.SELECT_INGESTED_ON_SQL),
    (Mo.run_select_unenriched_articles, Mo.SELECT_UNENRICHED_ARTICLES_SQL),
    (Mo.run_check_batch_arrived, Mo.CHECK_BATCH_ARRIVED_SQL),
    (Mo.run_approx_top_entities, Mo.APPROX_TOP_ENTITIES_SQL),
    (Mo.run_entity_cooccurrence, Mo.ENTITY_COOCCURRENCE_SQL),
    (Mo.run_article_revisions, Mo.ARTICLE_REVISIONS_SQL),
    (run_articles_with_enrichment, ARTICLES_WITH_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, run, sql):
    root = data_dir(folder)
    assert_same_rows(rows_of_spark(run(spark, root)), rows_of_duck(duck(root), sql), run.__name__)


def test_published_dates_agree_with_landed_parse(spark, sf001):
    """Wherever the feed holds a parsed date for a text, the parser gives the same instant."""
    got = {r.published: r.parsed for r in Mo.run_parse_published_dates(spark, sf001).collect()}
    landed = duck(sf001).execute(
        "SELECT DISTINCT published, published_parsed FROM feed_entries WHERE published IS NOT NULL"
    ).fetchall()
    for text, parsed in landed:
        want = None if parsed is None else parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert got[text] == want, text


@pytest.mark.parametrize("text, want", [
    ("Tue, 10 Mar 2026 20:32:54 +0000", dt.datetime(2026, 3, 10, 20, 32, 54)),
    ("  Fri, 06 Mar 2026 21:22:35 -0400 ", dt.datetime(2026, 3, 7, 1, 22, 35)),
    ("6 Mar 2026 21:22:35 GMT", dt.datetime(2026, 3, 6, 21, 22, 35)),
    ("Thu, 18 Jun 2026 01:05:06 UT", dt.datetime(2026, 6, 18, 1, 5, 6)),
    ("2026-06-18T01:05:06.789Z", dt.datetime(2026, 6, 18, 1, 5, 6)),
    ("2026-03-21T04:35:10+02:00", dt.datetime(2026, 3, 21, 2, 35, 10)),
    ("2026-06-18", dt.datetime(2026, 6, 18, 0, 0, 0)),
    ("2026-02-31", None),
    ("31/02/2026", None),
    ("", None),
    ("yesterday", None),
    (None, None),
    ("Tue, 31 Feb 2026 10:00:00 +0000", None),
    ("29 Feb 2024 10:00:00 GMT", dt.datetime(2024, 2, 29, 10, 0, 0)),
    ("10 Mar 2026 24:00:00 GMT", None),
    ("2026-03-10T10:00:00+0200", None),
    ("2026-03-10 10:00:00", None),
    ("2026-03-10T10:00:00.123456789Z", dt.datetime(2026, 3, 10, 10, 0, 0)),
    ("Foo, 10 Mar 2026 10:00:00 GMT", None),
])
def test_parse_published_cases(spark, text, want):
    df = spark.createDataFrame([(text,)], "published string")
    assert df.select(parse_published("published").alias("p")).first().p == want


def test_latency_percentiles_within_rank_error(spark, sf001):
    got = {r.source: r for r in Mo.run_source_latency_percentiles(spark, sf001).collect()}
    lags = {}
    for r in Mo.publication_lags(Mo.NewsTables(spark, sf001).feed_entries).collect():
        lags.setdefault(r.source, []).append(r.lag_hours)
    assert set(got) == set(lags)
    for source, values in lags.items():
        values.sort()
        n = len(values)
        assert got[source].n == n
        for q, v in ((0.5, got[source].p50), (0.9, got[source].p90), (0.99, got[source].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_entities_within_five_percent(spark, sf001):
    got = {r.published_date: r for r in Mo.run_approx_distinct_entities_per_day(spark, sf001).collect()}
    want = duck(sf001).execute(
        f"SELECT CAST(published AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT (entity_label, entity_text)) "
        f"FROM ({Mo.ENTITY_ROWS_SQL}) WHERE published IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for day, rows, distinct in want:
        assert got[day].mention_rows == rows
        assert abs(got[day].distinct_entities - distinct) <= 0.05 * distinct


def test_white_space_around_dates_is_ignored(spark):
    rows = spark.createDataFrame([("\t2026-03-05\n",), (" \r\n2026-03-05T00:00:00Z\t",), ("2026-\t03-05",)], "raw string")
    got = [r[0] for r in rows.select(parse_published("raw")).collect()]
    assert got == [dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 5), None]


def test_percentage_ties_round_up(spark):
    from newslens.plans.marts import _share

    df = spark.createDataFrame([(23, 160), (1, 3), (0, 7)], "n long, total long")
    assert [r[0] for r in df.select(_share("n", "total")).collect()] == [14.38, 33.33, 0.0]


def test_shared_article_table_has_no_text(spark):
    from newslens.plans.articles import shared_model

    assert "content" not in shared_model(spark, data_dir("sf0.001")).articles.columns
