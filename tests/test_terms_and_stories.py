"""Word trends against their statement; planted stories come together; model agreement judges held-out articles only."""

import datetime as dt
import random

import pytest

from newslens.operators.models import ModelSpec
from newslens.plans import agreement, stories, terms
from newslens.plans.articles import model
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_term_trends_match_their_statement(spark, folder):
    root = data_dir(folder)
    assert_same_rows(rows_of_spark(terms.run_term_trends(spark, root)), rows_of_duck(duck(root), terms.TERM_TRENDS_SQL), "terms")


def test_term_trends_by_hand(spark):
    day = dt.datetime(2026, 3, 1)
    rows = [("a", day, "Rain, rain"), ("b", day, "RAIN café"), ("c", day + dt.timedelta(days=7), "rain"), ("d", day + dt.timedelta(days=8), "rain"), ("e", None, "rain")]
    counts = terms.term_counts(spark.createDataFrame(rows, "article_id string, published timestamp, content string"))
    got = {(r.published_date.day, r.term): tuple(r)[2:] for r in terms.term_trends(counts).collect()}
    assert got == {(1, "rain"): (2, None, None), (1, "café"): (1, None, None), (8, "rain"): (1, 2 / 7, (1 - 2 / 7) / (2 / 7)), (9, "rain"): (1, 1 / 7, pytest.approx(6))}


def test_planted_stories(spark):
    # Made-up articles for the test: random words, and in each story some words and a name that its articles share.
    rng = random.Random(7)
    common = [f"word{k}" for k in range(1500)]
    rows, names, want = [], [], {}

    def add(story, day, extra, name=None):
        i = f"id{len(rows):04}"
        rows.append((i, f"source{rng.randrange(9)}", dt.datetime(2026, 3, 1) + dt.timedelta(days=day, minutes=rng.randrange(1440)), f"Title {i}",
                     " ".join(rng.sample(common, 60) + rng.sample(extra, min(len(extra), 9)))))
        names.append((i, [(name, "ORG")] if name else []))
        want[i] = story or i

    for day in range(30):
        for _ in range(20):
            add(None, day, [])
    for story, (first, last, n) in enumerate([(3, 4, 5), (3, 4, 4), (10, 18, 40), (20, 20, 150)], 1):
        for k in range(n):
            add(story, first + (last - first) * k // max(1, n - 1), [f"story{story}event{j}" for j in range(10)], f"Company {story}")
    articles = spark.createDataFrame(rows, "article_id string, source string, published timestamp, title string, content string")
    nlp = spark.createDataFrame(names, "article_id string, entities array<struct<text: string, label: string>>")
    got = {r.article_id: r for r in stories.story_threads(articles, nlp).collect()}
    assert len(got) == len(rows)
    groups = {}
    for i, story in want.items():
        groups.setdefault(story, set()).add(got[i].thread_id)
    assert {story: len(threads) for story, threads in groups.items() if len(threads) > 1} == {}
    assert len({t for threads in groups.values() for t in threads}) == len(groups)
    assert {got[i].thread_articles for i, story in want.items() if story == 4} == {150}


def test_given_articles_have_one_thread_each(spark, sf0001):
    rows = stories.run_story_threads(spark, sf0001).collect()
    assert len(rows) == len({r.article_id for r in rows}) == model(spark, sf0001).articles_unique.where("published is not null").count()


class Always:
    def __init__(self, label):
        self.label = label

    def predict(self, texts):
        return [(self.label, 1.0)] * len(texts)


def test_agreement_of_a_constant_model(spark, sf001):
    got = {r.sentiment: r for r in agreement.run_sentiment_model_agreement(spark, sf001, sentiment_model=ModelSpec("always", lambda: Always("POSITIVE"))).collect()}
    assert got["POSITIVE"].agreement == 1 and got["NEGATIVE"].agreement == 0 and got["NEGATIVE"].held_out > 0


def test_model_learns_from_early_rows_only(spark):
    # Made-up texts for the test, whose label is plain from one word. After the cut, the stored labels are the wrong ones.
    good, bad, cut = "a fine day for all", "a grim day for all", dt.datetime(2026, 4, 1)
    articles = spark.createDataFrame([(f"{k}", good if k % 2 else bad) for k in range(60)], "article_id string, content string")
    early = [(f"{k}", "POSITIVE" if k % 2 else "NEGATIVE", cut - dt.timedelta(days=1)) for k in range(40)]
    late = [(f"{k}", "NEGATIVE" if k % 2 else "POSITIVE", cut) for k in range(30, 61)]
    log = spark.createDataFrame(early + late, "article_id string, sentiment string, processed_at timestamp")
    examples, held_out = agreement.split_log(articles, log, cut)
    assert examples.count() == 40 and {r.article_id for r in held_out.collect()} == {f"{k}" for k in range(40, 60)}
    got = {r.sentiment: tuple(r)[1:] for r in agreement.model_agreement(held_out, agreement.learned_model(examples)).collect()}
    assert got == {"POSITIVE": (10, 0, 0.0), "NEGATIVE": (10, 0, 0.0)}
    assert agreement.model_agreement(held_out, agreement.learned_model(examples.where("false"))).count() == 2
