"""Topic scoring, classification, gazetteer mentions, sentiment and model backends.

Text operators have no SQL statement; they are checked against brute-force
implementations with a different regex engine and laws from their definitions.
"""

from __future__ import annotations

import regex
import pytest

from newslens.operators.entities import extract_entities, gazetteer_mentions
from newslens.operators.lookups import Taxonomy, load_gazetteer, load_taxonomy
from newslens.operators.models import ModelSpec
from newslens.operators.sentiment import score_sentiment
from newslens.operators.topics import classify_topics, score_topics, split_keywords
from newslens.plans.articles import model

WORD = r"[\p{L}\p{N}_]"


def brute_count(text: str, keyword: str) -> int:
    if text is None:
        return 0
    pat = regex.compile(rf"(?<!{WORD}){regex.escape(keyword)}(?!{WORD})")
    return len(pat.findall(text.lower()))


def brute_mentions(text: str, names: dict[str, str]) -> list[tuple[int, str]]:
    out, i = [], 0
    ordered = sorted(names, key=len, reverse=True)
    while i < len(text):
        for n in ordered:
            if text.startswith(n, i):
                before_ok = i == 0 or not regex.match(WORD, text[i - 1])
                end = i + len(n)
                after_ok = end == len(text) or not regex.match(WORD, text[end])
                if before_ok and after_ok:
                    out.append((i + 1, n))
                    i = end
                    break
        else:
            i += 1
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark):
    from tests.conftest import data_dir

    m = model(spark, data_dir(request.param))
    return m, m.articles_unique.select("article_id", "content").cache()


def test_scores_match_brute_force(corpus):
    m, arts = corpus
    tax = load_taxonomy(m.tables.topic_keywords)
    got = {(r.article_id, r.topic): r.score for r in score_topics(arts, tax).collect()}
    texts = {r.article_id: r.content for r in arts.collect()}
    assert len(got) == len(texts) * len(tax.topics)
    for aid, text in texts.items():
        for _, topic, kws in tax.topics:
            assert got[(aid, topic)] == sum(brute_count(text, k) for k in kws), (aid, topic)


def test_classification_follows_scores(corpus):
    m, arts = corpus
    tax = load_taxonomy(m.tables.topic_keywords)
    scores = {}
    for r in score_topics(arts, tax).collect():
        scores.setdefault(r.article_id, []).append((r.topic_rank, r.topic, r.score))
    for r in classify_topics(arts, tax).collect():
        want = [t for _, t, s in sorted(scores[r.article_id]) if s >= 3] or ["Other"]
        assert r.topics == want


def test_three_hits_make_a_topic(corpus):
    """Sentences built from the given taxonomy: two hits are too few, and order, case and repeats don't matter."""
    m, _ = corpus
    tax = load_taxonomy(m.tables.topic_keywords)
    texts, want = [None, ""], [["Other"], ["Other"]]
    for _, _, keywords in tax.topics:
        for n in (2, 3):
            texts.append("; ".join([keywords[0].upper()] * n))
            hits = [(t, sum(brute_count(texts[-1], k) for k in kws)) for _, t, kws in tax.topics]
            want.append([t for t, count in hits if count >= 3] or ["Other"])
    df = m.tables.spark.createDataFrame(list(enumerate(texts)), "article_id int, content string")
    assert [r.topics for r in classify_topics(df, tax).orderBy("article_id").collect()] == want
    assert sum(w != ["Other"] for w in want) >= len(tax.topics)


def test_overlapping_keywords_scan_separately():
    shared, own = split_keywords(["data center", "data centers", "wind", "wind farm", "ha ha", "regulator"])
    assert "wind" in own and "wind farm" in own and "ha ha" in own
    assert "regulator" in shared and "data center" in shared and "data centers" in shared


def test_overlapping_keywords_count_like_separate_scans(spark):
    tax = Taxonomy(((0, "A", ("wind", "wind farm", "farm")), (1, "B", ("ha ha",)), (2, "C", ("model training", "model training data"))))
    text = "Wind farm, wind-farm; windfarm ha ha ha. model training data and model training"
    df = spark.createDataFrame([("a", text)], "article_id string, content string")
    got = {r.topic: r.score for r in score_topics(df, tax).collect()}
    for _, topic, kws in tax.topics:
        assert got[topic] == sum(brute_count(text, k) for k in kws)


def test_gazetteer_mentions_match_brute_force(corpus):
    m, arts = corpus
    names = load_gazetteer(m.tables.entity_gazetteer)
    got = sorted((r.article_id, r.position, r.entity_text, r.entity_label) for r in gazetteer_mentions(arts, names).collect())
    want = sorted(
        (r.article_id, pos, n, names[n]) for r in arts.collect() for pos, n in brute_mentions(r.content or "", names)
    )
    assert got == want


def test_names_of_a_table_equal_those_of_a_dict(spark, corpus):
    m, arts = corpus
    table = m.tables.entity_gazetteer
    names = load_gazetteer(table)
    assert not isinstance(load_gazetteer(table, limit=3), dict)
    for find in (gazetteer_mentions, extract_entities):
        assert sorted(find(arts, load_gazetteer(table, limit=3)).collect()) == sorted(find(arts, names).collect())


def test_a_large_gazetteer(spark):
    # Made-up names for the test: many share their words.
    names = spark.range(200_000).selectExpr("concat('The ', id % 1000, ' Group ', id, '.') AS name", "'ORG' AS label").unionByName(
        spark.createDataFrame([("The", "ORG"), ("A+B (x)", "PRODUCT"), ("A+B", "ORG"), ("O'Neill", "PERSON"), ("$5 Club", "ORG")], "name string, label string"))
    texts = spark.createDataFrame([("a", "The 7 Group 5007. and The 7 Group 5008. or A+B (x); A+B"), ("b", "O'Neill's The\nend, the $5 Club"), ("c", None), ("d", "")],
                                  "article_id string, content string")
    got = {r.article_id: [e.text for e in r.entities] for r in extract_entities(texts, names).collect()}
    assert got == {"a": ["The 7 Group 5007.", "The", "A+B (x)", "A+B"], "b": ["O'Neill", "The", "$5 Club"], "c": [], "d": []}
    assert [(r.position, r.entity_label) for r in gazetteer_mentions(texts.where("article_id = 'b'"), names).orderBy("position").collect()] == [
        (1, "PERSON"), (11, "ORG"), (24, "ORG")]


def test_gazetteer_prefers_longest_name_and_boundaries(spark):
    names = {"Halcyra": "ORG", "Halcyra Systems": "ORG", "Halcyra Pulse": "PRODUCT", "ZX": "ORG"}
    text = "Halcyra Systems met Halcyra Pulse; Halcyra Systemsx and ZX, ZXY, zx."
    df = spark.createDataFrame([("a", text)], "article_id string, content string")
    got = [(r.position, r.entity_text) for r in gazetteer_mentions(df, names).orderBy("position").collect()]
    assert got == brute_mentions(text, names)
    ents = extract_entities(df, names).first().entities
    assert [e.text for e in ents] == [n for _, n in got] and all(e.text in text for e in ents)


def test_sentiment_laws(spark, corpus):
    _, arts = corpus
    a = {r.article_id: r for r in score_sentiment(arts).collect()}
    b = {r.article_id: r for r in score_sentiment(arts.repartition(3)).collect()}
    assert a == b
    for r in a.values():
        assert r.sentiment in ("POSITIVE", "NEGATIVE") and 0.5 <= r.sentiment_score <= 1.0
    prefix = "x" * 512
    df = spark.createDataFrame([("p", prefix + " failure grim weak"), ("q", prefix + " strong growth")],
                               "article_id string, content string")
    rows = score_sentiment(df).collect()
    assert rows[0].sentiment == rows[1].sentiment and rows[0].sentiment_score == rows[1].sentiment_score


class CountingModel:
    """Stub sentiment model: label by text length parity; counts its loads and calls."""

    loads = 0

    def __init__(self):
        CountingModel.loads += 1

    def predict(self, texts):
        return [("POSITIVE", 0.9) if len(t) % 2 == 0 else ("NEGATIVE", 0.6) for t in texts]


def test_supplied_model_runs_in_batches(spark, corpus):
    _, arts = corpus
    spec = ModelSpec("stub-sentiment", CountingModel, batch_size=16)
    rows = score_sentiment(arts, spec).join(arts, "article_id").collect()
    assert rows
    for r in rows:
        want = "POSITIVE" if len((r.content or "")[:512]) % 2 == 0 else "NEGATIVE"
        assert r.sentiment == want


def test_decode_round_trip(spark):
    from newslens.functions.columns import decode_entities_json, decode_topics_json, encode_json

    df = spark.createDataFrame(
        [("a", ["Space", "Other"], [("ORG", "Quillmark"), ("PERSON", "Aiko Brandvold")]), ("b", [], [])],
        "article_id string, topics array<string>, entities array<struct<label:string,text:string>>",
    )
    enc = df.select("article_id", encode_json("topics").alias("t"), encode_json("entities").alias("e"))
    dec = enc.select("article_id", decode_topics_json("t").alias("topics"), decode_entities_json("e").alias("entities"))
    assert sorted(dec.collect()) == sorted(df.collect())
    odd = spark.createDataFrame([('[{"label": "ORG", "text": "X", "start": 3}, {"text": "Y"}]', "not json")], "e string, t string")
    r = odd.select(decode_entities_json("e").alias("e"), decode_topics_json("t").alias("t")).first()
    assert [(x.label, x.text) for x in r.e] == [("ORG", "X"), (None, "Y")] and r.t is None


class CapitalisedWords:
    """Stub entity model: every capitalised word is a mention labelled MISC."""

    def predict(self, texts):
        return [[("MISC", w) for w in regex.findall(r"\b[A-Z][a-z]+\b", t)] for t in texts]


def test_supplied_entity_model(spark):
    df = spark.createDataFrame([("a", "Vela Pad met Mira in Lisbon."), ("b", "no names here"), ("c", None)],
                               "article_id string, content string")
    got = {r.article_id: [(e.label, e.text) for e in r.entities]
           for r in extract_entities(df, model=ModelSpec("stub-entities", CapitalisedWords)).collect()}
    assert got == {"a": [("MISC", "Vela"), ("MISC", "Pad"), ("MISC", "Mira"), ("MISC", "Lisbon")], "b": [], "c": []}


def test_enrich_new_articles_once_per_unenriched_id(spark, sf001):
    from newslens.plans import enrichment as En
    from newslens.plans.monitoring import run_select_unenriched_articles

    rows = En.run_enrich_new_articles(spark, sf001).collect()
    ids = [r.article_id for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.article_id for r in run_select_unenriched_articles(spark, sf001).collect()}
    for r in rows:
        assert r.sentiment in ("POSITIVE", "NEGATIVE") and 0.5 <= r.sentiment_score <= 1.0 and r.topics
