"""Code lengths against a plain PPM coder; accuracy on held-out documents; odd rows."""

import math
import os
from collections import Counter

import numpy as np

from newslens.llm.language_id import predict, run_language_id, train, training_texts
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    root = data_dir("sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
    rows = [r for r in run_language_id(spark, root).collect() if r.held_out]
    assert len(rows) > 200 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) >= 0.97


def test_code_length_equals_plain_coder(spark, monkeypatch):
    monkeypatch.setattr("newslens.llm.language_id.MIN_SIGHTINGS", 1)
    sample = ["the cat sat on the mat and the rat sat too", "a hat that the cat had"]
    trees = train(spark.createDataFrame([(i, t, "xx") for i, t in enumerate(sample)], "doc_id long, text string, lang string"))
    counts = Counter()
    for text in sample:
        for i in range(len(text) - 3):
            for k in range(4):
                counts[text[i + 3 - k : i + 3], text[i + 3]] += 1

    def probability(context, symbol):
        seen = {s: n for (c, s), n in counts.items() if c == context}
        total = sum(seen.values())
        shorter = probability(context[1:], symbol) if context else 1 / 256
        return (seen.get(symbol, 0) + len(seen) * shorter) / (total + len(seen)) if seen else shorter

    text = "the hat sat"
    want = -sum(math.log2(probability(text[i - 3 : i], text[i])) for i in range(3, len(text)))
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    got = trees.code_lengths(data, np.array([0, len(data)])) - trees.code_lengths(data[:3], np.array([0, 3]))
    assert abs(got[0, 0] - want) < 1e-3


def test_code_length_depends_on_the_text_alone(spark):
    trees = train(spark.createDataFrame([(1, "the cat sat on the mat and the rat sat too " * 9, "xx")], "doc_id long, text string, lang string"))
    texts = [b"the", b"", b"t", b"at the mat", b"he", b"cat"]
    together = trees.code_lengths(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)]))
    alone = [trees.code_lengths(np.frombuffer(t, dtype=np.uint8), np.array([0, len(t)]))[0] for t in texts]
    after_spaces = [trees.code_lengths(np.frombuffer(b"   " + t, dtype=np.uint8), np.array([0, 3 + len(t)]))[0] for t in texts]
    assert np.allclose(together, alone) and np.allclose(after_spaces - after_spaces[1], alone, atol=1e-4)


def test_texts_are_sampled_where_they_are_read(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "xx" if i % 2 else "yy") for i in range(40)], "doc_id long, text string, lang string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sample = training_texts(docs, 20)
        assert "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()
        assert {r.text for r in sample.collect()} == {f"text {i}" for i in range(40)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_odd_rows(spark):
    rows = [(1, "the old man and the sea", "en"), (2, "der alte mann und das meer", "de"), (3, None, "en"), (4, "x", None), (None, "the man", "en")]
    trees = train(spark.createDataFrame(rows * 3, "doc_id long, text string, lang string"))
    odd = [(1, "the man"), (2, None), (3, ""), (4, "12 ... !"), (5, "das meer " * 40_000), (5, "das meer"), (None, "the sea"), (6, "Ωμέγα")]
    got = predict(spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "1 as lang", "2 as score"), trees).collect()
    assert [r.lang_pred for r in got][:7] == ["en", "und", "und", "und", "de", "de", "en"] and got[7].lang_pred in ("de", "en")
    nothing = train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert [r.lang_pred for r in predict(spark.createDataFrame(odd[:2], "doc_id long, text string"), nothing).collect()] == ["und"] * 2
