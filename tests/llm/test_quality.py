"""Quality scores: held-out ranking, flattened trees on a known rule, odd rows."""

import os

import numpy as np

from newslens.llm.quality import FEATURES, grow_forest, run_quality_classifier, score, train
from tests.conftest import data_dir


def ranking(y, s):
    """Share of (1, 0) pairs that the score puts in order."""
    good, bad = s[y == 1], s[y == 0]
    return np.mean((good[:, None] > bad[None, :]) + 0.5 * (good[:, None] == bad[None, :]))


def test_held_out_ranking(spark):
    root = data_dir("sf0.1")
    label = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(root, "labels.parquet")).collect()}
    rows = [r for r in run_quality_classifier(spark, root).collect() if r.held_out and r.doc_id in label]
    y, s = np.array([label[r.doc_id] for r in rows]), np.array([r.score for r in rows])
    predicted = np.array([r.predicted for r in rows])
    print("ranking", ranking(y, s), "right", (predicted == y).mean(), "majority", y.mean())
    assert ranking(y, s) > 0.9 and (predicted == (s >= 0.7)).all()
    assert (predicted == y).mean() > max(y.mean(), 1 - y.mean())


def test_trees_learn_a_rule():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(FEATURES)), dtype=np.float32)
    y = ((x[:, 0] > 0.5) != (x[:, 3] > 0.3)).astype(float)
    forest = grow_forest(x[:3000], y[:3000])
    assert ((forest.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_odd_rows(spark):
    texts = [(1, "Fine words in a row."), (2, None), (3, ""), (3, "\n\n"), (None, "##$$ %%"), (5, "word " * 60_000), (5, "é")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as score", "0 as quality")
    labels = spark.createDataFrame([(1, 1), (3, 0), (5, 1), (5, 0), (None, 1), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.where("false"), labels.where("doc_id = 1")):
        rows = score(docs, train(docs, known)).collect()
        assert [r.doc_id for r in rows] == [i for i, _ in texts] and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.where("false"), train(docs, labels)).collect() == []
