"""Links between vectors against a comparison of all pairs."""

import os

import numpy as np
import pytest

from newslens.llm.vector_forest import similar_vectors
from tests.conftest import data_dir


def brute_force(rows, threshold=0.93):
    good = [(i, np.array(v, dtype=np.float64), g) for i, v, g in rows
            if i is not None and g is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in good])
    label = np.array([g for _, _, g in good])
    linked = (unit @ unit.T >= threshold) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    component = np.array([i for i, _, _ in good])
    while True:
        new = np.minimum(component, np.where(linked, component[None, :], 1 << 60).min(axis=1))
        if (new == component).all():
            break
        component = new
    out = {i: (0, i) for i, _, _ in rows}
    return out | {g[0]: (int(n), int(c)) for g, n, c in zip(good, linked.sum(axis=1), component, strict=True)}


@pytest.mark.parametrize("leaf_vectors", [64, 4096])
def test_recall_and_precision_on_clusters(spark, leaf_vectors, monkeypatch):
    monkeypatch.setattr("newslens.llm.vector_forest.BLOCK_VECTORS", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    vectors = [(centres[k % 60] + rng.normal(size=24) * 0.25).tolist() for k in range(500)] + [centres[0].tolist()] * 120
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 24, 1), (902, [None, *vectors[0][1:]], 0), (903, [float("nan"), *vectors[0][1:]], 0),
             (904, vectors[0], None), (905, [], 0), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0)]
    want = brute_force([r for r in rows if r[0] < 906]) | {906: (1, 906), 907: (1, 906)}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as n")
    got = {r[0]: (r[1], r[2], r[3]) for r in similar_vectors(df, leaf_vectors=leaf_vectors).collect()}
    assert set(got) == set(want) and all(k == (i == c) for i, (_, c, k) in got.items())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())
    if leaf_vectors == 4096:
        assert {i: x[:2] for i, x in got.items()} == want


def test_recall_in_deep_trees(spark):
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(12_000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = rng.normal(size=(2000, 64))
    aside -= (aside * unit[:2000]).sum(axis=1, keepdims=True) * unit[:2000]
    near = 0.935 * unit[:2000] + np.sqrt(1 - 0.935**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.r_[unit, near])]
    want = brute_force(rows)
    got = {r[0]: (r[1], r[2]) for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert sum(n for n, _ in want.values()) >= 4000
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_given_vectors(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "embeddings.parquet"))
    want = brute_force([(r.vec_id, r.embedding, r.label) for r in df.collect()])
    assert {r[0]: (r[1], r[2]) for r in similar_vectors(df).collect()} == want
