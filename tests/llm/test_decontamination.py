"""Test items in documents, against a search of every document for every item."""

import os
import re

from newslens.llm.decontamination import contaminated_documents, run_benchmark_decontamination
from tests.conftest import data_dir


def words(text):
    return [w for w in re.split(r"[^a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) if w]


def runs(w, n=5):
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}


def test_given_items(spark):
    root = data_dir("sf0.1")
    items = {r.item_id: runs(words(r.text)) for r in spark.read.parquet(os.path.join(root, "benchmark.parquet")).collect()}
    by_run = {}
    for i, rs in items.items():
        for r in rs:
            by_run.setdefault(r, set()).add(i)
    want = set()
    for doc in spark.read.parquet(os.path.join(root, "documents.parquet")).collect():
        own = runs(words(doc.text))
        for i in {i for r in own & by_run.keys() for i in by_run[r]}:
            if len(own & items[i]) >= 0.8 * len(items[i]):
                want.add((doc.doc_id, i))
    assert len(want) > 100 and {(r.doc_id, r.item_id) for r in run_benchmark_decontamination(spark, root).collect()} == want


def test_answers_and_odd_rows(spark, monkeypatch):
    question = "Which river runs through the old town of Lower Elmsworth?"
    items = spark.createDataFrame(
        [(1, question, "the Green Wend"), (2, "So short", None), (3, None, None), (4, "...", "x"), (None, "a question without any number", "")],
        "item_id long, text string, answer string")
    docs = [(1, f"Quiz: {question.upper()} It is the green Wend."), (2, f"Quiz: {question} Nobody knows."), (3, None), (4, ""), (5, "?!"),
            (6, "filler " * 50_000 + question + " - the Green Wend!"), (7, "so, short"), (7, "so, short"), (None, "so short"),
            (8, "a question without any number")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "0 as score")
    want = {(1, 1), (6, 1), (7, 2), (None, 2), (8, None)}
    for size in (20_000, 2):
        monkeypatch.setattr("newslens.llm.decontamination.INDEX_ITEMS", size)
        rows = contaminated_documents(frame, items).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert contaminated_documents(frame, items.where("false")).collect() == []
    assert contaminated_documents(frame.where("false"), items).collect() == []
