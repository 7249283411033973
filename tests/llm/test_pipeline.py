"""The pipeline's decisions take effect, and clean documents come through whole. The documents are made up."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_on_planted_documents(spark, tmp_path):
    rng = random.Random(4)

    def prose(n, tag):
        return " ".join(f"{rng.choice(('ka', 'lo', 'mi', 'ter'))}{rng.choice(('na', 'su', 'ro'))}{tag}{rng.randrange(500)}" for _ in range(n))

    clean = {i: "\n".join(prose(30, "a") + "." for _ in range(4)) for i in range(20)}
    item, passage = prose(30, "q"), "\n".join(prose(12, "p") + "." for _ in range(9))
    near = clean[1].replace("ka", "kka", 1)
    planted = {50: "123 456", 51: None, 52: near, 53: clean[2], 54: clean[3] + "\n" + item, 55: prose(40, "b") + ".\n" + passage, 56: passage + "\n" + prose(40, "c")}
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in (clean | planted).items()] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, str(tmp_path)).collect(), docs.schema)
        texts = {r.doc_id: r.text for r in kept.collect()}
        assert kept.columns == docs.columns and all(texts[i] == t for i, t in clean.items()), name
    assert texts.keys() - clean.keys() <= {52, 53, 55, 56} and texts[55] == planted[55]
    assert all(len(texts.get(i, "")) < len(planted[i]) / 2 for i in (52, 53)) and len(texts[56]) < len(planted[56])
    alone = {r.doc_id for r in corpus_pipeline.one_of_each_kind(spark, docs, str(tmp_path)).collect()}
    assert alone == {None, 50, 51, 54, 55, 56, *clean}
    final = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: r.decoded for i, r in final.items()} == texts and all(r.ids for r in final.values())
