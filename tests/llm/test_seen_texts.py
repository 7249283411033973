"""Groups of equal texts against a plain grouping in Python."""

import hashlib
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from newslens.llm.seen_texts import exact_copies, sha256

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ROWS = [(1, "Same text"), (2, "same TEXT"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "x" * 300_000), (9, "X" * 300_000),
        *((i, "a copy") for i in range(100, 400))]


def plain(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(FOLD)].append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


def write(spark, rows, path, mode="errorifexists"):
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as digest", "1 as row", "2 as n").repartition(3).write.mode(mode).parquet(path)


def found(df):
    rows = df.collect()
    out = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)], ids=["sha256", "clashing"])
def test_groups(spark, tmp_path, digest):
    write(spark, ROWS, f"{tmp_path}/docs")
    assert found(exact_copies(spark, f"{tmp_path}/docs", digest=digest)) == plain(ROWS)


def test_later_files_meet_what_was_seen_before(spark, tmp_path):
    docs, memory = f"{tmp_path}/docs", f"{tmp_path}/memory"
    write(spark, ROWS, docs)
    exact_copies(spark, docs, memory)
    more = [(500, "a COPY"), (0, "é"), (501, "new")]
    write(spark, more, docs, "append")
    assert found(exact_copies(spark, docs, memory)) == plain(ROWS + more)
    assert found(exact_copies(spark, docs, memory)) == plain(ROWS + more)


def test_repeated_rows_keep_one(spark, tmp_path):
    write(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")], f"{tmp_path}/docs")
    rows = exact_copies(spark, f"{tmp_path}/docs").collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in rows) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]


def test_empty_table(spark, tmp_path):
    write(spark, [], f"{tmp_path}/docs")
    assert exact_copies(spark, f"{tmp_path}/docs").collect() == []
