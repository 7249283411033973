"""Removal of passages that repeat across documents, by sliding runs of sentences.

For each sentence, the shortest runs of several sentences with enough words that
begin and that end with it are hashed. Together they cover every sentence of a
longer run without leaving it. Runs that occur more than once are joined globally,
and the sentences that any but the first occurrence covers are taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.components import staged
from newslens.llm.textbytes import mix, text_slices, word_spans, span_hashes

MIN_SENTENCES = 2
MIN_WORDS = 15

_ENDS = np.isin(np.arange(256), list(b".!?"))


def sentence_runs(data: np.ndarray, offsets: np.ndarray, min_sentences: int, min_words: int):
    """Of a slice: start of each sentence, where each row's sentences begin, and hash, first sentence and end of each run.

    Runs are in the order of their first sentences.
    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or at a line
    break. Only words and their order count for the hash, not the white space.
    """
    start, end, at = word_spans(data, offsets)
    words = span_hashes(data, start, end)
    breaks = np.r_[0, np.cumsum(data == 10)]
    opens = np.zeros(len(start), dtype=bool)
    opens[1:] = _ENDS[data[end[:-1] - 1]] | (breaks[start[1:]] > breaks[start[:-1]])
    opens[at[:-1][at[:-1] < len(start)]] = True
    first = np.flatnonzero(opens)
    rows = np.searchsorted(first, at)
    nth = np.r_[first, len(start)]
    sentence = np.arange(len(first))
    row_begins, row_ends = (np.repeat(edge, np.diff(rows)) for edge in (rows[:-1], rows[1:]))
    stop = np.maximum(np.searchsorted(nth, first + min_words), sentence + min_sentences)
    begin = np.minimum(np.searchsorted(nth, nth[1:] - min_words, side="right") - 1, sentence + 1 - min_sentences)
    onwards, back = stop <= row_ends, begin >= row_begins
    # A run that is the shortest both from its first and to its last sentence counts once.
    back[back] = stop[begin[back]] != sentence[back] + 1
    begin, stop = np.r_[sentence[onwards], begin[back]], np.r_[stop[onwards], sentence[back] + 1]
    order = np.argsort(begin, kind="stable")
    begin, stop = begin[order], stop[order]
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), np.uint64(0x9E3779B97F4A7C15))])
    inverse = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    backwards = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), inverse)])
    sums = np.r_[np.uint64(0), np.cumsum(words * powers[:-1], dtype=np.uint64)]
    since, until = nth[begin], nth[stop]
    runs = mix((sums[until] - sums[since]) * backwards[since] + (until - since).astype(np.uint64))
    return start[first], rows, runs.view(np.int64), begin, stop


def remove_repeated_spans(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text, n_removed) for each row of ``docs`` (doc_id, text).

    A run of sentences stays where it occurs first, by doc_id and position.
    n_removed counts the sentences taken out, each with the white space after
    it; other text keeps its bytes. A null text stays null. Rows that repeat a
    doc_id are versions of one document, and don't remove each other's runs at
    the same position.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                _, rows, runs, begin, _ = sentence_runs(data, offsets, min_sentences, min_words)
                row = np.searchsorted(rows, begin, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(begin - rows[row]), pa.array(runs)], names=["doc_id", "sentence", "run"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(1).to_pylist(), [0] * batch.num_rows
            found = batch.column(2).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                if not any(found[first : first + len(offsets) - 1]):
                    continue
                start, rows, runs, begin, stop = sentence_runs(data, offsets, min_sentences, min_words)
                for k in range(len(offsets) - 1):
                    if found[first + k]:
                        a, b = rows[k], rows[k + 1]
                        gone = np.zeros(b - a + 1, dtype=np.int64)
                        mine = slice(*np.searchsorted(begin, [a, b]))
                        repeats = {(r["sentence"], r["run"]) for r in found[first + k]}
                        for at, end, run in zip((begin[mine] - a).tolist(), (stop[mine] - a).tolist(), runs[mine].tolist(), strict=True):
                            if (at, run) in repeats:
                                gone[at] += 1
                                gone[end] -= 1
                        gone = gone[:-1].cumsum() > 0
                        edges = np.r_[start[a:b], offsets[k + 1]]
                        whole = data[offsets[k] : edges[0]].tobytes() + b"".join(
                            data[edges[i] : edges[i + 1]].tobytes() for i in np.flatnonzero(~gone))
                        texts[first + k], removed[first + k] = whole.decode("utf-8"), int(gone.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], names=["doc_id", "text", "n_removed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = texts.mapInArrow(hashed, "doc_id long, sentence long, run long").select("run", F.struct("doc_id", "sentence").alias("place"))
    # Written, so that the join below has a shuffle of its own, in which a run that very many documents share can be split.
    repeated = staged(
        runs.groupBy("run").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last").drop("last"), "repeated-runs")
    later = (
        runs.join(repeated, "run").where("not place <=> first").groupBy("place.doc_id")
        .agg(F.collect_set(F.struct("place.sentence", "run")).alias("repeats")).withColumnRenamed("doc_id", "id")
    )
    return (
        texts.join(later, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "repeats")
        .mapInArrow(cut, "doc_id long, text string, n_removed long")
    )


def run_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the runs of sentences that an earlier document has."""
    return remove_repeated_spans(spark.read.parquet(f"{root}/documents.parquet"))
