"""Test items inside training documents, found by BM25 search with block-max pruning.

The test items are the indexed side. Every passage of every document is a query:
its score for an item is the BM25 weight of the item's words in the passage, as
a share of the weight of all of the item's words. Items lie in blocks; a block is
scored only if the highest weights in it could reach the threshold. What is
retrieved is then verified on runs of five words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.textbytes import NOT_WORD, mix, span_hashes, text_slices, word_spans

K1, B = 1.2, 0.75
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
RUN_WORDS = 5
BLOCK_ITEMS = 4
#: An index holds about this many items; a larger test set is searched in several passes.
INDEX_ITEMS = 20_000
#: Frequent words may make up this share of a score without being looked at in the first step.
FREQUENT_SHARE = 0.2


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, at = word_spans(data, offsets, NOT_WORD)
    return span_hashes(data, start, end), at


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    out = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    return mix(out)


@dataclass
class Index:
    """Words of test items with their share of each item's weight, and the highest share per block."""

    item_ids: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    words: np.ndarray
    frequent: np.ndarray
    highest: np.ndarray
    first: np.ndarray
    item: np.ndarray
    term: np.ndarray
    share: np.ndarray
    passage_words: int

    def search(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, float, float]]:
        """(row, item, score, overlap) of every verified item in the rows of a slice."""
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[place] == words
        hit = np.flatnonzero(known & ~self.frequent[place])
        if not len(hit):
            return
        row = np.searchsorted(at, hit, side="right") - 1
        # Passages overlap by half: each word is in two, but for the first half of a text.
        step = (hit - at[row]) // self.passage_words
        key = np.r_[(row << 32) + step, ((row << 32) + step - 1)[step > 0]] * len(self.words)
        found = np.unique(key + np.r_[place[hit], place[hit][step > 0]])
        passage, term = found // len(self.words), found % len(self.words)
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        for some in np.array_split(np.arange(len(starts)), len(found) * self.highest.shape[1] // (1 << 22) + 1):
            if not len(some):
                continue
            a, b = starts[some[0]], starts[some[-1] + 1] if some[-1] + 1 < len(starts) else len(found)
            most = np.add.reduceat(self.highest[term[a:b]], starts[some] - a, axis=0)
            for k, block in zip(*np.nonzero(most >= MIN_SCORE - FREQUENT_SHARE - 1e-6), strict=True):
                r, nth = int(passage[starts[some[k]]] >> 32), int(passage[starts[some[k]]] & 0xFFFFFFFF)
                first = at[r] + nth * self.passage_words
                span = slice(first, min(first + 2 * self.passage_words, at[r + 1]))
                yield from self._score(r, int(block), words[span], np.unique(place[span][known[span]]))

    def _score(self, row: int, block: int, words: np.ndarray, terms: np.ndarray) -> Iterator[tuple[int, int, float, float]]:
        a, b = self.first[block], self.first[block + 1]
        score = np.bincount(self.item[a:b] - block * BLOCK_ITEMS, self.share[a:b] * np.isin(self.term[a:b], terms), BLOCK_ITEMS)
        for k in np.flatnonzero(score >= MIN_SCORE).tolist():
            item = block * BLOCK_ITEMS + k
            question, answer = self.questions[item], self.answers[item]
            n = min(RUN_WORDS, len(question))
            runs = np.unique(_runs(question, n))
            overlap = float(np.isin(runs, _runs(words, n)).mean())
            if overlap >= MIN_OVERLAP and (not len(answer) or np.isin(_runs(answer, len(answer)), _runs(words, len(answer))).all()):
                yield row, item, float(score[k]), overlap


def build_index(items: pa.Table) -> Index | None:
    """Index ``items`` (item_id, text, answer); items without words are left out."""
    def split(texts: pa.ChunkedArray) -> list[np.ndarray]:
        out = []
        for chunk in texts.chunks:
            for _, data, offsets in text_slices(chunk):
                words, at = _words(data, offsets)
                out += [words[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        return out

    questions, answers = split(items["text"]), split(items["answer"])
    used = [k for k, q in enumerate(questions) if len(q)]
    if not used:
        return None
    questions, answers = [questions[k] for k in used], [answers[k] for k in used]
    sizes = np.array([len(q) for q in questions])
    item = np.repeat(np.arange(len(used)), sizes)
    pairs, times = np.unique(np.stack([np.concatenate(questions), item.astype(np.uint64)]), axis=1, return_counts=True)
    item = pairs[1].astype(np.int64)
    words, term, n_items = np.unique(pairs[0], return_inverse=True, return_counts=True)
    rarity = np.log1p((len(used) - n_items + 0.5) / (n_items + 0.5))
    weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[item] / sizes.mean()))
    share = weight / np.bincount(item, weight)[item]
    # The most frequent words whose weights together stay small in every item.
    by_rarity = np.lexsort((item, -n_items[term]))
    frequent = np.ones(len(words), dtype=bool)
    so_far = np.zeros(len(used))
    for k in by_rarity.tolist():
        so_far[item[k]] += share[k]
        if so_far[item[k]] > FREQUENT_SHARE:
            frequent[n_items <= n_items[term[k]]] = False
            break
    highest = np.zeros((len(words), -(-len(used) // BLOCK_ITEMS)), dtype=np.float32)
    np.maximum.at(highest, (term, item // BLOCK_ITEMS), share)
    by_item = np.argsort(item, kind="stable")
    first = np.searchsorted(item[by_item], np.arange(highest.shape[1] + 1) * BLOCK_ITEMS)
    return Index(np.array(items["item_id"].to_pylist(), dtype=object)[used], questions, answers, words, frequent, highest,
                 first, item[by_item], term[by_item], share[by_item], int(sizes.max()))


def indexes(items: DataFrame) -> Iterator[Index]:
    """One index after the other over all of ``items`` (item_id, text and perhaps answer), each of bounded size."""
    answer = F.col("answer").cast("string") if "answer" in items.columns else F.lit(None).cast("string")
    items = items.select("item_id", F.col("text").cast("string").alias("text"), answer.alias("answer"))
    n_parts = -(-items.count() // INDEX_ITEMS)
    for part in range(n_parts):
        index = build_index(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part).toArrow())
        if index:
            yield index


def _hits(index: Index, texts: pa.Array) -> list[tuple[int, int, float, float]]:
    hits = []
    for first, data, offsets in text_slices(texts):
        words, at = _words(data, offsets)
        if len(words):
            hits += [(first + row, *rest) for row, *rest in index.search(words, at)]
    return hits


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, overlap) for each document of ``docs`` (doc_id, text) and test item that it holds.

    ``items`` has item_id and text, the question; with a column ``answer``, all
    words of the answer must follow each other in the passage as well. Case and
    punctuation don't count. An item with fewer than five words is compared
    whole. Items and documents without words match nothing; a document that
    holds an item several times is listed once for it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = spark.createDataFrame([], f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, score double, overlap double")

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if hits := _hits(shared.value, batch.column(1)):
                    rows, numbers, scores, overlaps = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(shared.value.item_ids[list(numbers)].tolist()),
                         pa.array(scores), pa.array(overlaps)], names=["doc_id", "item_id", "score", "overlap"])

        return run

    for index in indexes(items):
        found = found.union(texts.mapInArrow(search(spark.sparkContext.broadcast(index)), found.schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max("overlap").alias("overlap"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that hold none of ``items``, by the rules of ``contaminated_documents``."""
    def clean(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, dtype=bool)
                kept[[row for row, *_ in _hits(shared.value, batch.column("text"))]] = False
                yield batch.filter(pa.array(kept))

        return run

    for index in indexes(items):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return docs


def run_benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which items of the ``benchmark`` table."""
    return contaminated_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
