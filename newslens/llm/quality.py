"""Document quality, scored by gradient-boosted trees over text statistics.

The trees are grown on histograms of binned statistics from a bounded sample of
labelled documents, and flattened into arrays. A batch of documents then walks
all trees at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.language_id import fold_of
from newslens.llm.textbytes import mix, span_hashes, text_slices, word_spans

#: About this many labelled documents are learned from.
TRAINING_DOCUMENTS = 20_000
BINS = 64
DEPTH = 4
ROUNDS = 80
LEARNING_RATE = 0.15
THRESHOLD = 0.7

FEATURES = (
    "log_bytes", "upper", "lower", "digit", "space", "newline", "other_byte", "stop", "comma", "symbol",
    "word_length", "distinct_words", "commonest_word", "doubled_symbols", "line_length", "distinct_lines",
    "words_in_symbols", "words_per_stop",
)


def _of(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters.encode())] = True
    return out


_CLASSES = [_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _of("abcdefghijklmnopqrstuvwxyz"), _of("0123456789"), _of(" \t"), _of("\n"),
            np.arange(256) >= 128, _of(".!?"), _of(",;:"), _of("#$%&*+/<=>@[\\]^_`{|}~")]


def _distinct(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, how many different values it has and how often the commonest occurs."""
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    keys, first, times = np.unique(mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_counts=True)
    most = np.zeros(len(at) - 1, dtype=np.int64)
    np.maximum.at(most, row[first], times)
    return np.bincount(row[first], minlength=len(at) - 1), most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null and empty texts have zeros."""
    out = np.zeros((len(texts), len(FEATURES)), dtype=np.float32)
    for first, data, offsets in text_slices(texts):
        size = np.diff(offsets)
        rows, per_byte = slice(first, first + len(size)), 1 / np.maximum(size, 1)

        def count(mask: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
            sums = np.zeros(len(mask) + 1, dtype=np.int64)
            np.cumsum(mask, out=sums[1:])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        classes = [count(c[data]) for c in _CLASSES]
        symbol = _CLASSES[-1][data]
        doubled = symbol.copy()
        doubled[1:] &= data[1:] == data[:-1]
        doubled[:1] = False
        start, end, at = word_spans(data, offsets)
        words = np.maximum(np.diff(at), 1)
        distinct, most = _distinct(span_hashes(data, start, end), at)
        odd_end = np.r_[0, np.cumsum(symbol[end - 1])]
        breaks = np.flatnonzero(data == 10)
        line_start = np.unique(np.r_[offsets[:-1][size > 0], breaks + 1])
        line_start = line_start[line_start < len(data)]
        line_at = np.searchsorted(line_start, offsets)
        line_end = np.r_[line_start[1:], len(data)][: len(line_start)]
        lines = np.maximum(np.diff(line_at), 1)
        distinct_lines, _ = _distinct(span_hashes(data, line_start, line_end), line_at)
        out[rows] = np.stack([
            np.log1p(size), *(c * per_byte for c in classes), count(~_CLASSES[3][data] & ~_CLASSES[4][data]) / words,
            distinct / words, most / words, count(doubled) * per_byte, size / lines, distinct_lines / lines,
            (odd_end[at[1:]] - odd_end[at[:-1]]) / words, words / (classes[6] + 1)], axis=1)
    return out


@dataclass
class Forest:
    """Complete trees of one depth in heap order; the last level holds the scores."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def grow_forest(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, depth: int = DEPTH) -> Forest:
    """Boost trees on the logistic loss; each split is the best cut between histogram bins."""
    if not len(y) or y.min() == y.max():
        mean = float(np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999))
        return Forest(np.zeros((0, 1), dtype=np.int64), np.zeros((0, 1)), np.zeros((0, 2)), float(np.log(mean / (1 - mean))))
    n_features = x.shape[1]
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.astype(np.float32)
    binned = np.stack([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(n_features)], axis=1)
    slot = binned + np.arange(n_features) * BINS
    base = float(np.log(y.mean() / (1 - y.mean())))
    total, inner = np.full(len(y), base), 2**depth - 1
    feature, cut, leaf = np.zeros((rounds, inner), dtype=np.int64), np.zeros((rounds, inner), dtype=np.float32), np.zeros((rounds, inner + 1))
    for k in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * n_features * BINS + slot).ravel()
            sums = [np.bincount(cell, np.repeat(v, n_features), width * n_features * BINS).reshape(width, n_features, BINS).cumsum(axis=2)
                    for v in (slope, curve)]
            (g, h), (g_all, h_all) = sums, (s[:, :, -1:] for s in sums)
            gain = np.where((h > 1) & (h_all - h > 1), g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1), 0)[:, :, :-1]
            best = gain.reshape(width, -1).argmax(axis=1)
            f, b = best // (BINS - 1), best % (BINS - 1)
            feature[k, first : first + width] = f
            cut[k, first : first + width] = np.where(gain.reshape(width, -1).max(axis=1) > 0, cuts[f, b], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[k, node]] > cut[k, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        leaf[k] = LEARNING_RATE * g / (h + 1)
        total += leaf[k, node - inner]
    return Forest(feature, cut, leaf, base)


def train(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Forest:
    """Learn from about ``training_documents`` documents (doc_id, text) with a label (doc_id, quality).

    They are chosen by a hash of their id. Null labels and ids that are
    labelled both ways are left out.
    """
    one = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("y"), F.max("quality").alias("other")).where("y = other").drop("other")
    share = min(1.0, training_documents / max(1, one.count()))
    sample = F.broadcast(one.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column(1)).astype(np.float64)
            ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, x.ravel())], names=["y", "x"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(
        sample, "doc_id").select(F.col("y").cast("int"), "text").mapInArrow(measure, "y int, x array<double>").toArrow()
    x = found["x"].combine_chunks()
    return grow_forest(x.flatten().to_numpy().reshape(len(x), len(FEATURES)).astype(np.float32), found["y"].to_numpy().astype(np.float64))


def score(docs: DataFrame, forest: Forest) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text), from the text alone; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shared.value.score(text_statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def run_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the three quarters that aren't held out for testing."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    forest = train(docs, labels.where(fold_of("doc_id", 4) != 2))
    return score(docs, forest).select(
        "doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
