"""Language identification by prediction by partial matching (PPM).

Per language, a tree of byte contexts of variable order predicts each next
byte; a context that has not seen the byte escapes to the next shorter one.
The statistics are frozen after training, so a text's code length under a
language is exact and needs one table look-up per byte. The language that
codes the text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.textbytes import text_slices

#: About this many labelled documents of each language are learned from.
TRAINING_DOCUMENTS = 400
#: A context of three bytes needs this many sightings to have a node of its own.
MIN_SIGHTINGS = 8
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


@dataclass
class ContextTrees:
    """Frozen trees of all languages, as arrays.

    ``symbol`` numbers the bytes seen in training (0: any other). ``second``
    and ``third`` lead from the context node of the last one or two bytes to
    that with one more; ``bits`` holds the code length of each next symbol, by
    context node and language.
    """

    languages: list[str]
    symbol: np.ndarray
    second: np.ndarray
    third: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text of a slice takes, by language; each text begins as if after spaces."""
        s = np.zeros(len(data) + 3, dtype=np.int64)
        s[3:] = self.symbol[data]
        node = self.third[self.second[s[:-3], s[1:-2]], s[2:-1]]
        space = self.symbol[32]
        for k in range(3):
            at = offsets[:-1][np.diff(offsets) > k] + k
            a, b, c = (s[at + j] if j >= 3 - k else space for j in range(3))
            node[at] = self.third[self.second[a, b], c]
        cost = np.zeros((len(data) + 1, len(self.languages)))
        np.cumsum(self.bits[node, s[3:]], axis=0, dtype=np.float64, out=cost[1:])
        return cost[offsets[1:]] - cost[offsets[:-1]]


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the next symbol (last axis): seen ones by count, the rest by escaping to ``shorter``."""
    total, kinds = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    return counts / np.maximum(total + kinds, 1) + escape * shorter


def build_trees(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Trees from the counts of four-byte runs (first byte highest) in each language's sample."""
    parts = [(grams >> shift & 255).astype(np.int64) for shift in (24, 16, 8, 0)]
    seen = np.unique(np.concatenate([p for p in parts])) if len(grams) else np.empty(0, dtype=np.int64)
    symbol = np.zeros(256, dtype=np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    n, kinds = len(seen) + 1, len(languages)
    a, b, c, d = (symbol[p] for p in parts)

    order0 = np.zeros((kinds, n))
    np.add.at(order0, (language, d), counts)
    p0 = _escaped(order0, np.full((kinds, n), 1 / 256))
    order1 = np.zeros((n, kinds, n))
    np.add.at(order1, (c, language, d), counts)
    p1 = _escaped(order1, p0[None])

    pairs, at2 = np.unique(b * n + c, return_inverse=True)
    order2 = np.zeros((len(pairs), kinds, n), dtype=np.float32)
    np.add.at(order2, (at2, language, d), counts)
    p2 = _escaped(order2, p1[pairs % n])
    triples, at3, = np.unique((a * n + b) * n + c, return_inverse=True)
    often = np.bincount(at3, weights=counts, minlength=len(triples)) >= MIN_SIGHTINGS
    rank = np.cumsum(often) - 1
    order3 = np.zeros((int(often.sum()), kinds, n), dtype=np.float32)
    kept = often[at3]
    np.add.at(order3, (rank[at3[kept]], language[kept], d[kept]), counts[kept])
    triples = triples[often]
    p3 = _escaped(order3, p2[np.searchsorted(pairs, triples % (n * n))])

    bits = np.concatenate([p1, p2, p3]).astype(np.float32)
    last_two = np.tile(np.arange(n), (n, 1))
    last_two[pairs // n, pairs % n] = n + np.arange(len(pairs))
    # Nodes of two bytes, and below them those of three; where there is none, the longest shorter one stands in.
    second = np.arange(n * n).reshape(n, n)
    third = np.broadcast_to(last_two[None], (n, n, n)).copy()
    third[triples // (n * n), triples // n % n, triples % n] = n + len(pairs) + np.arange(len(triples))
    return ContextTrees(languages, symbol, second, third.reshape(n * n, n).astype(np.int32),
                        np.ascontiguousarray(-np.log2(bits).transpose(0, 2, 1)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), dtype=object)
        for first, data, offsets in text_slices(batch.column(1)):
            s = _FOLD[data].astype(np.int64)
            grams = (s[:-3] << 24) | (s[1:-2] << 16) | (s[2:-1] << 8) | s[3:]
            row = np.searchsorted(offsets, np.arange(len(grams)), side="right") - 1
            whole = np.arange(len(grams)) + 4 <= offsets[row + 1]
            for language in np.unique(languages[first : first + len(offsets) - 1].astype(str)).tolist():
                mine = languages[first : first + len(offsets) - 1] == language
                found, times = np.unique(grams[whole & mine[row]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(times)], names=["lang", "gram", "n"])


def training_texts(labelled: DataFrame, documents_per_language: int) -> DataFrame:
    """(lang, text) of about ``documents_per_language`` documents of each language; other texts are never shuffled."""
    rows = labelled.where("lang is not null and text is not null").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("h"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    share = F.least(F.lit(1.0), documents_per_language / F.col("size"))
    return rows.join(F.broadcast(sizes), "lang").where(F.pmod("h", F.lit(1 << 30)) < share * (1 << 30)).select("lang", "text")


def train(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Learn from ``labelled`` (doc_id, text, lang), of which a bounded share is read.

    Rows without a language or text are left out. About ``documents_per_language``
    whole documents of each language are chosen by a hash of their id.
    """
    counts = (
        training_texts(labelled, documents_per_language).mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(set(counts["lang"].to_pylist()))
    return build_trees(languages, np.searchsorted(languages, counts["lang"].to_numpy()).astype(np.int64),
                       counts["gram"].to_numpy(), counts["n"].to_numpy())


def with_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """(row, lang_pred, score, bits_per_byte) for each row of ``docs`` (text and any other columns), from the text alone.

    score is the probability of the predicted language against the others, for
    a text of at most 50 bytes' evidence. A null text or one without a letter,
    or any text if no language was learned, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            n = batch.num_rows
            best, score, rate = np.full(n, len(model.languages)), np.zeros(n), np.zeros(n)
            has_letter = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, data, offsets in text_slices(batch.column(0).field("text")) if model.languages else ():
                size = np.maximum(np.diff(offsets), 1)
                cost = model.code_lengths(_FOLD[data], offsets)
                rows = np.arange(first, first + len(size))
                best[rows] = cost.argmin(axis=1)
                rate[rows] = cost.min(axis=1) / size
                over = (cost - cost.min(axis=1, keepdims=True)) * (np.minimum(size, 50) / size)[:, None]
                score[rows] = 1 / np.exp2(-over).sum(axis=1)
            best[~has_letter], score[~has_letter] = len(model.languages), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(rate)],
                names=["row", "lang_pred", "score", "bits_per_byte"])

    row = F.struct(*(F.col(c).cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns)).alias("row")
    given = docs.select(row).withColumn("has_letter", F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False)))
    return given.mapInArrow(run, f"row {given.schema['row'].dataType.simpleString()}, lang_pred string, score double, bits_per_byte double")


def predict(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """(doc_id, lang_pred, score, bits_per_byte) for each row of ``docs``, as in ``with_language``."""
    return with_language(docs.select(F.col("doc_id").cast("long"), "text"), trees).select("row.doc_id", "lang_pred", "score", "bits_per_byte")


def keep_known_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language; those without a letter go."""
    return with_language(docs, trees).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def fold_of(doc_id: str, folds: int) -> F.Column:
    """Which of ``folds`` parts a document is in, by a checksum of its id (null ids: part 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that aren't held out for testing."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = predict(docs, train(docs.where(fold_of("doc_id", 3) != 1)))
    return found.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "bits_per_byte")
