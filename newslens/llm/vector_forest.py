"""Near-duplicate vectors, found with a forest of random-projection trees.

Each tree cuts the space again and again at a median along a random direction.
A vector near a cut goes down both sides (spill), so that close vectors rarely
part. Vectors are compared only within a leaf, by exact cosine. Trees are added
until made-up pairs at the threshold, the hardest to keep together, meet in at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.components import connected_components, spread_pairs, staged
from newslens.llm.ngram_join import spanning_links

#: Share of the made-up pairs that may fail to meet.
MISSED = 0.003
SPILL = 0.01
LEAF_VECTORS = 128
#: The cuts are learned from about this many distinct vectors; all vectors are indexed.
SAMPLE_VECTORS = 20_000
#: A cut is learned from this many vectors of the sample at least.
CUT_VECTORS = 64
BLOCK_VECTORS = 1024


@dataclass
class Tree:
    """One direction for each level, and the cuts in heap order: node k has the children 2k + 1 and 2k + 2."""

    directions: np.ndarray
    medians: np.ndarray

    def leaves(self, unit: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs; a row within ``spill`` of a cut goes to both sides."""
        row, node = np.arange(len(unit)), np.zeros(len(unit), dtype=np.int64)
        for at in self.directions @ unit.T:
            side = at[row] - self.medians[node]
            left, right = side < spill, side > -spill
            row, node = np.r_[row[left], row[right]], np.r_[2 * node[left] + 1, 2 * node[right] + 2]
        return row, node


def grow_tree(sample: np.ndarray, depth: int, seed: int) -> Tree:
    """A tree of ``depth`` levels of cuts at the medians of ``sample`` (unit vectors).

    Where too few of the sample are left, a cut is learned from those of the nearest node above that has enough.
    """
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    medians = np.zeros(2**depth - 1)
    inside = {0: np.arange(len(sample))}
    for level, at in enumerate(directions @ sample.T):
        for k in range(2**level - 1, 2 ** (level + 1) - 1):
            rows = inside.pop(k)
            medians[k] = np.median(at[rows]) if len(rows) else 0.0
            for child, part in ((2 * k + 1, rows[at[rows] < medians[k]]), (2 * k + 2, rows[at[rows] >= medians[k]])):
                inside[child] = part if len(part) >= CUT_VECTORS else rows
    return Tree(directions, medians)


def grow_forest(sample: np.ndarray, depth: int, threshold: float, spill: float, missed: float) -> list[Tree]:
    """Trees enough that of pairs with a cosine of ``threshold``, made from ``sample``, at most a share of ``missed`` never meets."""
    one = sample[:4000]
    aside = np.random.default_rng(0).normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    other = threshold * one + np.sqrt(max(0.0, 1 - threshold**2)) * aside
    trees: list[Tree] = []
    apart = np.ones(len(one), dtype=bool)
    while not trees or apart.sum() > missed * len(one):
        trees.append(grow_tree(sample, depth, len(trees) + 1))
        places = [row << 32 | leaf for x in (one, other) for row, leaf in [trees[-1].leaves(x, spill)]]
        apart[np.intersect1d(*places) >> 32] = False
    return trees


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as unit rows of ``width`` columns; shorter ones end in zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (size == width).all():
        out = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(size), width)
    else:
        out = np.zeros((len(vectors), width))
        for k, v in enumerate(vectors.to_numpy(zero_copy_only=False)):
            out[k, : min(len(v), width)] = v[:width]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _indexed(trees: list[Tree], spill: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_rows(batch.column("vector"), trees[0].directions.shape[1])
            parts = [(row, leaf + (number << 32)) for number, tree in enumerate(trees) for row, leaf in [tree.leaves(unit, spill)]]
            row, leaf = np.concatenate([r for r, _ in parts]), np.concatenate([x for _, x in parts])
            order = np.lexsort((leaf, row))
            ends = np.searchsorted(row[order], np.arange(len(unit) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, leaf[order])], names=[*batch.schema.names, "leaves"])

    return run


def _met_before(left: np.ndarray, right: np.ndarray, leaf: int) -> np.ndarray:
    """Whether two vectors (rows of padded leaf lists) share a leaf that comes before ``leaf``."""
    out = np.zeros(len(left), dtype=bool)
    for column in range(left.shape[1]):
        here = left[:, column : column + 1]
        out |= ((here == right) & (here >= 0) & (here < leaf)).any(axis=1)
    return out


def _compare(threshold: float):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        _, width, leaf, i, j = (k.as_py() for k in key)
        ids, block, weight = (rows[c].to_numpy() for c in ("id", "block", "n_copies"))
        unit = unit_rows(rows["vector"].combine_chunks(), width)
        leaves = rows["leaves"].combine_chunks()
        size = leaves.value_lengths().to_numpy(zero_copy_only=False)
        lists = np.full((len(ids), size.max()), -1, dtype=np.int64)
        lists[np.arange(size.max()) < size[:, None]] = leaves.flatten().to_numpy()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        linked = unit[left] @ unit[right].T >= threshold
        linked &= ids[left][:, None] != ids[right][None, :]
        count = np.zeros(len(ids), dtype=np.int64)
        a, b = np.nonzero(linked)
        for at in range(0, len(a), 1 << 18):
            x, y = left[a[at : at + (1 << 18)]], right[b[at : at + (1 << 18)]]
            new = ~_met_before(lists[x], lists[y], leaf)
            np.add.at(count, x[new], weight[y[new]])
            if i != j:
                np.add.at(count, y[new], weight[x[new]])
        one, other = spanning_links(linked, ids[left], ids[right])
        joined = one != other
        there = np.flatnonzero(count)
        return pa.table({
            "a": np.r_[ids[there], one[joined]], "b": np.r_[ids[there], other[joined]],
            "n": np.r_[count[there], np.zeros(int(joined.sum()), dtype=np.int64)]})

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, missed: float = MISSED, spill: float = SPILL,
                    leaf_vectors: int = LEAF_VECTORS, sample_vectors: int = SAMPLE_VECTORS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors with the same non-null label link when their cosine, in double
    precision, is at least ``threshold``. Every reported link is exact; a pair
    is found if it shares a leaf in any tree. Vectors that are null, zero or
    hold a null or non-finite component link with nothing, nor do vectors of
    different lengths. Equal vectors are compared once and counted as often as
    they occur, so rows that repeat a vec_id link with each other.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.coalesce(
        F.expr("vec_id is not null and label is not null and exists(vector, x -> x != 0)"
               " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"), F.lit(False))
    good = rows.where(usable)
    distinct = staged(
        good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n_copies")), "vectors")
    by_label = distinct.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    n, largest = by_label[0] or 0, by_label[1] or 0
    share = min(1.0, sample_vectors / max(n, 1))
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("vector").toArrow()["vector"].combine_chunks()
    width = max(sample.value_lengths().to_pylist(), default=1)
    depth = max(0, int(np.ceil(np.log2(max(largest, 1) / leaf_vectors))))
    trees = grow_forest(unit_rows(sample, width), depth, threshold, spill, missed)

    indexed = distinct.mapInArrow(
        _indexed(trees, spill), "label string, vector array<double>, id long, n_copies long, leaves array<long>")
    placed = staged(indexed.withColumn("leaf", F.explode("leaves")).withColumn("width", F.size("vector")), "leaves")
    sizes = placed.groupBy("label", "width", "leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("n_blocks"))
    found = staged(
        spread_pairs(placed.join(sizes, ["label", "width", "leaf"]), "n_blocks", "id")
        .groupBy("label", "width", "leaf", "left_block", "right_block").applyInArrow(_compare(threshold), "a long, b long, n long"),
        "vector-links")

    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    copies = good.join(distinct, ["label", "vector"]).select("vec_id", "id", "n_copies")
    linked = connected_components(found.select("a", "b").union(copies.select("vec_id", "id")))
    counted = copies.join(links, "id", "left").groupBy("vec_id").agg(
        F.max(F.coalesce("n", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"))
    return (
        rows.withColumn("usable", usable).join(counted, "vec_id", "left")
        .join(linked.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id", F.when(F.col("usable"), F.col("n_links")).otherwise(0).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def run_vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the ``embeddings`` table with a cosine of 0.93 or more to others of their label."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
