"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Each text is encoded by a byte-level tokenizer (A) and a SentencePiece model (B).
Where a token of each ends at the same byte, the two are linked. Counts of linked
id pairs over the corpus then tell how usual the links of each document are.

Links are counted outside memory. Every task writes its pair-document records in
sorted, zstd-compressed runs, one for each radix part of the B ids. A heap merges the
runs of a part frame by frame and counts each pair. A second merge meets these counts in the same
order, B ids first, knows the highest count of each B id, and streams to every
document what its links contribute. Parts with many records are merged by several tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.components import staged
from newslens.llm.token_records import _BYTE_CHARACTERS

#: A pair is one number: the B id above these bits, the A id in them.
A_BITS = 20
PARTS = 32
SLICE_CHARACTERS = 1 << 20
#: A run is written once this many records have gathered; a merging task gets about MERGED_RECORDS.
RUN_RECORDS = 2_000_000
FRAME_RECORDS = 1 << 15
MERGED_RECORDS = 4_000_000
REMEMBERED_CHUNKS = 250_000

DOCUMENT = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = "part int, n_records long, frames array<binary>"
#: White space outside ASCII, which only one of the tokenizers may treat as such.
ODD_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Both tokenizers begin afresh at a space or line break that follows another character.
CUT = re.compile(r"(?<=\S)(?=[ \n])")


@dataclass
class Aligned:
    """A piece of text: its groups as text, its token counts and its linked pairs (64-bit numbers)."""

    groups: str
    n_a: int
    n_b: int
    pairs: bytes


class Aligner:
    """Encodes texts piece by piece with both tokenizers and remembers the pieces."""

    def __init__(self, a_json: str, b_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(a_json), sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        value = {c: b for b, c in _BYTE_CHARACTERS.items()}
        self.a_bytes = {i: bytes(value[c] for c in token) for token, i in self.a.get_vocab(with_added_tokens=False).items() if all(c in value for c in token)}
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        plain = [n for i, n in enumerate(names) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        self.apart = not any("▁" in n.lstrip("▁") or "\n" in n for n in plain)
        self.known: dict[str, Aligned | None] = {}

    def chunks(self, text: str) -> list[str]:
        """``text`` in pieces that can be encoded one by one."""
        return [text] if not self.apart or ODD_SPACE.search(text) else CUT.split(text)

    def learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.known]
        if len(self.known) + len(new) > REMEMBERED_CHUNKS:
            self.known, new = {}, list(chunks)
        codes = self.a.encode_batch_fast(new, add_special_tokens=False)
        if self.apart:  # after a line break, the model adds no space and joins nothing to it
            pieces = [ids[2:] for ids in self.b.encode(["\n" + c for c in new], num_threads=1)]
        else:
            pieces = self.b.encode([c[1:] for c in new], num_threads=1)
        for chunk, a, b in zip(new, codes, pieces, strict=True):
            self.known[chunk] = self._align(chunk.encode(), a.ids, b)

    def _align(self, text: bytes, a_ids: list[int], b_ids: list[int]) -> Aligned | None:
        """None if the tokens of either side don't give the text back."""
        a_tokens, b_tokens = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_tokens) != text or b"".join(b_tokens) != text:
            return None
        groups, pairs, i, j, a_end, b_end, a_first, b_first = [], [], 0, 0, 0, 0, 0, 0
        while i < len(a_ids):
            if a_end <= b_end:
                a_end, i = a_end + len(a_tokens[i]), i + 1
            while b_end < a_end:
                b_end, j = b_end + len(b_tokens[j]), j + 1
            if a_end == b_end:
                groups.append(f"{','.join(map(str, a_ids[a_first:i]))}|{','.join(map(str, b_ids[b_first:j]))}")
                pairs.append(b_ids[j - 1] << A_BITS | a_ids[i - 1])
                a_first, b_first = i, j
        return Aligned(";".join(groups), len(a_ids), len(b_ids), np.array(pairs, dtype=np.int64).tobytes())

    def align(self, chunks: list[str]) -> tuple[int, int, np.ndarray, str]:
        """Token counts of both sides, linked pairs and the digest of the groups; nothing if a piece has no tokens."""
        found = [self.known[c] for c in chunks]
        if not found or None in found:
            return 0, 0, np.empty(0, dtype=np.int64), ""
        digest = hashlib.sha256(";".join([x.groups for x in found]).encode()).hexdigest()
        return sum([x.n_a for x in found]), sum([x.n_b for x in found]), np.frombuffer(b"".join([x.pairs for x in found]), dtype=np.int64), digest


def part_of(pairs: np.ndarray) -> np.ndarray:
    """The radix part of each pair; all pairs of a B id lie in one part."""
    return (pairs >> A_BITS) % PARTS


def to_frames(pairs: np.ndarray, *columns: np.ndarray) -> list[bytes]:
    """Records sorted by pair as compressed frames of about ``FRAME_RECORDS``; no pair lies in two frames."""
    frames, first = [], 0
    while first < len(pairs):
        last = int(np.searchsorted(pairs, pairs[min(first + FRAME_RECORDS, len(pairs)) - 1], side="right"))
        rows = [np.diff(c[first:last], prepend=0) for c in (pairs, *columns)]  # small differences compress well
        frames.append((last - first).to_bytes(8, "little") + pa.compress(np.concatenate(rows).tobytes(), codec="zstd", asbytes=True))
        first = last
    return frames


def from_frame(frame: bytes, n_columns: int) -> np.ndarray:
    """The columns of a frame, one in each row."""
    n = int.from_bytes(frame[:8], "little")
    data = pa.decompress(memoryview(frame)[8:], decompressed_size=8 * n * n_columns, codec="zstd", asbytes=True)
    return np.frombuffer(data, dtype=np.int64).reshape(n_columns, n).cumsum(axis=1)


def merge_runs(runs: list[list[bytes]], n_columns: int) -> Iterator[np.ndarray]:
    """The records of all runs in ascending pair order, in pieces that hold all records of their pairs.

    One frame of each run is open at a time. The heap tells which of them ends
    first; up to there, all records are known.
    """
    rest = [iter(r) for r in runs]
    open_frames: dict[int, np.ndarray] = {}
    heap: list[tuple[int, int]] = []

    def advance(run: int) -> None:
        frame = next(rest[run], None)
        if frame is None:
            open_frames.pop(run, None)
        else:
            open_frames[run] = from_frame(frame, n_columns)
            heapq.heappush(heap, (int(open_frames[run][0, -1]), run))

    for run in range(len(runs)):
        advance(run)
    while heap:
        limit = heap[0][0]
        pieces = []
        for run, frame in open_frames.items():
            at = int(np.searchsorted(frame[0], limit, side="right"))
            pieces.append(frame[:, :at])
            open_frames[run] = frame[:, at:]
        while heap and heap[0][0] == limit:
            advance(heapq.heappop(heap)[1])
        piece = np.concatenate(pieces, axis=1)
        yield piece[:, piece[0].argsort(kind="stable")]


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys and, for each, the sums of its values."""
    found, back = np.unique(keys, return_inverse=True)
    order, first = back.argsort(kind="stable"), np.r_[0, np.cumsum(np.bincount(back, minlength=len(found)))[:-1]]
    return found, *(np.add.reduceat(v[order], first) if len(found) else v for v in values)


_ALIGNERS: dict[int, Aligner] = {}


def _encode(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of documents, and between them the runs of pair-document records (pair, row, times)."""

    def aligner() -> Aligner:
        files = shared.value
        if hash(files) not in _ALIGNERS:
            _ALIGNERS[hash(files)] = Aligner(*files)
        return _ALIGNERS[hash(files)]

    def batch_of(documents: list[tuple], runs: list[tuple]) -> pa.RecordBatch:
        names = [*(c.split()[0] for c in DOCUMENT.split(", ")), *(c.split()[0] for c in RUN.split(", "))]
        kinds = [*[pa.int64()] * 6, pa.string(), pa.int32(), pa.int64(), pa.list_(pa.binary())]
        rows = [(*d, None, None, None) for d in documents] + [(*[None] * 7, *r) for r in runs]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    def runs_of(records: list[np.ndarray]) -> Iterator[tuple[int, int, list[bytes]]]:
        whole = np.concatenate(records, axis=1)
        part = part_of(whole[0])
        whole = whole[:, np.lexsort((whole[1], whole[0], part))]
        edges = np.searchsorted(np.sort(part), np.arange(PARTS + 1))
        for p in range(PARTS):
            if edges[p] < edges[p + 1]:
                yield p, int(edges[p + 1] - edges[p]), to_frames(*whole[:, edges[p] : edges[p + 1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, records, held = aligner(), [], 0
        for batch in batches:
            texts = batch.column(2)
            size = np.cumsum(pa.compute.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + SLICE_CHARACTERS)))
                chunks = [align.chunks(" " + t) if t else [] for t in texts.slice(first, last - first).to_pylist()]
                align.learn({c for text in chunks for c in text})
                documents, pairs = [], []
                for text in chunks:
                    n_a, n_b, linked, digest = align.align(text)
                    documents.append((n_a, n_b, len(linked), len(linked), digest))
                    pairs.append(linked)
                rows = batch.column(0).slice(first, last - first).to_numpy()
                place = np.repeat(np.arange(len(rows)), [len(p) for p in pairs])
                both, times = np.unique(np.concatenate(pairs) * len(rows) + place, return_counts=True)
                records.append(np.stack([both // len(rows), rows[both % len(rows)], times]))
                held += len(both)
                ids = batch.column(1).slice(first, last - first).to_pylist()
                yield batch_of([(r, i, *d) for r, i, d in zip(rows.tolist(), ids, documents, strict=True)], [])
                if held >= RUN_RECORDS:
                    yield batch_of([], list(runs_of(records)))
                    records, held = [], 0
                first = last
        if held:
            yield batch_of([], list(runs_of(records)))

    return run


def _count(key: tuple, table: pa.Table) -> pa.Table:
    """First merge: how often each pair of a part occurs."""
    found = [_sums(piece[0], piece[2]) for piece in merge_runs(table["frames"].to_pylist(), 3)]
    return pa.table({"part": pa.array(np.full(sum(len(p) for p, _ in found), key[0].as_py(), dtype=np.int32)),
                     "pair": np.concatenate([p for p, _ in found]), "n": np.concatenate([n for _, n in found])})


def _pack(key: tuple, table: pa.Table) -> pa.Table:
    pairs, n = table["pair"].to_numpy(), table["n"].to_numpy()
    order = pairs.argsort()
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([to_frames(pairs[order], n[order])], pa.list_(pa.binary()))})


def _contribute(_: tuple, runs: pa.Table, counts: pa.Table) -> pa.Table:
    """Second merge: what the links of each document contribute."""
    pairs, n = np.concatenate([from_frame(f, 2) for f in counts["counts"][0].as_py()], axis=1)
    side = pairs >> A_BITS
    begins = np.flatnonzero(np.diff(side, prepend=-1))
    best = n == np.repeat(np.maximum.reduceat(n, begins), np.diff(np.append(begins, len(n))))
    parts = []
    for pair, row, times in merge_runs(runs["frames"].to_pylist(), 3):
        at = np.searchsorted(pairs, pair)
        parts.append(_sums(row, times * best[at], times * n[at]))
    row, n_best, count_sum = _sums(*(np.concatenate(column) for column in zip(*parts, strict=True)))
    return pa.table({"row": row, "n_best": n_best, "count_sum": count_sum})


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row of ``docs`` (doc_id, text).

    n_best counts the links whose pair is the most frequent one of its B id in
    the corpus, ties included; count_sum adds up how often the pairs of all
    links occur there. Null and empty texts, and those whose tokens of either side
    don't give back the text, have zeros and an empty digest.
    """
    spark = docs.sparkSession
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))
    encoded = staged(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_encode(shared), f"{DOCUMENT}, {RUN}"), "token-runs")
    documents, runs = encoded.where("part is null").drop("part", "n_records", "frames"), encoded.where("part is not null")
    # A part's runs are dealt to as many tasks as its records need.
    tasks = runs.groupBy("part").agg(F.ceil(F.sum("n_records") / MERGED_RECORDS).alias("n_tasks"))
    dealt = runs.join(F.broadcast(tasks), "part").select("part", F.expr("cast(pmod(xxhash64(frames[0]), n_tasks) as int)").alias("task"), "frames")
    counts = staged(
        dealt.groupBy("part", "task").applyInArrow(_count, "part int, pair long, n long").groupBy("part", "pair").agg(F.sum("n").alias("n"))
        .groupBy("part").applyInArrow(_pack, "part int, counts array<binary>"), "pair-counts")
    needed = dealt.select("part", "task").distinct().join(counts, "part").toDF("of_part", "of_task", "counts")
    shares = dealt.groupBy("part", "task").cogroup(needed.groupBy("of_part", "of_task")).applyInArrow(
        _contribute, "row long, n_best long, count_sum long").groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return documents.join(shares, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def run_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of byte_bpe_50k.json with piece_bpe_32k.model, both in the folder that TOKENIZER_DIR names, over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
