"""SentencePiece encoding and decoding over a relational lattice of pieces.

Texts are cut into words wherever no piece reaches over, so "tree," and "tree."
share a word. The distinct words are exploded into their substrings of bounded
length, joined to the table of pieces, and grouped again: the edges of a word's
lattice. A higher-order fold over these edges finds the word's pieces.

For unigram models this is Viterbi's: it keeps the best path to each place in
the word. For byte-pair models it goes through the edges by rank, and an edge
is taken if it joins exactly two neighbouring pieces, as the model's merges do.

The lattice covers the most frequent words. Texts are then encoded in place, and
each worker folds the few words that aren't among them by the same rule.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.components import staged
from newslens.llm.textbytes import span_hashes, text_slices
from newslens.llm.wordcodes import WordCodes

SPACE = "▁"
#: Words end where a byte of one row may not stand before that of a column: before spaces and around line breaks.
WHOLE_WORDS = np.ones((256, 256), dtype=bool)
WHOLE_WORDS[np.arange(256) != 32, 32] = False
WHOLE_WORDS[:, 10] = WHOLE_WORDS[10] = False
#: At most about this many words get their pieces from the relational lattice.
LATTICE_WORDS = 300_000
#: Words are counted in parts of about so many bytes of text before Spark sums the counts.
COUNTED_BYTES = 1 << 24
#: A word's cuts are bits of one number.
LONGEST_WORD = 62


@dataclass
class Pieces:
    """The vocabulary: ids of pieces, the bytes of each id, and ranks.

    In a byte-pair model these are the merge ranks of pieces with several
    characters, in a unigram model the negative scores of all.
    """

    ids: dict[str, int]
    ranks: dict[str, float]
    data: list[bytes]
    byte_ids: list[int]
    longest: int
    unigram: bool = False

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        import sentencepiece
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        kind = ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type
        if kind not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError("only byte-pair and unigram models have a lattice")
        unigram = kind == TrainerSpec.UNIGRAM
        n = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in n]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in n]
        ids = {names[i]: i for i in n if not special[i]}
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in ids):
            raise ValueError("pieces of this model reach over the ends of words")
        data = [bytes([int(names[i][3:5], 16)]) if model.is_byte(i) else b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in n]
        return cls(ids, {p: -model.get_score(i) for p, i in ids.items() if unigram or len(p) > 1}, data,
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], max(map(len, ids)), unigram)

    @property
    def unknown(self) -> float:
        """What a character without a piece costs on a path of a unigram model."""
        return max(self.ranks.values()) + 10

    def joined(self) -> np.ndarray:
        """Which bytes stand side by side in a piece or a character. Between others a text can be cut: no piece reaches over that place."""
        pairs = np.zeros((256, 256), dtype=bool)
        for piece in self.ids:
            text = np.frombuffer(piece.replace(SPACE, " ").encode(), dtype=np.uint8)
            pairs[text[:-1], text[1:]] = True
        pairs[:, 0x80:0xC0] = True
        return pairs

    def best_path(self, word: str) -> list[str]:
        """The pieces of one word with the highest sum of scores; of equal paths, the one whose last piece begins first."""
        n, ranks, unknown = len(word), self.ranks, self.unknown
        cost, begin = [0.0] + [float("inf")] * n, [0] * (n + 1)
        for s in range(n):
            for e in range(s + 1, min(s + self.longest, n) + 1):
                rank = ranks.get(word[s:e], unknown if e == s + 1 else None)
                if rank is not None and cost[s] + rank < cost[e]:
                    cost[e], begin[e] = cost[s] + rank, s
        out = []
        while n:
            out.append(word[begin[n] : n])
            n = begin[n]
        return out[::-1]

    def fold(self, word: str) -> list[str]:
        """The pieces of one word, by the rule of ``cut_words``; linear in its length."""
        if self.unigram:
            return self.best_path(word)
        n, ranks = len(word), self.ranks
        edges = sorted((ranks[p], s, e) for s in range(n) for e in range(s + 2, min(s + self.longest, n) + 1) if (p := word[s:e]) in ranks)
        end = list(range(1, n + 1))
        for _, s, e in edges:
            middle = end[s]
            if 0 < middle < n and end[middle] == e:
                end[s], end[middle] = e, 0
        return [word[s:e] for s, e in enumerate(end) if e]

    def ids_of(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character without a piece becomes its bytes."""
        out = []
        for p in pieces:
            i = self.ids.get(p)
            out += [i] if i is not None else [self.byte_ids[b] for b in p.encode()]
        return out

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word as it stands in a text."""
        return [self.ids_of(self.fold(w.decode().replace(" ", SPACE))) for w in words]


class ManyWords:
    """Folds many words of a byte-pair model at once, by the rule of ``cut_words``."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.none = pieces, len(pieces.data)
        kind = np.uint32 if self.none < 65535 else np.int64  # for pairs of ids
        by_rank = sorted(pieces.ranks, key=pieces.ranks.get)
        self.joined = np.array([pieces.ids[p] for p in by_rank], dtype=kind)
        halves = [(pieces.ids[p[:k]], pieces.ids[p[k:]], rank) for rank, p in enumerate(by_rank)
                  for k in range(1, len(p)) if p[:k] in pieces.ids and p[k:] in pieces.ids]
        left, right, rank = np.array(halves, dtype=np.int64).reshape(-1, 3).T
        order = np.argsort(left * (self.none + 1) + right)
        self.pairs = np.append((left * (self.none + 1) + right)[order], (self.none + 1) ** 2 - 1).astype(kind)
        self.rank = np.append(rank[order], len(by_rank)).astype(np.int32)
        letters = {ord(p): i for p, i in pieces.ids.items() if len(p) == 1}
        self.letter = np.full(max(letters, default=0) + 2, self.none, dtype=kind)
        self.letter[list(letters)] = list(letters.values())

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two neighbours make; above all ranks if there is none."""
        pair = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.rank[at], self.rank[-1])

    def _fold(self, grid: np.ndarray) -> np.ndarray:
        """Joins, in each row of ids, the neighbours of lowest rank until none are left.

        Rows end in ``none``, which also takes the place of the right one of two joined neighbours.
        """
        n, width = grid.shape
        rank = np.full((n, width), self.rank[-1])
        rank[:, :-1] = self._rank_of(grid[:, :-1], grid[:, 1:])
        ids, ranks, row = grid.ravel(), rank.ravel(), np.arange(n)
        after = np.arange(1, n * width + 1)
        before = after - 2
        while len(row):
            at = rank[row].argmin(axis=1) + row * width
            more = ranks[at] < self.rank[-1]
            row, at = row[more], at[more]
            right = after[at]
            ids[at], ids[right], ranks[right] = self.joined[ranks[at]], self.none, self.rank[-1]
            after[at] = after[right]
            before[after[at]] = at
            ranks[at] = self._rank_of(ids[at], ids[after[at]])
            inner = at[at % width > 0]
            ranks[before[inner]] = self._rank_of(ids[before[inner]], ids[inner])
        return ids.reshape(n, width)

    def ids_of(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; long words and those with a character that has no piece are folded one by one."""
        out: list[list[int]] = [[]] * len(words)
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(size, kind="stable")
        short = order[: np.searchsorted(size[order], LONGEST_WORD, side="right")]
        alone = order[len(short) :].tolist()
        for first in range(0, len(short), 2048):
            some = short[first : first + 2048]
            letters = np.frombuffer("".join([words[k] for k in some.tolist()]).encode("utf-32-le"), dtype=np.uint32)
            inside = np.arange(size[some[-1]] + 2) < size[some][:, None]
            grid = np.full(inside.shape, self.none, dtype=self.letter.dtype)
            grid[inside] = self.letter[np.minimum(letters, len(self.letter) - 1)]
            whole = (grid < self.none).sum(axis=1) == size[some]
            alone += some[~whole].tolist()
            folded = self._fold(grid[whole])
            there = folded < self.none
            ids, ends = folded[there].tolist(), np.cumsum(there.sum(axis=1)).tolist()
            for k, a, b in zip(some[whole].tolist(), [0, *ends], ends, strict=False):
                out[k] = ids[a:b]
        for k in alone:
            out[k] = self.pieces.ids_of(self.pieces.fold(words[k]))
        return out

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word as it stands in a text."""
        return self.ids_of([w.decode().replace(" ", SPACE) for w in words])


def word_starts(data: np.ndarray, offsets: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Where words begin: between bytes that aren't ``joined``, and with each text. Words leave no gaps."""
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = ~joined.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


def _count_words(batches: Iterator[pa.RecordBatch], joined: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0), COUNTED_BYTES):
            # Words leave no gaps, so where they start is all that Arrow needs to see them as one column.
            edges = np.append(word_starts(data, offsets, joined), len(data))
            words = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
            words = words.filter(pa.array(np.diff(edges) <= 4 * LONGEST_WORD))
            counts = pc.value_counts(words)
            names = pc.replace_substring(counts.field("values"), " ", SPACE)
            size = pc.utf8_length(names)
            found = pa.RecordBatch.from_arrays([names.cast(pa.string()), counts.field("counts")], names=["word", "n"])
            yield found.filter(pc.and_(pc.greater(size, 1), pc.less_equal(size, LONGEST_WORD)))


#: Adds an edge to the best paths so far: the lowest cost to each place and the cuts on the way there.
_VITERBI = """
    element_at(aggregate(edges, transform(sequence(0, length(word)), i -> struct(if(i = 0, 0D, double('infinity')) as cost, 1L as cuts)),
        (best, x) -> if(best[x.s].cost + x.rank < best[x.e].cost,
            transform(best, (b, i) -> if(i = x.e, struct(best[x.s].cost + x.rank as cost, best[x.s].cuts | shiftleft(1L, x.e) as cuts), b)),
            best)), -1).cuts"""
#: Joins two neighbouring pieces where an edge covers just these.
_MERGES = """
    aggregate(coalesce(edges, array()), shiftleft(1L, length(word) + 1) - 1, (cuts, x) ->
        if(getbit(cuts, x.s) = 1 and getbit(cuts, x.e) = 1
                and bit_count(cuts & (shiftleft(1L, x.e) - shiftleft(2L, x.s))) = 1,
           cuts & ~(shiftleft(1L, x.e) - shiftleft(2L, x.s)), cuts))"""


def cut_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, cuts) for each distinct word of ``words``: bit k of cuts is set if a piece begins at character k."""
    spark = words.sparkSession
    table = spark.createDataFrame(pa.table({"piece": list(pieces.ranks), "rank": list(pieces.ranks.values())}))
    shortest = 1 if pieces.unigram else 2
    parts = (
        words.withColumn("s", F.explode(F.expr(f"sequence(0, length(word) - {shortest})")))
        .withColumn("e", F.explode(F.expr(f"sequence(s + {shortest}, least(s + {pieces.longest}, length(word)))")))
        .withColumn("piece", F.expr("substring(word, s + 1, e - s)"))
    )
    table = F.broadcast(table)  # as long as the vocabulary
    if pieces.unigram:
        edges = parts.join(table, "piece", "left").withColumn(
            "rank", F.coalesce("rank", F.when(F.expr("e = s + 1"), pieces.unknown))).where("rank is not null")
        edge, fold = F.struct("s", "e", "rank"), _VITERBI
    else:
        edges, edge, fold = parts.join(table, "piece"), F.struct("rank", "s", "e"), _MERGES
    lattices = edges.groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    return words.join(lattices, "word", "left").select("word", F.expr(fold).alias("cuts"))


def frequent_words(texts: DataFrame, most: int, joined: np.ndarray = WHOLE_WORDS) -> DataFrame:
    """The words of ``texts`` (text) that occur most often, at most ``most`` of them.

    All words of one count are in or out; counts from 8192 on are told apart by powers of two, so that few groups reach the driver.
    """
    counts = staged(
        texts.mapInArrow(lambda batches: _count_words(batches, joined), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 2"), "word-counts")
    group = F.expr("if(n < 8192, n, shiftleft(1L, length(bin(n)) - 1))").alias("n")
    by_count = sorted(counts.groupBy(group).agg(F.count("*").alias("words")).collect(), reverse=True)
    least, total = (1 << 63) - 1, 0
    for row in by_count:
        total += row.words
        if total > most:
            break
        least = row.n
    return counts.where(F.col("n") >= least).select("word")


def joined_rows(parts: pa.Array, at: np.ndarray) -> pa.Array:
    """The texts that ``parts`` (large binary) make, row k from part at[k] on, without the space that each text begins with."""
    _, ends, data = parts.buffers()
    edges = np.frombuffer(ends, dtype=np.int64)[at]
    texts = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(edges), data])
    return pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1).cast(pa.string())


def encode_documents(docs: DataFrame, model_file: str, lattice_words: int = LATTICE_WORDS) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs`` (doc_id, text); ids are those of the model's own library.

    decoded is the text that the ids give back: the text itself, but for the
    character U+2581, which the model reads as a space. A null text has null
    ids, an empty one none.
    """
    pieces = Pieces.load(model_file)
    spark = docs.sparkSession
    spaced = F.replace(F.col("text").cast("string"), F.lit(SPACE), F.lit(" "))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(spaced != "", F.concat(F.lit(" "), spaced)).otherwise(spaced).alias("text"))
    joined = pieces.joined()
    cuts = cut_words(frequent_words(texts.select("text"), lattice_words, joined), pieces).toArrow()
    coded, words = [], cuts["word"].to_pylist()
    for word, bits in zip(words, cuts["cuts"].to_pylist(), strict=True):
        at = [k for k in range(len(word) + 1) if bits >> k & 1]
        coded.append(pieces.ids_of([word[a:b] for a, b in zip(at, at[1:], strict=False)]))
    raw = [w.replace(SPACE, " ").encode() for w in words]
    ends = np.cumsum([0, *map(len, raw)])
    hashes = np.concatenate([np.empty(0, dtype=np.uint64), *(
        span_hashes(np.frombuffer(b"".join(raw[k : k + 10_000]), dtype=np.uint8), ends[k : k + 10_001][:-1] - ends[k], ends[k : k + 10_001][1:] - ends[k], fold_case=False)
        for k in range(0, len(raw), 10_000))])
    known = (hashes, np.array([len(c) for c in coded], dtype=np.int64), np.array([i for c in coded for i in c], dtype=np.int32))
    # A worker keeps what it gets, so it remembers the words of its earlier tasks too.
    codes = WordCodes((pieces if pieces.unigram else ManyWords(pieces)).encode, known)
    shared = spark.sparkContext.broadcast((pa.array(pieces.data, pa.large_binary()), joined, codes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_bytes, joined, codes = shared.value
        for batch in batches:
            missing = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(1)):
                start = word_starts(data, offsets, joined)
                end = np.append(start[1:], len(data))[: len(start)]
                ids, size = codes.ids_of(data, start, end, span_hashes(data, start, end, fold_case=False))
                at = np.r_[0, np.cumsum(size)][np.searchsorted(start, offsets)].astype(np.int32)
                gone = missing[first : first + len(offsets) - 1]
                texts = joined_rows(piece_bytes.take(pa.array(ids)), at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(gone)), pa.ListArray.from_arrays(at, ids.astype(np.int32), mask=pa.array(gone)),
                     pc.if_else(pa.array(gone), pa.scalar(None, pa.string()), texts)], names=["doc_id", "ids", "decoded"])

    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def run_sentencepiece(spark: SparkSession, root: str) -> DataFrame:
    """Ids of all documents and the texts decoded from them.

    The model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
