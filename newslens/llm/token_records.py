"""Token ids in binary record files, with an index for reads in any order.

A record is one document: the payload's length (8 bytes), a masked checksum of
these 8 bytes (4), the payload and its masked checksum (4). The payload is the
document's ids, as unsigned 16-bit numbers if the vocabulary allows, else 32-bit.
All numbers are little-endian. ``<name>.index`` holds, for each record, its byte
offset, the number of ids before it in the file and the doc_id (8 bytes each; a
null doc_id is the lowest number). Files are
ordered by doc_id, and so are the records in them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.llm.components import staged
from newslens.llm.textbytes import span_hashes, text_slices, word_spans
from newslens.llm.wordcodes import WordCodes
from newslens.session import fresh_work_dir

END_ID = 1
NO_ID = -(1 << 63)
READ_BYTES = 8 << 20

_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The characters that stand for the 256 byte values in a byte-level vocabulary.
_BYTE_CHARACTERS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data with checksums in it stay telling."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked_checksum(length).to_bytes(4, "little"), payload, masked_checksum(payload).to_bytes(4, "little")))


def unframe(data: bytes, at: int) -> tuple[bytes, int]:
    """The payload of the record at ``at`` and where the next one begins; a damaged record raises ValueError."""
    length = data[at : at + 8]
    if masked_checksum(length) != int.from_bytes(data[at + 8 : at + 12], "little"):
        raise ValueError(f"damaged length at byte {at}")
    end = at + 12 + int.from_bytes(length, "little")
    payload = data[at + 12 : end]
    if masked_checksum(payload) != int.from_bytes(data[end : end + 4], "little"):
        raise ValueError(f"damaged record at byte {at}")
    return payload, end + 4


def rows_with(marks: list[bytes], data: bytes, offsets: np.ndarray) -> list[int]:
    """The rows of a slice whose text holds one of ``marks``."""
    rows = set()
    for mark in marks:
        at = data.find(mark)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            inside = at + len(mark) <= offsets[row + 1]
            if inside:
                rows.add(row)
            at = data.find(mark, int(offsets[row + 1]) if inside else at + 1)
    return sorted(rows)


@dataclass
class Encoder:
    """``words`` gives the ids of words, ``text`` those of a whole text.

    ``apart`` says whether texts may be encoded word by word; those that hold
    one of the tokenizer's ``added`` tokens may not. ``size`` is the vocabulary's.
    """

    words: Callable[[list[bytes]], list[list[int]]]
    text: Callable[[str], list[int]]
    apart: bool
    added: list[bytes]
    size: int


def load_encoder(tokenizer_json: str) -> Encoder:
    """The encoder of a tokenizer file's content.

    Words of Latin letters with punctuation after them go straight to the
    model, if trial words show that the tokenizer parts and folds them so.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = tokenizer.get_added_tokens_decoder().values()
    model, letters = tokenizer.model, {}
    simple = re.compile(r"([A-Za-zß-öø-ÿÀ-ÖØ-Þ]+)([!-&(-/:-@\[-`{-~]*)")

    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def piece(text: str) -> list[int]:
        ids = letters.get(text)
        if ids is None:
            if len(letters) > 500_000:
                letters.clear()
            ids = letters[text] = [t.id for t in model.tokenize("".join(map(_BYTE_CHARACTERS.__getitem__, text.encode())))] if text else []
        return ids

    def direct(text: str) -> list[int]:
        match = simple.fullmatch(text)
        return piece(match[1].lower()) + piece(match[2]) if match else whole(text)

    trials = ["Word", "straße,", "Élan.", "x", "ÜBER!?)", "naïve...", "the", "a_b", "Z;"]
    quick = all(direct(t) == whole(t) for t in trials)
    letters.clear()
    # Tokens that are sought in the normalised text can't be found in its bytes.
    apart = whole("One two,\n three  ") == whole("One") + whole("two,") + whole("three") and not any(t.normalized for t in added)
    one = direct if quick and apart else whole
    return Encoder(lambda words: [one(w.decode()) for w in words], whole, apart, [t.content.encode() for t in added], tokenizer.get_vocab_size())


def _files(url: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(url if "://" in url or url.startswith("file:") else f"file://{os.path.abspath(url)}")


_ENCODERS: dict[int, tuple[WordCodes, Encoder]] = {}


def _write(shared, folder: str, end_id: int):
    """Each task writes one file under a name of its own, so that a repeated task can't damage what another has written."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = shared.value
        if hash(text) not in _ENCODERS:
            encoder = load_encoder(text)
            _ENCODERS[hash(text)] = (WordCodes(encoder.words), encoder)
        codes, encoder = _ENCODERS[hash(text)]
        kind = np.dtype("<u2" if encoder.size <= 1 << 16 else "<u4")
        files, path = _files(folder)
        name = f"tokens-{os.urandom(8).hex()}"
        at = total = rows = 0
        out = index = None
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                if out is None:
                    out, index = files.open_output_stream(f"{path}/{name}.records"), files.open_output_stream(f"{path}/{name}.index")
                if encoder.apart:
                    start, end, words = word_spans(data, offsets)
                    ids, per_word = codes.ids_of(data, start, end, span_hashes(data, start, end, fold_case=False))
                    ends = np.r_[0, np.cumsum(per_word)][words]
                    parts = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                    for k in rows_with(encoder.added, data.tobytes(), offsets):
                        parts[k] = np.array(encoder.text(data[offsets[k] : offsets[k + 1]].tobytes().decode()), dtype=np.int64)
                else:
                    texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                    parts = [np.array(x, dtype=np.int64) for x in encoder.words(texts)]
                records, places = [], []
                for doc_id, ids in zip(batch.column(0).slice(row, len(parts)).fill_null(NO_ID).to_pylist(), parts, strict=True):
                    records.append(frame(np.append(ids, end_id).astype(kind).tobytes()))
                    places += [at, total, doc_id]
                    at, total, rows = at + len(records[-1]), total + len(ids) + 1, rows + 1
                out.write(b"".join(records))
                index.write(np.array(places, dtype="<i8").tobytes())
        if out is not None:
            out.close()
            index.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([rows], pa.int64()), pa.array([total], pa.int64()), pa.array([kind.itemsize])],
                names=["file", "n_documents", "n_tokens", "id_bytes"])

    return run


def write_records(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` (doc_id, text) to record files in the shared ``folder``; returns its manifest.

    Each text gets ``end_id`` after its ids; a null text is empty. Rows are in
    ascending doc_id order, nulls first, equal ids by their text. The manifest
    has one row per file: number (its place in the order), file, n_documents,
    n_tokens, id_bytes and start, the ids in all files before it.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    files, path = _files(folder)
    files.create_dir(path, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    written = staged(
        ordered.mapInArrow(_write(shared, folder, end_id), "file string, n_documents long, n_tokens long, id_bytes long")
        .select(F.spark_partition_id().alias("number"), "*"), "token-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_records(manifest: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of each record, whose checksums must hold.

    start counts the ids of all records before it; ids_crc32 is the CRC-32 of
    the ids as 32-bit numbers. Without ``with_ids``, ids is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                kind = np.dtype(f"<u{entry['id_bytes']}")
                with files.open_input_file(f"{path}/{entry['file']}.index") as f:
                    places = np.frombuffer(f.read(), dtype="<i8").reshape(-1, 3)
                with files.open_input_file(f"{path}/{entry['file']}.records") as f:
                    ends = np.append(places[1:, 0], f.size())
                    first = 0
                    while first < len(places):
                        last = max(first + 1, int(np.searchsorted(ends, places[first, 0] + READ_BYTES, side="right")))
                        f.seek(int(places[first, 0]))
                        data = f.read(int(ends[last - 1] - places[first, 0]))
                        ids = [np.frombuffer(unframe(data, int(p - places[first, 0]))[0], dtype=kind).astype("<u4") for p in places[first:last, 0]]
                        sizes = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                        doc_ids = places[first:last, 2]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(entry["start"] + places[first:last, 1]),
                             pa.array(np.diff(sizes).astype(np.int64)), pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                             pa.ListArray.from_arrays(sizes, np.concatenate(ids).astype(np.int32)) if with_ids else pa.nulls(len(ids), pa.list_(pa.int32()))],
                            names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])
                        first = last

    n_files = max(1, manifest.count())  # given, so that adaptive execution doesn't put many files into one task
    return manifest.repartition(n_files, "number").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def run_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to record files and describe each document as read back from them.

    The tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    folder = fresh_work_dir(spark, "token-records")
    manifest = write_records(
        spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_records(manifest, folder, with_ids=False).drop("ids")
