"""Token ids against the tokenizers' own libraries, and exact round trips."""

import os
import zlib

import numpy as np
import pytest

from newslens.llm import piece_lattice, token_records
from newslens.llm.wordcodes import WordCodes
from tests.conftest import data_dir

ODD = [None, "", " ", "   two  spaces\n\n and\ttabs \n", "a", "\n", "É́ ﬁ ½ Ａ　x y…! it's l'été 12,345.67 ###", "\x00 \x1c \x7f", "漢字かな交じり文 😀",
       "x" * 3000, "ab " * 40_000, "<|endoftext|> </s> <0x41>", "one <|endoftext|> two", "One<|endoftext|>two,<|startoftext|>  <|ENDOFTEXT|>",
       "▁a ▁", "AntiDISestablishmentarianism's"]


def frame(spark, texts):
    rows = [(i if i else None, t) for i, t in enumerate(texts)] + [(1, texts[-1]), (1, texts[-1])]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids", "'x' as word", "0 as start")


@pytest.fixture(scope="module")
def texts(spark):
    return ODD + [r.text for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).collect()]


def unigram_model(file, path):
    """The pieces of a model under made-up scores, as a unigram model; the scores are eighths, so that sums are exact."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    with open(file, "rb") as f:
        model = ModelProto.FromString(f.read())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for k, piece in enumerate(model.pieces):
        piece.score = -(40 + k * 7919 % 97) / 8
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("kind", ["merges", "unigram"])
@pytest.mark.parametrize("lattice_words", [0, 500_000])
def test_pieces_equal_library(spark, texts, tmp_path, lattice_words, kind):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if kind == "unigram":
        file = unigram_model(file, tmp_path / "unigram.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rows, docs = frame(spark, texts)
    got = piece_lattice.encode_documents(docs, file, lattice_words).collect()
    assert len(got) == len(rows)
    for r, (i, text) in zip(got, rows, strict=True):
        assert r.doc_id == i and r.ids == (None if text is None else model.encode(text)), repr(text)[:80]
        assert r.decoded == (None if text is None else text.replace("▁", " "))
    assert piece_lattice.encode_documents(docs.where("false"), file).collect() == []


@pytest.mark.parametrize(("most", "want"), [(0, set()), (1, {"▁cc"}), (2, {"▁cc", "▁bb"}), (3, {"▁cc", "▁bb", "▁aa"})])
def test_bound_holds_for_very_frequent_words(spark, most, want):
    texts = spark.createDataFrame([(" aa" * 9_000 + " bb" * 20_000 + " cc" * 40_000,)], "text string")
    assert {r.word for r in piece_lattice.frequent_words(texts, most).collect()} == want


def test_words_end_where_no_piece_reaches_over(spark):
    pieces = piece_lattice.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = spark.createDataFrame([(" tree, tree. (tree)\ntree!!" * 3,)], "text string")
    assert {r.word for r in piece_lattice.frequent_words(texts, 9, pieces.joined()).collect()} >= {"▁tree", "tree"}
    assert not {r.word for r in piece_lattice.frequent_words(texts, 9, pieces.joined()).collect()} & {"▁tree,", "▁tree.", "▁(tree)", "tree!!"}


def test_words_are_encoded_once():
    asked = []
    codes = WordCodes(lambda words: asked.extend(words) or [[len(w), 7] for w in words], limit=3)
    for text, new in ((b"abbab", [b"a", b"b"]), (b"bac", [b"c"]), (b"", []), (b"cdab", [b"d"]), (b"ab", [b"a", b"b"])):
        data, start = np.frombuffer(text, dtype=np.uint8), np.arange(len(text))
        ids, size = codes.ids_of(data, start, start + 1, data.astype(np.uint64) * np.uint64(1 << 57))
        assert ids.tolist() == [1, 7] * len(text) and size.tolist() == [2] * len(text) and sorted(asked) == new
        asked.clear()


def test_many_words_fold_like_one():
    pieces = piece_lattice.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = ["", "a", "▁the", "▁▁▁▁x", "aaaaaaaaa", "\n", "漢字abc", "▁antidisestablishmentarianism's", "x" * 62, "x" * 63, "▁the", "\U0010ffff"]
    assert piece_lattice.ManyWords(pieces).ids_of(words) == [pieces.ids_of(pieces.fold(w)) for w in words]
    assert piece_lattice.ManyWords(pieces).ids_of([]) == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_records_equal_library(spark, texts, tmp_path, name):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(file)
    rows, docs = frame(spark, texts)
    manifest = token_records.write_records(docs.repartition(6), file, str(tmp_path / "records"))
    got = sorted(token_records.read_records(manifest, str(tmp_path / "records")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    want = {}
    for i, text in rows:
        want.setdefault(i, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    start = 0
    for r in got:
        assert r.ids in want[r.doc_id] and r.start == start and r.n_tokens == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        start += r.n_tokens
    empty = token_records.write_records(docs.where("false"), file, str(tmp_path / "none"))
    assert token_records.read_records(empty, str(tmp_path / "none")).collect() == []


def test_damaged_record_is_found():
    data = bytearray(token_records.frame(b"payload") + token_records.frame(b""))
    assert token_records.unframe(data, token_records.unframe(data, 0)[1])[0] == b""
    for at in (0, 9, 14, 20):
        bad = bytearray(data)
        bad[at] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bad, 0)
