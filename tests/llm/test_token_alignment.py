"""Token alignment against whole texts encoded by the libraries and counted in dictionaries."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from newslens.llm import token_alignment
from newslens.llm.token_alignment import align_tokenizers, merge_runs, to_frames
from newslens.llm.token_records import _BYTE_CHARACTERS
from tests.conftest import data_dir

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    value = {c: k for k, c in _BYTE_CHARACTERS.items()}
    docs = []
    for i, text in rows:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_tokens = [bytes(value[c] for c in a.id_to_token(k)) for k in a_ids]
        b_tokens = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in b_ids]
        if not text or not b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
            docs.append((i, [], [], [], ""))
            continue
        a_at = {int(e): k for k, e in enumerate(np.cumsum([*map(len, a_tokens)]))}
        b_at = {int(e): k for k, e in enumerate(np.cumsum([*map(len, b_tokens)]))}
        groups, links, x, y = [], [], 0, 0
        for e in sorted(set(a_at) & set(b_at)):
            groups.append(",".join(map(str, a_ids[x : a_at[e] + 1])) + "|" + ",".join(map(str, b_ids[y : b_at[e] + 1])))
            links.append((a_ids[a_at[e]], b_ids[b_at[e]]))
            x, y = a_at[e] + 1, b_at[e] + 1
        docs.append((i, a_ids, b_ids, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for d in docs for link in d[3])
    best = defaultdict(int)
    for (_, right), n in counts.items():
        best[right] = max(best[right], n)
    return sorted((i, len(x), len(y), len(links), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), digest)
                  for i, x, y, links, digest in docs)


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as part", "'x' as frames").repartition(3)
    return sorted(map(tuple, align_tokenizers(df, *FILES).collect()))


ODD = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "two  spaces", "three   spaces \n\n and breaks\n", "tab\there \t x\t", "\r\n);\r\n}\r\n", "x \r\ny",
    "l'été, naïve—“quotes”", "no\xa0break \xa0 space　wide", "under▁line ▁", "日本語のテキスト 漢字", "👩‍👩‍👧 emoji 🏳️‍🌈", "one<|endoftext|>two <|endoftext|> </s> <unk> <0x41>",
    "can't won't 'tis I'LL", "word" * 3000, "a b " * 2000, "\x00\x1c\x1d control \x7f", "12345 67,890.12 -3", "é" * 50,
]


@pytest.mark.parametrize("small", [False, True])
def test_odd_texts(spark, small, monkeypatch):
    if small:  # many runs, frames and merging tasks
        for name, value in (("RUN_RECORDS", 40), ("FRAME_RECORDS", 5), ("MERGED_RECORDS", 30), ("SLICE_CHARACTERS", 50)):
            monkeypatch.setattr(token_alignment, name, value)
    rows = [*enumerate(ODD), *((100 + k, "the same words, again and again") for k in range(40))]
    assert found(spark, rows) == plain(rows)


def test_given_documents(spark):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text").collect()]
    assert found(spark, rows) == plain(rows)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_merge_keeps_every_record_and_its_order(monkeypatch):
    monkeypatch.setattr(token_alignment, "FRAME_RECORDS", 7)
    rng = np.random.default_rng(5)
    runs = [np.sort(rng.integers(0, 40, n)) for n in (100, 1, 63)]
    pieces = [p[0] for p in merge_runs([to_frames(r, np.arange(len(r))) for r in runs], 2)]
    assert np.concatenate(pieces).tolist() == sorted(np.concatenate(runs).tolist())
    assert all(x[-1] < y[0] for x, y in zip(pieces, pieces[1:], strict=False))
