"""Repeated line chunks and sentence runs, against plain Python versions and on odd rows."""

import random
import re

import pytest

from newslens.llm import line_chunks
from newslens.llm.sentence_spans import remove_repeated_spans


def remove_repeated_chunks(docs):
    return line_chunks.remove_repeated_chunks(docs).select("doc_id", "text", "n_removed")


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "'x' as chunk", "0 as position", "2 as run")


def made_up_documents(seed, joiner):
    rng = random.Random(seed)
    passages = [[" ".join(f"w{rng.randrange(99)}" for _ in range(9)) + "." for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(60):
        own = [" ".join(f"d{i}x{rng.randrange(999)}" for _ in range(rng.randrange(1, 12))) + rng.choice(".!?") for _ in range(6)]
        at = rng.randrange(7)
        rows.append((i, joiner.join(own[:at] + (rng.choice(passages) if i % 2 else []) + own[at:])))
    return rows


def full_lines(text):
    """Lines that aren't blank, each with the lines up to the next one, as their places and their bytes."""
    lines = (text or "").split("\n")
    full = [k for k, x in enumerate(lines) if x.strip()]
    return lines, full, [tuple(lines[a : b + 1]) for a, b in zip(full, full[1:], strict=False)]


def test_chunks_against_plain_search(spark):
    rows = made_up_documents(1, "\n") + [(70, "a\nb\nc\nd"), (71, "x\na\nb\nc\nd"), (72, None), (73, ""), (74, "\n\n\n"), (75, "\n\n\n"),
                                         (76, "p\n\nq\n"), (77, "p\n\nr\np\n\nq\nr"), (78, "z\nz\nz\nz")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_chunks.remove_repeated_chunks(frame(spark, rows).repartition(7), min_words=1).collect()}
    pairs, threes = set(), set()
    for i, text in rows:
        lines, full, mine = full_lines(text)
        runs = list(zip(mine, mine[1:], strict=False))
        must = {k for at, run in enumerate(runs) if run in threes for k in range(full[at], full[at + 2] + 1)}
        may = {k for at, pair in enumerate(mine) if pair in pairs or pair in mine[:at] for k in range(full[at], full[at + 1] + 1)}
        left, removed = got[i]
        assert removed == len(lines) - len(left.split("\n") if left else []) if removed else left == text
        assert len(must) <= removed <= len(may)
        pairs |= set(mine)
        threes |= set(runs)
    assert got[71] == ("x", 4) and got[78] == ("z\nz", 2)
    assert sum(n for _, n in got.values()) > 200


def test_short_repeats_stay(spark):
    # Made-up dialogue: every document has the same two short lines, and longer ones of its own.
    rows = [(i, f"{'own ' * 30}{i}\n- Yes.\n- No, not yet.\n{'other ' * 30}{i}") for i in range(20)]
    assert {r.doc_id: r.text for r in remove_repeated_chunks(frame(spark, rows)).collect()} == dict(rows)


@pytest.mark.parametrize("size", [2, 3, 6])
def test_passages_go_whole_between_other_lines(spark, size):
    rows = []
    for i in range(40):
        passage = [f"line {k} of passage {i}" + " and more" * (15 if size == 2 else 0) for k in range(size)]
        rows += [(i, "\n".join([f"before {i}", *passage, f"after {i}"])), (100 + i, "\n".join([f"above {i}", *passage, f"below {i}"]))]
    got = {r.doc_id: r.text for r in remove_repeated_chunks(frame(spark, rows)).collect()}
    assert got == {i: t if i < 100 else f"above {i - 100}\nbelow {i - 100}" for i, t in rows}


def plain_runs(text, min_sentences=2, min_words=15):
    sentences = [s for line in text.split("\n") for s in re.findall(r"\S.*?[.!?](?=\s|$)|\S.*$", line)]
    out = []
    for i in range(len(sentences)):
        for j in range(i + min_sentences, len(sentences) + 1):
            words = " ".join(sentences[i:j]).split()
            if len(words) >= min_words:
                out.append((i, j, tuple(words)))
    return sentences, out


@pytest.mark.parametrize("joiner", [" ", "\n", "  "])
def test_sentence_runs_equal_plain_removal(spark, joiner):
    rows = made_up_documents(2, joiner)
    seen, want = {}, {}
    for i, text in rows:
        sentences, runs = plain_runs(text)
        gone = set()
        for at, stop, words in runs:
            if seen.setdefault(words, (i, at)) != (i, at):
                gone |= set(range(at, stop))
        want[i] = ([s for k, s in enumerate(sentences) if k not in gone], len(gone))
    got = {r.doc_id: (plain_runs(r.text)[0], r.n_removed) for r in remove_repeated_spans(frame(spark, rows).repartition(5)).collect()}
    assert got == want and sum(n for _, n in got.values()) > 150


def test_short_last_sentences_go_too(spark):
    passage = " ".join(" ".join(f"w{n}x{k}" for k in range(n)) + "." for n in (12, 5, 6))
    first, second = remove_repeated_spans(frame(spark, [(1, f"Before it. {passage} After it."), (2, f"Above it. {passage} Below it.")])).orderBy("doc_id").collect()
    assert (first.n_removed, second.n_removed, second.text) == (0, 3, "Above it. Below it.")


def test_odd_rows(spark):
    long = "One two three four five six seven. Eight nine ten eleven twelve thirteen fourteen fifteen sixteen."
    lines = "one\ntwo\nthree\nfour\nfive"
    rows = [(1, None), (2, ""), (3, " é "), (4, long), (4, long), (5, "Ä " + long), (None, long), (6, "x " * 50_000),
            (7, lines), (7, lines), (None, lines)]
    spans = remove_repeated_spans(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in spans if r.n_removed) in ([(4, 2), (4, 2)], [(0, 2), (4, 2), (4, 2)])
    assert len(spans) == len(rows) and {r.text for r in spans if r.doc_id in (1, 2, 3)} == {None, "", " é "}
    chunks = remove_repeated_chunks(frame(spark, rows)).collect()
    assert len(chunks) == len(rows) and {r.text for r in chunks if r.doc_id in (1, 2, 3)} == {None, "", " é "}
    assert len({r.text for r in chunks if r.doc_id == 7}) == 1
    for remove in (remove_repeated_spans, remove_repeated_chunks):
        assert remove(frame(spark, rows).where("false")).collect() == []
