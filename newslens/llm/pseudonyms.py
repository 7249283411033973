"""Format-preserving pseudonyms for personal data in texts.

A value is checked first (card numbers by their check digit, dates by the
calendar, addresses by their ranges). It is then read as a number, permuted by
a keyed Feistel network among all values of its format and written back in the
same format. Equal values get equal pseudonyms in all documents, also where
numbers are written with other spaces or hyphens, and the key undoes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

PATTERN = re.compile(r"""
    (?P<email>[^\W_][\w.+%-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
  | (?<![\d-])(?P<date>\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d-])
  | (?<![\w.-])(?P<card>\d(?:[ -]?\d){12,})(?![\w-])
  | (?<![\w.])(?P<security>\d{3}-\d{2}-\d{4})(?![\w-])
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)
             |(?<![\w+.-])(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]))
""", re.VERBOSE)

#: Country calling codes of one and two digits; all others have three.
SHORT_CODES = {"1", "7", *"20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()}

#: What else can stand among groups of digits that a card number may be in.
BESIDE_CARDS = re.compile(r"(?<![\d-])(?P<date>\d{4}-\d{2}-\d{2})(?![\d-])|(?<![\w.])(?P<security>\d{3}-\d{2}-\d{4})(?![\w-])")

#: Lengths of card numbers in the order in which they are looked for. One in ten longer runs passes the check by
#: chance, so the usual lengths come first: a card then gets the same pseudonym with and without digits beside it.
CARD_LENGTHS = (16, 15, 19, 18, 17, 14, 13)


def permute(value: int, size: int, key: bytes, inverse: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``: Feistel rounds, repeated until the result is below it again."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            known = left if inverse else right
            digest = hashlib.blake2b(bytes([r]) + known.to_bytes(width, "big"), key=key, digest_size=min(64, width + 8)).digest()
            mixed = int.from_bytes(digest, "big") & mask
            left, right = (right ^ mixed, left) if inverse else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The digit that makes ``digits`` + it a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(form: str, characters: str) -> str:
    """``form`` with its letters and digits replaced in order."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in form)


def _digits(text: str, key: bytes, inverse: bool) -> str:
    return str(permute(int(text), 10 ** len(text), key, inverse)).zfill(len(text))


def card_places(text: str) -> list[tuple[int, int]]:
    """Where valid card numbers stand in ``text``, groups of digits with a space or hyphen between them.

    A card is all of the text, or some neighbouring groups of which only the last may have fewer than four digits.
    """
    groups = [m.span() for m in re.finditer(r"\d+", text)]
    runs = {(0, len(text))} if sum(b - a for a, b in groups) <= max(CARD_LENGTHS) else set()
    for k, (start, _) in enumerate(groups):
        size = 0
        for a, b in groups[k:]:
            size += b - a
            if size > max(CARD_LENGTHS):
                break
            if size >= min(CARD_LENGTHS):
                runs.add((start, b))
            if b - a < 4:
                break
    found = []
    for a, b in runs:
        digits = re.sub(r"\D", "", text[a:b])
        if check_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1:
            found.append((CARD_LENGTHS.index(len(digits)), a, b))
    free, places = bytearray(b"\1" * len(text)), []
    for _, a, b in sorted(found):
        if all(free[a:b]):
            free[a:b] = bytes(b - a)
            places.append((a, b))
    return sorted(places)


def _card(text: str, key: bytes, inverse: bool) -> str:
    digits = re.sub(r"\D", "", text)
    body = _digits(digits[:-1], key, inverse)
    return _refill(text, body + check_digit(body))


def _date(text: str, key: bytes, inverse: bool) -> str | None:
    form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
    try:
        day = dt.datetime.strptime(text, form).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    return dt.date.fromordinal(_FIRST_DAY + permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, inverse)).strftime(form)


def _address(text: str, key: bytes, inverse: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, inverse).to_bytes(4, "big")))


def _email(text: str, key: bytes, inverse: bool) -> str:
    """The part before the @: ASCII letters and digits keep their kind, other letters become ASCII ones (and aren't undone)."""
    local, _, domain = text.partition("@")
    local = "".join(c if c.isascii() or not c.isalnum() else chr(97 + ord(c) % 26) for c in local)
    kinds = [(48, 10) if c.isdigit() else (65, 26) if c.isupper() else (97, 26) for c in local if c.isalnum()]
    value, size = 0, 1
    for c, (low, n) in zip((c for c in local if c.isalnum()), kinds, strict=True):
        value, size = value * n + ord(c) - low, size * n
    value = permute(value, size, key, inverse)
    out = []
    for low, n in reversed(kinds):
        value, k = divmod(value, n)
        out.append(chr(low + k))
    return _refill(local, "".join(reversed(out))) + "@" + domain


def _number(text: str, key: bytes, inverse: bool) -> str:
    """All digits of a phone number but the country code, or of a social security number."""
    digits = re.sub(r"\D", "", text)
    code = next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_CODES), digits[:3]) if text[0] == "+" else ""
    return _refill(text, code + _digits(digits[len(code) :], key, inverse))


_KINDS: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "email": _email, "address": _address, "date": _date, "card": _card, "security": _number, "phone": _number}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, secret: bytes, inverse: bool = False) -> str | None:
    """The pseudonym of a value, or None if it isn't valid for its kind."""
    return _KINDS[kind](text, hashlib.blake2b(kind.encode(), key=secret, digest_size=32).digest(), inverse)


def pseudonymise(text: str, secret: bytes, inverse: bool = False) -> tuple[str, int]:
    """``text`` with all valid values replaced, and how many there were."""
    count = 0

    def replace(match: re.Match) -> str:
        nonlocal count
        if match.lastgroup == "card":
            return replace_cards(match.group())
        new = pseudonym(match.lastgroup, match.group(), secret, inverse)
        count += new is not None
        return match.group() if new is None else new

    def replace_cards(digits: str) -> str:
        nonlocal count
        out, at = [], 0
        for a, b in card_places(digits):
            out += [BESIDE_CARDS.sub(replace, digits[at:a]), pseudonym("card", digits[a:b], secret, inverse)]
            at, count = b, count + 1
        return "".join(out) + BESIDE_CARDS.sub(replace, digits[at:])

    return PATTERN.sub(replace, text), count


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """(doc_id, text, n_replaced) for each row of ``docs`` (doc_id, text).

    E-mail, IP and card numbers, dates from 1900 to 2099, social security and
    phone numbers (with a country code, or of three, three and four digits) get pseudonyms under ``secret`` (up to 64
    bytes). Numbers that fail their check stay. A null text stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, count = batch.column(1).to_pylist(), [0] * batch.num_rows
            for k in batch.column(2).to_numpy(zero_copy_only=False).nonzero()[0].tolist():
                texts[k], count[k] = pseudonymise(texts[k], secret)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(count, pa.int64())], names=["doc_id", "text", "n_replaced"])

    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(text.rlike("[0-9@]"), F.lit(False)).alias("may_have"),
    ).mapInArrow(run, "doc_id long, text string, n_replaced long")


def run_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """The documents with their personal data replaced under the session's key (``spark.newslens.pseudonymKey``).

    Without one, a random key serves this run alone: values stay linked in its result, and nobody can undo them.
    """
    secret = spark.conf.get("spark.newslens.pseudonymKey", None)
    return replace_personal_data(spark.read.parquet(f"{root}/documents.parquet"), secret.encode() if secret else os.urandom(32))
