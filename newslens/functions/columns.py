"""Scalar Column functions of the news data model.

Every function returns a ``Column`` built from Spark built-ins, so callers can
use them in ``select``/``where`` and keep the plan inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens import schemas

# Characters that may not touch a whole-word match: Unicode letters, digits, underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
NOT_AFTER_WORD = rf"(?<!{WORD_CHAR})"
NOT_BEFORE_WORD = rf"(?!{WORD_CHAR})"

# Weekday abbreviations allowed in front of an RFC 822 date.
RFC822_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
# Month abbreviations of RFC 822 dates.
RFC822_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def article_id(link) -> Column:
    """Lower-case hex MD5 of the UTF-8 link, not normalised; a NULL link hashes ''."""
    return F.md5(F.coalesce(_col(link), F.lit("")))


def parse_published(raw) -> Column:
    """Raw feed date text to a UTC timestamp in whole seconds, or NULL.

    Accepts RFC 822 (optional weekday, zone GMT/UT/UTC/Z or +hhmm/-hhmm),
    ISO 8601 date-times with optional fraction and Z or +hh:mm, and a bare
    yyyy-MM-dd meaning midnight UTC. Anything else, impossible dates included,
    gives NULL; surrounding white space is ignored.
    """
    s = F.regexp_replace(_col(raw), r"^\s+|\s+$", "")
    rfc_re = (
        rf"^(?:(?:{RFC822_WEEKDAYS}),\s*)?(\d{{1,2}}) ({RFC822_MONTHS}) (\d{{4}}) "
        r"(\d{2}:\d{2}:\d{2}) (GMT|UT|UTC|Z|[+-]\d{4})$"
    )
    rfc_zone = F.regexp_extract(s, rfc_re, 5)
    rfc_zone = F.when(rfc_zone.isin("GMT", "UT", "UTC", "Z"), F.lit("+0000")).otherwise(rfc_zone)
    rfc_text = F.concat_ws(
        " ",
        F.lpad(F.regexp_extract(s, rfc_re, 1), 2, "0"),
        F.regexp_extract(s, rfc_re, 2),
        F.regexp_extract(s, rfc_re, 3),
        F.regexp_extract(s, rfc_re, 4),
        rfc_zone,
    )
    rfc = F.try_to_timestamp(rfc_text, F.lit("dd MMM yyyy HH:mm:ss Z"))

    iso_re = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})$"
    iso_text = F.concat(F.regexp_extract(s, iso_re, 1), F.regexp_extract(s, iso_re, 2))
    iso = F.try_to_timestamp(iso_text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))

    day_re = r"^\d{4}-\d{2}-\d{2}$"
    day = F.try_to_timestamp(F.concat(s, F.lit("T00:00:00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))

    parsed = (
        F.when(s.rlike(rfc_re), rfc)
        .when(s.rlike(iso_re), iso)
        .when(s.rlike(day_re), day)
    )
    return F.date_trunc("second", parsed)


MICROS_PER_DAY = 86_400_000_000


def day_bucket(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day) -> Column:
    """The instant at 00:00 UTC of a date, whatever the session time zone."""
    d = _col(day) if not isinstance(day, Column) else day
    return F.timestamp_micros(F.unix_date(d.cast("date")).cast("long") * F.lit(MICROS_PER_DAY))


def week_start(day) -> Column:
    """Monday of the ISO week of a date."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def format_day(ts, pattern: str = "yyyy-MM-dd") -> Column:
    """Label of a timestamp's UTC day: ``yyyy-MM-dd`` for batch names, ``dd/MM/yyyy`` for report captions."""
    return F.date_format(day_bucket(ts), pattern)


def word_count(text) -> Column:
    """Number of U+0020 spaces plus one: newlines do not split words, '' counts 1."""
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit("")))).cast("bigint") + F.lit(1)


def text_prefix(text, n: int = 512) -> Column:
    """First ``n`` characters (not bytes, not tokens)."""
    return F.substring(_col(text), 1, n)


def round2(x) -> Column:
    """Half-up rounding to two decimals."""
    return F.round(_col(x), 2)


def momentum(value, baseline) -> Column:
    """(value - baseline) / baseline to two decimals; NULL for a NULL or zero baseline."""
    v, b = _col(value), _col(baseline)
    return F.round(F.try_divide(v.cast("double") - b, b), 2)


def _escape_regex(text: str) -> str:
    """Escape every ASCII character outside [A-Za-z0-9] so the text matches literally."""
    return "".join(ch if (ch.isascii() and ch.isalnum()) or not ch.isascii() else "\\" + ch for ch in text)


def whole_word_pattern(phrases: list[str]) -> str:
    """Regex matching any of the phrases literally, not touching a letter, digit or underscore.

    Alternatives are tried longest first, so at each position the longest
    phrase whose boundaries hold wins.
    """
    alts = sorted(set(phrases), key=lambda p: (-len(p), p))
    body = "|".join(_escape_regex(p) for p in alts)
    return f"{NOT_AFTER_WORD}(?:{body}){NOT_BEFORE_WORD}"


def keyword_pattern(keyword: str) -> str:
    """Whole-word regex for one literal keyword."""
    return f"{NOT_AFTER_WORD}{_escape_regex(keyword)}{NOT_BEFORE_WORD}"


def encode_json(c, empty: str = "[]") -> Column:
    """Serialise nested values to JSON text; NULL becomes ``empty``."""
    return F.coalesce(F.to_json(_col(c)), F.lit(empty))


def decode_topics_json(c) -> Column:
    """JSON array of strings to ARRAY<STRING>; malformed text gives NULL."""
    return F.from_json(_col(c), T.ArrayType(T.StringType()), {"mode": "PERMISSIVE"})


def decode_entities_json(c) -> Column:
    """JSON array of {label, text} objects to ARRAY<STRUCT<label, text>>.

    Extra keys are dropped, a missing key gives NULL in that field and
    malformed text gives NULL for the column.
    """
    return F.from_json(_col(c), T.ArrayType(schemas.ENTITY), {"mode": "PERMISSIVE"})
