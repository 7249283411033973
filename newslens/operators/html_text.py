"""Main text of an article page, as Column expressions over the raw HTML.

Boilerplate (scripts, styles, comments, navigation, headers, footers,
asides, advert blocks) is cut out, the article element is preferred to
main and main to body, block edges become line breaks, tags are dropped,
character entities are decoded and white space is collapsed. A body with
no markup at all yields NULL.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKUP = r"<[A-Za-z!/?][^>]*>"
_DROP_TEXT = (
    r"(?s)<!--.*?-->",
    r"(?is)<(script|style|noscript|template)\b[^>]*>.*?</\1\s*>",
)
_ADVERT = r"\b(?:class|id)\s*=\s*[\"'][^\"']*\b(?:ad|ads|advert|advertisement|sponsored|promo)\b[^\"']*[\"'][^>]*>"
BOILERPLATE = rf"(?is)^<(?:(?:nav|header|footer|aside)\b|(?:div|section|span|p|ins)\b[^>]*{_ADVERT})"
BOILERPLATE_TAGS = "nav|header|footer|aside|div|section|span|p|ins"
REGIONS = ("article", "main", "body")
BLOCK_EDGE = r"(?i)</?(?:p|div|h[1-6]|li|ul|ol|section|article|blockquote|tr|table|pre)\b[^>]*>|<br\s*/?>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def outermost_elements(html: Column, tags: str, opening: str) -> Column:
    """Character ranges (begin, inner, close, until) of the outermost elements whose opening tag matches ``opening``.

    ``tags`` are the element names, parted by ``|``, among which ``opening``
    chooses. Elements of the same name inside an element are counted, so a
    range ends at the closing tag that belongs to it. An element that is
    never closed has no range.
    """
    parts = F.split(html, rf"(?i)(?=</?(?:{tags})\b)", -1)
    start = F.expr("""named_struct('at', 0, 'tag', '', 'depth', 0, 'begin', 0, 'inner', 0,
        'found', cast(array() as array<struct<begin: int, inner: int, close: int, until: int>>))""")

    def step(s: Column, part: Column) -> Column:
        name = F.lower(F.regexp_extract(part, r"^</?([A-Za-z0-9]+)", 1))
        closes = part.startswith("</")
        tag_end = s["at"] + F.length(F.regexp_extract(part, r"^<[^>]*>?", 0))
        enters = (s["depth"] == 0) & part.rlike(opening)
        same = (s["depth"] > 0) & (name == s["tag"])
        ends = same & closes & (s["depth"] == 1)
        span = F.struct(s["begin"].alias("begin"), s["inner"].alias("inner"), s["at"].alias("close"), tag_end.alias("until"))
        return F.struct(
            (s["at"] + F.length(part)).alias("at"),
            F.when(enters, name).otherwise(s["tag"]).alias("tag"),
            F.when(enters, 1).when(same, s["depth"] + F.when(closes, -1).otherwise(1)).otherwise(s["depth"]).alias("depth"),
            F.when(enters, s["at"]).otherwise(s["begin"]).alias("begin"),
            F.when(enters, tag_end).otherwise(s["inner"]).alias("inner"),
            F.when(ends, F.concat(s["found"], F.array(span))).otherwise(s["found"]).alias("found"),
        )

    return F.aggregate(parts, start, step, lambda s: s["found"])


#: A numeric or named character reference; its name or number is the group.
REFERENCE = r"&(#[xX][0-9a-fA-F]{1,6}|#[0-9]{1,7}|[A-Za-z][A-Za-z0-9]{1,7});"


def _utf8_hex(cp: Column) -> Column:
    """Hex of the UTF-8 encoding of code point ``cp`` (invalid points become U+FFFD)."""
    cp = F.when((cp > 0x10FFFF) | cp.between(0xD800, 0xDFFF) | (cp == 0), F.lit(0xFFFD)).otherwise(cp)

    def byte(v):
        return F.lpad(F.hex(v), 2, "0")

    def b(shift, mask, lead):
        return byte(F.lit(lead) + F.shiftright(cp, shift).bitwiseAND(mask))

    return (
        F.when(cp < 0x80, byte(cp))
        .when(cp < 0x800, F.concat(b(6, 0x1F, 0xC0), b(0, 0x3F, 0x80)))
        .when(cp < 0x10000, F.concat(b(12, 0x0F, 0xE0), b(6, 0x3F, 0x80), b(0, 0x3F, 0x80)))
        .otherwise(F.concat(b(18, 0x07, 0xF0), b(12, 0x3F, 0x80), b(6, 0x3F, 0x80), b(0, 0x3F, 0x80)))
    )


def decode_entities(text: Column) -> Column:
    """Decode numeric references and the named ones of HTML 4, each once; unknown names stay as they are."""
    refs = F.regexp_extract_all(text, F.lit(REFERENCE), 1)
    pieces = F.split(text, REFERENCE, -1)
    names = {**{name: chr(point) for name, point in name2codepoint.items()}, "apos": "'"}
    named = F.from_json(F.lit(json.dumps(names)), "map<string,string>")

    def char(ref: Column) -> Column:
        is_hex = F.lower(F.substring(ref, 2, 1)) == "x"
        cp = F.when(is_hex, F.conv(F.substring(ref, 3, 7), 16, 10)).otherwise(F.substring(ref, 2, 8)).try_cast("long")
        return (F.when(ref.startswith("#"), F.decode(F.unhex(_utf8_hex(cp)), "UTF-8"))
                .otherwise(F.coalesce(F.try_element_at(named, ref), F.concat(F.lit("&"), ref, F.lit(";")))))

    rebuilt = F.array_join(F.flatten(F.zip_with(pieces, F.transform(refs, char), lambda piece, ch: F.array(piece, F.coalesce(ch, F.lit(""))))), "")
    # Only texts that hold a reference pay for the split and rebuild.
    return F.when(text.rlike(REFERENCE), rebuilt).otherwise(text)


def _without_hidden_text(html: Column) -> Column:
    for pattern in _DROP_TEXT:
        html = F.regexp_replace(html, pattern, "")
    return html


def _without_boilerplate(html: Column) -> Column:
    def rest(cuts: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), cuts["until"])
        begins = F.concat(cuts["begin"], F.array(F.length(html)))
        return F.array_join(F.zip_with(ends, begins, lambda a, b: F.substring(html, a + 1, b - a)), "")

    return _once(outermost_elements(html, BOILERPLATE_TAGS, BOILERPLATE), rest)


def _region(cleaned: Column) -> Column:
    """Inside of the first article element, else main, else body; one that is never closed reaches to the end."""
    region = F.regexp_replace(cleaned, r"(?is)<head\b[^>]*>.*?</head\s*>", "")
    for tag in reversed(REGIONS):
        inside = _once(F.get(outermost_elements(cleaned, tag, rf"(?i)^<{tag}\b"), F.lit(0)),
                       lambda first: F.substring(cleaned, first["inner"] + 1, first["close"] - first["inner"]))
        region = F.when(cleaned.rlike(rf"(?i)<{tag}\b"), F.coalesce(inside, F.regexp_extract(cleaned, rf"(?is)<{tag}\b[^>]*>(.*)$", 1))).otherwise(region)
    return region


def _text(region: Column) -> Column:
    text = F.regexp_replace(region, r"\s+", " ")
    text = F.regexp_replace(text, BLOCK_EDGE, "\n")
    text = _once(F.regexp_replace(text, r"<[^>]*>", ""), decode_entities)
    text = F.regexp_replace(text, r"[ \t\r\f\x0B\xA0]+", " ")
    text = F.regexp_replace(text, r" ?\n ?", "\n")
    return F.trim(F.regexp_replace(text, r"\n{2,}", "\n"), F.lit("\n "))


def main_text(html: Column) -> Column:
    """Extracted main text of ``html``; NULL when it has no markup or is NULL."""
    visible = _once(_without_hidden_text(html), _without_boilerplate)
    return F.when(html.rlike(MARKUP), _text(_once(visible, _region)))


def with_main_text(df: DataFrame, html_col: str, out: str = "text") -> DataFrame:
    """Add the main text of ``html_col`` as ``out``."""
    return df.withColumn(out, main_text(F.col(html_col)))


def extract_main_text(pages: DataFrame, html_col: str = "html", key: str = "url") -> DataFrame:
    """(key, text) for each page."""
    return with_main_text(pages.select(key, html_col), html_col, "text").select(key, "text")
