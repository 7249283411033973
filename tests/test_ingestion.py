"""Feed parsing, fetching, text extraction, landed batches and bronze streams."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from newslens.functions.columns import article_id
from newslens.operators.html_text import main_text
from newslens.sources.fetch import fetch_live, fetch_pages
from newslens.sources.tables import NewsTables

# Made-up feed documents for the test: one RSS, one Atom, and broken inputs.
RSS = """<?xml version="1.0" encoding="UTF-8"?><rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/">
<channel><title>t</title>
<item><title> A &amp; B </title><link>https://x.example/a</link><guid isPermaLink="false">g-a</guid>
<pubDate>Tue, 10 Mar 2026 20:32:54 +0100</pubDate><dc:creator>Ana</dc:creator><category>c1</category><category>c2</category>
<description><![CDATA[<p>x &amp; y</p>]]></description></item>
<item><title>No link</title></item>
</channel></rss>"""
ATOM = """<?xml version="1.0" encoding="utf-8"?><feed xmlns="http://www.w3.org/2005/Atom"><title>S</title>
<entry><title type="text">T1</title><link rel="enclosure" href="https://y.example/1.jpg"/><link rel="alternate" href="https://y.example/1"/>
<id>tag:1</id><published>2026-03-21T04:35:10+02:00</published><updated>2026-03-22T00:00:00Z</updated>
<author><name>Dor</name></author><category term="a"/><content>body text</content></entry>
<entry><title>T2</title><link href="https://y.example/2"/><updated>2026-03-22T00:00:00Z</updated></entry>
</feed>"""
DOCS = [
    (1, "rss-src", RSS),
    (2, "atom-src", ATOM),
    (3, "broken", RSS[:300]),
    (4, "html", "<html><body>Service unavailable</body></html>"),
    (5, "empty", '<rss version="2.0"><channel><title>e</title></channel></rss>'),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, source string, xml string")


def test_article_id_vector(spark):
    df = spark.createDataFrame([("https://example.com/test-article",)], "link string")
    assert df.select(article_id("link")).first()[0] == "6b4c16dd598c2e53c58430c6adcfe2b4"


@pytest.mark.parametrize("status, body, want", [
    (200, "<main><p>Rain is due by noon.</p></main>", "Rain is due by noon."),
    (404, "<main><p>No such page.</p></main>", None),
    (301, "<p>It has moved.</p>", None),
    (200, "plain words without markup", None),
    (200, None, None),
])
def test_fetch_and_extract_vectors(spark, status, body, want):
    entries = spark.createDataFrame([("id1", "https://x.example/p")], "article_id string, link string")
    responses = spark.createDataFrame([("https://x.example/p", status, body)], "url string, status int, body string")
    got = fetch_pages(entries, responses).select(main_text(F.col("html")).alias("t")).first().t
    assert got == want


def _collapse(s):
    return re.sub(r"\s+", " ", s or "").strip()


def test_main_text_laws(spark, sf001):
    pages = NewsTables(spark, sf001).page_responses.where((F.col("status") == 200) & F.col("body").isNotNull())
    for r in pages.select("body", main_text(F.col("body")).alias("t")).collect():
        if "<" not in r.body:
            assert r.t is None
            continue
        assert "<" not in r.t and "var s" not in r.t and "margin" not in r.t
        assert "&copy;" not in r.t and "&amp;" not in r.t
        art = re.search(r"<article[^>]*>(.*?)(</article>|$)", r.body, re.S)
        if art:
            paragraphs = re.findall(r"<p>(.*?)(?=</p>|<b>|</article>)", art.group(1), re.S)
            text = _collapse(r.t)
            pos = 0
            for p in paragraphs:
                piece = _collapse(re.sub(r"<[^>]+>", "", p))
                found = text.find(piece, pos)
                assert found >= 0, piece
                pos = found + len(piece)


class DictTransport:
    """Stub transport over an in-memory dict (made-up pages for the test)."""

    def __init__(self, pages):
        self.pages = pages

    def get(self, url):
        if url not in self.pages:
            raise OSError("no route")
        return self.pages[url]


def test_live_fetch_keeps_ids_with_rows(spark):
    pages = {f"https://h{i % 3}.example/{i}": (200 if i % 4 else 500, f"<p>page {i}</p>") for i in range(40)}
    entries = spark.createDataFrame([(f"id{i}", f"https://h{i % 3}.example/{i}") for i in range(42)] + [("e", "")],
                                    "article_id string, link string")
    got = {r.article_id: r.html for r in fetch_live(entries, DictTransport(pages), concurrency=3).collect()}
    assert len(got) == 43
    for i in range(42):
        want = f"<p>page {i}</p>" if i < 40 and i % 4 else None
        assert got[f"id{i}"] == want
    assert got["e"] is None


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="newslens-ingest-")


def test_live_fetch_split_hosts_keep_results(spark):
    pages = {f"https://hot.example/{i}": (200, f"<p>{i}</p>") for i in range(30)}
    entries = spark.createDataFrame([(f"id{i}", f"https://hot.example/{i}") for i in range(30)], "article_id string, link string")
    got = {r.article_id: r.html for r in fetch_live(entries, DictTransport(pages), concurrency=10, splits_per_host=5).collect()}
    assert got == {f"id{i}": f"<p>{i}</p>" for i in range(30)}


def test_materialize_replaces_a_layer_table(spark):
    from newslens.sources.warehouse import materialize

    df = spark.range(3).withColumnRenamed("id", "n")
    materialize(df, "gold_test", "numbers")
    materialize(df.where("n > 0"), "gold_test", "numbers")
    assert sorted(r.n for r in spark.table("gold_test.numbers").collect()) == [1, 2]


def test_character_references_are_decoded(spark):
    html = ("<html><body><article><p>caf&#233; &#x27;quoted&#X27; &amp;#38; &#128512; &#8364;5 "
            "&copy; &middot; &amp; &lt;b&gt;</p></article></body></html>")
    df = spark.createDataFrame([(html,)], "h string")
    assert df.select(main_text(F.col("h"))).first()[0] == "café 'quoted' &#38; 😀 €5 © · & <b>"


class InFlightTransport:
    """Stub transport that answers with the number of requests to the same host in flight."""

    def __init__(self):
        self.lock = None
        self.in_flight = {}

    def get(self, url):
        import threading
        import time

        if self.lock is None:
            self.lock = threading.Lock()
        host = url.split("/")[2]
        with self.lock:
            self.in_flight[host] = self.in_flight.get(host, 0) + 1
            now = self.in_flight[host]
        time.sleep(0.01)
        with self.lock:
            self.in_flight[host] -= 1
        return 200, str(now)

    def __getstate__(self):
        return {}

    def __setstate__(self, state):
        self.lock, self.in_flight = None, {}


@pytest.mark.parametrize("concurrency, splits", [(10, 1), (4, 2)])
def test_site_never_sees_more_than_the_cap(spark, concurrency, splits):
    entries = spark.createDataFrame([(f"id{i}", f"https://site{i % 2}.example/{i}") for i in range(120)],
                                    "article_id string, link string")
    rows = fetch_live(entries, InFlightTransport(), concurrency=concurrency, splits_per_host=splits).collect()
    assert len(rows) == 120
    peak = max(int(r.html) for r in rows)
    assert 1 <= peak <= concurrency // splits


def _tree_entries(doc_id, xml):
    """Entries of one document read with the standard-library XML parser."""
    import xml.etree.ElementTree as ET

    atom, dc = "{http://www.w3.org/2005/Atom}", "{http://purl.org/dc/elements/1.1/}"

    def text(el):
        return None if el is None or el.text is None else el.text.strip()

    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return []
    out = []
    if root.tag == "rss":
        for i, it in enumerate(root.findall("channel/item")):
            author = text(it.find(dc + "creator")) or text(it.find("author"))
            out.append((doc_id, i, text(it.find("title")), text(it.find("link")), author, text(it.find("pubDate")),
                        text(it.find("guid")), text(it.find("description")), [text(c) for c in it.findall("category")]))
    elif root.tag == atom + "feed":
        for i, e in enumerate(root.findall(atom + "entry")):
            links = [link.get("href") for link in e.findall(atom + "link") if link.get("rel") in (None, "alternate")]
            summary = text(e.find(atom + "summary"))
            out.append((doc_id, i, text(e.find(atom + "title")), links[0] if links else None,
                        text(e.find(f"{atom}author/{atom}name")), text(e.find(atom + "published")), text(e.find(atom + "id")),
                        summary if summary is not None else text(e.find(atom + "content")),
                        [c.get("term") for c in e.findall(atom + "category")]))
    return out


@pytest.mark.parametrize("page, text", [
    ("<article><p>One end.<p>Two start.</article>", "One end.\nTwo start."),
    ("<article><p>Before.</p><article><p>Inner.</p></article><p>After.</p></article><p>Outside.</p>", "Before.\nInner.\nAfter."),
    ("<body><div class='ad'>Buy <div>now</div> here</div><p>Story.</p></body>", "Story."),
    ("<body><p>Caf&eacute; &amp;lt; &nosuch; &Alpha;</p></body>", "Café &lt; &nosuch; Α"),
    ("<body><p>broken\n  over lines</p>", "broken over lines"),
    ("<main><p>Never closed", "Never closed"),
    ("<body><nav>Menu<nav>Sub</nav>more</nav></body>", ""),
])
def test_main_text_of_irregular_markup(spark, page, text):
    """Pages made up for the test."""
    assert spark.createDataFrame([(page,)], "h string").select(main_text(F.col("h"))).first()[0] == text


def test_redirects_are_not_followed():
    from newslens.sources.fetch import _NoRedirects

    assert _NoRedirects().redirect_request(None, None, 301, "moved", {}, "https://other.example/") is None
