"""Fetching the page behind every feed link.

Two transports share one contract (html is the body of a 200 answer, else
NULL; the id travels with its row; a failure never fails the job):

* a table of recorded answers ``(url, status, body)``, joined on the exact
  link, for replays, backfills and offline runs;
* live HTTP through :class:`HttpTransport`, run with ``mapInPandas`` after
  partitioning by host; all tasks together have at most ``concurrency``
  requests in flight.

Fetching is a side effect: callers stage the result once (see
:func:`newslens.sources.warehouse.stage`) so re-evaluation never refetches.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_AGENT = "Mozilla/5.0"


def fetch_from_responses(entries: DataFrame, responses: DataFrame, url_col: str = "link", carry=()) -> DataFrame:
    """Recorded-answer transport: a left join on the exact link, one row per entry row."""
    answers = responses.select(
        F.col("url").alias("_url"),
        F.when(F.col("status") == 200, F.col("body")).alias("html"),
    )
    joined = entries.select("article_id", F.col(url_col).alias("link"), *carry).join(
        answers, (F.col("link") == F.col("_url")) & (F.col("link") != ""), "left"
    )
    return joined.select("article_id", "link", "html", *carry)


class _NoRedirects(urllib.request.HTTPRedirectHandler):
    """Leaves a redirect as the answer, which is then reported as an error status."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        return None


@dataclass(frozen=True)
class HttpTransport:
    """Live HTTP GET with a fixed agent and timeout; no retry, and redirects aren't followed."""

    timeout_s: float = 10.0
    user_agent: str = USER_AGENT

    def get(self, url: str) -> tuple[int | None, str | None]:
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        with urllib.request.build_opener(_NoRedirects).open(req, timeout=self.timeout_s) as resp:
            charset = resp.headers.get_content_charset() or "utf-8"
            return resp.status, resp.read().decode(charset, errors="replace")


def _fetch_one(transport, url: str | None) -> str | None:
    if not url:
        return None
    try:
        status, body = transport.get(url)
    except Exception:
        return None
    return body if status == 200 else None


def fetch_live(entries: DataFrame, transport, concurrency: int = 10, partitions: int | None = None,
               url_col: str = "link", carry=(), splits_per_host: int = 1) -> DataFrame:
    """Fetch every link with ``transport.get`` on the executors.

    The run has at most ``concurrency`` requests in flight: they are shared
    out among the tasks, of which there are no more than that. Rows are
    hash-partitioned by (host, split); ``splits_per_host`` lets several tasks
    serve a site that holds a large share of the links.
    """
    if splits_per_host < 1 or splits_per_host > concurrency:
        raise ValueError("splits_per_host must be between 1 and concurrency")
    n = min(partitions or entries.sparkSession.sparkContext.defaultParallelism, concurrency)
    per_task = concurrency // n
    host = F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)
    split = F.pmod(F.xxhash64(F.col(url_col)), F.lit(splits_per_host))
    rows = entries.select("article_id", F.col(url_col).alias("link"), *carry)
    by_host = rows.repartition(n, host, split)
    extra = [f for f in rows.schema.fields if f.name in carry]
    schema = T.StructType([T.StructField("article_id", T.StringType()), T.StructField("link", T.StringType()),
                           T.StructField("html", T.StringType()), *extra])

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=per_task) as pool:
            for batch in batches:
                out = batch[["article_id", "link"]].copy()
                out["html"] = list(pool.map(lambda u: _fetch_one(transport, u), batch["link"].tolist()))
                for c in carry:
                    out[c] = batch[c]
                yield out

    return by_host.mapInPandas(fetch_partition, schema)


def fetch_pages(entries: DataFrame, transport, concurrency: int = 10, url_col: str = "link", carry=()) -> DataFrame:
    """(article_id, link, html, *carry) per entry row from a recorded-answer table or a live transport."""
    if isinstance(transport, DataFrame):
        return fetch_from_responses(entries, transport, url_col, tuple(carry))
    return fetch_live(entries, transport, concurrency, url_col=url_col, carry=tuple(carry))


def poll_feeds(registry: DataFrame, transport, concurrency: int = 10) -> DataFrame:
    """Retrieve every registered feed: (source, xml), NULL xml when the poll failed.

    ``transport`` is a table of recorded answers or a live transport, as for
    :func:`fetch_pages`; the source name travels with its row.
    """
    entries = registry.select(F.col("source").alias("article_id"), F.col("url").alias("link"))
    fetched = fetch_pages(entries, transport, concurrency)
    return fetched.select(F.col("article_id").alias("source"), F.col("html").alias("xml"))
