"""Keyword topic scoring and classification as Column expressions.

A topic's score is the sum, over its keywords, of non-overlapping
whole-word matches in the lower-cased text. Each keyword is scanned on its
own because keywords may overlap ("model training" inside "model training
data"); a ``contains`` test skips the regex for texts that cannot match.
No UDF and no shuffle: the scores are computed row by row in codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.columns import NOT_AFTER_WORD, keyword_pattern, whole_word_pattern
from newslens.operators.lookups import Taxonomy

OTHER = "Other"
DEFAULT_THRESHOLD = 3


def keyword_hits(lowered: Column, keyword: str) -> Column:
    """Whole-word matches of one literal keyword in already lower-cased text."""
    kw = keyword.lower()
    return F.when(F.contains(lowered, F.lit(kw)), F.regexp_count(lowered, F.lit(keyword_pattern(kw)))).otherwise(F.lit(0))


def _is_word_char(ch: str) -> bool:
    return unicodedata.category(ch)[0] in "LN" or ch == "_"


def _shares_start(a: str, b: str) -> bool:
    """Whether ``a`` and ``b`` could both match whole-word at the same position."""
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    return short != long_ and long_.startswith(short) and not _is_word_char(long_[len(short)])


def _self_overlaps(k: str) -> bool:
    """Whether two whole-word occurrences of ``k`` could overlap.

    The second occurrence would start at offset i inside the first, which
    needs k[i:] == k[:-i] and a non-word character at k[i - 1].
    """
    return any(not _is_word_char(k[i - 1]) and k[i:] == k[: len(k) - i] for i in range(1, len(k)))


def split_keywords(keywords) -> tuple[list[str], list[str]]:
    """(shared-pass keywords, keywords needing their own scan).

    In the shared pass each word start yields at most one keyword, which is
    exact when no two keywords can match at the same start and no keyword
    can overlap itself; the rest are scanned one by one.
    """
    distinct = sorted(set(keywords))
    own = [k for k in distinct if _self_overlaps(k) or any(_shares_start(k, o) for o in distinct if o != k)]
    return [k for k in distinct if k not in own], own


def shared_pass_matches(lowered: Column, keywords: list[str]) -> Column:
    """ARRAY<STRING>: the keyword found at each position, one regex pass over the text."""
    if not keywords:
        return F.array().cast("array<string>")
    body = whole_word_pattern(keywords)
    # A zero-width match at each word start, capturing the keyword found there.
    pattern = f"{NOT_AFTER_WORD}(?=({body[len(NOT_AFTER_WORD):]}))"
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(pattern), 1)


def _keywords(taxonomy: Taxonomy) -> list[str]:
    return [k.lower() for _, _, kws in taxonomy.topics for k in kws]


def topic_scores(lowered: Column, matches: Column, taxonomy: Taxonomy) -> Column:
    """ARRAY<STRUCT<topic_rank, topic, score>> in taxonomy order.

    ``lowered`` holds the lower-cased text and ``matches`` the shared-pass
    keyword matches of it; both should be columns computed in an earlier
    projection (see :func:`with_topic_scores`) so each is evaluated once.
    NULL text scores 0.
    """
    shared, _ = split_keywords(_keywords(taxonomy))
    entries = []
    for rank, topic, keywords in taxonomy.topics:
        weights: dict[str, int] = {}
        for k in keywords:
            weights[k.lower()] = weights.get(k.lower(), 0) + 1
        in_shared = {k: w for k, w in weights.items() if k in shared}
        score = F.lit(0).cast("bigint")
        if in_shared:
            names = sorted(in_shared)
            wmap = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.lit(in_shared[n]) for n in names]))
            score = score + F.aggregate(matches, F.lit(0).cast("bigint"),
                                        lambda acc, x: acc + F.coalesce(F.element_at(wmap, x), F.lit(0)).cast("bigint"))
        for k, w in weights.items():
            if k not in in_shared:
                score = score + keyword_hits(lowered, k).cast("bigint") * F.lit(w)
        entries.append(F.struct(
            F.lit(rank).cast("int").alias("topic_rank"), F.lit(topic).alias("topic"),
            F.coalesce(score, F.lit(0)).cast("bigint").alias("score"),
        ))
    return F.array(*entries)


def topics_from_scores(scores: Column, text: Column, threshold: int = DEFAULT_THRESHOLD) -> Column:
    """Topics scoring at least ``threshold`` in taxonomy order, else ``["Other"]``."""
    chosen = F.array_distinct(F.transform(F.filter(scores, lambda s: s["score"] >= threshold), lambda s: s["topic"]))
    empty_text = text.isNull() | (text == F.lit(""))
    return F.when(empty_text | (F.size(chosen) == 0), F.array(F.lit(OTHER))).otherwise(chosen)


def with_topic_scores(df: DataFrame, taxonomy: Taxonomy, text_col: str = "content", out: str = "_scores") -> DataFrame:
    """Add the score array as a column, lower-casing the text once in its own projection."""
    shared, _ = split_keywords(_keywords(taxonomy))
    lowered = df.withColumn("_lowered", F.lower(F.col(text_col)))
    matched = lowered.withColumn("_matches", shared_pass_matches(F.col("_lowered"), shared))
    scored = matched.withColumn(out, topic_scores(F.col("_lowered"), F.col("_matches"), taxonomy))
    return scored.drop("_lowered", "_matches")


def with_topics(df: DataFrame, taxonomy: Taxonomy, text_col: str = "content", out: str = "topics",
                threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Add the topics array (score >= threshold, taxonomy order, else Other)."""
    scored = with_topic_scores(df, taxonomy, text_col)
    return scored.withColumn(out, topics_from_scores(F.col("_scores"), F.col(text_col), threshold)).drop("_scores")


def score_topics(articles: DataFrame, taxonomy: Taxonomy, text_col: str = "content") -> DataFrame:
    """One row per (article, taxonomy topic) with its score, zeros included."""
    scored = with_topic_scores(articles.select("article_id", text_col), taxonomy, text_col)
    # One entry per topic, never empty: the outer form keeps the optimizer from
    # re-deriving the whole score array in an inferred non-empty filter.
    return scored.select("article_id", F.inline_outer("_scores")).select("article_id", "topic", "topic_rank", "score")


def classify_topics(articles: DataFrame, taxonomy: Taxonomy, text_col: str = "content", threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per article with its topics array."""
    return with_topics(articles.select("article_id", text_col), taxonomy, text_col, threshold=threshold).select("article_id", "topics")
