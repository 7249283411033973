"""Binary sentiment of an article's opening text.

The built-in scorer counts words of a small news-sentiment lexicon in the
first 512 characters with JVM regexes; it is deterministic and needs no
model files. A supplied model (any object with ``predict(texts)``) runs
instead through :mod:`newslens.operators.models`, batched over Arrow and
loaded once per Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.columns import text_prefix, whole_word_pattern
from newslens.operators.models import ModelSpec, batched_model_column

PREFIX_CHARS = 512

# Words that signal good news (lower case).
POSITIVE_WORDS = (
    "praised", "praise", "strong", "stronger", "growth", "grew", "gain", "gains", "gained", "record",
    "success", "successful", "surge", "surged", "boost", "boosted", "improved", "improve", "improvement",
    "breakthrough", "win", "wins", "won", "excellent", "positive", "optimistic", "robust", "rally",
    "profit", "profits", "profitable", "upbeat", "welcomed", "celebrated", "innovative", "thriving",
    "soared", "recovery", "recovered", "approved", "secure", "beat", "best", "expanded", "milestone",
)
# Words that signal bad news (lower case).
NEGATIVE_WORDS = (
    "weak", "weaker", "criticised", "criticized", "criticism", "failure", "failed", "fail", "grim",
    "lawsuit", "decline", "declined", "loss", "losses", "drop", "dropped", "slump", "crisis", "concern",
    "concerns", "warning", "warned", "risk", "risks", "fraud", "scandal", "delay", "delayed", "problem",
    "problems", "negative", "terrible", "poor", "collapse", "collapsed", "fell", "struggle", "struggling",
    "worst", "outage", "attack", "cut", "cuts", "fine", "fined", "recall", "downturn",
)

POSITIVE_PATTERN = whole_word_pattern(list(POSITIVE_WORDS))
NEGATIVE_PATTERN = whole_word_pattern(list(NEGATIVE_WORDS))

SENTIMENT_TYPE = T.StructType([T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())])


def lexicon_sentiment(text: Column, prefix_chars: int = PREFIX_CHARS) -> Column:
    """STRUCT<label, score>: POSITIVE when positive hits >= negative hits.

    The confidence (max(p, n) + 1) / (p + n + 2) lies in [0.5, 1) and is
    rounded to two decimals; equal prefixes give equal results.
    """
    lowered = F.lower(F.coalesce(text_prefix(text, prefix_chars), F.lit("")))
    p = F.regexp_count(lowered, F.lit(POSITIVE_PATTERN))
    n = F.regexp_count(lowered, F.lit(NEGATIVE_PATTERN))
    label = F.when(p >= n, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE"))
    score = F.round((F.greatest(p, n) + F.lit(1.0)) / (p + n + F.lit(2.0)), 2)
    return F.struct(label.alias("label"), score.alias("score"))


def sentiment_column(text: Column, model: ModelSpec | None = None, prefix_chars: int = PREFIX_CHARS) -> Column:
    """Sentiment struct from the lexicon, or from a supplied model on the same prefix."""
    if model is None:
        return lexicon_sentiment(text, prefix_chars)
    return batched_model_column(model, text_prefix(text, prefix_chars), SENTIMENT_TYPE)


def score_sentiment(articles: DataFrame, model: ModelSpec | None = None, text_col: str = "content") -> DataFrame:
    """One row per article: POSITIVE or NEGATIVE with the label's confidence."""
    s = sentiment_column(F.col(text_col), model)
    return articles.select("article_id", s.alias("s")).select(
        "article_id", F.col("s.label").alias("sentiment"), F.col("s.score").alias("sentiment_score")
    )
