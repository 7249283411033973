"""How often a sentiment model agrees with the stored labels on articles it hasn't learned from.

The built-in model is a logistic regression over hashed words, learned by Spark
ML from the log rows before a cut. Articles with such a row are never judged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.columns import text_prefix
from newslens.operators.graph import staged
from newslens.operators.models import ModelSpec
from newslens.operators.sentiment import sentiment_column
from newslens.plans.articles import model
from newslens.plans.terms import distinct_terms

POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"
#: Words are told apart by this many hash values; the model has as many weights.
FEATURES = 1 << 14
#: Adds the column ``answer`` to articles (article_id, text).
Answers = Callable[[DataFrame], DataFrame]


def supplied_model(spec: ModelSpec | None = None) -> Answers:
    """Answers of a supplied model, or of the lexicon."""
    return lambda texts: texts.withColumn("answer", sentiment_column(F.col("text"), spec)["label"])


def learned_model(labelled: DataFrame) -> Answers:
    """A text model learned from ``labelled`` (text, sentiment); without both labels there, the only one is always the answer."""
    rows = staged(labelled.where(F.col("sentiment").isin(POSITIVE, NEGATIVE)).select(
        distinct_terms(F.col("text")).alias("words"), (F.col("sentiment") == POSITIVE).cast("double").alias("label")), "sentiment-examples")
    known = [r.label for r in rows.select("label").distinct().collect()]
    if len(known) < 2:
        only = NEGATIVE if known == [0.0] else POSITIVE
        return lambda texts: texts.withColumn("answer", F.lit(only))
    fitted = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES), IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=20, regParam=0.1)]).fit(rows)

    def answer(texts: DataFrame) -> DataFrame:
        judged = fitted.transform(texts.withColumn("words", distinct_terms(F.col("text"))))
        return judged.select(*texts.columns, F.when(F.col("prediction") == 1, POSITIVE).otherwise(NEGATIVE).alias("answer"))

    return answer


def split_log(articles: DataFrame, log: DataFrame, cut) -> tuple[DataFrame, DataFrame]:
    """Examples (text, sentiment) from log rows before ``cut``, and the later rows of articles that have none before it.

    Texts are the first 512 characters. Both hold only rows whose article is there, one per id in ``articles``.
    """
    texts = articles.select("article_id", text_prefix("content").alias("text"))
    early = F.col("processed_at") < F.lit(cut).cast("timestamp")
    seen = log.where(early).select("article_id").distinct()
    held_out = log.join(seen, "article_id", "left_anti").join(texts, "article_id").select("article_id", "text", "sentiment")
    return log.where(early).join(texts, "article_id").select("text", "sentiment"), held_out


def model_agreement(held_out: DataFrame, answers: Answers) -> DataFrame:
    """(sentiment, held_out, agreeing, agreement) for each stored label of ``held_out`` (article_id, text, sentiment)."""
    judged = answers(held_out.select("article_id", "text").distinct()).select("article_id", "answer")
    return held_out.join(judged, "article_id").groupBy("sentiment").agg(
        F.count("*").alias("held_out"), F.count_if(F.col("answer") == F.col("sentiment")).alias("agreeing")).withColumn(
        "agreement", F.col("agreeing") / F.col("held_out"))


def run_sentiment_model_agreement(spark: SparkSession, root: str, cut=None, sentiment_model: ModelSpec | None = None) -> DataFrame:
    """Agreement after ``cut`` (default: the middle of the log's time) of a supplied model, or else of one learned from the rows before it."""
    m = model(spark, root)
    log = m.tables.nlp_enrichment
    if cut is None:
        middle = (F.min(F.unix_micros("processed_at")) / 2 + F.max(F.unix_micros("processed_at")) / 2).cast("long")
        cut = log.agg(F.timestamp_micros(middle).alias("at")).first().at
    examples, held_out = split_log(m.articles_unique, log, cut)
    answers = learned_model(examples) if sentiment_model is None else supplied_model(sentiment_model)
    return model_agreement(staged(held_out, "held-out"), answers)
