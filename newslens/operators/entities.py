"""Named-entity mentions.

The built-in extractor matches gazetteer names case-sensitively, longest
name first at each position, never touching a letter, digit or underscore,
with one JVM regex per text: one for all texts if the gazetteer is small, else
one of the names that the text may hold. A supplied statistical model runs instead
through :mod:`newslens.operators.models`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens import schemas
from newslens.functions.columns import whole_word_pattern
from newslens.operators.models import ModelSpec, batched_model_column
from newslens.operators.names import with_name_pattern


def _label_map(gazetteer: dict[str, str]) -> Column:
    names = sorted(gazetteer)
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.lit(gazetteer[n]) for n in names]))


def gazetteer_matches(text: Column, gazetteer: dict[str, str]) -> Column:
    """ARRAY<STRING> of matched names in text order (case-sensitive, longest first)."""
    if not gazetteer:
        return F.array().cast("array<string>")
    pattern = f"({whole_word_pattern(list(gazetteer))})"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 1)


def gazetteer_entities(text: Column, gazetteer: dict[str, str]) -> Column:
    """ARRAY<STRUCT<label, text>> of gazetteer mentions; empty, never NULL."""
    if not gazetteer:
        return F.array().cast(T.ArrayType(schemas.ENTITY))
    labels = _label_map(gazetteer)
    return F.transform(gazetteer_matches(text, gazetteer), lambda m: F.struct(F.element_at(labels, m).alias("label"), m.alias("text")))


def _labelled(text: Column, pattern: Column, labels: Column) -> Column:
    found = F.coalesce(F.regexp_extract_all(text, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(1)), F.array().cast("array<string>"))
    return F.transform(found, lambda m: F.struct(F.element_at(labels, m).alias("label"), m.alias("text")))


def with_gazetteer_entities(articles: DataFrame, gazetteer: dict[str, str] | DataFrame, text_col: str = "content", out: str = "entities") -> DataFrame:
    """``articles`` with all mentions of the gazetteer's names, given as a small dict or as a table (name, label) of any size."""
    if isinstance(gazetteer, dict):
        return articles.withColumn(out, gazetteer_entities(F.col(text_col), gazetteer))
    known = with_name_pattern(articles, gazetteer, text_col)
    return known.withColumn(out, _labelled(F.col(text_col), F.col("_pattern"), F.col("_labels"))).drop("_pattern", "_labels")


def gazetteer_mentions(articles: DataFrame, gazetteer: dict[str, str] | DataFrame, text_col: str = "content") -> DataFrame:
    """One row per mention: article_id, 1-based character position, label and name.

    A mention's position is the length of the text between earlier matches
    (``split`` on the same pattern) plus the lengths of earlier matches. The
    match and piece arrays are computed once per row in their own projection
    before the positions are derived from them. The gazetteer is a small dict or a
    table (name, label) of any size.
    """
    if isinstance(gazetteer, dict):
        if not gazetteer:
            return articles.select("article_id").where(F.lit(False)).select(
                "article_id", F.lit(0).alias("position"), F.lit("").alias("entity_label"), F.lit("").alias("entity_text"))
        pattern, labels = F.lit(whole_word_pattern(list(gazetteer))), _label_map(gazetteer)
        texts = articles.select("article_id", text_col, labels.alias("_labels"))
    else:
        texts = with_name_pattern(articles.select("article_id", text_col), gazetteer, text_col).where("_pattern is not null")
        pattern = F.col("_pattern")
    text = F.coalesce(F.col(text_col), F.lit(""))
    arrays = texts.select(
        "article_id", "_labels",
        F.regexp_extract_all(text, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(1)).alias("_m"),
        F.split(text, pattern, -1).alias("_pieces"),
    )

    def start(m, i):
        before = F.aggregate(F.slice("_pieces", 1, i + 1), F.lit(0), lambda acc, p: acc + F.length(p))
        earlier = F.aggregate(F.slice("_m", 1, i), F.lit(0), lambda acc, x: acc + F.length(x))
        return (before + earlier + 1).cast("int")

    positioned = arrays.select("article_id", "_labels", "_m", F.transform("_m", start).alias("_pos"))
    found = positioned.select(
        "article_id", "_labels", F.explode(F.arrays_zip(F.col("_pos").alias("position"), F.col("_m").alias("entity_text"))).alias("z"))
    return found.select(
        "article_id", F.col("z.position").alias("position"),
        F.element_at("_labels", F.col("z.entity_text")).alias("entity_label"), F.col("z.entity_text").alias("entity_text"),
    )


def with_entities(articles: DataFrame, gazetteer: dict[str, str] | DataFrame | None = None, model: ModelSpec | None = None,
                  text_col: str = "content") -> DataFrame:
    """``articles`` with the column ``entities``: mentions in the full text from a supplied model, else from the gazetteer."""
    if model is not None:
        return articles.withColumn("entities", batched_model_column(model, F.col(text_col), T.ArrayType(schemas.ENTITY)))
    return with_gazetteer_entities(articles, {} if gazetteer is None else gazetteer, text_col)


def extract_entities(articles: DataFrame, gazetteer: dict[str, str] | DataFrame | None = None, model: ModelSpec | None = None,
                     text_col: str = "content") -> DataFrame:
    """One row per article with every mention found, in text order, repeats kept."""
    return with_entities(articles.select("article_id", text_col), gazetteer, model, text_col).select("article_id", "entities")
