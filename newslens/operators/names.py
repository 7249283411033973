"""Finding the names of a gazetteer of any size in texts.

A name with several words is looked up by the pair of neighbouring words that
fewest names hold, any other name by its word. Texts and names meet in a join on
these keys; each text is then searched for the few names that it may hold, by the
same pattern as for a small gazetteer. A name without a letter or digit is never found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.columns import NOT_AFTER_WORD, NOT_BEFORE_WORD, WORD_CHAR


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHAR}+"), F.lit(0))


def _pairs(words: Column) -> Column:
    """Neighbouring words, joined by a space."""
    return F.transform(F.sequence(F.lit(2), F.greatest(F.size(words), F.lit(2))), lambda k: F.concat_ws(" ", F.get(words, k - 2), F.get(words, k - 1)))


def name_keys(names: DataFrame) -> DataFrame:
    """(key, name, label) for each name: its rarest pair of neighbouring words, or its only word."""
    words = names.where("name != ''").groupBy("name").agg(F.min("label").alias("label")).withColumn("words", _words(F.col("name"))).where(F.size("words") > 0)
    keys = words.select("name", "label", F.explode(F.when(F.size("words") > 1, _pairs(F.col("words"))).otherwise(F.col("words"))).alias("key"))
    held = keys.groupBy("key").agg(F.count("*").alias("n"))
    return keys.join(held, "key").groupBy("name", "label").agg(F.min(F.struct("n", "key")).alias("rarest")).select("rarest.key", "name", "label")


def with_name_pattern(articles: DataFrame, names: DataFrame, text_col: str) -> DataFrame:
    """``articles`` with ``_pattern``, which finds the names (name, label) that the text holds, and ``_labels``, a map from these to their labels.

    Both are null for a text without names. Longer names come first in the pattern.
    """
    text = F.col(text_col)
    texts = articles.select(F.md5(text).alias("_text"), text.alias("_whole")).where("_text is not null").dropDuplicates(["_text"])
    keys = texts.withColumn("words", _words(F.col("_whole"))).select(
        "_text", F.explode(F.array_distinct(F.concat("words", _pairs(F.col("words"))))).alias("key"))
    candidates = keys.join(name_keys(names), "key").groupBy("_text").agg(
        F.sort_array(F.collect_set(F.struct((-F.length("name")).alias("order"), "name", "label"))).alias("names"))
    held = texts.join(candidates, "_text").select("_text", F.filter("names", lambda n: F.contains("_whole", n["name"])).alias("names")).where(F.size("names") > 0)
    quoted = F.transform("names", lambda n: F.regexp_replace(n["name"], r"([\x00-\x7F&&[^A-Za-z0-9]])", r"\\$1"))
    found = held.select(
        "_text", F.concat(F.lit(f"{NOT_AFTER_WORD}(?:"), F.array_join(quoted, "|"), F.lit(f"){NOT_BEFORE_WORD}")).alias("_pattern"),
        F.map_from_entries(F.transform("names", lambda n: F.struct(n["name"], n["label"]))).alias("_labels"))
    return articles.withColumn("_text", F.md5(text)).join(found, "_text", "left").drop("_text")
