"""Reading the news tables from a folder of Parquet datasets."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from newslens import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder) with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class NewsTables:
    """Lazy handles on every input table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def feed_entries(self) -> DataFrame:
        return self.table("feed_entries")

    @cached_property
    def article_content(self) -> DataFrame:
        return self.table("article_content")

    @cached_property
    def nlp_enrichment(self) -> DataFrame:
        return self.table("nlp_enrichment")

    @cached_property
    def topic_keywords(self) -> DataFrame:
        return self.table("topic_keywords")

    @cached_property
    def entity_gazetteer(self) -> DataFrame:
        return self.table("entity_gazetteer")

    @cached_property
    def feed_docs(self) -> DataFrame:
        return self.table("feed_docs")

    @cached_property
    def feed_sources(self) -> DataFrame:
        return self.table("feed_sources")

    @cached_property
    def page_responses(self) -> DataFrame:
        return self.table("page_responses")

    @cached_property
    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")

    @cached_property
    def saved_searches(self) -> DataFrame:
        return self.table("saved_searches")
