"""Connected components of links, as a chain of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.session import fresh_work_dir
from newslens.sources.warehouse import stage


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared working folder and read back."""
    return stage(df, fresh_work_dir(df.sparkSession, name))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each pass hooks the larger neighbours of an id, then the smaller ones, to
    the smallest neighbour, until nothing changes. A much-linked id is reduced
    by partial aggregation; its rows meet that minimum in an ordinary join,
    whose large partitions adaptive execution splits. Null ids have no links.
    """
    edges = staged(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hooked = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = hooked.groupBy("u").agg(F.min("v").alias("m"))
        edges = staged(
            hooked.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
