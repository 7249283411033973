"""Connected components of links between documents, as a chain of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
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


def spread_pairs(df: DataFrame, n_blocks: str, member: str) -> DataFrame:
    """Replicate the rows of each group so that every pair of them meets in one of many bounded tasks.

    A group is cut into ``n_blocks`` blocks by a hash of ``member``; block
    pair (``left_block``, ``right_block``) holds the rows of both, and
    ``block`` says which one a row is from.
    """
    return (
        df.withColumn("block", F.pmod(F.xxhash64(member), F.col(n_blocks)).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col(n_blocks) - 1).cast("int"))))
        .withColumn("left_block", F.least("block", "_other"))
        .withColumn("right_block", F.greatest("block", "_other"))
        .drop("_other")
    )


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself and no longer reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
