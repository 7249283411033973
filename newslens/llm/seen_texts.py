"""Exact copies of documents, found by a stream that remembers every text it has seen.

The state is keyed by a text's digest and lives on disk, without expiry. It holds
how often the text came, the largest doc_id that brought it and where that
document's text lies (file and row). Texts themselves never enter the state. Each
run reads only files that are new since the last one. Texts that share a digest are
then compared byte by byte.

Texts are equal if they are so after A-Z became a-z; a null text is an empty one.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.llm.components import staged
from newslens.session import fresh_work_dir
from newslens.sources.warehouse import has_parquet, path_exists, session_settings

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Space set aside in advance would outweigh the entries where there are many partitions.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
KEEPER = "struct<doc_id: bigint, file: string, row: bigint>"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _keyed(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    place = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(place.alias("place"), text.alias("text")).withColumn("digest", digest("text"))


def remember_texts(spark: SparkSession, documents: str, schema: T.StructType, memory: str,
                   digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take the new Parquet files of ``documents`` (a file or folder) into the state below ``memory``.

    Returns (digest, keeper, group_size) for every digest seen so far. Rows of
    one text are combined in each task before they reach the state, so a text
    that a third of all documents share is no burden to its partition.
    """
    entries = f"{memory}/entries"

    def log(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(entries)

    # Spark streams from a folder or a pattern; the pattern that only this path fits serves single files too.
    source = spark.readStream.schema(schema).parquet(f"{documents[:-1]}[{documents[-1]}]")
    with session_settings(spark, DISK_STATE):
        _keyed(source, digest).groupBy("digest").agg(F.max("place").alias("keeper"), F.count("*").alias("group_size")).writeStream.outputMode(
            "update").option("checkpointLocation", f"{memory}/state").trigger(availableNow=True).foreachBatch(log).start().awaitTermination()
    if not path_exists(spark, entries) or not has_parquet(spark, entries):
        return spark.createDataFrame([], f"digest string, keeper {KEEPER}, group_size long")
    # Both only grow, so the largest are the latest, also after a repeated write.
    return spark.read.parquet(entries).groupBy("digest").agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"))


def exact_copies(spark: SparkSession, documents: str, memory: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of ``documents``, a Parquet file or folder.

    Of equal texts, the row with the largest doc_id stays; of rows that repeat
    this doc_id, the last one in the files. Rows with a null doc_id come before
    all others. With the same ``memory`` (a shared folder), later runs read only new files into the state.
    """
    docs = spark.read.parquet(documents)
    # Stored, so that the join below is a plain one, in which Spark splits the rows of a much-copied text.
    seen = staged(remember_texts(spark, documents, docs.schema, memory or fresh_work_dir(spark, "seen-texts"), digest), "seen-digests")
    rows = _keyed(docs, digest)
    clashes = staged(
        rows.groupBy("digest", "text").agg(F.count("*").alias("n")).groupBy("digest").agg(F.count("*").alias("n_texts"))
        .where("n_texts > 1").select("digest"), "digest-clashes")
    marked = rows.select("place", "digest", sha256("text").alias("text_sha256"))
    found = marked.join(seen, "digest")
    if not clashes.isEmpty():
        apart = rows.join(clashes, "digest").groupBy("text").agg(F.max("place").alias("keeper"), F.count("*").alias("group_size"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            rows.join(clashes, "digest").join(apart, "text").select("digest", "place", sha256("text").alias("text_sha256"), "keeper", "group_size"))
    return found.select(
        F.col("place.doc_id").alias("doc_id"), F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("keeper")).alias("kept"), "text_sha256")


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text, and which document of each stays."""
    return exact_copies(spark, f"{root}/documents.parquet")
