"""Bronze tables fed by file streams over the landed batches.

Each stream reads new Parquet files with a declared schema, appends their
rows unchanged to its bronze table and records processed files in its own
checkpoint. A run processes everything available and stops
(``availableNow``); restarting from the checkpoint adds nothing twice and
loses nothing. No watermark and no deduplication: late rows are kept and
duplicates are resolved downstream by first-seen selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens import schemas
from newslens.sources.batches import dataset_path, ensure_landed, landed_schema


def run_file_stream(spark: SparkSession, landing_root: str, dataset: str, bronze_path: str, checkpoint: str) -> None:
    """Append every not-yet-processed landed file of ``dataset`` to ``bronze_path``, then stop."""
    ensure_landed(spark, landing_root, dataset)
    columns = [f.name for f in schemas.FEED.fields] if dataset == "feed" else [f.name for f in schemas.CONTENT.fields]
    stream = (
        spark.readStream.schema(landed_schema(dataset))
        .option("basePath", dataset_path(landing_root, dataset))
        .parquet(dataset_path(landing_root, dataset))
        .select(*columns)
    )
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "zstd")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_path: str, dataset: str) -> DataFrame:
    schema = schemas.FEED if dataset == "feed" else schemas.CONTENT
    return spark.read.schema(schema).parquet(bronze_path)


def stream_feed_bronze(spark: SparkSession, landing_root: str, bronze_path: str, checkpoint: str) -> DataFrame:
    """Run the feed stream once over what has landed; return the bronze feed table."""
    run_file_stream(spark, landing_root, "feed", bronze_path, checkpoint)
    return read_bronze(spark, bronze_path, "feed")


def stream_content_bronze(spark: SparkSession, landing_root: str, bronze_path: str, checkpoint: str) -> DataFrame:
    """Run the content stream once over what has landed; return the bronze content table."""
    run_file_stream(spark, landing_root, "content", bronze_path, checkpoint)
    return read_bronze(spark, bronze_path, "content")
