"""newslens: a Spark-native news analytics engine.

Feeds and fetched pages are landed as Parquet batches, deduplicated into an
article table, enriched with sentiment, topics and named entities, and rolled
up into daily marts (summary, topic momentum, entity trends, source profiles)
with serving queries, searches and data-quality checks on top. Every operator
is a ``DataFrame -> DataFrame`` function so Catalyst plans the whole job.
"""

__all__ = ["session", "schemas"]
