"""Declared schemas of every table the jobs read or write.

Sources are always read with these schemas so that an empty batch, a new
file or a streaming source never relies on inference.
"""

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()

ENTITY = T.StructType([T.StructField("label", _S), T.StructField("text", _S)])

FEED_SOURCES = T.StructType([
    T.StructField("source", _S), T.StructField("url", _S), T.StructField("format", _S),
])

TOPIC_KEYWORDS = T.StructType([
    T.StructField("entry_id", T.IntegerType()), T.StructField("topic_rank", T.IntegerType()),
    T.StructField("topic", _S), T.StructField("keyword", _S),
])

ENTITY_GAZETTEER = T.StructType([T.StructField("name", _S), T.StructField("label", _S)])

FEED_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("source", _S),
    T.StructField("polled_at", _TS), T.StructField("xml", _S),
])

# The 15 feed columns in landing order.
FEED = T.StructType([
    T.StructField("article_id", _S), T.StructField("title", _S), T.StructField("title_detail", _S),
    T.StructField("links", _S), T.StructField("link", _S), T.StructField("authors", _S),
    T.StructField("author", _S), T.StructField("published", _S), T.StructField("published_parsed", _TS),
    T.StructField("tags", _S), T.StructField("id", _S), T.StructField("summary", _S),
    T.StructField("summary_detail", _S), T.StructField("source", _S), T.StructField("ingested_at", _TS),
])

CONTENT = T.StructType([
    T.StructField("article_id", _S), T.StructField("content", _S), T.StructField("ingested_at", _TS),
])

PAGE_RESPONSES = T.StructType([
    T.StructField("url", _S), T.StructField("status", T.IntegerType()), T.StructField("body", _S),
])

NLP = T.StructType([
    T.StructField("article_id", _S), T.StructField("sentiment", _S),
    T.StructField("sentiment_score", T.DoubleType()), T.StructField("topics", T.ArrayType(_S)),
    T.StructField("entities", T.ArrayType(ENTITY)), T.StructField("processed_at", _TS),
])

SAVED_SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()), T.StructField("source", _S),
    T.StructField("start_day", T.DateType()), T.StructField("end_day", T.DateType()),
    T.StructField("phrase", _S), T.StructField("entity_label", _S),
    T.StructField("min_mentions", T.IntegerType()),
])

ARTICLES = T.StructType([
    T.StructField("article_id", _S), T.StructField("title", _S), T.StructField("link", _S),
    T.StructField("author", _S), T.StructField("published", _TS), T.StructField("summary", _S),
    T.StructField("source", _S), T.StructField("feed_ingestion", _TS), T.StructField("content", _S),
    T.StructField("content_ingestion", _TS),
])

TABLES = {
    "feed_sources": FEED_SOURCES,
    "topic_keywords": TOPIC_KEYWORDS,
    "entity_gazetteer": ENTITY_GAZETTEER,
    "feed_docs": FEED_DOCS,
    "feed_entries": FEED,
    "article_content": CONTENT,
    "page_responses": PAGE_RESPONSES,
    "feed_pages": PAGE_RESPONSES,
    "nlp_enrichment": NLP,
    "saved_searches": SAVED_SEARCHES,
}

ARTICLE_COLUMNS = [f.name for f in ARTICLES.fields]
FEED_COLUMNS = [f.name for f in FEED.fields]
