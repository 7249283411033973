"""Loading lookup tables (taxonomy, gazetteer) into plan constants.

Their size is checked before they are brought to the driver and compiled into
Column expressions. A larger taxonomy is refused; a larger gazetteer stays a
table, which texts are joined to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LOOKUP_ROWS = 5_000


def bounded_rows(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list:
    """Collect at most ``limit`` rows, failing if the table is larger."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"lookup table has more than {limit} rows; it is meant to be a fixed, small table")
    return rows


@dataclass(frozen=True)
class Taxonomy:
    """Ordered topics, each with its literal, lower-case keywords."""

    topics: tuple[tuple[int, str, tuple[str, ...]], ...]

    @property
    def names(self) -> list[str]:
        return [t for _, t, _ in self.topics]


def load_taxonomy(topic_keywords: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> Taxonomy:
    """Taxonomy from a (entry_id, topic_rank, topic, keyword) table, in rank then entry order."""
    rows = bounded_rows(
        topic_keywords.where(F.col("topic").isNotNull() & F.col("keyword").isNotNull())
        .select("entry_id", "topic_rank", "topic", "keyword"),
        limit,
    )
    by_topic: dict[tuple[int, str], list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.topic_rank, r.entry_id)):
        by_topic.setdefault((r.topic_rank, r.topic), []).append(r.keyword)
    return Taxonomy(tuple((rank, topic, tuple(kws)) for (rank, topic), kws in sorted(by_topic.items())))


def load_gazetteer(entity_gazetteer: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> dict[str, str] | DataFrame:
    """Known names and their labels, from a (name, label) table: a dict up to ``limit`` names, beyond it the table itself."""
    known = entity_gazetteer.where(F.col("name").isNotNull() & (F.col("name") != "")).select("name", "label")
    rows = known.limit(limit + 1).collect()
    return known if len(rows) > limit else {r.name: r.label for r in rows}
