"""First-seen deduplication.

Both operators aggregate before they shuffle rows, so a key that holds a
large share of the data (for example the id of the empty link) is reduced
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_seen(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Minimum ``ts`` per non-NULL ``key`` (partial aggregation, one row per key)."""
    return (
        df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key)
        .agg(F.min(ts).alias(ts))
    )


def earliest_per_key(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the minimum of their ``key``; ties all survive.

    Rows with a NULL key or time drop out. The rows meet their minimum in a
    semi-join on ``(key, ts)``, so a hot key is spread over its runs rather
    than sorted in a single window partition.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    return valid.join(first_seen(df, key, ts), on=[key, ts], how="left_semi")


def earliest_one_per_key(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Exactly one row per key: minimum ``ts``, then the smallest ``tiebreak`` tuple.

    Strings compare in binary order and NULL sorts first. ``carry`` columns
    ride along in the chosen row. One aggregation with map-side combine.
    """
    fields = [ts, *tiebreak, *[c for c in carry if c not in tiebreak]]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (
        df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"_best.{c}").alias(c) for c in fields])
    )


def without_stored_keys(new_rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``new_rows`` whose ``key`` does not occur in ``stored``.

    The stored keys are first semi-joined with the (small) set of new keys,
    which Spark can run as a broadcast join that scans the stored table
    without shuffling it; the anti-join then only meets that small hit set.
    """
    new_keys = new_rows.select(key).where(F.col(key).isNotNull()).distinct()
    hits = stored.select(key).join(new_keys, key, "left_semi").distinct()
    return new_rows.join(hits, key, "left_anti")


def restrict_to_keys(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` whose ``key`` occurs in ``small``.

    Used before joining a large stored table with a small batch: the
    semi-join on the batch's distinct keys can run as a broadcast join, so
    the stored table is scanned but not shuffled.
    """
    return big.join(small.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")
