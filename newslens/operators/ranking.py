"""Winners, ranks, dominant values and trailing averages over grouped counts.

All of these work on rows that are already aggregated (one per day and
key), so their windows and groups hold small, bounded inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.columns import momentum, round2


def top_one(counts: DataFrame, group: Sequence[str], measure: str, tiebreak: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The row with the largest ``measure`` per group, ties to the smallest ``tiebreak``.

    One aggregation over ``min(struct(-measure, *tiebreak))``: no window and no
    sort of the group, and partial aggregation keeps hot groups cheap.
    """
    keep = [*tiebreak, *[c for c in carry if c not in tiebreak]]
    best = F.min(F.struct((-F.col(measure)).alias("_neg"), *[F.col(c) for c in keep])).alias("_best")
    return counts.groupBy(*group).agg(best).select(
        *group, (-F.col("_best._neg")).alias(measure), *[F.col(f"_best.{c}").alias(c) for c in keep]
    )


def top_k(counts: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank",
          salt_by: Sequence[str] = (), buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (row_number: no gaps, no shared ranks).

    ``order`` must be total (ties broken down to a unique key). With
    ``salt_by`` the ranking runs in two stages: first within (group,
    hash(salt_by) % buckets), keeping each bucket's top k, then within the
    group over at most ``buckets * k`` survivors, so a group holding a large
    share of the rows is never sorted whole in one task. Both stages give
    the same ranks as one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = counts
    if salt_by:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(buckets))
        rows = rows.withColumn("_salt", salt)
        first = Window.partitionBy(*group, "_salt").orderBy(*order)
        rows = rows.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dominant_value(counts: DataFrame, group: Sequence[str], value: str, n: str = "n", out: str | None = None) -> DataFrame:
    """Most frequent ``value`` per group from pre-counted rows; ties to the smallest value."""
    out = out or f"dominant_{value}"
    return top_one(counts, group, n, [value]).select(*group, F.col(value).alias(out))


def trailing_average(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int = 7) -> Column:
    """Sum of ``value`` over the previous ``n`` rows of the key (current excluded) / n.

    Rows, not days: gaps between days do not shrink the frame. NULL when no
    row precedes; ``order`` sorts NULL first.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first()).rowsBetween(-n, -1)
    return F.sum(value).over(w) / F.lit(float(n))


def calendar_average(df: DataFrame, keys: Sequence[str], day: str, value: str, n: int = 7) -> Column:
    """Sum of ``value`` over days d-n..d-1 of the key / n; days without a row count 0."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day))).rangeBetween(-n, -1)
    return F.coalesce(F.sum(value).over(w), F.lit(0)) / F.lit(float(n))


def with_trend_columns(df: DataFrame, avg: Column, count: str, day: str, first_day: Column, mask_null_day: bool = False) -> DataFrame:
    """Add rounded ``prev_7d_avg_articles`` and ``momentum``.

    Both are NULL on rows of ``first_day`` (the warm-up day) and, when
    ``mask_null_day`` is set, on the undated row.
    """
    df = df.withColumn("_avg", avg)
    on_first = F.when(F.col(day).isNull(), F.lit(mask_null_day)).otherwise(F.coalesce(F.col(day) == first_day, F.lit(False)))
    return df.select(
        *[c for c in df.columns if c != "_avg"],
        F.when(on_first, F.lit(None)).otherwise(round2("_avg")).cast("double").alias("prev_7d_avg_articles"),
        F.when(on_first, F.lit(None)).otherwise(momentum(count, "_avg")).cast("double").alias("momentum"),
    )
