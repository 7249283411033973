"""Data-quality checks. A check passes when it reports no violations.

Row-level rules of one table (not-null, non-negative, ranges, expressions)
are evaluated together in a single aggregation, so each table is scanned
once however many rules it has. Key and set rules aggregate first and only
then compare, keeping the shuffled data small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """A row-level rule: ``failing`` is true on a violating row (NULL passes)."""

    table: str
    rule: str
    column: str
    failing: Column


def not_null(table: str, column: str) -> RowRule:
    return RowRule(table, "not_null", column, F.col(column).isNull())


def non_negative(table: str, column: str) -> RowRule:
    return RowRule(table, "non_negative", column, F.coalesce(F.col(column) < 0, F.lit(False)))


def between(table: str, column: str, low: float = 0, high: float = 100) -> RowRule:
    c = F.col(column)
    return RowRule(table, "between_0_100" if (low, high) == (0, 100) else f"between_{low}_{high}", column,
                   F.coalesce((c < low) | (c > high), F.lit(False)))


def expression(table: str, rule: str, column: str, holds: Column) -> RowRule:
    """Rows where the predicate is false (NULL passes)."""
    return RowRule(table, rule, column, F.coalesce(~holds, F.lit(False)))


def count_row_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """(table_name, rule, column_name, failures) for every rule, in one pass over ``df``."""
    if not rules:
        raise ValueError("no rules")
    aggs = [F.count_if(r.failing).alias(f"r{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(r.table).alias("table_name"), F.lit(r.rule).alias("rule"),
                 F.lit(r.column).alias("column_name"), F.col(f"r{i}").alias("failures"))
        for i, r in enumerate(rules)
    ])).alias("x")
    return counts.select(stack).select("x.*")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows with NULL in the column."""
    return df.where(F.col(column).isNull())


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str], skip_null: bool | None = None) -> DataFrame:
    """Key values seen more than once: (table_name, key_values, occurrences).

    A single-column key skips NULL; composite keys compare column by column
    with NULLs equal. Values are rendered as text, dates as yyyy-MM-dd.
    """
    skip_null = len(keys) == 1 if skip_null is None else skip_null
    d = df.where(F.col(keys[0]).isNotNull()) if skip_null else df
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.array(*[F.col(k).cast("string") for k in keys]).alias("key_values"),
        "occurrences",
    )


def rejected_values(df: DataFrame, table: str, column: str, accepted: Iterable[str] | DataFrame) -> DataFrame:
    """Values outside the accepted set, NULL passing: (table_name, column_name, value, occurrences).

    ``accepted`` is a list of literals or a one-column DataFrame of values.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    if isinstance(accepted, DataFrame):
        allowed = accepted.select(F.col(accepted.columns[0]).alias("value")).distinct()
        bad = counts.join(allowed, "value", "left_anti")
    else:
        bad = counts.where(~F.col("value").isin(*list(accepted)))
    return bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None, count_name: str = "rows") -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with their row counts."""
    parent_key = parent_key or key
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    return counts.join(parents, key, "left_anti")
