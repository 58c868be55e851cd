"""Deduplication and latest-record selection by key.

Both operators keep the first row of a window. Spark applies that limit within every task before
the shuffle, so a hot key is reduced to one row per task. For wide rows this is also faster than
an aggregation, and unused columns are still pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_distinct_by(df: DataFrame, keys: Sequence[str], *exprs: str) -> DataFrame:
    """Select ``keys`` and ``exprs``, one row per key; rows that share a key must be duplicates."""
    selected = df.selectExpr(*keys, *exprs)
    return deduplicate(selected, selected.columns[: len(keys)])


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key."""
    return latest_by(df, keys, keys[0])


def latest_by(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` value per key; tied rows must be duplicates."""
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} DESC)"
    )
    return (
        df.selectExpr("*", f"{row_number} AS row_age")
        .filter("row_age = 1")
        .drop("row_age")
    )
