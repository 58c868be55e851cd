"""Grouped aggregation and ranking helpers built on SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the aggregates. Empty ``keys`` produces a single row."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows, with the row number in a leading ``place`` column.

    Each task keeps only its local top ``n`` rows, which avoids a full global sort.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per key, with the row number in ``place``.

    Spark applies the limit within each task before the shuffle, which limits skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")
