"""Helpers that control where expensive expressions are evaluated."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_column_evaluated_once(df: DataFrame, expression: str, name: str) -> DataFrame:
    """Add an expensive column via a generator so Spark does not inline it into later filters."""
    return df.selectExpr("*", f"explode_outer(array({expression})) AS {name}")
