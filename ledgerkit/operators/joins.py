"""Skew-tolerant joins and range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.session import unique_name

RANGE_BUCKETS = 1_024
MAX_BROADCAST_KEYS = 2_000_000


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension with one row per join key, tolerating skew in the facts.

    Dimensions grow with the chain, so there is no broadcast hint. Spark broadcasts dimensions
    below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise splits skewed partitions. It skips
    skew handling when a join shares its shuffle with an adjacent aggregation, so the join keys are
    detached from their partitioning before and after the join.
    """
    return _detach_partitioning(
        facts.join(_detach_partitioning(dimension, keys), list(keys), how), keys
    )


def filter_by_keys(
    rows: DataFrame,
    join_key: Column,
    keys_df: DataFrame,
    key_count: int,
    how: str = "semi",
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter ``rows`` with a ``semi`` or ``anti`` join against the single-column ``keys_df``.

    ``key_count`` must be an upper bound on the number of keys. Up to ``max_broadcast_keys``, the
    keys are broadcast to avoid shuffling wide rows. Above it, a regular join gives the same result.
    """
    key_col = unique_name("key")
    keys_df = keys_df.toDF(key_col)
    keys_df = F.broadcast(keys_df) if key_count <= max_broadcast_keys else keys_df
    return rows.join(keys_df, join_key == F.col(key_col), how)


def join_ranges(
    points: DataFrame, ranges: DataFrame, point_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Join each point to the inclusive ranges that contain it, using a bucketed equi-join.

    The interval from the minimum to the maximum point is split into a fixed number of buckets,
    and each range is exploded into one row per bucket it overlaps.
    """
    low, high = (
        x or 0
        for x in points.selectExpr(f"min({point_col})", f"max({point_col})").first()
    )
    bucket_width = (high - low) // RANGE_BUCKETS + 1

    def to_bucket(expr: str) -> str:
        return f"(least(greatest({expr}, {low}), {high}) - {low}) DIV {bucket_width}"

    bucketed_ranges = ranges.selectExpr(
        "*",
        f"explode(sequence({to_bucket(start_col)}, {to_bucket(end_col)})) AS range_bucket",
    )
    return (
        points.selectExpr("*", f"{to_bucket(point_col)} AS range_bucket")
        .join(bucketed_ranges, "range_bucket")
        .filter(f"{point_col} BETWEEN {start_col} AND {end_col}")
        .drop("range_bucket")
    )


def _detach_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so the optimizer cannot reuse their partitioning."""
    return df.withColumns({key: F.expr(f"greatest({key}, {key})") for key in keys})
