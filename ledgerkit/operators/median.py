"""Exact medians for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.session import materialize_and_measure

SORT_LIMIT = 1_000_000
# Histogram buckets per power of two. Each level splits a bucket of the previous level into 2 ** 16
# buckets, and a bucket at the finest level contains only about 2 ** 16 distinct doubles.
_RESOLUTIONS = (2**4, 2**20, 2**36)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_expr: str, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Compute the exact ``median`` of a finite, non-negative double for each key.

    For an even number of values, the result is the mean of the two middle values.

    Spark's built-in ``median`` collects all values for a key in one task. This function instead
    uses a histogram, which supports partial aggregation, to find the buckets containing the median
    ranks. It refines them until each has at most ``sort_limit`` rows, then sorts only their
    distinct values.
    """
    candidates = df.selectExpr(
        *keys, f"{value_expr} AS value", "0L AS rows_below", "bigint(NULL) AS row_total"
    ).filter("value IS NOT NULL")
    for resolution in _RESOLUTIONS:
        bucket_expr = f"coalesce(floor(log2(value) * {resolution}), {-(2**62)}) AS cell"
        median_buckets, max_bucket_size = materialize_and_measure(
            _find_median_buckets(candidates, keys, bucket_expr),
            "coalesce(max(row_count), 0)",
        )
        bucketed = candidates.selectExpr(*keys, "value", bucket_expr)
        candidates = join_dimension(
            bucketed, median_buckets, [*keys, "cell"], "inner"
        ).drop("cell", "row_count")
        if max_bucket_size <= sort_limit:
            break
    median_buckets = _find_median_buckets(candidates, keys, "value AS cell")
    return summarize(
        median_buckets, keys, "min(cell) + (max(cell) - min(cell)) / 2 AS median"
    )


def _find_median_buckets(
    candidates: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Return the one or two median buckets per key, with the number of rows below each."""
    histogram = summarize(
        candidates,
        [*keys, bucket_expr],
        "count(*) AS row_count",
        "min(rows_below) AS rows_below",
        "min(row_total) AS row_total",
    )
    window = f"PARTITION BY {', '.join(keys)}"
    ranked = histogram.selectExpr(
        *keys,
        "cell",
        "row_count",
        f"min(rows_below) OVER ({window}) + sum(row_count) OVER ({window} ORDER BY cell) - row_count"
        " AS rows_below",
        f"coalesce(row_total, sum(row_count) OVER ({window})) AS row_total",
    )
    return ranked.filter(
        "2 * rows_below <= row_total AND 2 * (rows_below + row_count) >= row_total"
    )
