"""Order-dependent operators that avoid sorting an entire group or table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.operators.dedupe import deduplicate
from ledgerkit.operators.grouping import summarize

SEQUENCE_CHUNK_SIZE = 10_000


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: str,
    column: str,
    has_repeats: bool = False,
) -> DataFrame:
    """Add ``previous``, the last non-null value of ``column`` in preceding rows with the same key.

    This acts as an as-of join when ``df`` is the union of both sides. The ``slice_by`` expression
    must be non-decreasing in ``order_by`` order. Rows are sorted only within each slice, and one
    seed row per slice carries forward the last value from any earlier slice.

    Set ``has_repeats`` to deduplicate the rows here, since computing the seed rows does not require
    deduplicated input.
    """
    sliced = df.selectExpr("*", f"{slice_by} AS slice", "false AS is_seed")
    sort_key = f"if({column} IS NULL, NULL, struct({', '.join(order_by)}))"
    slice_values = summarize(
        sliced, [*keys, "slice"], f"max_by({column}, {sort_key}) AS {column}"
    )

    last_value = F.last(column, ignorenulls=True)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    seeds = slice_values.withColumns(
        {
            column: last_value.over(preceding.partitionBy(*keys).orderBy("slice")),
            "is_seed": F.lit(True),
        }
    )
    slice_window = preceding.partitionBy(*keys, "slice").orderBy(
        F.desc("is_seed"), *order_by
    )
    deduplicated = deduplicate(sliced, [*order_by, *keys]) if has_repeats else sliced
    return (
        deduplicated.unionByName(seeds, allowMissingColumns=True)
        .withColumn("previous", last_value.over(slice_window))
        .filter("NOT is_seed")
        .drop("slice", "is_seed")
    )


def with_trailing_sum(
    df: DataFrame, value_expr: str, periods: int, name: str
) -> DataFrame:
    """Add a rolling sum of ``value_expr`` over each ``period`` and the preceding ``periods - 1``.

    The sum is computed in overlapping chunks, with the last periods of each chunk replicated into
    the next, to avoid sorting years of minute-level data in a single task.
    """
    chunk, last_chunk = (
        f"floor((period + {n}) / {24 * periods})" for n in (0, periods - 1)
    )
    window = f"PARTITION BY stretch ORDER BY period RANGE {periods - 1} PRECEDING"
    return (
        df.selectExpr("*", f"explode(sequence({chunk}, {last_chunk})) AS stretch")
        .selectExpr("*", f"sum({value_expr}) OVER ({window}) AS {name}")
        .filter(f"stretch = {chunk}")
        .drop("stretch")
    )


def explode_range(df: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Rows with an empty range are dropped. Long ranges are exploded in chunks to limit array size.
    """
    chunks = df.filter(f"{first} <= {last}").selectExpr(
        "*", f"explode(sequence({first}, {last}, {SEQUENCE_CHUNK_SIZE})) AS piece"
    )
    sequence_expr = f"sequence(piece, least(piece + {SEQUENCE_CHUNK_SIZE - 1}, {last}))"
    return chunks.selectExpr("*", f"explode({sequence_expr}) AS {name}").drop("piece")
