"""Helpers for idempotent sinks, which may receive duplicate rows or replayed batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame

from ledgerkit.operators.dedupe import deduplicate
from ledgerkit.operators.grouping import summarize
from ledgerkit.warehouse.progress import Span
from ledgerkit.warehouse.tables import StoredTable

_MAX_SPANS = 6


def build_pruning_predicate(rows: DataFrame) -> str | None:
    """Return a SQL predicate covering the dates and blocks in ``rows``, or ``None`` if it is empty.

    It prunes partitions by date and row groups by block number. The largest gaps between daily
    block ranges are excluded, so late data does not trigger a scan of every subsequent block.
    """
    bounds = summarize(
        rows, ["block_date"], "min(block_number)", "max(block_number)"
    ).collect()
    if not bounds:
        return None
    spans = _coalesce_spans([Span(first, last) for _, first, last in sorted(bounds)])
    dates = ", ".join(f"DATE '{row.block_date}'" for row in bounds)
    return (
        f"block_date IN ({dates}) AND ({' OR '.join(span.holds() for span in spans)})"
    )


def append_missing(
    table: StoredTable, rows: DataFrame, keys: Sequence[str], predicate: str
) -> None:
    """Append one row per new key, using ``predicate`` to prune the scan for existing keys."""
    existing_keys = table.read().filter(predicate).select(*keys)
    table.append(deduplicate(rows, keys).join(existing_keys, list(keys), "left_anti"))


def _coalesce_spans(spans: Sequence[Span]) -> list[Span]:
    """Merge sorted spans into at most ``_MAX_SPANS`` spans, splitting at the largest gaps."""
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1].last - spans[i].first
    )
    boundaries = [0, *sorted(indices_by_gap[: _MAX_SPANS - 1]), len(spans)]
    return [reduce(or_, spans[start:end]) for start, end in pairwise(boundaries)]
