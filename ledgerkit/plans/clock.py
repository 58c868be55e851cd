"""Map between block numbers and time using a chain's blocks table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerkit.functions.text import quoted
from ledgerkit.functions.utc import date_of_epoch
from ledgerkit.warehouse.progress import BLOCK, Progress, Span
from ledgerkit.warehouse.tables import Table

LOAD_TIME = "updated_time"


def date_bounds(blocks: DataFrame, span: Span) -> tuple[date, date]:
    """Return inclusive date bounds covering every block in a span.

    These bounds enable date partition pruning, which a block number filter cannot. They come from
    the nearest known blocks at or outside the span's endpoints, so missing blocks only widen them.
    """
    start_date, end_date = blocks.selectExpr(
        f"max(if(block_number <= {span.first}, block_date, NULL))",
        f"min(if(block_number >= {span.last}, block_date, NULL))",
    ).first()
    return start_date or date_of_epoch(0), end_date or date.max


def epoch_bounds(
    blocks: DataFrame, spans: Sequence[Span]
) -> list[tuple[int | None, int | None]]:
    """Return the earliest and latest known block time in each span, in epoch seconds."""
    epoch_exprs = [
        f"unix_seconds(if({span.holds()}, block_time, NULL))" for span in spans
    ]
    row = blocks.selectExpr(
        *(f"array(min({expr}), max({expr}))" for expr in epoch_exprs)
    ).first()
    return [tuple(bounds) for bounds in row]


def filter_to_blocks(
    rows: DataFrame, span: Span, dates: tuple[date, date] | None = None
) -> DataFrame:
    """Filter rows to a block span, pruning partitions by its :func:`date_bounds` if provided."""
    rows = rows.filter(span.holds())
    if dates and "block_date" in rows.columns:
        return rows.filter(
            f"block_date >= DATE '{dates[0]}' AND block_date <= DATE '{dates[1]}'"
        )
    return rows


def range_predicate(
    rows: DataFrame, progress: Progress, use_dates: bool = True
) -> str | None:
    """Return a SQL predicate for a range, or ``None`` if there is no suitable column to filter on.

    Block ranges use ``block_number``. Time ranges use the first timestamp column other than the
    load time or, at day grain, a date column that precedes it. ``block_date`` is also bounded for
    partition pruning. Date columns are ignored if ``use_dates`` is false.
    """
    if progress.grain == BLOCK:
        return progress.span.holds() if "block_number" in rows.columns else None
    start, end = progress.span.seconds(progress.grain)
    bounds = {
        "timestamp": (f"timestamp_seconds({start})", f"timestamp_seconds({end})"),
        "date": (
            f"DATE '{date_of_epoch(start)}'",
            f"DATE '{date_of_epoch(end - 1)}' + 1",
        ),
    }
    time_types = bounds if use_dates else ["timestamp"]
    dtypes = {
        name: dtype
        for name, dtype in rows.dtypes
        if dtype in time_types and name != LOAD_TIME
    }
    range_cols = [
        name
        for name in dtypes
        if dtypes[name] == "timestamp" or progress.grain == "day"
    ]
    if not range_cols:
        return None
    predicates = (
        f"{quoted(name)} >= {bounds[dtype][0]} AND {quoted(name)} < {bounds[dtype][1]}"
        for name, dtype in dtypes.items()
        if name in (range_cols[0], "block_date")
    )
    return f"({' AND '.join(predicates)})"


def filter_to_range(
    rows: DataFrame, progress: Progress, use_dates: bool = True
) -> DataFrame:
    """Filter rows to a range, or return all rows if there is no suitable column to filter on."""
    return rows.filter(range_predicate(rows, progress, use_dates) or "true")


def read_committed(table: Table, blocks: DataFrame | None = None) -> DataFrame:
    """Read a table's committed range, excluding uncommitted rows from running or failed jobs.

    If the chain's ``blocks`` are provided, date partitions outside the range are pruned before
    file listing.
    """
    rows, progress = table.read(), table.progress()
    if (
        blocks is not None
        and progress.grain == BLOCK
        and "block_number" in rows.columns
    ):
        return filter_to_blocks(rows, progress.span, date_bounds(blocks, progress.span))
    return filter_to_range(rows, progress)
