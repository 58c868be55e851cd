"""Track blocks whose input changed after commit, and each table's amendment watermarks.

An externally sourced table logs these blocks in ``<table>_amended`` with increasing amendment
numbers. That table and every downstream table store the last applied number as a watermark, so
corrections propagate through the lineage automatically and resume after an interrupted run.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from ledgerkit.functions.utc import PERIOD_SECONDS, date_of_epoch, utc_date
from ledgerkit.session import cached
from ledgerkit.warehouse.layout import Layout
from ledgerkit.warehouse.progress import BLOCK, Span
from ledgerkit.warehouse.tables import Table, Warehouse

AMENDED_SUFFIX = "_amended"
# Table property that maps each amendment log to its last applied amendment number.
AMENDED_THROUGH = "amendedThrough"
_LAYOUT = Layout(partition_by=("amendment",), index_columns=1)

Watermarks = Mapping[str, int]


@dataclass(frozen=True)
class AmendedBlocks:
    """A possibly large, non-contiguous set of blocks and its range. ``count`` is an upper bound."""

    numbers: DataFrame
    count: int
    dates: Sequence[date]
    blocks: Span
    seconds: Span

    def extents(self, grain: str) -> list[Span]:
        """Return the overall block span or, for a time grain, one period span per affected date."""
        if grain == BLOCK:
            return [self.blocks]
        period_seconds = PERIOD_SECONDS[grain]
        full_span = Span(
            self.seconds.first // period_seconds, self.seconds.last // period_seconds
        )
        per_day = PERIOD_SECONDS["day"] // period_seconds
        epoch_days = sorted((day - date_of_epoch(0)).days for day in self.dates)
        return [
            full_span & Span(day * per_day, (day + 1) * per_day - 1)
            for day in epoch_days
        ]

    def on_their_dates(self, rows: DataFrame) -> str:
        """Return a partition-pruning predicate that keeps all dates containing amended blocks."""
        date_literals = ", ".join(f"DATE '{day}'" for day in self.dates)
        return (
            f"block_date IN ({date_literals})"
            if "block_date" in rows.columns
            else "true"
        )


def applied(table: Table) -> dict[str, int]:
    """Return the watermarks of the amendments already applied to a table."""
    return json.loads(table.properties().get(AMENDED_THROUGH, "{}"))


def watermarks_to_properties(watermarks: Watermarks) -> dict[str, str]:
    return {
        AMENDED_THROUGH: json.dumps(watermarks, sort_keys=True) if watermarks else ""
    }


def upstream_watermarks(upstreams: Sequence[Table]) -> dict[str, int]:
    """Return the minimum watermark for each amendment log across the upstreams that track it."""
    watermarks = list(map(applied, upstreams))
    log_names = {name for wm in watermarks for name in wm}
    return {
        name: min(wm[name] for wm in watermarks if name in wm) for name in log_names
    }


def record(
    warehouse: Warehouse, table_name: str, blocks: DataFrame | None
) -> dict[str, int]:
    """Append the blocks, if any, to a table's amendment log and return its latest watermark."""
    log_table = warehouse.stored(table_name + AMENDED_SUFFIX)
    watermark = applied(log_table).get(log_table.name, 0)
    if blocks is not None:
        rows = blocks.selectExpr(
            "block_number", "block_time", f"{watermark + 1} AS amendment"
        )
        with cached(rows):
            if not rows.isEmpty():
                watermark += 1
                log_table.create(rows.schema, _LAYOUT)
                log_table.append(rows)
                log_table.set_properties(
                    watermarks_to_properties({log_table.name: watermark})
                )
    return {log_table.name: watermark}


def pending_amended_blocks(
    warehouse: Warehouse, current: Watermarks, target: Watermarks
) -> AmendedBlocks | None:
    """Return blocks amended after ``current`` and through ``target``, or ``None`` if up to date."""
    spans = {
        name: Span(current.get(name, 0) + 1, last) for name, last in target.items()
    }
    pending_dfs = [
        warehouse.table(name).read().filter(span.holds("amendment"))
        for name, span in spans.items()
        if span
    ]
    if not pending_dfs:
        return None
    rows = reduce(DataFrame.union, pending_dfs)
    count, dates, blocks, seconds = rows.selectExpr(
        "count(*)",
        f"collect_set({utc_date('block_time')})",
        "array(min(block_number), max(block_number))",
        "array(unix_seconds(min(block_time)), unix_seconds(max(block_time)))",
    ).first()
    return AmendedBlocks(
        rows.select("block_number"), count, dates, Span(*blocks), Span(*seconds)
    )
