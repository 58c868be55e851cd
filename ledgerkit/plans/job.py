"""Job definitions: an output table, its upstreams, and a function that builds each step's rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.text import quoted
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import filter_by_keys
from ledgerkit.operators.stages import StagingArea
from ledgerkit.plans import clock
from ledgerkit.plans.amendments import AmendedBlocks
from ledgerkit.plans.settings import Settings
from ledgerkit.session import cached
from ledgerkit.warehouse.layout import Layout
from ledgerkit.warehouse.progress import BLOCK, GRAINS, Progress, Span
from ledgerkit.warehouse.tables import Warehouse

# Table property listing the key columns on which the job guarantees uniqueness.
UNIQUE_KEY = "uniqueKey"


@dataclass(frozen=True)
class Job:
    """Definition of how one table is built.

    Attributes:
        upstreams: Tables whose committed ranges limit what can be processed.
        build: Returns the rows for one :class:`Step`.
        grain: ``block``, or ``minute``, ``hour`` or ``day`` for a time table.
        overwrite: Fully rebuild the table whenever its input changes, instead of appending.
        row_wise: The job has no joins or aggregations, so the write skips the shuffle if the
            upstream has the same partitioning.
        ordered: Rows are already clustered by block range, so the write always skips the shuffle.
        properties: Additional table properties to set on every commit.
        after: Tables that should be updated before this job but do not limit its range.
        lead_in: Number of lookback periods that a period's values depend on. When a period
            changes, this many subsequent periods are rebuilt too.
        revise: Returns corrected versions of stale stored rows, for values that can depend on
            any earlier history. The first column is the row key.
        key: Upsert key. The table has one row per key, with its block in ``block_column``, and a
            newly built row replaces the stored one. See :func:`first_seen_updates`.
        repeatable: Appending a step again is safe, even though its rows have no block number.
        amended: For externally sourced tables, returns the committed blocks, with their
            ``block_time``, whose input has changed since it was loaded.
        lookups: Growing tables that every step scans in full, so step size must scale with them.
            Upstreams without block numbers and a keyed job's output table need not be listed.
    """

    output: str
    upstreams: tuple[str, ...]
    build: Callable[[Step], DataFrame]
    layout: Layout = Layout()
    grain: str = BLOCK
    overwrite: bool = False
    row_wise: bool = False
    ordered: bool = False
    properties: Mapping[str, str] = field(default_factory=dict)
    after: tuple[str, ...] = ()
    lead_in: int = 0
    revise: Callable[[Step], DataFrame] | None = None
    key: tuple[str, ...] = ()
    block_column: str = "block_number"
    repeatable: bool = False
    amended: Callable[[Step], DataFrame | None] | None = None
    lookups: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"the grain of {self.output} must be one of {GRAINS}")
        if not self.inputs:
            raise ValueError(f"{self.output} needs an upstream other than itself")

    @property
    def inputs(self) -> list[str]:
        """The upstream tables, excluding the job's output table."""
        return [name for name in self.upstreams if name != self.output]

    def as_snapshot(self) -> Job:
        """Return a copy that rebuilds from all available blocks, including incomplete periods."""
        return replace(self, grain=BLOCK, overwrite=True)


@dataclass
class Step:
    """Context for a single write: a span of blocks or periods, and access to the job's inputs.

    With ``repairs`` set, the step rebuilds committed rows for its span or the blocks in ``only``.
    """

    warehouse: Warehouse
    job: Job
    settings: Settings
    span: Span
    iteration: int = 1
    repairs: bool = False
    only: AmendedBlocks | None = None
    resources: ExitStack = field(default_factory=ExitStack)

    def read(
        self, name: str, span: Span | None = None, trust_dates: bool = True
    ) -> DataFrame:
        """Read an upstream's committed rows in the step's span, or another span of the same grain.

        With ``trust_dates=False``, a time job filters on timestamps only and skips date pruning.
        """
        table = self.warehouse.table(name)
        requested_span = self.span if span is None else span
        if self.job.grain != BLOCK:
            periods = Progress(requested_span, self.job.grain)
            return clock.filter_to_range(
                clock.read_committed(table), periods, trust_dates
            )
        committed = table.progress().span
        if self.only and span is None:
            df = clock.filter_to_blocks(table.read(), requested_span & committed)
            return self.among(df.filter(self.only.on_their_dates(df)))
        prune_dates = span is None and requested_span != committed and trust_dates
        return clock.filter_to_blocks(
            table.read(),
            requested_span & committed,
            self.dates if prune_dates else None,
        )

    def with_lead_in(self) -> Span:
        """Return the step's span extended to include its lookback periods."""
        return Span(self.span.first - self.job.lead_in, self.span.last)

    def own(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the step's span, dropping any lookback rows."""
        return clock.filter_to_range(rows, Progress(self.span, self.job.grain))

    def among(self, rows: DataFrame, block_column: str = "block_number") -> DataFrame:
        """Filter rows to the blocks that this step processes."""
        rows = rows.filter(self.span.holds(block_column))
        if self.only:
            return filter_by_keys(
                rows, F.col(block_column), self.only.numbers, self.only.count
            )
        return rows

    def has_repeats(self, name: str) -> bool:
        """Return whether an upstream may have duplicates; a declared unique key saves a shuffle."""
        return UNIQUE_KEY not in self.warehouse.table(name).properties()

    def whole(self, name: str) -> DataFrame:
        """Read all rows of a table that is not ordered by block, such as token metadata."""
        return self.warehouse.table(name).read()

    def existing(self) -> DataFrame | None:
        """Read the job's output table, or return ``None`` before its first write."""
        output = self.warehouse.table(self.job.output)
        return output.read() if output.exists() else None

    def periods(self) -> DataFrame:
        """Return every ``period`` number in the step, for tables that must have no gaps."""
        return self.warehouse.spark.range(self.span.first, self.span.last + 1).toDF(
            "period"
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the step's write finishes."""
        return self.resources.enter_context(cached(df))

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in a staging area until the step's write finishes.

        Unlike a cached DataFrame, it is not recomputed when one of its source tables is opened.
        """
        return self.resources.enter_context(StagingArea(self.warehouse.spark)).write(df)

    @cached_property
    def dates(self) -> tuple[date, date] | None:
        """Date bounds for the step's blocks, if the chain's blocks table exists."""
        return self.dates_of(self.span)

    def dates_of(self, span: Span) -> tuple[date, date] | None:
        blocks_table = self.warehouse.table(self.settings.clock)
        return (
            clock.date_bounds(blocks_table.read(), span)
            if blocks_table.exists()
            else None
        )


def first_seen_updates(
    step: Step, upstream: str, extract_occurrences: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows to upsert into a table that tracks when each key was first seen.

    ``extract_occurrences`` maps upstream rows to the job's key, its block column and any other
    columns that increase with the block number. The result contains keys that are new or occur
    earlier than currently stored, so the final table is independent of load order. Blocks outside
    the step are read only for keys whose first occurrence was removed by a repair.
    """
    keys = list(step.job.key)
    block_column = step.job.block_column
    occurrences_df, existing_df = (
        extract_occurrences(step.read(upstream)),
        step.existing(),
    )
    if step.repairs:
        affected_df = step.among(existing_df, block_column).select(*keys, block_column)
        invalidated_keys_df = step.keep(
            affected_df.join(occurrences_df, [*keys, block_column], "left_anti").select(
                keys
            )
        )
        if not invalidated_keys_df.isEmpty():
            history_df = extract_occurrences(
                clock.read_committed(step.warehouse.table(upstream))
            )
            occurrences_df = occurrences_df.unionByName(
                history_df.join(invalidated_keys_df, keys, "left_semi")
            )
        existing_df = existing_df.join(affected_df, keys, "left_anti")
    value_columns = [name for name in occurrences_df.columns if name not in keys]
    first_seen_df = summarize(
        occurrences_df, keys, *(f"min({name}) AS {name}" for name in value_columns)
    )
    if existing_df is None:
        return first_seen_df
    joined_df = first_seen_df.join(
        existing_df.selectExpr(*keys, f"{block_column} AS stored_block"), keys, "left"
    )
    return joined_df.filter(
        f"stored_block IS NULL OR {block_column} < stored_block"
    ).drop("stored_block")


def with_load_time(rows: DataFrame, position: int = 3) -> DataFrame:
    """Insert the load timestamp column after the first ``position`` columns."""
    columns = list(map(quoted, rows.columns))
    return rows.selectExpr(
        *columns[:position], f"now() AS {clock.LOAD_TIME}", *columns[position:]
    )
