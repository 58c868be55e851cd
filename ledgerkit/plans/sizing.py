"""Size a block table's write batches by input volume.

Every write has a fixed overhead and rescans the job's lookup tables. Batching by block number
alone would incur that cost even for sparse ranges, and since lookup tables grow with the chain,
the total cost would be quadratic in the chain's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import cache, partial, reduce

from pyspark.sql import DataFrame

from ledgerkit.operators.grouping import summarize
from ledgerkit.plans.job import Step
from ledgerkit.plans.settings import NO_LIMIT
from ledgerkit.plans.windows import pending_spans
from ledgerkit.warehouse.progress import BLOCK, Span

# Minimum ratio of new input rows to reread rows in a write.
_INPUT_PER_REREAD = 4


def sized_spans(base_step: Step, committed: Span) -> Iterator[tuple[int, Span]]:
    """Like :func:`pending_spans`, but merge iterations with too little input into one write.

    Write each span before requesting the next, whose size may depend on the job's output table.
    If the run has an iteration limit, iterations are not merged, since they define how far it gets.
    """
    settings = base_step.settings
    window_size = base_step.settings.window(base_step.job.grain)
    if base_step.job.grain != BLOCK or settings.max_iterations >= 0:
        return pending_spans(base_step.span, committed, window_size, settings)
    unbatched_settings = replace(settings, windows_per_iteration=NO_LIMIT)
    high_watermark = committed.last if committed else base_step.span.last
    spans = (
        span
        for _, pending_span in pending_spans(
            base_step.span, committed, window_size, unbatched_settings
        )
        for span in _split_into_writes(
            replace(base_step, span=pending_span),
            settings.backward and pending_span.last <= high_watermark,
        )
    )
    return enumerate(spans, start=1)


def _split_into_writes(step: Step, descending: bool) -> Iterator[Span]:
    """Yield a batch once it has an iteration's worth of blocks and enough rows to offset rereads."""
    span, settings = step.span, step.settings
    iteration_size = settings.window_blocks * settings.windows_per_iteration
    if not (0 < iteration_size < span.size and (inputs := _block_inputs(step))):
        yield span
        return

    def slice_span(start: int, end: int) -> Span:
        if descending:
            return Span(span.last - end + 1, span.last - start)
        return Span(span.first + start, span.first + end - 1)

    offset_expr = f"abs(block_number - {span.last if descending else span.first})"
    iteration_counts_df = summarize(
        reduce(DataFrame.union, inputs.values()).filter(span.holds()),
        [f"bigint({offset_expr}) DIV {iteration_size} * {iteration_size} AS distance"],
        "count(DISTINCT block_number)",
        "count(*)",
    )
    get_reread_count = cache(
        partial(_count_reread_rows, step, set(step.job.inputs) - set(inputs))
    )
    start = block_count = row_count = 0
    for offset, next_block_count, next_row_count in sorted(
        iteration_counts_df.collect()
    ):
        if (
            block_count + next_block_count > iteration_size
            and row_count >= _INPUT_PER_REREAD * get_reread_count()
        ):
            yield slice_span(start, offset)
            start, block_count, row_count = offset, 0, 0
            get_reread_count.cache_clear()
        block_count = block_count + next_block_count
        row_count = row_count + next_row_count
    yield slice_span(start, span.size)


def _block_inputs(step: Step) -> dict[str, DataFrame]:
    """Select the ``block_number`` column from each upstream that has one."""
    inputs = {
        name: step.warehouse.table(name).underlying_rows() for name in step.job.inputs
    }
    return {
        name: df.select("block_number")
        for name, df in inputs.items()
        if "block_number" in df.columns
    }


def _count_reread_rows(step: Step, whole_inputs: set[str]) -> int:
    """Count the rows that the job scans on every write, regardless of batch size."""
    job = step.job
    keyed_output = [job.output] if job.key else []
    tables = map(step.warehouse.table, {*whole_inputs, *job.lookups, *keyed_output})
    return sum(table.underlying_rows().count() for table in tables if table.exists())
