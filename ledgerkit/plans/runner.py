"""Incremental runs: each job writes one table and extends its committed range.

A run first repairs committed rows whose input has changed since they were built. It then takes the
range committed by all upstreams, splits the unprocessed part into iterations, and advances the
table's progress only after each write succeeds. Uncommitted rows from an interrupted run are
deleted before the next write, so reruns produce no gaps or duplicates.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce
from itertools import chain, islice
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.errors.exceptions.captured import CapturedException

from ledgerkit.functions.utc import PERIOD_SECONDS
from ledgerkit.names import NODE
from ledgerkit.operators.joins import MAX_BROADCAST_KEYS
from ledgerkit.plans import amendments, clock
from ledgerkit.plans.clock import LOAD_TIME
from ledgerkit.plans.job import Job, Step
from ledgerkit.plans.settings import Settings
from ledgerkit.plans.sizing import sized_spans
from ledgerkit.warehouse import maintenance
from ledgerkit.warehouse.progress import (
    BLOCK,
    EMPTY,
    RETAINED_FROM_PROPERTY,
    Progress,
    Span,
)
from ledgerkit.warehouse.tables import StoredTable, Warehouse

log = logging.getLogger(__name__)

# The range known to contain all of the table's rows; unset while a write is in progress.
_SETTLED_RANGE = "settledRange"
# Start time of the in-progress write, in epoch microseconds.
_WRITE_STARTED = "writeStarted"
# Start of each upstream's range as of the table's last sync.
_HISTORY_FROM = "historyFrom"
# SQLSTATE classes of deterministic errors, which would recur for the same query and data.
_NON_RETRYABLE_SQLSTATES = ("0A", "21", "22", "23", "42", "P0")
# Number of small files a keyed table (which has no date partitions) may have before compaction.
_SPARE_FILES = 200


def run_job(warehouse: Warehouse, job: Job, settings: Settings) -> StoredTable:
    """Update a job's table as far as its upstreams and the settings allow, and return the table."""
    table = warehouse.stored(job.output)
    upstream_span = available_span(warehouse, job, settings)
    committed = table.progress().span
    available = upstream_span & settings.bounds if job.grain == BLOCK else upstream_span
    repair_step = Step(
        warehouse, job, settings, committed & upstream_span, repairs=True
    )
    applied_watermarks = amendments.applied(table)
    target_watermarks = _target_watermarks(repair_step)
    inputs = {
        **amendments.watermarks_to_properties(target_watermarks),
        _HISTORY_FROM: _history_starts(warehouse, job),
    }

    if job.overwrite:
        is_stale = (
            settings.repair is not None
            or available != committed
            or target_watermarks != applied_watermarks
        )
        if not table.exists() or (available and is_stale):
            _run_with_retries(
                partial(_rebuild, inputs), Step(warehouse, job, settings, available)
            )
    elif settings.repair is not None:
        _repair_from(repair_step, _get_repair_span(warehouse, job, settings))
    else:
        if committed and any(
            table.properties().get(key, "") != inputs[key] for key in inputs
        ):
            _apply_upstream_changes(
                repair_step,
                amendments.pending_amended_blocks(
                    warehouse, applied_watermarks, target_watermarks
                ),
                inputs[_HISTORY_FROM],
            )
            table.set_properties(inputs)
        _load_incremental(Step(warehouse, job, settings, available), inputs)

    if table.exists():
        maintenance.retain_latest_dates(table, settings.retained_dates)
        if job.layout.max_files:
            maintenance.compact(table, job.layout.max_files)
        elif job.key:
            maintenance.compact_partitions(table, _SPARE_FILES)
    return table


def available_span(warehouse: Warehouse, job: Job, settings: Settings) -> Span:
    """Return the blocks committed by all upstreams, or the periods that they all fully cover.

    Ranges that retention has removed from the job's table are excluded, so they are not reloaded.
    """
    upstreams = [warehouse.table(name).progress() for name in job.inputs]
    block_spans = [upstream.span for upstream in upstreams if upstream.grain == BLOCK]
    if job.grain == BLOCK:
        if len(block_spans) < len(upstreams):
            raise ValueError(
                f"the block table {job.output} cannot have a time table as upstream"
            )
        span = reduce(and_, block_spans)
    elif all(upstream.span for upstream in upstreams):
        time_bounds = [
            upstream.span.seconds(upstream.grain)
            for upstream in upstreams
            if upstream.grain != BLOCK
        ]
        if block_spans:
            time_bounds += clock.epoch_bounds(
                warehouse.table(settings.clock).read(), block_spans
            )
        span = reduce(
            and_, (Span.of_whole_periods(job.grain, *bounds) for bounds in time_bounds)
        )
    else:
        return EMPTY
    retained_from = (
        warehouse.table(job.output).properties().get(RETAINED_FROM_PROPERTY, span.first)
    )
    return span & Span(int(retained_from), span.last)


def write_step(step: Step) -> None:
    """Write one step's rows without committing them.

    An upsert that replaces existing rows cannot be rolled back, so in that case the step is
    committed in the same swap as its data.
    """
    job = step.job
    table = step.warehouse.stored(step.job.output)
    if table.exists() and table.properties().get(_SETTLED_RANGE) != str(
        table.progress().span
    ):
        _validate_and_purge(step, table)
    started_at = str(time.time_ns() // 1_000)
    with step.resources:
        df = (
            step.stage(job.build(step))
            if job.key and table.exists()
            else job.build(step)
        )
        if (
            job.key
            and table.exists()
            and not table.read().join(df, list(job.key)).isEmpty()
        ):
            properties = _commit_properties(job, table.progress().span | step.span)
            maintenance.replace_rows_by_key(
                table, df.select(*job.key), df, properties=properties
            )
            return
        table.create(df.schema, job.layout)
        table.set_properties(
            {_SETTLED_RANGE: "", _WRITE_STARTED: started_at, "frequentType": job.grain}
        )
        if step.span:
            table.append(df, shuffle=not (job.ordered or _inherits_partitions(step)))


def purge_uncommitted(table: StoredTable) -> bool:
    """Delete rows outside a table's committed range and return whether any were deleted.

    If the table has no range column, delete the rows loaded since its uncommitted write started.
    """
    df = table.read()
    started_at = table.properties().get(_WRITE_STARTED)
    if is_committed := clock.range_predicate(df, table.progress()):
        return bool(maintenance.delete_rows(table, f"NOT {is_committed}"))
    if started_at and LOAD_TIME in df.columns:
        loaded_since_start = (
            f"{LOAD_TIME} BETWEEN timestamp_micros({started_at}) AND now()"
        )
        return bool(maintenance.delete_rows(table, loaded_since_start))
    if started_at:
        log.warning(
            "%s may hold rows of a stopped run; its job must tolerate them", table.name
        )
    return False


def _validate_and_purge(step: Step, table: StoredTable) -> None:
    """Purge uncommitted rows after verifying that the table belongs to this job."""
    with step.resources:
        table.create(step.job.build(replace(step, span=EMPTY)).schema, step.job.layout)
    df = table.read()
    if "frequentType" in table.properties() or table.progress().span:
        purge_uncommitted(table)
    elif (
        clock.range_predicate(df, Progress(EMPTY, step.job.grain)) and not df.isEmpty()
    ):
        raise ValueError(
            f"{table.name} has rows that no job wrote; set its range first"
        )


def _inherits_partitions(step: Step) -> bool:
    upstream = step.warehouse.table(step.job.upstreams[0])
    return (
        step.job.row_wise
        and isinstance(upstream, StoredTable)
        and upstream.layout().partition_by == step.job.layout.partition_by
    )


def _commit_properties(job: Job, span: Span) -> dict[str, str]:
    upstreams = (
        NODE if name.startswith(f"{NODE}.") else name for name in job.upstreams
    )
    return {
        **job.properties,
        **Progress(span, job.grain).to_properties(),
        "listInputTables": ",".join(dict.fromkeys(upstreams)),
        _SETTLED_RANGE: str(span),
        _WRITE_STARTED: "",
    }


def _target_watermarks(repair_step: Step) -> dict[str, int]:
    """Return the watermarks of amendments applied upstream or detected by the job itself."""
    warehouse = repair_step.warehouse
    job = repair_step.job
    watermarks = amendments.upstream_watermarks(
        [warehouse.table(name) for name in job.inputs]
    )
    if job.amended:
        with repair_step.resources:
            amended_df = job.amended(repair_step) if repair_step.span else None
            watermarks |= amendments.record(warehouse, job.output, amended_df)
    return watermarks


def _history_starts(warehouse: Warehouse, job: Job) -> str:
    if not (job.lead_in or job.revise):
        return ""
    spans = {name: warehouse.table(name).progress().span for name in job.inputs}
    return json.dumps({name: span.first for name, span in spans.items() if span})


def _apply_upstream_changes(
    repair_step: Step,
    amended: amendments.AmendedBlocks | None,
    history_starts_json: str,
) -> None:
    """Repair committed rows affected by amended blocks or by an upstream backfill."""
    job = repair_step.job
    table = repair_step.warehouse.table(repair_step.job.output)
    if amended:
        amendment_step = (
            replace(repair_step, only=amended) if job.grain == BLOCK else repair_step
        )
        _repair_from(amendment_step, *amended.extents(job.grain))
    previous_starts = json.loads(table.properties().get(_HISTORY_FROM, "{}"))
    if any(
        start < previous_starts.get(name, start)
        for name, start in json.loads(history_starts_json or "{}").items()
    ):
        _repair_from(repair_step, Span(repair_step.span.first, repair_step.span.first))


def _repair_from(repair_step: Step, *changed_spans: Span) -> None:
    """Rebuild the rows affected by input changes in the given spans, which must be ascending.

    Overlapping or adjacent affected spans are merged into one step; gaps between them are skipped.
    """
    affected_spans: list[Span] = []
    for changed in filter(None, changed_spans):
        affected = Span(changed.first, changed.last + repair_step.job.lead_in)
        if affected_spans and affected_spans[-1].touches(affected):
            affected |= affected_spans.pop()
        affected_spans.append(affected)
    for span in filter(
        None, (repair_step.span & affected for affected in affected_spans)
    ):
        _run_with_retries(_repair, replace(repair_step, span=span))
    if affected_spans and repair_step.job.revise and repair_step.span:
        _run_with_retries(_apply_revisions, repair_step)


def _load_incremental(base_step: Step, inputs: Mapping[str, str]) -> None:
    job = base_step.job
    available = base_step.span
    table = base_step.warehouse.stored(base_step.job.output)
    committed = table.progress().span
    if not (available and available.touches(committed)):
        log.warning(
            "%s has %s, but its upstreams offer %s", job.output, committed, available
        )
    spans = sized_spans(base_step, committed)
    first_batch = list(islice(spans, 1))
    if not first_batch and not table.exists():
        # Run an empty step to create the table, so that its schema is available to readers.
        first_batch = [(1, EMPTY)]
    for iteration, span in chain(first_batch, spans):
        _run_with_retries(
            write_step, replace(base_step, span=span, iteration=iteration)
        )
        committed |= span
        table.set_properties({**_commit_properties(job, committed), **inputs})
        log.info("%s committed %s in iteration %d", job.output, span, iteration)


def _rebuild(inputs: Mapping[str, str], step: Step) -> None:
    with step.resources:
        table = step.warehouse.stored(step.job.output)
        job = step.job
        properties = {**_commit_properties(job, step.span), **inputs}
        table.overwrite(job.build(step), job.layout, properties)


def _repair(step: Step) -> None:
    """Replace the step's stored rows with recomputed ones."""
    job = step.job
    table = step.warehouse.stored(step.job.output)
    with step.resources:
        rebuilt_df = job.build(step)
        in_span = clock.range_predicate(rebuilt_df, Progress(step.span, job.grain))
        if job.key:
            changed_df = step.among(table.read(), job.block_column).unionByName(
                rebuilt_df
            )
            maintenance.replace_rows_by_key(
                table, changed_df.select(*job.key), rebuilt_df
            )
        elif in_span and step.only:
            blocks_df = step.only.numbers.filter(in_span)
            date_predicate = step.only.on_their_dates(rebuilt_df)
            can_broadcast = step.only.count <= MAX_BROADCAST_KEYS
            maintenance.replace_rows_by_key(
                table,
                blocks_df,
                step.among(rebuilt_df),
                date_predicate,
                few_keys=can_broadcast,
            )
        elif in_span:
            maintenance.replace_rows(table, in_span, rebuilt_df)
        elif job.repeatable:
            table.append(rebuilt_df)
        else:
            log.warning(
                "%s names no blocks, so %s cannot be repaired", table.name, step.span
            )


def _apply_revisions(step: Step) -> None:
    with step.resources:
        revised_df = step.job.revise(step)
        maintenance.replace_rows_by_key(
            step.warehouse.stored(step.job.output),
            revised_df.select(revised_df[0]),
            revised_df,
        )


def _get_repair_span(warehouse: Warehouse, job: Job, settings: Settings) -> Span:
    """Return the blocks to repair or, for a time table, the periods that contain them."""
    if job.grain == BLOCK:
        return settings.repair
    blocks_df = warehouse.table(settings.clock).read()
    [(start, end)] = clock.epoch_bounds(blocks_df, [settings.repair])
    period_seconds = PERIOD_SECONDS[job.grain]
    return (
        EMPTY if start is None else Span(start // period_seconds, end // period_seconds)
    )


def _run_with_retries(action: Callable[[Step], None], step: Step) -> None:
    """Run a step, retrying on failure unless the error is caused by the query or its data."""
    for retries_left in range(step.settings.max_retries, -1, -1):
        try:
            return action(step)
        except (Py4JJavaError, CapturedException, OSError) as error:
            sql_state = (
                isinstance(error, CapturedException) and error.getSqlState()
            ) or ""
            is_non_retryable = isinstance(
                error, AnalysisException
            ) or sql_state.startswith(_NON_RETRYABLE_SQLSTATES)
            if is_non_retryable or not retries_left:
                raise
            log.warning(
                "%s failed on %s and is retried: %s", step.job.output, step.span, error
            )
            time.sleep(step.settings.retry_wait_ms / 1_000)
