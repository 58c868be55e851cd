"""Test that any sequence of incremental runs, interruptions and retries matches one full run."""

import random
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from ledgerkit.jobs import summaries
from ledgerkit.jobs.transfers import token_totals_job
from ledgerkit.plans import clock
from ledgerkit.plans.backlog import planned_windows
from ledgerkit.plans.chain import load_chain
from ledgerkit.plans.job import Job, Step
from ledgerkit.plans.runner import purge_uncommitted, run_job, write_step
from ledgerkit.plans.settings import Settings, parse_properties
from ledgerkit.plans.windows import pending_spans
from ledgerkit.warehouse.clones import clone_table
from ledgerkit.warehouse.layout import build_daily_layout
from ledgerkit.warehouse.progress import EMPTY, Progress, Span
from tests import builders
from tests.builders import TEST_CHAIN
from tests.support import assert_same_rows, get_physical_plan, to_sorted_rows

SETTINGS = Settings(TEST_CHAIN, window_blocks=10, retry_wait_ms=0)
COPY_JOB = Job(
    "test.copy",
    ("test.blocks",),
    lambda step: step.read("test.blocks"),
    build_daily_layout(),
)

SPANS = st.one_of(
    st.just(EMPTY),
    st.builds(
        lambda first, offset: Span(first, first + offset), *[st.integers(0, 60)] * 2
    ),
)


@pytest.fixture
def offer(spark, warehouse):
    """Return a function that mounts the upstream tables with a given committed block range.

    The tables hold 100 hourly blocks, each with one transfer from a small set of tokens.
    """
    blocks_df = builders.table(
        spark, "evm_blocks", [builders.block(n) for n in range(100)]
    )
    logs = [builders.transfer(n, 0, 1, 2, token=n % 3 * (n // 20)) for n in range(100)]

    def commit_range(first, last):
        warehouse.mount("test.blocks", blocks_df, Span(first, last))
        warehouse.mount(
            "test.logs", builders.table(spark, "evm_logs", logs), Span(first, last)
        )

    return commit_range


def read_block_numbers(table):
    return sorted(row.block_number for row in table.read().collect())


@given(SPANS, SPANS, st.integers(1, 9), st.sampled_from([-1, 1, 3]), st.booleans())
def test_pending_spans_keep_committed_range_contiguous(
    available, committed, window, per_iteration, backward
):
    settings = Settings(
        TEST_CHAIN, backward=backward, windows_per_iteration=per_iteration
    )
    is_contiguous = available.touches(committed)
    for _, span in pending_spans(available, committed, window, settings):
        assert span and span & available == span
        assert span.touches(committed) and not span & committed
        committed |= span
    if available and is_contiguous:
        assert committed.last >= available.last
        assert not backward or committed.first <= available.first


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("limits", [(2, 3, -1, -1), (-1, -1, 15, 70), (3, -1, 40, -1)])
def test_planned_windows_match_pending_spans(spark, backward, limits):
    limit_names = (
        "windows_per_iteration",
        "max_iterations",
        "start_block",
        "end_block",
    )
    settings = Settings(
        TEST_CHAIN, backward=backward, window_blocks=7, **dict(zip(limit_names, limits))
    )
    rng, rows, expected = random.Random(6), [], set()
    for n in range(150):
        available, committed = (
            Span(*sorted(rng.choices(range(100), k=2))) for _ in range(2)
        )
        committed = committed if n % 4 else EMPTY
        for name, span, inputs in (
            (f"up.t{n}", available, None),
            (f"own.t{n}", committed, f"up.t{n}"),
        ):
            metadata = {"from_block": span.first, "to_block": span.last} if span else {}
            metadata |= {"frequent_type": "block", "list_input_tables": inputs}
            rows.append({"table_name": name, **metadata})
        for iteration, span in pending_spans(
            available & settings.bounds, committed, 7, settings
        ):
            expected |= {
                (f"own.t{n}", iteration, b) for b in range(span.first, span.last + 1)
            }
    windows = planned_windows(
        builders.table(spark, "warehouse_tables", rows), settings
    ).collect()
    planned = [
        (window.table_name, window.iteration, block_number)
        for window in windows
        for block_number in range(window.window_from, window.window_to + 1)
    ]
    assert sorted(planned) == sorted(expected)


def test_forward_runs_load_only_new_blocks(warehouse, offer):
    limited_settings = replace(SETTINGS, windows_per_iteration=1, max_iterations=2)
    offer(10, 44)
    assert run_job(warehouse, COPY_JOB, limited_settings).progress().span == Span(
        10, 29
    )
    offer(0, 60)
    table = run_job(warehouse, COPY_JOB, SETTINGS)
    files = table.read().inputFiles()
    assert sorted(run_job(warehouse, COPY_JOB, SETTINGS).read().inputFiles()) == sorted(
        files
    )
    assert read_block_numbers(table) == list(range(10, 61))
    assert table.properties()["listInputTables"] == "test.blocks"


def test_backward_runs_load_new_blocks_then_backfill(warehouse, offer):
    limited_settings = replace(
        SETTINGS, backward=True, windows_per_iteration=2, max_iterations=1
    )
    offer(0, 70)
    assert run_job(warehouse, COPY_JOB, limited_settings).progress().span == Span(
        51, 70
    )
    offer(0, 74)
    assert run_job(warehouse, COPY_JOB, limited_settings).progress().span == Span(
        41, 74
    )
    backfilled_table = run_job(
        warehouse, COPY_JOB, replace(limited_settings, max_iterations=-1)
    )
    assert read_block_numbers(backfilled_table) == list(range(75))


def test_upstream_gap_stops_incremental_load(warehouse, offer, caplog):
    offer(0, 9)
    run_job(warehouse, COPY_JOB, SETTINGS)
    offer(11, 20)
    assert read_block_numbers(run_job(warehouse, COPY_JOB, SETTINGS)) == list(range(10))
    assert "its upstreams offer" in caplog.text


@pytest.mark.parametrize("committed_first", [True, False])
def test_uncommitted_rows_are_purged_before_next_write(
    warehouse, offer, committed_first
):
    offer(0, 60)
    if committed_first:
        run_job(warehouse, COPY_JOB, replace(SETTINGS, end_block=30))
    write_step(Step(warehouse, COPY_JOB, SETTINGS, Span(31, 55)))
    table = warehouse.stored(COPY_JOB.output)
    assert max(read_block_numbers(table)) == 55
    assert clock.read_committed(table).count() == (31 if committed_first else 0)
    assert read_block_numbers(run_job(warehouse, COPY_JOB, SETTINGS)) == list(range(61))


def test_rewinding_committed_range_reloads_later_blocks(warehouse, offer):
    offer(0, 40)
    run_job(warehouse, COPY_JOB, SETTINGS).set_properties({"toBlock": "20"})
    assert read_block_numbers(run_job(warehouse, COPY_JOB, SETTINGS)) == list(range(41))


def test_failed_iterations_are_retried_and_never_committed(
    spark, warehouse, offer, tmp_path
):
    # Simulate a storage outage with an unreadable file.
    (tmp_path / "lost.parquet").write_text("not here")
    attempts = []

    def flaky_build(step):
        attempts.extend([step.span] if step.span else [])
        df = COPY_JOB.build(step)
        return (
            spark.read.schema(df.schema).parquet(str(tmp_path))
            if len(attempts) % 3
            else df
        )

    offer(0, 9)
    job = replace(COPY_JOB, build=flaky_build)
    assert read_block_numbers(run_job(warehouse, job, SETTINGS)) == list(range(10))
    offer(0, 19)
    with pytest.raises(Exception, match="lost"):
        run_job(warehouse, job, replace(SETTINGS, max_retries=1))
    assert len(attempts) == 5 and warehouse.table(job.output).progress().span == Span(
        0, 9
    )


@pytest.mark.parametrize(
    "fault", ["nope", "1 DIV (number_tx - 1) > 0", "raise_error('x') IS NULL"]
)
def test_query_and_data_errors_are_not_retried(warehouse, offer, caplog, fault):
    offer(0, 9)
    failing_job = replace(
        COPY_JOB, build=lambda step: COPY_JOB.build(step).filter(fault)
    )
    with pytest.raises(PySparkException):
        run_job(warehouse, failing_job, SETTINGS)
    assert "retried" not in caplog.text


@pytest.mark.parametrize(
    ("dropped", "complaint"), [("number_tx", "has columns"), ("", "no job")]
)
def test_job_does_not_delete_externally_written_rows(
    warehouse, offer, dropped, complaint
):
    offer(0, 9)
    df = warehouse.table("test.blocks").read().drop(dropped)
    table = warehouse.stored(COPY_JOB.output).overwrite(df, build_daily_layout())
    with pytest.raises(ValueError, match=complaint):
        run_job(warehouse, COPY_JOB, SETTINGS)
    assert read_block_numbers(table) == list(range(100))


def test_cloned_table_resumes_from_its_own_progress(warehouse, offer):
    offer(0, 9)
    clone = clone_table(warehouse, run_job(warehouse, COPY_JOB, SETTINGS).name)
    offer(0, 19)
    run_job(warehouse, COPY_JOB, SETTINGS)
    run_job(warehouse, replace(COPY_JOB, output=clone.name), SETTINGS)
    assert read_block_numbers(clone) == list(range(20))


def test_repair_recomputes_only_requested_blocks(warehouse, offer):
    offer(0, 60)
    run_job(warehouse, COPY_JOB, replace(SETTINGS, end_block=50))
    fixed_job = replace(
        COPY_JOB, build=lambda step: COPY_JOB.build(step).replace(1, 7, "number_tx")
    )
    table = run_job(warehouse, fixed_job, replace(SETTINGS, repair=Span(45, 99)))
    assert to_sorted_rows(table.read().select("block_number", "number_tx")) == [
        (n, 7 if n >= 45 else 1) for n in range(51)
    ]
    assert table.progress().span == Span(0, 50)


def test_amended_blocks_propagate_to_time_keyed_and_snapshot_tables(spark, warehouse):
    amended_blocks = [builders.block(n) for n in (20, 70)]
    source_job = Job(
        TEST_CHAIN.logs,
        ("node.logs",),
        lambda step: step.read("node.logs"),
        build_daily_layout(),
        amended=lambda _: builders.table(spark, "evm_blocks", amended_blocks),
    )
    factories = summaries.debuts_job, summaries.active_contracts_job, token_totals_job
    blocks_df = builders.table(
        spark, "evm_blocks", list(map(builders.block, range(100)))
    )
    warehouse.mount(TEST_CHAIN.blocks, blocks_df, Span(0, 99))
    # The second load removes token 1's first transfer and adds an earlier one for token 3.
    for token_by_block in ({20: 1, 50: 1, 70: 2, 90: 3}, {20: 3, 50: 1, 90: 3}):
        logs = [
            builders.transfer(n, 0, 1, 2, token=token)
            for n, token in token_by_block.items()
        ]
        warehouse.mount(
            "node.logs", builders.table(spark, "evm_logs", logs), Span(0, 99)
        )
        _, *tables = load_chain(
            warehouse,
            SETTINGS,
            [source_job, *(factory(TEST_CHAIN) for factory in factories)],
        )
    first_seen, daily_activity, totals = (
        to_sorted_rows(table.read()) for table in tables
    )
    assert [row[1] for row in first_seen] == [50, 20]
    assert [row[1:] for row in daily_activity] == [
        (1, 1, 1),
        (0, 0, 0),
        (1, 1, 1),
        (1, 1, 0),
    ]
    assert [row[1] for row in totals] == [1, 2]


@pytest.mark.parametrize(
    ("lead_in", "rebuilt"), [(2, [Span(5, 25), Span(72, 82)]), (48, [Span(5, 98)])]
)
def test_dates_between_amended_blocks_are_not_rebuilt(
    spark, warehouse, lead_in, rebuilt
):
    blocks_df = builders.table(
        spark, "evm_blocks", list(map(builders.block, range(100)))
    )
    late_filter = "block_number IN (5, 80)"
    repaired_spans = []

    def build_hourly(step):
        repaired_spans.extend([step.span] * step.repairs)
        return step.read(COPY_JOB.output)

    source_job = replace(COPY_JOB, amended=lambda _: blocks_df.filter(late_filter))
    hourly_job = Job(
        "test.hours",
        (COPY_JOB.output,),
        build_hourly,
        build_daily_layout(),
        grain="hour",
        lead_in=lead_in,
    )
    for available_df in (blocks_df.filter(f"NOT {late_filter}"), blocks_df):
        warehouse.mount(TEST_CHAIN.blocks, available_df, Span(0, 99))
        _, table = load_chain(warehouse, SETTINGS, [source_job, hourly_job])
    first_hour = table.progress().span.first
    assert [
        Span(span.first - first_hour, span.last - first_hour) for span in repaired_spans
    ] == rebuilt
    assert read_block_numbers(table) == list(range(99))


def test_retention_is_applied_after_run(warehouse, offer):
    offer(0, 99)
    table = run_job(warehouse, COPY_JOB, replace(SETTINGS, retained_dates=2))
    assert read_block_numbers(table) == list(range(72, 100))


def test_expired_dates_are_not_reloaded_or_treated_as_empty(warehouse, offer):
    offer(0, 99)
    run_job(warehouse, COPY_JOB, replace(SETTINGS, retained_dates=3))
    table = run_job(warehouse, COPY_JOB, replace(SETTINGS, backward=True))
    assert table.progress().span == Span(48, 99) and read_block_numbers(table) == list(
        range(48, 100)
    )
    daily_job = Job(
        "test.days", (COPY_JOB.output,), lambda step: step.periods(), grain="day"
    )
    assert run_job(warehouse, daily_job, SETTINGS).read().count() == 2


def test_load_chain_defers_retention_until_downstream_jobs_have_run(warehouse, offer):
    archive_job = Job(
        "test.archive", (COPY_JOB.output,), lambda step: step.read(COPY_JOB.output)
    )
    retention_settings = replace(SETTINGS, retained_dates=1)
    for last_block in (9, 99):
        offer(0, last_block)
        copy, archive = load_chain(
            warehouse, retention_settings, [COPY_JOB, archive_job]
        )
    assert (read_block_numbers(copy), read_block_numbers(archive)) == (
        list(range(96, 100)),
        list(range(100)),
    )


def test_large_backlog_is_split_into_multiple_iterations_by_default():
    spans = [
        span
        for _, span in pending_spans(Span(0, 999_999), EMPTY, 300, Settings(TEST_CHAIN))
    ]
    assert len(spans) > 10 and sum(span.size for span in spans) == 1_000_000


def test_readme_example_job_runs_incrementally(spark, warehouse, monkeypatch):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n([^`]*run_job[^`]*)```", readme)
    monkeypatch.setattr("ledgerkit.warehouse.tables.Warehouse", lambda *_: warehouse)
    contract_creations = [builders.transaction(n, to_address=None) for n in range(6)]
    for last_block in (2, 5):
        transactions_df = builders.table(spark, "evm_transactions", contract_creations)
        warehouse.mount("alpha.transactions", transactions_df, Span(0, last_block))
        exec(example, {})
    assert read_block_numbers(warehouse.table("alpha.creations")) == list(range(6))


def test_step_prunes_date_partitions_of_stored_upstream(warehouse, offer):
    offer(0, 99)
    run_job(warehouse, COPY_JOB, SETTINGS)
    df = Step(warehouse, COPY_JOB, SETTINGS, Span(30, 50)).read(COPY_JOB.output)
    assert "InMemoryFileIndex(2 paths)" in get_physical_plan(df)
    assert df.count() == 21


def test_date_bounds_widen_when_blocks_are_missing(spark):
    blocks_df = builders.table(
        spark, "evm_blocks", [builders.block(n) for n in (5, 50, 99)]
    )
    assert clock.date_bounds(blocks_df, Span(30, 50)) == (
        date(2025, 1, 1),
        date(2025, 1, 3),
    )
    assert clock.date_bounds(blocks_df, Span(4, 100)) == (date(1970, 1, 1), date.max)


def test_daily_job_waits_for_all_upstreams_to_pass_end_of_day(warehouse, offer):
    job = summaries.active_contracts_job(TEST_CHAIN)
    midnight = int(builders.GENESIS.timestamp())
    offer(1, 47)
    assert run_job(warehouse, job, SETTINGS).read().isEmpty()
    offer(1, 48)
    table = run_job(warehouse, job, SETTINGS)
    assert [row.block_date for row in table.read().collect()] == [date(2025, 1, 2)]
    epoch_bounds = [
        int(table.properties()[f"{prefix}EpochSecond"]) for prefix in ("from", "to")
    ]
    assert epoch_bounds == [midnight + 86_400, midnight + 2 * 86_400]


@pytest.mark.parametrize(
    "make_job", [summaries.active_contracts_job, summaries.minute_activity_job]
)
def test_incremental_time_keyed_tables_match_full_load(warehouse, offer, make_job):
    job = make_job(TEST_CHAIN)
    for last_block in (30, 55, 99):
        offer(0, last_block)
        incremental_table = run_job(warehouse, job, SETTINGS)
    run_job(warehouse, job, replace(SETTINGS, repair=Span(40, 50)))
    full_load_table = run_job(warehouse, replace(job, output="test.at_once"), SETTINGS)
    assert_same_rows(incremental_table.read(), full_load_table.read())


def test_only_leading_time_column_determines_row_period(warehouse, offer):
    def build(step):
        return step.read(TEST_CHAIN.blocks).selectExpr(
            "block_date", "TIMESTAMP '2001' AS founded"
        )

    offer(0, 99)
    job = Job("test.days", (TEST_CHAIN.blocks,), build, grain="day")
    table = run_job(warehouse, job, SETTINGS)
    assert not purge_uncommitted(table) and table.read().count() == 96


def test_daily_table_can_depend_on_minute_table(warehouse, offer):
    offer(0, 60)
    upstream_name = run_job(
        warehouse, summaries.minute_activity_job(TEST_CHAIN), SETTINGS
    ).name
    daily_job = Job(
        "test.daily",
        (upstream_name,),
        lambda step: step.read(upstream_name),
        grain="day",
    )
    assert run_job(warehouse, daily_job, SETTINGS).read().count() == 2 * 1_440
    with pytest.raises(ValueError, match="time table as upstream"):
        run_job(warehouse, replace(daily_job, grain="block"), SETTINGS)


def test_settings_are_parsed_from_properties():
    text = """
        # run_mode=forward
        chain_name = test
        run_mode=backward
        max_time_run=2
        max_time_run=3
        repair_mode=true
        start_repair_number=5
        end_repair_number=9
        label=a=b"""
    settings = Settings.from_properties(parse_properties(text))
    assert (settings.chain, settings.backward, settings.max_iterations) == (
        TEST_CHAIN,
        True,
        3,
    )
    assert (settings.repair, settings.variables["label"]) == (Span(5, 9), "a=b")
    with pytest.raises(ValueError, match="run_mode"):
        Settings.from_properties({"chain_name": "test", "run_mode": "sideways"})


@pytest.mark.parametrize(
    "progress", [Progress(), Progress(Span(0, 0)), Progress(Span(3, 4), "hour")]
)
def test_progress_round_trips_through_properties(progress):
    assert Progress.from_properties(progress.to_properties()) == progress
