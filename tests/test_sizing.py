"""Test that the number of writes scales with input volume rather than block range size.

All blocks, calls and responses in this module are synthetic.
"""

from dataclasses import replace

import pytest

from ledgerkit.jobs import dex, summaries, tokens
from ledgerkit.names import ABI_FILES, VIEW_CALLS
from ledgerkit.plans.job import Job
from ledgerkit.plans.runner import run_job
from ledgerkit.plans.settings import Settings
from ledgerkit.warehouse.layout import Layout, build_daily_layout
from ledgerkit.warehouse.progress import Span
from tests import builders
from tests.builders import TEST_CHAIN, address, word
from tests.support import get_physical_plan, to_sorted_rows

TEN_BLOCK_SETTINGS = Settings(TEST_CHAIN, window_blocks=5, windows_per_iteration=2)
COPY_JOB = Job("test.copy", ("test.numbers",), lambda step: step.read("test.numbers"))


def with_write_tracking(job, writes):
    def build(step):
        writes.extend([step.span] if step.span else [])
        return job.build(step)

    return replace(job, build=build)


def run_and_capture_writes(warehouse, job, settings=TEN_BLOCK_SETTINGS):
    """Run the job and return the span of each write and the output table's sorted rows."""
    writes = []
    table = run_job(warehouse, with_write_tracking(job, writes), settings)
    return writes, to_sorted_rows(table.read())


@pytest.mark.parametrize(
    ("backward", "expected"),
    [
        (False, [Span(0, 499), Span(500, 509), Span(510, 999)]),
        (True, [Span(510, 999), Span(330, 509), Span(0, 329)]),
    ],
)
def test_only_sparse_iterations_are_batched_into_one_write(
    spark, warehouse, backward, expected
):
    block_numbers = (3, 150, 320, *range(500, 515), 980)
    df = (
        spark.range(1_000)
        .toDF("block_number")
        .filter(f"block_number IN {block_numbers}")
    )
    warehouse.mount("test.numbers", df.union(df), Span(0, 999))
    writes, rows = run_and_capture_writes(
        warehouse, COPY_JOB, replace(TEN_BLOCK_SETTINGS, backward=backward)
    )
    assert writes == expected and rows == [(n,) for n in sorted(block_numbers * 2)]
    assert warehouse.table(COPY_JOB.output).progress().span == Span(0, 999)


def test_sender_first_seen_writes_once_per_direction_for_sparse_blocks(
    spark, warehouse
):
    sender_by_block = {10: 1, 90: 2, 130: 1, 170: 3, 210: 3, 290: 4}
    transactions = [
        builders.transaction(n, from_address=address(sender))
        for n, sender in sender_by_block.items()
    ]
    job = summaries.sender_first_seen_job(TEST_CHAIN)
    settings = replace(TEN_BLOCK_SETTINGS, backward=True)
    for committed in (Span(100, 199), Span(0, 299)):
        transactions_df = builders.table(spark, "evm_transactions", transactions)
        warehouse.mount(TEST_CHAIN.transactions, transactions_df, committed)
        writes, first_seen = run_and_capture_writes(warehouse, job, settings)
    assert writes == [Span(200, 299), Span(0, 99)]
    assert [row[1] for row in first_seen] == [10, 90, 170, 290]


@pytest.fixture
def exchange(spark, export, warehouse):
    """Mount DEX data: 30 blocks that each swap token 1 for token 2, plus many unrelated calls."""
    swap_event = dex.exchange_abis(export["abi_files"]).event("dex_pool_evt_swap")
    topics = [swap_event.hash, *["0x" + word(7)] * 2]
    data = "0x" + word(500) + word(-30) + word(0) * 2
    coin_calls = [
        builders.call(9, f"coins {n}", "0x" + word(n + 1), "dex_pool") for n in (0, 1)
    ]
    token = {
        "contract_address": address(1),
        "name": "One",
        "symbol": "ONE",
        "decimals": 2,
    }
    for name, schema, rows in (
        (
            TEST_CHAIN.logs,
            "evm_logs",
            [builders.make_log(n, 0, topics, data) for n in range(30)],
        ),
        (
            TEST_CHAIN.transactions,
            "evm_transactions",
            list(map(builders.transaction, range(30))),
        ),
        (
            TEST_CHAIN.tokens,
            "token_registry",
            [{**token, "updated_time": builders.GENESIS}],
        ),
        (
            VIEW_CALLS,
            "contract_calls",
            coin_calls + [builders.call(n, "name", "0x") for n in range(50)],
        ),
    ):
        warehouse.mount(name, builders.table(spark, schema, rows), Span(0, 29))
    return export.mount(warehouse, ABI_FILES)


def test_trades_do_not_broadcast_unbounded_tables(exchange):
    table_names = (
        TEST_CHAIN.logs,
        TEST_CHAIN.transactions,
        VIEW_CALLS,
        TEST_CHAIN.tokens,
        ABI_FILES,
    )
    *input_dfs, abi_files_df = (exchange.table(name).read() for name in table_names)
    assert "Broadcast" not in get_physical_plan(
        dex.trades(*input_dfs, dex.exchange_abis(abi_files_df))
    )


def test_trades_job_batches_swaps_to_avoid_rescanning_calls(exchange):
    writes, trades = run_and_capture_writes(exchange, dex.trades_job(TEST_CHAIN))
    assert writes == [Span(0, 29)]
    assert [row[-5:] for row in trades] == [
        (address(1), 5.0, address(2), None, address(1))
    ] * 30


def test_tokens_job_batches_transfers_to_avoid_rescanning_calls(exchange):
    exchange.mount(
        TEST_CHAIN.transfer_events, exchange.table(TEST_CHAIN.logs).read(), Span(0, 29)
    )
    writes, registry = run_and_capture_writes(
        exchange, replace(tokens.tokens_job(TEST_CHAIN), output="test.registry")
    )
    assert writes == [Span(0, 29)] and [row[0] for row in registry] == [address(9)]


def test_pools_job_batches_swaps_to_avoid_rescanning_calls(exchange):
    writes, pools = run_and_capture_writes(exchange, dex.pools_job(TEST_CHAIN))
    assert writes == [Span(0, 29)]
    assert pools == [
        (address(9), "dex_pool", 0, address(1), "ONE", 2, address(2), None, None)
    ]


def test_repair_shuffles_only_rows_from_amended_blocks(spark, warehouse, monkeypatch):
    blocks_df = builders.table(
        spark, "evm_blocks", list(map(builders.block, range(48)))
    )
    late_filter = "block_number IN (5, 40)"
    shuffled_row_counts = []
    original_arrange = Layout.arrange

    def arrange_spy(layout, df, shuffle=True):
        shuffled_row_counts.extend([df.count()] if shuffle else [])
        return original_arrange(layout, df, shuffle)

    monkeypatch.setattr(Layout, "arrange", arrange_spy)
    job = replace(
        COPY_JOB,
        layout=build_daily_layout(),
        amended=lambda _: blocks_df.filter(late_filter),
    )
    for available_df in (blocks_df.filter(f"NOT {late_filter}"), blocks_df):
        warehouse.mount("test.numbers", available_df, Span(0, 47))
        table = run_job(warehouse, job, Settings(TEST_CHAIN))
    # One shuffle each for the initial load, the list of amended blocks, and the repair.
    assert shuffled_row_counts == [46, 2, 2] and to_sorted_rows(
        table.read()
    ) == to_sorted_rows(blocks_df)
