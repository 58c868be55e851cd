"""Streaming output is consistent across out-of-order arrival, restarts and batch replays."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from ledgerkit.operators.events import TRANSFER_HASH
from ledgerkit.sources.abi import load_events
from ledgerkit.streaming.contracts import allowances_feed, new_contracts_feed
from ledgerkit.streaming.feeds import read_parquet_stream
from ledgerkit.streaming.logs import hourly_counts_feed, logs_feed
from ledgerkit.streaming.periods import period_counts
from ledgerkit.streaming.sinks import build_pruning_predicate
from ledgerkit.streaming.transfers import decoded_feed, enriched_feed
from tests.builders import (
    GENESIS,
    address,
    block,
    block_time,
    make_log,
    receipts_json,
    reply,
    table,
    transaction,
    transfer,
)
from tests.support import to_sorted_rows

OUTPUT = "test.streamed"


class InputDirectory:
    """A Parquet streaming source directory for one input table."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = str(folder)
        self.name = name
        self.stream = read_parquet_stream(spark, self.folder, name)

    def deliver(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def inbox(spark, tmp_path_factory):
    return lambda name: InputDirectory(spark, tmp_path_factory.mktemp(name), name)


@pytest.fixture
def registry(spark):
    token = dict(
        contract_address=address(9),
        updated_time=block_time(0),
        symbol="TST",
        decimals=1,
    )
    return table(spark, "token_registry", [token])


def run_with_replay(feed, *columns):
    """Fail a batch between write and commit, restart to replay it, and return the sorted output."""

    def apply_and_fail(batch_df):
        feed.apply(batch_df)
        raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(feed, apply=apply_and_fail).catch_up()
    return to_sorted_rows(feed.catch_up().select(*columns))


def test_pruning_predicate_covers_batch_and_excludes_largest_gap(spark):
    block_numbers = [0, *range(47, 400, 5)]
    predicate = build_pruning_predicate(
        table(spark, "evm_blocks", list(map(block, block_numbers)))
    )
    blocks_df = table(spark, "evm_blocks", list(map(block, range(500))))
    matched_blocks = {row.block_number for row in blocks_df.filter(predicate).collect()}
    assert set(block_numbers) <= matched_blocks <= {0, *range(47, 400)}


def test_only_newer_valid_response_replaces_block_logs(warehouse, inbox):
    receipts = inbox("node_receipts")
    feed = logs_feed(warehouse, OUTPUT, receipts.stream)
    receipts.deliver(
        *(reply(n, receipts_json(n, 2), 5) for n in (1, 2, 9_000)), reply(3, [], 5)
    )
    assert len(run_with_replay(feed, "block_number")) == 6
    receipts.deliver(
        reply(1, receipts_json(1, 1), 6),
        reply(2, "null", 6),
        reply(3, receipts_json(3, 4), 4),
        reply(9_000, [], 6),
        reply(5_000, receipts_json(5_000, 1), 6),
    )
    assert run_with_replay(feed, "block_number", "log_index") == [
        (1, 0),
        (2, 0),
        (2, 1),
        (5_000, 0),
    ]


def test_duplicate_and_late_transfers_are_stored_once(warehouse, inbox, export):
    logs, [event] = inbox("evm_logs"), load_events(
        export["abi_files"], ["erc20_evt_transfer"]
    )
    feed = decoded_feed(warehouse, OUTPUT, logs.stream, event)
    logs.deliver(transfer(900, 0, 1, 2), transfer(900, 0, 1, 2), make_log(900, 1, []))
    assert run_with_replay(feed, "block_number") == [(900,)]
    logs.deliver(transfer(900, 0, 1, 2), transfer(1, 0, 1, 2, amount=2**256 - 1))
    assert run_with_replay(feed, "block_number", "value") == [
        (1, str(2**256 - 1)),
        (900, "1"),
    ]


def test_hourly_counts_are_emitted_on_window_close_and_updated_by_late_logs(
    warehouse, inbox
):
    logs = inbox("evm_logs")
    feed = hourly_counts_feed(warehouse, OUTPUT, logs.stream)
    columns = ("last_block", "log_count", "transfer_count")
    logs.deliver(transfer(30, 0, 1, 2), make_log(30, 1, []))
    assert run_with_replay(feed, *columns) == []
    logs.deliver(make_log(31, 0, []), make_log(99, 0, []))
    assert run_with_replay(feed, *columns) == [(30, 2, 1), (31, 1, 0)]
    logs.deliver(transfer(30, 0, 1, 2), transfer(30, 2, 1, 2), make_log(2, 0, []))
    assert run_with_replay(feed, *columns) == [(2, 1, 0), (30, 3, 2), (31, 1, 0)]


def test_transfer_is_emitted_only_after_matching_transaction_arrives(
    warehouse, inbox, registry
):
    logs = inbox("evm_logs")
    transactions = inbox("evm_transactions")
    feed = enriched_feed(warehouse, OUTPUT, logs.stream, transactions.stream, registry)
    logs.deliver(transfer(1, 0, 1, 2, amount=15), transfer(2, 0, 1, 2))
    transactions.deliver(transaction(500))
    assert run_with_replay(feed, "block_number") == []
    logs.deliver(transfer(500, 0, 1, 2, token=8))
    transactions.deliver(transaction(1), transaction(1), transaction(500))
    assert run_with_replay(feed, "block_number", "symbol", "value") == [
        (1, "TST", 1.5),
        (500, None, None),
    ]


def test_late_transfer_updates_first_seen_position_of_new_contract(
    warehouse, inbox, registry
):
    logs = inbox("evm_logs")
    feed = new_contracts_feed(warehouse, OUTPUT, logs.stream, registry)
    logs.deliver(transfer(5, 1, 1, 2, token=7), transfer(5, 2, 1, 2, token=9))
    assert run_with_replay(feed, "first_block", "first_evt_index") == [(5, 1)]
    logs.deliver(transfer(5, 0, 1, 2, token=7), transfer(8, 0, 1, 2, token=8))
    assert run_with_replay(feed, "first_block", "first_evt_index") == [(5, 0), (8, 0)]


def test_late_approval_does_not_restore_revoked_allowance(warehouse, inbox, export):
    logs, [event] = inbox("evm_logs"), load_events(
        export["abi_files"], ["erc20_evt_approval"]
    )
    feed = allowances_feed(warehouse, OUTPUT, logs.stream, event)

    def make_approval(block_number, spender, amount):
        return transfer(block_number, spender, 1, spender, amount, event=event.hash)

    logs.deliver(
        make_approval(5, 2, 10),
        make_approval(5, 3, 0),
        make_approval(5, 4, 7),
        make_approval(5, 5, 8),
    )
    assert run_with_replay(feed, "evt_index", "allowance") == [
        (2, "10"),
        (4, "7"),
        (5, "8"),
    ]
    logs.deliver(make_approval(6, 2, 0), make_approval(4, 3, 99))
    logs.deliver(make_approval(6, 4, 2**256 - 1), make_approval(4, 5, 0))
    assert run_with_replay(feed, "evt_index", "unlimited") == [(4, True), (5, False)]


def test_small_batch_does_not_rewrite_existing_files(
    warehouse, inbox, export, registry
):
    logs = inbox("evm_logs")
    receipts = inbox("node_receipts")
    [event] = load_events(export["abi_files"], ["erc20_evt_approval"])
    feeds = [
        allowances_feed(warehouse, "test.allowances", logs.stream, event),
        new_contracts_feed(warehouse, "test.contracts", logs.stream, registry),
        logs_feed(warehouse, "test.logs", receipts.stream),
    ]
    files = set()
    for block_numbers in (range(10, 210), [210]):
        event_hashes = enumerate((event.hash, TRANSFER_HASH))
        rows = (
            transfer(n, i, 1, n, token=n, event=event_hash)
            for i, event_hash in event_hashes
            for n in block_numbers
        )
        logs.deliver(*rows)
        receipts.deliver(*(reply(n, receipts_json(n)) for n in block_numbers))
        assert [feed.catch_up().count() for feed in feeds] == [
            block_numbers[-1] - 9
        ] * 3
        previous_files = files
        files = {path for feed in feeds for path in feed.table.read().inputFiles()}
    assert previous_files < files


def test_compaction_drops_superseded_rows_but_retains_revocations(
    warehouse, inbox, export
):
    logs, [event] = inbox("evm_logs"), load_events(
        export["abi_files"], ["erc20_evt_approval"]
    )
    feed = replace(allowances_feed(warehouse, OUTPUT, logs.stream, event), tidy_every=2)
    for block_number, amount, stored_count, active_count in (
        (5, 10, 1, 1),
        (6, 0, 1, 0),
        (4, 99, 2, 0),
    ):
        logs.deliver(transfer(block_number, 0, 1, 2, amount, event=event.hash))
        assert (feed.catch_up().count(), feed.table.read().count()) == (
            active_count,
            stored_count,
        )


def test_feed_rejects_table_loaded_by_batch_job(warehouse, inbox):
    feed = hourly_counts_feed(warehouse, OUTPUT, inbox("evm_logs").stream)
    feed.table.set_properties({"fromBlock": "0", "toBlock": "9"})
    with pytest.raises(ValueError, match="loaded by a job"):
        feed.catch_up()


def test_period_is_emitted_after_watermark_passes_window_end(spark, inbox, tmp_path):
    logs = inbox("evm_logs")
    output_path = str(tmp_path / "counts")
    writer = period_counts(logs.stream, "day", "2 hours").writeStream.trigger(
        availableNow=True
    )
    for block_numbers, expected in (
        ((3, 25), []),
        ((3, 25, 25), []),
        ((26,), [(GENESIS, 1)]),
    ):
        logs.deliver(*(make_log(n, 0, []) for n in block_numbers))
        writer.start(
            output_path, checkpointLocation=str(tmp_path / "state")
        ).awaitTermination()
        assert (
            to_sorted_rows(spark.read.parquet(output_path).drop("contract_address"))
            == expected
        )
