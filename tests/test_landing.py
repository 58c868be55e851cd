"""Tests for ingesting node replies into the eight core tables."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from ledgerkit.jobs import extract, origin
from ledgerkit.names import ABI_FILES, BLOCK_REPLIES, RECEIPT_REPLIES, VIEW_CALLS
from ledgerkit.plans.chain import core_jobs, load_chain
from ledgerkit.plans.job import Step
from ledgerkit.plans.runner import run_job, write_step
from ledgerkit.plans.settings import Settings
from ledgerkit.sources import replies
from ledgerkit.warehouse.progress import Span
from ledgerkit.warehouse.tables import Warehouse
from tests.builders import (
    TEST_CHAIN,
    block_json,
    call,
    receipts_json,
    reply,
    table,
    encode_string_result,
    word,
)
from tests.support import assert_same_rows, to_sorted_rows

BLOCKS = Span(20, 29)
SETTINGS = Settings(TEST_CHAIN)


def drop_key(record, key):
    return {name: value for name, value in record.items() if name != key}


def reasons(spark, validate, cases):
    df = table(
        spark,
        "node_blocks",
        [reply(n, payload) for n, (payload, _) in enumerate(cases)],
    )
    return [
        reason
        for _, reason in to_sorted_rows(validate(df).select("block_number", "reason"))
    ]


def chain_with_inputs(spark, export, warehouse=None, failed_blocks=(25,)):
    """Mount ten blocks spanning midnight and a token with a symbol and decimals but no name."""
    warehouse = warehouse or Warehouse.scratch(spark)
    block_numbers = range(BLOCKS.first, BLOCKS.last + 1)
    blocks = [
        reply(n, "null" if n in failed_blocks else block_json(n)) for n in block_numbers
    ]
    receipts = [reply(n, receipts_json(n, transfers=2)) for n in block_numbers]
    calls = [
        call(9, "symbol", encode_string_result("TST")),
        call(9, "decimals", "0x" + word(2)),
    ]
    warehouse.mount(BLOCK_REPLIES, table(spark, "node_blocks", blocks * 2), BLOCKS)
    warehouse.mount(RECEIPT_REPLIES, table(spark, "node_receipts", receipts), BLOCKS)
    warehouse.mount(VIEW_CALLS, table(spark, "contract_calls", calls))
    return export.mount(warehouse, ABI_FILES)


@pytest.fixture(scope="module")
def loaded(spark, export):
    warehouse = chain_with_inputs(spark, export)
    load_chain(warehouse, SETTINGS)
    return warehouse


def test_invalid_block_replies_are_rejected_with_reason(spark):
    # Synthetic replies, deliberately malformed.
    block = block_json(1)
    json_text = json.dumps(block_json(1))
    cases = [
        (json.dumps({"extra": [1], **block}, indent=2), None),
        ({**block, "transactions": []}, None),
        (block_json(1, to=None), None),
        (None, "no_payload"),
        ("null", "null_result"),
        ("<html>busy</html>", "incomplete_json"),
        (json_text[:-1], "incomplete_json"),
        (json_text[:-2], "incomplete_json"),
        (json_text + " trailing", "wrong_shape"),
        (f"{json_text},{json_text}", "wrong_shape"),
        ("", "wrong_shape"),
        ([block], "wrong_shape"),
        ({**block, "transactions": ["0xabc"]}, "wrong_shape"),
        ({"error": {"code": -1}}, "missing_block_key"),
        ({**block, "hash": None}, "missing_block_key"),
        ({**block, "transactions": [None]}, "missing_transaction_key"),
        (block_json(1, gas=None), "missing_transaction_key"),
        ({**block, "timestamp": "0x" + "f" * 15}, "bad_timestamp"),
    ]
    assert reasons(spark, replies.BLOCK_SPEC.checked, cases) == [
        reason for _, reason in cases
    ]
    assert reasons(spark, origin.vet_blocks, [(json_text.replace('"', "'"), None)]) != [
        None
    ]


def test_invalid_receipt_replies_are_rejected_with_reason(spark):
    # Synthetic replies, deliberately malformed.
    [receipt] = receipts_json(1)
    cases = [
        ([], None),
        ([receipt, {**receipt, "logs": []}], None),
        (receipt, "wrong_shape"),
        ([receipt, None], "missing_receipt_key"),
        ([receipt, drop_key(receipt, "status")], "missing_receipt_key"),
        ([{**receipt, "logs": [None]}], "missing_log"),
    ]
    assert reasons(spark, replies.RECEIPTS_SPEC.checked, cases) == [
        reason for _, reason in cases
    ]


def test_truncated_replies_are_always_rejected(spark):
    for spec, build_payload in (
        (replies.BLOCK_SPEC, block_json),
        (replies.RECEIPTS_SPEC, receipts_json),
    ):
        json_text = json.dumps(build_payload(1))
        truncated_cases = [(json_text[:end], None) for end in range(len(json_text))]
        assert None not in reasons(spark, spec.checked, truncated_cases)


def test_latest_valid_reply_is_landed_unchanged(spark):
    latest_valid = json.dumps(block_json(1, nonce="0x7"), indent=3)
    attempts = [
        reply(1, latest_valid, 2),
        reply(1, "null", 3),
        reply(1, block_json(1), 1),
    ]
    landed_df = origin.raw_blocks(
        origin.vet_blocks(table(spark, "node_blocks", attempts))
    )
    assert [row.transactions for row in landed_df.collect()] == [latest_valid]


def test_capped_priority_fee_is_derived_from_base_fee(spark):
    fees = {
        "gasPrice": hex(30),
        "maxFeePerGas": hex(30),
        "maxPriorityFeePerGas": hex(9),
    }
    block = {**block_json(1, value=hex(10**38), **fees), "baseFeePerGas": hex(26)}
    blocks_df = origin.raw_blocks(
        origin.vet_blocks(table(spark, "node_blocks", [reply(1, block)]))
    )
    receipts_df = origin.vet_receipts(
        table(spark, "node_receipts", [reply(1, receipts_json(1))])
    )
    [tx] = extract.parse_raw_transactions(
        blocks_df, origin.raw_receipts(receipts_df, blocks_df)
    ).collect()
    assert (tx.priority_fee_per_gas, tx.value, tx.method_id) == (Decimal(4), None, None)


def test_load_commits_all_eight_tables(loaded):
    assert {
        loaded.table(job.output).progress().span for job in core_jobs(TEST_CHAIN)
    } == {BLOCKS}
    transfers = loaded.table("test_token.erc20_transfer")
    assert to_sorted_rows(transfers.read().groupBy("symbol", "value").count()) == [
        ("TST", 5.0, 18)
    ]
    assert transfers.properties()["listInputTables"].count(",") == 2
    receipts = loaded.table("test_origin.blocks_receipt")
    assert (
        receipts.properties()["listInputTables"]
        == "node,test_origin.transaction_blocks"
    )
    rejected_df = loaded.table("test_origin.transaction_blocks_rejected").read()
    assert to_sorted_rows(rejected_df.select("block_number", "reason")) == [
        (25, "null_result")
    ]


def test_rerun_after_uncommitted_writes_is_idempotent(spark, export, loaded):
    warehouse = chain_with_inputs(spark, export)
    for job in core_jobs(TEST_CHAIN):
        write_step(Step(warehouse, job, SETTINGS, BLOCKS))
        run_job(warehouse, job, SETTINGS)
    load_chain(warehouse, SETTINGS)
    assert warehouse.names() == loaded.names()
    for name in loaded.names():
        actual_df = warehouse.table(name).read()
        expected_df = loaded.table(name).read()
        assert_same_rows(
            actual_df.drop("updated_time"), expected_df.drop("updated_time")
        )


def test_repair_loads_refetched_block(spark, export):
    warehouse = chain_with_inputs(spark, export)
    two_batch_settings = replace(
        SETTINGS, backward=True, window_blocks=6, windows_per_iteration=1
    )
    load_chain(warehouse, two_batch_settings)
    chain_with_inputs(spark, export, warehouse, failed_blocks=())
    *_, transfers = load_chain(warehouse, replace(SETTINGS, repair=Span(24, 25)))
    counts_df = transfers.read().groupBy("block_number").count()
    assert to_sorted_rows(counts_df) == [(n, 2) for n in range(20, 30)]
    assert warehouse.table("test_origin.transaction_blocks_rejected").read().isEmpty()


def test_late_replies_propagate_to_all_tables_after_partial_runs(spark, export):
    def add_late_replies(warehouse):
        # Block 25 now succeeds, 27 loses its transfers, and 21 gets only duplicate or invalid data.
        late_replies = {
            BLOCK_REPLIES: [reply(25, block_json(25), 1), reply(21, block_json(21), 1)],
            RECEIPT_REPLIES: [
                reply(27, receipts_json(27, transfers=0), 1),
                reply(21, "<html>", 1),
            ],
        }
        for name, rows in late_replies.items():
            existing_df = warehouse.table(name).read()
            warehouse.mount(
                name, existing_df.union(table(spark, "node_blocks", rows)), BLOCKS
            )
        return warehouse

    def get_data_files():
        tables = map(warehouse.table, warehouse.names())
        return {path for tbl in tables for path in tbl.read().inputFiles()}

    warehouse, fresh_warehouse = (chain_with_inputs(spark, export) for _ in range(2))
    *_, transfers = load_chain(warehouse, SETTINGS)
    first_day_files = {path for path in get_data_files() if "2025-01-01" in path}
    unaffected_rows = to_sorted_rows(transfers.read().filter("block_number != 27"))
    load_chain(add_late_replies(warehouse), SETTINGS, core_jobs(TEST_CHAIN)[:1])
    load_chain(warehouse, SETTINGS, core_jobs(TEST_CHAIN)[:5])
    load_chain(warehouse, SETTINGS)

    for expected in load_chain(add_late_replies(fresh_warehouse), SETTINGS):
        actual_df = (
            warehouse.table(expected.name).read().drop("updated_time", "fetched_at")
        )
        actual_df = (
            actual_df.distinct() if expected.name == TEST_CHAIN.tokens else actual_df
        )
        assert_same_rows(actual_df, expected.read().drop("updated_time", "fetched_at"))
    assert (
        to_sorted_rows(transfers.read().filter("block_number NOT IN (25, 27)"))
        == unaffected_rows
    )
    assert warehouse.table("test_origin.blocks_receipt_rejected").read().count() == 1
    files_before_rerun = get_data_files()
    load_chain(warehouse, SETTINGS)
    assert first_day_files < files_before_rerun == get_data_files()


def test_receipts_are_matched_in_any_order(spark):
    block, [first], [second] = block_json(1), receipts_json(1), receipts_json(2)
    block["transactions"] += [
        *block_json(2)["transactions"],
        *block_json(3)["transactions"],
    ]
    payloads = block, [{**second, "status": "0x0"}, first]
    reply_dfs = (
        table(spark, "node_blocks", [reply(1, payload)]) for payload in payloads
    )
    transactions_df = extract.parse_transactions_from_replies(*reply_dfs)
    assert to_sorted_rows(transactions_df.select("hash", "success")) == [
        (first["transactionHash"], True),
        (second["transactionHash"], False),
    ]
