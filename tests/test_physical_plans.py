"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from ledgerkit.analytics.holders import compute_balance_changes
from ledgerkit.jobs import decode, extract, origin, transfers
from ledgerkit.operators.events import TRANSFER_HASH, decode_event
from ledgerkit.session import materialize
from ledgerkit.sources.abi import load_events
from tests.builders import block_json, receipts_json, reply, table
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range)partitioning", plan))


def test_decode_event_pushes_down_filters_and_avoids_python_udfs(export):
    [event] = load_events(export["abi_files"], ["erc20_evt_transfer"])
    plan = get_physical_plan(decode_event(export["evm_logs"], event))
    assert f"EqualTo(topic1,{TRANSFER_HASH})" in plan and "block_hash" not in plan
    assert "Python" not in plan
    assert count_shuffles(plan) == 1 and "row_number(), 1, Partial" in plan
    assert not count_shuffles(
        get_physical_plan(decode_event(export["evm_logs"], event, drop_repeats=False))
    )


def test_responses_are_parsed_once_and_unused_payloads_are_not_shuffled(export):
    blocks_df = origin.raw_blocks(origin.vet_blocks(export["node_blocks"]))
    assert get_physical_plan(blocks_df).count("from_json(") == 1
    receipts_df = origin.raw_receipts(
        origin.vet_receipts(export["node_receipts"]), blocks_df
    )
    plan = get_physical_plan(extract.parse_raw_blocks(blocks_df, receipts_df))
    projections = re.findall(r"1, Partial\n.*Sort.*\n.*Project \[(.*)\]", plan)
    assert projections and not any(
        "payload" in re.sub(r"\(.*\)", "", columns) for columns in projections
    )


def test_transaction_extraction_parses_and_shuffles_each_response_once(export):
    transactions_df = extract.parse_transactions_from_replies(
        export["node_blocks"], export["node_receipts"]
    )
    plan = get_physical_plan(transactions_df)
    assert (
        plan.count("from_json(") == plan.count("FileScan") == count_shuffles(plan) == 2
    )


def test_logs_are_not_shuffled_by_event_hash(export):
    plan = get_physical_plan(
        decode.decode_parameter_values(export["evm_logs"], export["abi_files"])
    )
    assert plan.count("BroadcastHashJoin") == 2 and count_shuffles(plan) == 1
    assert plan.index("Exchange hashpartitioning(block_number") < plan.index("LeftSemi")


def test_enrich_transfers_does_not_force_broadcast_or_read_calldata(export, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events_df = transfers.transfer_events(export["evm_logs"])
    tx_fields_df = transfers.select_transaction_fields(export["evm_transactions"])
    plan = get_physical_plan(
        transfers.enrich_transfers(events_df, tx_fields_df, export["token_registry"])
    )
    assert "Broadcast" not in plan and "Python" not in plan
    assert (
        "struct<block_number:bigint,hash:string,method_id:string,from_address" in plan
    )


def test_wide_integer_sums_are_partially_aggregated_before_shuffle(export):
    plan = get_physical_plan(compute_balance_changes(export["evm_logs"]))
    assert "partial_sum" in plan and "Python" not in plan and count_shuffles(plan) == 2


def test_stored_responses_are_not_broadcast(spark):
    # The RPC responses are synthetic test data.
    blocks_df, receipts_df = (
        table(spark, "node_blocks", [reply(1, build_payload(1))])
        for build_payload in (block_json, receipts_json)
    )
    blocks_df = materialize(origin.raw_blocks(origin.vet_blocks(blocks_df)))
    receipts_df = materialize(
        origin.raw_receipts(origin.vet_receipts(receipts_df), blocks_df)
    )
    transactions_df = extract.parse_raw_transactions(blocks_df, receipts_df)
    assert (
        "Broadcast" not in get_physical_plan(transactions_df)
        and transactions_df.count() == 1
    )
