"""Tests for fetching from RPC nodes. The nodes are fakes, so no network connection is opened."""

import json

import pytest

from ledgerkit.plans.settings import Settings
from ledgerkit.sources import nodes
from ledgerkit.sources.rpc import NodePool, post_json
from tests.builders import (
    TEST_CHAIN,
    address,
    block_json,
    call,
    receipts_json,
    table,
    word,
)
from tests.support import to_sorted_rows

SETTINGS = Settings(TEST_CHAIN, max_retries=3, retry_wait_ms=0)


@pytest.fixture
def pool():
    """Return a four-node pool whose only healthy node serves five blocks and echoes calldata."""
    results = {
        "eth_getBlockByNumber": {hex(n): block_json(n) for n in range(5)},
        "eth_getBlockReceipts": {hex(n): receipts_json(n) for n in range(5)},
    }

    def fake_post(endpoint, body):
        request = json.loads(body)
        first_param = request["params"][0]
        if endpoint == "down":
            raise ConnectionRefusedError
        if endpoint == "busy":
            return "<html>busy</html>"
        if endpoint == "limited":
            return json.dumps({"error": {"message": "slow down"}})
        if request["method"] != "eth_call":
            return json.dumps({"result": results[request["method"]].get(first_param)})
        if first_param["to"].endswith("dead"):
            return json.dumps({"error": {"message": "execution reverted"}})
        return json.dumps({"result": first_param["data"]})

    return NodePool(
        ("down", "busy", "limited", "good"),
        concurrent_requests=2,
        tasks=2,
        post=fake_post,
    )


def test_retries_fail_over_to_next_node(spark, pool):
    fetched_df = nodes.fetch(
        nodes.block_requests(spark.range(6).toDF("block_number")), pool, SETTINGS
    )
    valid_rows = to_sorted_rows(
        nodes.to_replies(fetched_df.filter("reason IS NULL"), "blocks")
    )
    assert [json.loads(payload) for *_, payload in valid_rows] == [
        block_json(n) for n in range(5)
    ]
    assert [block_number for block_number, *_ in valid_rows] == list(range(5))
    assert fetched_df.filter("reason IS NULL AND source = 'receipts'").count() == 5
    missing_block_df = nodes.to_replies(fetched_df, "receipts").filter(
        "block_number = 5"
    )
    assert missing_block_df.select("fetched_at").distinct().count() == 4


def test_calls_are_abi_encoded(spark, export, pool):
    pending_calls = [
        call(1, f"balanceOf {address(255)}", None),
        call(2, "tickAt 3600 -1", None, abi="dex_pool"),
        call(3, "unknownFunction", None),
        call(0xDEAD, "name", None),
    ]
    requests_df = nodes.call_requests(
        table(spark, "contract_calls", pending_calls), export["abi_files"]
    )
    calls_df = nodes.to_calls(nodes.fetch(requests_df, pool, SETTINGS)).filter(
        "result_hex IS NOT NULL"
    )
    balance, tick, reverted = (row[3] for row in to_sorted_rows(calls_df))
    assert (balance, tick[10:], reverted) == (
        "0x70a08231" + word(255),
        word(3600) + word(-1),
        "0x",
    )


def test_post_json_returns_response_as_text():
    assert (
        post_json('data:application/json,{"result":"0x1"}', "{}") == '{"result":"0x1"}'
    )


def test_settings_control_fetch_task_count():
    properties = {
        "chain_name": "test",
        "rpc_list": "first, second",
        "max_concurrent_blocks": "3",
    }
    assert nodes.node_pool(Settings.from_properties(properties)) == NodePool(
        ("first", "second"), 3
    )
    assert (
        nodes.node_pool(
            Settings.from_properties(properties | {"fetch_tasks": "40"})
        ).tasks
        == 40
    )
