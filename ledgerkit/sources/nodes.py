"""Fetch blocks, receipts and view calls from RPC nodes, retrying on invalid responses.

A request has a ``source`` (``blocks``, ``receipts`` or ``calls``), a ``subject`` (a block number,
or a space-separated contract, ABI and call text) and, for calls, the function's ``selector``.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from ledgerkit.operators.joins import join_dimension
from ledgerkit.plans.settings import Settings
from ledgerkit.session import materialize_and_measure
from ledgerkit.sources import replies
from ledgerkit.sources.abi import function_selectors
from ledgerkit.sources.calls import FUNCTION_NAME
from ledgerkit.sources.rpc import NodePool

REQUEST_COLUMNS = ("source", "subject", "selector")

# Takes the requests and a 1-based attempt number, and adds ``fetched_at`` and ``payload``.
Sender = Callable[[DataFrame, int], DataFrame]

_CALL_SUBJECT = "concat_ws(' ', contract_address, abi, call_text) AS subject"
_FAILURE_REASON = f"""CASE
    WHEN source = 'blocks' THEN {replies.BLOCK_SPEC.reason()}
    WHEN source = 'receipts' THEN {replies.RECEIPTS_SPEC.reason()}
    WHEN payload IS NULL THEN 'no_payload'
    WHEN NOT startswith(payload, '0x') THEN 'error' END"""


def node_pool(settings: Settings) -> NodePool | None:
    """Build a node pool from the ``rpc_list`` setting, or return None if it has no endpoints."""
    entries = (
        entry.strip() for entry in settings.variables.get("rpc_list", "").split(",")
    )
    endpoints = tuple(filter(None, entries))
    num_tasks = settings.fetch_tasks if settings.fetch_tasks > 0 else None
    return (
        NodePool(endpoints, settings.concurrent_requests, num_tasks)
        if endpoints
        else None
    )


def block_requests(blocks: DataFrame) -> DataFrame:
    """Build a block request and a receipts request for each ``block_number``."""
    return blocks.selectExpr(
        "explode(array('blocks', 'receipts')) AS source",
        "string(block_number) AS subject",
        "string(NULL) AS selector",
    )


def call_requests(calls: DataFrame, abi_files: DataFrame) -> DataFrame:
    """Build a request for each ``contract_address``, ``abi`` and ``call_text``.

    Calls to functions that are not defined in the ABI are dropped.
    """
    parsed = calls.selectExpr("*", f"{FUNCTION_NAME} AS function_name")
    matched = join_dimension(
        parsed, function_selectors(abi_files), ["abi", "function_name"], "inner"
    )
    return matched.selectExpr("'calls' AS source", _CALL_SUBJECT, "selector")


def fetch(requests: DataFrame, send: Sender, settings: Settings) -> DataFrame:
    """Send requests with retries and return one row per request and ``attempt``.

    Invalid responses have a failure ``reason``. Each attempt is materialized to shared storage
    before failed requests are retried, so neither reading the result nor a later executor loss
    resends a request.
    """
    attempts = []
    requests = requests.select(*REQUEST_COLUMNS)
    for attempt in range(1, settings.max_retries + 2):
        responses = send(requests, attempt).selectExpr(
            "*", f"{attempt} AS attempt", f"{_FAILURE_REASON} AS reason"
        )
        materialized, failure_count = materialize_and_measure(
            responses, "count(reason)"
        )
        attempts.append(materialized)
        if not failure_count or attempt > settings.max_retries:
            break
        requests = materialized.filter("reason IS NOT NULL").select(*REQUEST_COLUMNS)
        time.sleep(settings.retry_wait_ms / 1_000)
    return reduce(DataFrame.unionByName, attempts)


def to_replies(responses: DataFrame, source: str) -> DataFrame:
    """Convert fetched blocks or receipts to the node response schema, including failed attempts."""
    filtered = responses.filter(f"source = '{source}'")
    return filtered.selectExpr(
        "bigint(subject) AS block_number", "fetched_at", "payload"
    )


def to_calls(responses: DataFrame) -> DataFrame:
    """Convert fetched view calls to the recorded call schema; failed attempts get a null result."""
    calls = responses.filter("source = 'calls'").selectExpr(
        "*", "split(subject, ' ', 3) AS parts"
    )
    return calls.selectExpr(
        "parts[0] AS contract_address",
        "parts[1] AS abi",
        "parts[2] AS call_text",
        "if(reason IS NULL, payload, NULL) AS result_hex",
        "fetched_at AS called_at",
    )
