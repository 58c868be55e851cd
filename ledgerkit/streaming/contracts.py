"""Streams that maintain one row per key: newly discovered tokens and active approvals.

Each row records the position of its source log, so the table doubles as the stream's state and
late or duplicate logs cannot revert an update. Write volume is roughly proportional to batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerkit.functions import words
from ledgerkit.operators.dedupe import latest_by
from ledgerkit.operators.events import (
    CHAIN_ORDER,
    Event,
    filter_event_logs,
    filter_transfer_logs,
    decode_parameter,
    parameter_word,
)
from ledgerkit.session import cached
from ledgerkit.streaming.feeds import Feed
from ledgerkit.warehouse.layout import Layout
from ledgerkit.warehouse.maintenance import replace_rows_by_key
from ledgerkit.warehouse.tables import Warehouse

_APPROVAL_KEY = ("contract_address", "owner", "spender")


def new_contracts_feed(
    warehouse: Warehouse, name: str, logs: DataFrame, registry: DataFrame
) -> Feed:
    """Build a feed that queues each unregistered token with its first transfer in chain order.

    New tokens are appended. The queue is rewritten only when a late log precedes a stored one.
    """
    key = ["contract_address"]
    order = "struct(-first_block, -first_evt_index)"
    transfers = filter_transfer_logs(logs).selectExpr(
        *key,
        "block_number AS first_block",
        "evt_index AS first_evt_index",
        "block_time AS first_time",
        "tx_hash AS first_tx_hash",
    )
    table = warehouse.stored(name)
    registered = registry.select(key).distinct()

    def process_batch(batch_df: DataFrame) -> None:
        queued = table.read().selectExpr(*key, f"{order} AS queued")
        unregistered = latest_by(batch_df, key, order).join(
            registered, key, "left_anti"
        )
        upserts = unregistered.join(queued, key, "left").filter(
            f"({order} > queued) IS NOT FALSE"
        )
        with cached(upserts):
            upsert_count, update_count = upserts.selectExpr(
                "count(*)", "count(queued)"
            ).first()
            if update_count:
                replace_rows_by_key(table, upserts.select(key), upserts.drop("queued"))
            elif upsert_count:
                table.append(upserts.drop("queued").hint("rebalance"))

    table.create(transfers.schema, Layout(index_columns=1))
    return Feed(transfers, table, process_batch)


def allowances_feed(
    warehouse: Warehouse, name: str, logs: DataFrame, approval: Event
) -> Feed:
    """Build a feed that tracks the latest approval per key, treating a zero amount as revoked.

    Each batch appends its inserts, updates and deletes without reading the table, and
    :func:`open_allowances` merges them on read. Compaction drops superseded rows but keeps
    revocations as tombstones, so a late approval cannot restore a revoked allowance.
    """
    amount = approval.parameter("value")
    approvals = (
        filter_event_logs(logs, [approval])
        .filter(f"{parameter_word(amount)} IS NOT NULL")
        .selectExpr(
            "contract_address",
            f"{decode_parameter(approval.parameter('owner'))} AS owner",
            f"{decode_parameter(approval.parameter('spender'))} AS spender",
            f"{decode_parameter(amount)} AS allowance",
            f"{parameter_word(amount)} = '{words.MAX_WORD}' AS unlimited",
            "block_number",
            "evt_index",
        )
    )
    table = warehouse.stored(name)

    def process_batch(batch_df: DataFrame) -> None:
        table.append(_get_latest_approvals(batch_df))

    table.create(approvals.schema, Layout(index_columns=3))
    return Feed(approvals, table, process_batch, open_allowances, _get_latest_approvals)


def open_allowances(stored: DataFrame) -> DataFrame:
    """Return the active approvals from the table written by :func:`allowances_feed`."""
    return _get_latest_approvals(stored).filter("allowance != '0'")


def _get_latest_approvals(approvals: DataFrame) -> DataFrame:
    return latest_by(approvals, _APPROVAL_KEY, CHAIN_ORDER)
