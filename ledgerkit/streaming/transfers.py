"""Streams that maintain the decoded and enriched transfer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerkit.functions import words
from ledgerkit.functions.quantities import whole_tokens
from ledgerkit.jobs.tokens import get_latest_tokens
from ledgerkit.jobs.transfers import TX_FIELDS, TX_KEY
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.events import (
    EVENT_KEY,
    Event,
    decode_event,
    filter_transfer_logs,
)
from ledgerkit.operators.joins import join_dimension
from ledgerkit.streaming.feeds import Feed
from ledgerkit.streaming.sinks import append_missing, build_pruning_predicate
from ledgerkit.warehouse.layout import build_daily_layout
from ledgerkit.warehouse.tables import Warehouse


def decoded_feed(
    warehouse: Warehouse, name: str, logs: DataFrame, event: Event
) -> Feed:
    """Build a feed that decodes an event from a log stream and deduplicates on write."""
    table = warehouse.stored(name)
    column_renames = {"from": "from_address", "to": "to_address"}
    decoded_df = decode_event(logs, event, drop_repeats=False).withColumnsRenamed(
        column_renames
    )

    def process_batch(batch_df: DataFrame) -> None:
        if predicate := build_pruning_predicate(batch_df):
            append_missing(table, batch_df, EVENT_KEY, predicate)

    table.create(decoded_df.schema, build_daily_layout())
    return Feed(decoded_df, table, process_batch)


def enriched_feed(
    warehouse: Warehouse,
    name: str,
    logs: DataFrame,
    transactions: DataFrame,
    registry: DataFrame,
) -> Feed:
    """Build a feed that enriches transfers by joining the log and transaction streams.

    Either side may arrive first, so both are staged in ``<name>_arrivals``. After each batch is
    staged, the rows in its block ranges are joined and new matches are appended to the output.
    """
    transfers = filter_transfer_logs(logs).selectExpr(
        "block_date",
        *EVENT_KEY,
        "tx_hash",
        "contract_address",
        "from_address",
        "to_address",
        f"{words.uint_to_double('amount_word')} AS amount",
    )
    tx_df = transactions.selectExpr(
        "block_date",
        "block_number",
        "hash AS tx_hash",
        *(f"{source} AS {column}" for column, source in TX_FIELDS.items()),
    )
    combined_df = transfers.unionByName(tx_df, allowMissingColumns=True)
    table = warehouse.stored(name)
    staging = warehouse.stored(f"{name}_arrivals")
    tokens = get_latest_tokens(registry)

    def enrich(staged_df: DataFrame) -> DataFrame:
        events = staged_df.filter("evt_index IS NOT NULL").select(transfers.columns)
        tx_details = select_distinct_by(
            staged_df.filter("evt_index IS NULL"), TX_KEY, *TX_FIELDS
        )
        joined_df = join_dimension(events, tx_details, TX_KEY, "inner")
        return join_dimension(joined_df, tokens, ["contract_address"]).selectExpr(
            "block_date",
            *EVENT_KEY,
            "contract_address",
            "tx_hash",
            "symbol",
            "from_address",
            "to_address",
            f"{whole_tokens('amount', 'decimals')} AS value",
            *TX_FIELDS,
        )

    def process_batch(batch_df: DataFrame) -> None:
        if predicate := build_pruning_predicate(batch_df):
            staging.append(batch_df, shuffle=False)
            append_missing(
                table, enrich(staging.read().filter(predicate)), EVENT_KEY, predicate
            )

    staging.create(combined_df.schema, build_daily_layout())
    table.create(enrich(staging.read()).schema, build_daily_layout())
    return Feed(combined_df, table, process_batch, side_tables=[staging])
