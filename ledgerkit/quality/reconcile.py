"""Post-load reconciliation: each decoded transfer event should produce exactly one transfer row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import Export
from ledgerkit.functions.quantities import whole_tokens
from ledgerkit.jobs.tokens import get_latest_tokens
from ledgerkit.names import Chain
from ledgerkit.operators.events import EVENT_KEY
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.plans.chain import load_chain, prepare_warehouse
from ledgerkit.warehouse.tables import Warehouse


def reconcile(
    events: DataFrame, transfers: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compare row counts and value totals between events and transfers, per date and token.

    Also reports the first block containing an event with no matching transfer.
    """
    group_cols = ["block_date", "contract_address"]
    key_exprs = [
        "block_date",
        "lower(contract_address) AS contract_address",
        *EVENT_KEY,
    ]
    scaled_events = join_dimension(
        events, get_latest_tokens(registry), ["contract_address"]
    ).selectExpr(
        *key_exprs, "true AS is_event", f"{whole_tokens('value', 'decimals')} AS value"
    )
    per_event_totals = summarize(
        scaled_events.union(transfers.selectExpr(*key_exprs, "false", "value")),
        [*group_cols, *EVENT_KEY],
        "count_if(is_event) AS events",
        "count_if(NOT is_event) AS transfers",
        "sum(if(is_event, value, NULL)) AS event_value",
        "sum(if(is_event, NULL, value)) AS transfer_value",
    )
    return summarize(
        per_event_totals,
        group_cols,
        "sum(events) AS event_count",
        "sum(transfers) AS transfer_count",
        "sum(events) = sum(transfers) AS balanced",
        "min(if(transfers = 0, block_number, NULL)) AS first_lost_block",
        "sum(event_value) AS event_value",
        "sum(transfer_value) AS transfer_value",
    )


def reconcile_chain(warehouse: Warehouse, chain: Chain) -> DataFrame:
    """Run :func:`reconcile` on a chain's events and transfers over the blocks committed in both."""
    events = warehouse.table(chain.transfer_events)
    transfers = warehouse.table(chain.transfers)
    overlap_filter = (events.progress().span & transfers.progress().span).holds()
    registry = warehouse.table(chain.tokens).read()
    return reconcile(
        events.read().filter(overlap_filter),
        transfers.read().filter(overlap_filter),
        registry,
    )


def reconcile_loaded_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chain from node responses and reconcile its transfers against their events."""
    warehouse, settings = prepare_warehouse(Export(spark, data_dir))
    load_chain(warehouse, settings)
    return reconcile_chain(warehouse, settings.chain)
