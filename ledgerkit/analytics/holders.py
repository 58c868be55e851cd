"""Holder analytics: exact balances and supply from raw 256-bit amounts, and NFT ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.export import Export
from ledgerkit.functions import bigint, words
from ledgerkit.functions.quantities import whole_tokens
from ledgerkit.functions.words import ZERO_ADDRESS
from ledgerkit.jobs.tokens import get_latest_tokens
from ledgerkit.operators.columns import with_column_evaluated_once
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.events import (
    CHAIN_ORDER,
    EVENT_KEY,
    Event,
    filter_event_logs,
    filter_transfer_logs,
    decode_parameter,
    parameter_word,
)
from ledgerkit.operators.grouping import summarize, top_n_per_key
from ledgerkit.sources.abi import load_events

TOP_HOLDER_COUNT = 10

_AMOUNT_COLUMNS = bigint.columns("amount")
_IS_MINT = f"from_address = '{ZERO_ADDRESS}'"
_IS_BURN = f"to_address = '{ZERO_ADDRESS}'"


def compute_balance_changes(logs: DataFrame) -> DataFrame:
    """Return received, sent and net amounts per token and holder as exact decimal strings."""
    totals = summarize(
        _to_signed_transfers(logs),
        ["contract_address", "holder"],
        *bigint.alias_chunks(
            bigint.total(_AMOUNT_COLUMNS, where="sign > 0"), "received"
        ),
        *bigint.alias_chunks(bigint.total(_AMOUNT_COLUMNS, where="sign < 0"), "sent"),
        "max(block_number) AS last_block",
    )
    received = bigint.columns("received")
    sent = bigint.columns("sent")
    return totals.selectExpr(
        "contract_address",
        "holder",
        f"{bigint.to_text(received)} AS received",
        f"{bigint.to_text(sent)} AS sent",
        f"{bigint.to_text(bigint.subtract(received, sent))} AS net_change",
        "last_block",
    )


def get_top_accumulators(
    logs: DataFrame, registry: DataFrame, top_n: int = TOP_HOLDER_COUNT
) -> DataFrame:
    """Return each token's top holders by net inflow, with their share of its total gains."""
    totals = summarize(
        _to_signed_transfers(logs),
        ["contract_address", "holder"],
        *bigint.alias_chunks(
            bigint.total([f"sign * {chunk}" for chunk in _AMOUNT_COLUMNS]), "gain"
        ),
    )
    net_changes = with_column_evaluated_once(
        totals, bigint.to_text(bigint.columns("gain")), "raw_gain"
    )
    gains = net_changes.filter("raw_gain != '0' AND NOT startswith(raw_gain, '-')")
    # Sorting by length first gives numeric order for decimal strings without leading zeros.
    sort_keys = F.length("raw_gain").desc(), F.desc("raw_gain"), "holder"
    top_holders = top_n_per_key(gains, ["contract_address"], top_n, *sort_keys)
    total_gains = summarize(
        gains, ["contract_address"], "sum(double(raw_gain)) AS all_gains"
    )
    tokens = total_gains.join(get_latest_tokens(registry), "contract_address", "left")
    return top_holders.join(tokens, "contract_address").selectExpr(
        "contract_address",
        "place",
        "holder",
        "raw_gain",
        f"{whole_tokens('raw_gain', 'decimals')} AS gain",
        "double(raw_gain) / all_gains AS share",
    )


def compute_daily_supply(logs: DataFrame) -> DataFrame:
    """Return minted and burned amounts and the cumulative supply change per token and day.

    Days without a mint or burn are omitted.
    """
    supply_events = _with_amount_chunks(
        filter_transfer_logs(logs).filter(f"{_IS_MINT} OR {_IS_BURN}"), "block_date"
    )
    daily_totals = summarize(
        supply_events,
        ["contract_address", "block_date"],
        f"count_if({_IS_MINT}) AS mint_count",
        f"count_if({_IS_BURN}) AS burn_count",
        *bigint.alias_chunks(bigint.total(_AMOUNT_COLUMNS, where=_IS_MINT), "minted"),
        *bigint.alias_chunks(bigint.total(_AMOUNT_COLUMNS, where=_IS_BURN), "burned"),
    )
    minted = bigint.columns("minted")
    burned = bigint.columns("burned")
    running_totals = [
        f"sum({chunk}) OVER (PARTITION BY contract_address ORDER BY block_date)"
        for chunk in bigint.subtract(minted, burned)
    ]
    return daily_totals.selectExpr(
        "*", *bigint.alias_chunks(running_totals, "supply")
    ).selectExpr(
        "contract_address",
        "block_date",
        "mint_count",
        "burn_count",
        f"{bigint.to_text(minted)} AS minted",
        f"{bigint.to_text(burned)} AS burned",
        f"{bigint.to_text(bigint.columns('supply'))} AS supply_change",
    )


def get_nft_owners(logs: DataFrame, transfer_event: Event) -> DataFrame:
    """Return each NFT's owner (the latest recipient in chain order) and its mint block."""
    transfers = select_distinct_by(
        filter_event_logs(logs, [transfer_event]),
        EVENT_KEY,
        "contract_address",
        f"{decode_parameter(transfer_event.parameter('from'))} AS from_address",
        f"{decode_parameter(transfer_event.parameter('to'))} AS to_address",
        f"{parameter_word(transfer_event.parameter('tokenId'))} AS item",
    )
    nfts = summarize(
        transfers,
        ["contract_address", "item"],
        f"max_by(to_address, {CHAIN_ORDER}) AS owner",
        "max(block_number) AS last_block",
        "count(*) AS transfer_count",
        f"min(if({_IS_MINT}, block_number, NULL)) AS minted_block",
    )
    return nfts.selectExpr(
        "contract_address",
        f"{words.uint_text('item')} AS token_id",
        "owner",
        "last_block",
        f"owner = '{ZERO_ADDRESS}' AS burned",
        "transfer_count",
        "minted_block",
    )


def token_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact balance change per token and holder."""
    return compute_balance_changes(Export(spark, data_dir)["evm_logs"])


def top_token_accumulators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten holders of each token by net inflow."""
    export = Export(spark, data_dir)
    return get_top_accumulators(export["evm_logs"], export["token_registry"])


def token_daily_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's exact daily mint and burn totals and cumulative supply change."""
    return compute_daily_supply(Export(spark, data_dir)["evm_logs"])


def nft_current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current owner of each NFT."""
    export = Export(spark, data_dir)
    [transfer_event] = load_events(export["abi_files"], ["erc721_evt_transfer"])
    return get_nft_owners(export["evm_logs"], transfer_event)


def _with_amount_chunks(transfers: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate transfers with a non-null amount and split the amount into bigint chunks."""
    address_cols = ("contract_address", "from_address", "to_address")
    valid_transfers = transfers.filter("amount_word IS NOT NULL")
    return select_distinct_by(
        valid_transfers, EVENT_KEY, *address_cols, *extra_cols, "amount_word"
    ).selectExpr(
        "*", *bigint.alias_chunks(bigint.word_to_chunks("amount_word"), "amount")
    )


def _to_signed_transfers(logs: DataFrame) -> DataFrame:
    """Unpivot each transfer into a recipient row (``sign`` 1) and a sender row (``sign`` -1)."""
    signed_transfers = _with_amount_chunks(filter_transfer_logs(logs)).selectExpr(
        "*", "stack(2, to_address, 1, from_address, -1) AS (holder, sign)"
    )
    return signed_transfers.filter(f"holder != '{ZERO_ADDRESS}'")
