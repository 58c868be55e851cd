"""Value transfers in a common quote token using an as-of join to the latest prior swap price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.export import Export
from ledgerkit.functions import words
from ledgerkit.functions.text import literal
from ledgerkit.jobs.dex import (
    HAS_PRICE,
    POOL_KEY,
    exchange_abis,
    get_pool_tokens,
    swaps,
)
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.events import EVENT_KEY, filter_transfer_logs
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.ordered import with_previous
from ledgerkit.session import materialize
from ledgerkit.sources.abi import AbiRegistry

# Sort each token's history in buckets of this many blocks to spread hot tokens across tasks.
BLOCKS_PER_BUCKET = 128
# A block with more logs than this is split further.
CROWDED_BLOCK_LOGS = 4_096


def get_most_transferred_token(logs: DataFrame) -> str | None:
    """Return the address of the token with the most transfers, breaking ties by lowest address."""
    transfers = select_distinct_by(
        filter_transfer_logs(logs), EVENT_KEY, "contract_address"
    )
    counts = summarize(transfers, ["contract_address"], "count(*) AS transfers")
    top_token = counts.orderBy(F.desc("transfers"), "contract_address").first()
    return top_token and top_token.contract_address


def extract_swap_prices(
    logs: DataFrame, calls: DataFrame, abis: AbiRegistry, quote_token: str | None
) -> DataFrame:
    """Return the base token's ``price`` in raw units for each swap against the quote token."""
    quote_sql = literal(quote_token)
    pairs = get_pool_tokens(calls, abis).filter(
        f"(token0 = {quote_sql}) != (token1 = {quote_sql})"
    )
    priced_swaps = swaps(logs, abis, *POOL_KEY, "net0", "net1").filter(HAS_PRICE)
    return join_dimension(priced_swaps, pairs, POOL_KEY, "inner").selectExpr(
        *EVENT_KEY,
        f"if(token0 = {quote_sql}, token1, token0) AS contract_address",
        f"abs(if(token0 = {quote_sql}, net0 / net1, net1 / net0)) AS price",
    )


def with_range_buckets(events: DataFrame, logs: DataFrame) -> DataFrame:
    """Add a ``stretch`` key that splits the chain into buckets of at most half a million logs.

    Each bucket is a block range. Ranges containing an oversized block are split further by block
    and log index. Such blocks are rare, so the scan for them skips nearly all data.
    """
    bucket_expr = f"block_number DIV {BLOCKS_PER_BUCKET} AS run"
    skewed_buckets = logs.filter(f"log_index >= {CROWDED_BLOCK_LOGS}").selectExpr(
        bucket_expr, "true AS is_crowded"
    )
    sub_bucket_expr = f"if(is_crowded, struct(block_number, evt_index DIV {CROWDED_BLOCK_LOGS}), NULL)"
    bucketed = join_dimension(
        events.selectExpr("*", bucket_expr),
        materialize(skewed_buckets.distinct()),
        ["run"],
    )
    return bucketed.selectExpr(
        *events.columns, f"struct(run, {sub_bucket_expr}) AS stretch"
    )


def compute_transfer_values(
    logs: DataFrame, calls: DataFrame, abis: AbiRegistry, quote_token: str | None
) -> DataFrame:
    """Value each transfer with a non-null amount in raw units of the quote token.

    The value is null until the transferred token has a price.
    """
    transfers = (
        filter_transfer_logs(logs)
        .filter("amount_word IS NOT NULL")
        .selectExpr(
            *EVENT_KEY,
            "contract_address",
            f"{words.uint_to_double('amount_word')} AS amount",
        )
    )
    prices = materialize(
        extract_swap_prices(logs, calls, abis, quote_token)
    ).selectExpr(*EVENT_KEY, "contract_address", "struct(block_number, price) AS quote")
    events = with_range_buckets(
        transfers.unionByName(prices, allowMissingColumns=True), logs
    )
    timeline = with_previous(
        events, ["contract_address"], EVENT_KEY, "stretch", "quote", has_repeats=True
    )
    return timeline.filter("amount IS NOT NULL").selectExpr(
        *EVENT_KEY,
        "contract_address",
        "previous.block_number AS price_block",
        f"amount * if(contract_address = {literal(quote_token)}, 1, previous.price) AS quote_value",
    )


def transfers_in_quote_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value all transfers using the most transferred token as the quote token."""
    export = Export(spark, data_dir)
    logs = export["evm_logs"]
    abis = exchange_abis(export["abi_files"])
    return compute_transfer_values(
        logs, export["contract_calls"], abis, get_most_transferred_token(logs)
    )
