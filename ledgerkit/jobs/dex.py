"""DEX tables: pools, trades, hourly candles and daily volume, across both pool types.

A swap's *net amounts* are the pool's net inflows of each of its two tokens. One pool type logs
them as signed amounts; the other logs separate input and output amounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions import words
from ledgerkit.functions.quantities import whole_tokens
from ledgerkit.functions.text import literal
from ledgerkit.functions.utc import truncated, utc_date
from ledgerkit.jobs.tokens import TOKEN_ABI, get_latest_tokens, with_fresh_metadata
from ledgerkit.jobs.transfers import TX_KEY
from ledgerkit.names import ABI_FILES, SWAP_EVENTS, VIEW_CALLS, Chain
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.events import (
    CHAIN_ORDER,
    EVENT_KEY,
    Event,
    filter_event_logs,
    matches,
    decode_parameter,
    parameter_word,
)
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.plans.job import Job, Step, first_seen_updates
from ledgerkit.sources.abi import AbiRegistry
from ledgerkit.sources.calls import answers
from ledgerkit.warehouse.layout import DAILY_SUMMARY_LAYOUT, Layout, build_daily_layout

POOL_KEY = ("pool_address", "abi")
COINS = (0, 1)
HAS_PRICE = "net0 != 0 AND net1 != 0"


def exchange_abis(abi_files: DataFrame) -> AbiRegistry:
    """Return a registry of the pool and token ABIs."""
    return AbiRegistry(abi_files, [*SWAP_EVENTS, TOKEN_ABI])


def swaps(logs: DataFrame, abis: AbiRegistry, *columns: str) -> DataFrame:
    """Return the event key and ``columns`` of deduplicated swaps with no missing amounts.

    ``columns`` may include any log column, ``pool_address``, ``abi``, ``trader`` and the net
    amounts ``net0`` and ``net1``. Net amounts are computed exactly, then converted to doubles.
    """
    events = [abis.event(name) for name in SWAP_EVENTS]

    def build_event_case(exprs: list[str]) -> str:
        cases = (
            f"WHEN topic1 = '{e.hash}' THEN {expr}"
            for e, expr in zip(events, exprs, strict=True)
        )
        return f"CASE {' '.join(cases)} END"

    is_complete = " OR ".join(f"({matches(e)} AND {_has_amounts(e)})" for e in events)
    decoded_swaps = (
        filter_event_logs(logs, events)
        .filter(is_complete)
        .selectExpr(
            "*",
            "contract_address AS pool_address",
            f"{build_event_case([literal(e.abi) for e in events])} AS abi",
            f"{build_event_case([decode_parameter(e.parameter('trader')) for e in events])} AS trader",
            *(
                f"{build_event_case([_net_amount(e, coin) for e in events])} AS net{coin}"
                for coin in COINS
            ),
        )
    )
    return select_distinct_by(decoded_swaps, EVENT_KEY, *columns)


def get_pool_tokens(calls: DataFrame, abis: AbiRegistry) -> DataFrame:
    """Return ``token0`` and ``token1`` for every pool with a ``coins`` view call result."""
    call_specs = {f"token{coin}": f"coins {coin}" for coin in COINS}
    pools_per_abi = (
        answers(calls, abis, abi, call_specs).selectExpr(
            "contract_address AS pool_address", f"{literal(abi)} AS abi", *call_specs
        )
        for abi in (abis.event(name).abi for name in SWAP_EVENTS)
    )
    return reduce(DataFrame.union, pools_per_abi)


def with_decimals(pools: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``decimals0`` and ``decimals1`` to each pool from the token registry.

    The registry is by far the larger side of the join, so it is never broadcast.
    """
    decimals = (
        get_latest_tokens(registry).select("contract_address", "decimals").hint("merge")
    )
    for coin in COINS:
        pools = join_dimension(
            pools, decimals.toDF(f"token{coin}", f"decimals{coin}"), [f"token{coin}"]
        )
    return pools


def enrich_pools(
    pools: DataFrame, calls: DataFrame, registry: DataFrame, abis: AbiRegistry
) -> DataFrame:
    """Add both tokens to pools, with symbol and decimals from the registry or else view calls."""
    legs = join_dimension(pools, get_pool_tokens(calls, abis), POOL_KEY).selectExpr(
        *pools.columns, "posexplode(array(token0, token1)) AS (coin, contract_address)"
    )
    enriched_legs = join_dimension(
        legs, get_latest_tokens(registry), ["contract_address"]
    )
    metadata_exprs = {
        "token": "contract_address",
        "symbol": "if(name IS NULL, fresh_symbol, symbol)",
        "decimals": "if(name IS NULL, fresh_decimals, decimals)",
    }
    return summarize(
        with_fresh_metadata(enriched_legs, calls, abis),
        pools.columns,
        *(
            f"max(if(coin = {coin}, {expr}, NULL)) AS {name}{coin}"
            for coin in COINS
            for name, expr in metadata_exprs.items()
        ),
    )


def trades(
    logs: DataFrame,
    transactions: DataFrame,
    calls: DataFrame,
    registry: DataFrame,
    abis: AbiRegistry,
) -> DataFrame:
    """Return the trader, tokens and amounts of swaps where one token flows in and the other out.

    Transactions and pools use sort-merge joins. Otherwise Spark would broadcast them whenever a
    step's input looks small, sending all transactions, and the pools repeatedly, via the driver.
    """
    pools = with_decimals(get_pool_tokens(calls, abis), registry)
    senders = select_distinct_by(
        transactions, ["block_number", "hash AS tx_hash"], "from_address AS tx_from"
    )
    valid_swaps = swaps(
        logs,
        abis,
        "block_date",
        "block_time",
        "tx_hash",
        *POOL_KEY,
        "trader",
        "net0",
        "net1",
    ).filter("net0 * net1 < 0")
    amount0, amount1 = (
        whole_tokens(f"abs(net{coin})", f"decimals{coin}") for coin in COINS
    )
    swaps_with_sender = join_dimension(valid_swaps, senders.hint("merge"), TX_KEY)
    return join_dimension(swaps_with_sender, pools.hint("merge"), POOL_KEY).selectExpr(
        "block_date",
        "block_number",
        "block_time",
        "evt_index",
        "tx_hash",
        "abi",
        "pool_address",
        "trader",
        "if(net0 > 0, token0, token1) AS sold_token",
        f"if(net0 > 0, {amount0}, {amount1}) AS sold_amount",
        "if(net0 > 0, token1, token0) AS bought_token",
        f"if(net0 > 0, {amount1}, {amount0}) AS bought_amount",
        "tx_from",
    )


def hourly_candles(logs: DataFrame, abis: AbiRegistry) -> DataFrame:
    """Compute hourly OHLCV candles per pool, with prices as token 1 per token 0 in raw units."""
    priced_swaps = swaps(
        logs, abis, "pool_address", "block_time", "net0", "net1"
    ).filter(HAS_PRICE)
    price_expr = "abs(net1 / net0)"
    return summarize(
        priced_swaps,
        ["pool_address", f"{truncated('block_time', 'hour')} AS hour_start"],
        f"min_by({price_expr}, {CHAIN_ORDER}) AS open_price",
        f"max({price_expr}) AS high_price",
        f"min({price_expr}) AS low_price",
        f"max_by({price_expr}, {CHAIN_ORDER}) AS close_price",
        "count(*) AS swap_count",
        *(f"sum(abs(net{coin})) AS volume{coin}" for coin in COINS),
    )


def daily_token_volume(
    logs: DataFrame, calls: DataFrame, registry: DataFrame, abis: AbiRegistry
) -> DataFrame:
    """Compute trading volume and distinct pool and trader counts per day and token."""
    swap_events = swaps(logs, abis, "block_date", *POOL_KEY, "trader", "net0", "net1")
    legs = join_dimension(
        swap_events, get_pool_tokens(calls, abis), POOL_KEY, "inner"
    ).selectExpr("*", "stack(2, token0, net0, token1, net1) AS (contract_address, net)")
    daily_totals = summarize(
        legs.filter("contract_address IS NOT NULL"),
        ["block_date", "contract_address"],
        "count(*) AS leg_count",
        "count(DISTINCT pool_address) AS pool_count",
        "count(DISTINCT trader) AS trader_count",
        "sum(abs(net)) AS raw_volume",
    )
    return join_dimension(
        daily_totals, get_latest_tokens(registry), ["contract_address"]
    ).selectExpr(
        "block_date",
        "contract_address AS token_address",
        "symbol",
        "leg_count",
        "pool_count",
        "trader_count",
        f"{whole_tokens('raw_volume', 'decimals')} AS volume",
    )


def pools_job(chain: Chain) -> Job:
    """Create the pools job. A pool's metadata is set by the run that processes its first swap."""
    logs_table, tokens_table = upstreams = chain.logs, chain.tokens

    def build(step: Step) -> DataFrame:
        abis = exchange_abis(step.whole(ABI_FILES))

        def extract_pools(df: DataFrame) -> DataFrame:
            return swaps(df, abis, *POOL_KEY).selectExpr(
                *POOL_KEY, "block_number AS first_block"
            )

        pools = first_seen_updates(step, logs_table, extract_pools)
        return enrich_pools(
            pools, step.whole(VIEW_CALLS), step.whole(tokens_table), abis
        )

    return Job(
        chain.table("dex_pools", "contract"),
        upstreams,
        build,
        Layout(index_columns=1),
        key=POOL_KEY,
        block_column="first_block",
        lookups=(VIEW_CALLS,),
    )


def trades_job(chain: Chain) -> Job:
    """Create the job for the table of trades across all DEXs."""
    logs_table, tx_table, tokens_table = upstreams = (
        chain.logs,
        chain.transactions,
        chain.tokens,
    )

    def build(step: Step) -> DataFrame:
        abis = exchange_abis(step.whole(ABI_FILES))
        calls = step.whole(VIEW_CALLS)
        return trades(
            step.read(logs_table),
            step.read(tx_table),
            calls,
            step.whole(tokens_table),
            abis,
        )

    return Job(
        chain.table("trades", "dex"),
        upstreams,
        build,
        build_daily_layout(),
        lookups=(VIEW_CALLS,),
    )


def candles_job(chain: Chain) -> Job:
    """Create the candles job, which loads complete hours incrementally."""

    def build(step: Step) -> DataFrame:
        candles = hourly_candles(
            step.read(chain.logs), exchange_abis(step.whole(ABI_FILES))
        )
        return candles.selectExpr("*", f"{utc_date('hour_start')} AS block_date")

    return Job(
        chain.table("hourly_candles", "dex"),
        (chain.logs,),
        build,
        DAILY_SUMMARY_LAYOUT,
        "hour",
    )


def token_volume_job(chain: Chain) -> Job:
    """Create the token volume job, which loads complete days incrementally."""
    logs_table, tokens_table = upstreams = chain.logs, chain.tokens

    def build(step: Step) -> DataFrame:
        abis = exchange_abis(step.whole(ABI_FILES))
        return daily_token_volume(
            step.read(logs_table),
            step.whole(VIEW_CALLS),
            step.whole(tokens_table),
            abis,
        )

    return Job(
        chain.table("daily_token_volume", "dex"),
        upstreams,
        build,
        DAILY_SUMMARY_LAYOUT,
        "day",
    )


def dex_pool_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the pools table, including token symbols and decimals."""
    return _run_job(Export(spark, data_dir), pools_job(CHAIN))


def dex_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the human-readable table of trades across all DEXs."""
    return _run_job(Export(spark, data_dir), trades_job(CHAIN))


def dex_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles for all pools, including the partial first and last hours."""
    return _run_job(Export(spark, data_dir), candles_job(CHAIN).as_snapshot()).drop(
        "block_date"
    )


def daily_dex_token_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily trading volume per token, including the partial first and last days."""
    return _run_job(Export(spark, data_dir), token_volume_job(CHAIN).as_snapshot())


def _amount_param_names(event: Event, coin: int) -> list[str]:
    base_name = f"amount{coin}"
    is_signed = any(param.name == base_name for param in event.parameters)
    return [base_name] if is_signed else [f"{base_name}In", f"{base_name}Out"]


def _has_amounts(event: Event) -> str:
    last_slot = max(
        event.parameter(name).slot
        for coin in COINS
        for name in _amount_param_names(event, coin)
    )
    return f"octet_length(data) >= {2 + 64 * (last_slot + 1)}"


def _net_amount(event: Event, coin: int) -> str:
    amounts = [
        parameter_word(event.parameter(name))
        for name in _amount_param_names(event, coin)
    ]
    return (
        words.int_to_double(*amounts)
        if len(amounts) == 1
        else words.subtract_as_double(*amounts)
    )


def _run_job(export: Export, job: Job) -> DataFrame:
    warehouse = export.in_full(
        CHAIN.logs, CHAIN.transactions, CHAIN.tokens, VIEW_CALLS, ABI_FILES
    )
    return build_table(warehouse, job)
