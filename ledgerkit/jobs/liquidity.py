"""End-of-day reserves for each DEX pool, forward-filled over days with no activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions.quantities import whole_tokens
from ledgerkit.functions.utc import date_of_epoch
from ledgerkit.jobs.dex import COINS, exchange_abis, get_pool_tokens, with_decimals
from ledgerkit.names import ABI_FILES, VIEW_CALLS, Chain
from ledgerkit.operators.events import CHAIN_ORDER, Event, decode_event
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.plans.job import Job, Step
from ledgerkit.warehouse.layout import DAILY_SUMMARY_LAYOUT
from ledgerkit.warehouse.progress import Span

RESERVES_EVENT = "dex_pair_evt_reserves"
_MAX_DAYS = date.max.toordinal()


def compute_daily_closes(logs: DataFrame, reserves_event: Event) -> DataFrame:
    """Return the update count and closing reserves per pool and day, skipping partial updates."""
    updates = decode_event(logs, reserves_event).filter(
        "reserve0 IS NOT NULL AND reserve1 IS NOT NULL"
    )
    return summarize(
        updates,
        ["contract_address AS pool_address", "block_date"],
        "count(*) AS update_count",
        f"max_by(struct(block_number, reserve0, reserve1), {CHAIN_ORDER}) AS close",
    )


def forward_fill_reserves(
    closes: DataFrame, pools: DataFrame, end_date: date
) -> DataFrame:
    """Forward-fill closing reserves to produce one row per pool and date through ``end_date``.

    ``pools`` provides tokens and decimals. Each window partition has only one row per active day.
    """
    next_close_date = (
        "lead(block_date) OVER (PARTITION BY pool_address ORDER BY block_date)"
    )
    intervals = closes.selectExpr(
        "*", f"coalesce({next_close_date} - 1, DATE '{end_date}') AS until"
    )
    daily_reserves = join_dimension(intervals, pools, ["pool_address"]).selectExpr(
        "*", "explode(sequence(0, datediff(until, block_date))) AS days_since"
    )
    columns_per_coin = (
        (
            f"token{coin}",
            reserve,
            f"{whole_tokens(reserve, f'decimals{coin}')} AS amount{coin}",
        )
        for coin in COINS
        for reserve in [f"close.reserve{coin}"]
    )
    return daily_reserves.selectExpr(
        "block_date + days_since AS block_date",
        "pool_address",
        "if(days_since = 0, update_count, 0) AS update_count",
        "close.block_number AS as_of_block",
        *(column for columns in columns_per_coin for column in columns),
    )


def liquidity_job(chain: Chain) -> Job:
    """Create the liquidity job for complete days. A change to one day rebuilds all later days."""
    logs_table, tokens_table = upstreams = chain.logs, chain.tokens

    def build(step: Step) -> DataFrame:
        abis = exchange_abis(step.whole(ABI_FILES))
        reserves_event = abis.event(RESERVES_EVENT)
        pools = get_pool_tokens(step.whole(VIEW_CALLS), abis).filter(
            f"abi = '{reserves_event.abi}'"
        )
        closes = compute_daily_closes(step.read(logs_table), reserves_event)
        if step.job.overwrite:
            end_date = (
                step.read(logs_table).selectExpr("max(block_date)").first()[0]
                or date.min
            )
        else:
            closes = closes.union(
                _get_previous_day_closes(step, logs_table, reserves_event)
            )
            end_date = date_of_epoch(step.span.seconds("day")[1] - 1)
        pools_with_decimals = with_decimals(pools, step.whole(tokens_table))
        return step.own(forward_fill_reserves(closes, pools_with_decimals, end_date))

    output_table = chain.table("daily_liquidity", "dex")
    return Job(
        output_table, upstreams, build, DAILY_SUMMARY_LAYOUT, "day", lead_in=_MAX_DAYS
    )


def dex_daily_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the forward-filled daily reserves table for all pools."""
    warehouse = Export(spark, data_dir).in_full(
        CHAIN.logs, CHAIN.tokens, VIEW_CALLS, ABI_FILES
    )
    return build_table(warehouse, liquidity_job(CHAIN).as_snapshot())


def _get_previous_day_closes(
    step: Step, logs_table: str, reserves_event: Event
) -> DataFrame:
    """Return closes for the day before a step, from the output table if present, else from logs."""
    previous_day = Span(step.span.first - 1, step.span.first - 1)
    if previous_day & step.warehouse.table(step.job.output).progress().span:
        close_expr = "struct(as_of_block AS block_number, reserve0, reserve1) AS close"
        latest_closes = step.read(step.job.output, previous_day).selectExpr(
            "pool_address", close_expr
        )
    else:
        history = compute_daily_closes(
            step.read(logs_table, Span(0, previous_day.last)), reserves_event
        )
        latest_closes = summarize(
            history, ["pool_address"], "max_by(close, block_date) AS close"
        )
    return latest_closes.selectExpr(
        "pool_address", f"date_from_unix_date({previous_day.last})", "0L", "close"
    )
