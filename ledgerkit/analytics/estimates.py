"""Approximate monitoring metrics that use bounded-size sketches to avoid costly exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions.words import ZERO_ADDRESS
from ledgerkit.names import Chain
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.events import filter_transfer_logs
from ledgerkit.operators.grouping import summarize
from ledgerkit.plans.job import Job, Step
from ledgerkit.warehouse.layout import DAILY_SUMMARY_LAYOUT

# 2 ** 14 HyperLogLog (HLL) registers give a standard error of 0.8% in at most 16 KiB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_DOUBLE_EXACT_INT_LIMIT = 2**53


def estimate_daily_distinct_counts(logs: DataFrame) -> DataFrame:
    """Return daily exact row counts and approximate distinct blocks, transactions and contracts."""
    columns = {"block": "block_number", "tx": "tx_hash", "contract": "contract_address"}
    return summarize(
        logs,
        ["block_date"],
        "count(*) AS row_count",
        *(
            f"hll_sketch_estimate(hll_sketch_agg({column}, {SKETCH_BITS})) AS {name}_estimate"
            for name, column in columns.items()
        ),
    )


def estimate_gas_price_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate gas price quantiles per day and transaction type; each is an observed price.

    The sketch uses doubles, which lose precision above 2 ** 53 wei. Those rare prices are read
    again, using predicate pushdown, to recover their exact values.
    """
    group_keys = ["block_date", "tx_type"]
    probabilities = ", ".join(map(str, QUANTILES.values()))
    approx_quantiles = summarize(
        select_distinct_by(
            transactions, ["hash"], *group_keys, "double(gas_price) AS price"
        ),
        group_keys,
        "count(*) AS tx_count",
        f"percentile_approx(price, array({probabilities}), {QUANTILE_ACCURACY}) AS prices",
    ).selectExpr(*group_keys, "tx_count", "posexplode(prices) AS (place, price)")
    exact_prices = summarize(
        transactions.filter(f"gas_price >= {_DOUBLE_EXACT_INT_LIMIT}"),
        [*group_keys, "double(gas_price) AS price"],
        "min(gas_price) AS exact",
    )
    price_expr = "coalesce(exact, cast(bigint(price) AS decimal(38, 0)))"
    return summarize(
        approx_quantiles.join(exact_prices, [*group_keys, "price"], "left"),
        [*group_keys, "tx_count"],
        *(
            f"max(if(place = {i}, {price_expr}, NULL)) AS {name}"
            for i, name in enumerate(QUANTILES)
        ),
    )


def address_sketches(logs: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of active addresses per token and day."""
    addresses = filter_transfer_logs(logs).selectExpr(
        "contract_address",
        "block_date",
        "explode(array(from_address, to_address)) AS address",
    )
    sketch_expr = (
        f"hll_sketch_agg(nullif(address, '{ZERO_ADDRESS}'), {SKETCH_BITS}) AS sketch"
    )
    return summarize(addresses, ["contract_address", "block_date"], sketch_expr)


def estimate_rolling_active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day active addresses per token using only sketches.

    A day may have several sketches, written by different runs.
    """
    group_keys = ["contract_address", "block_date"]
    daily_sketches = summarize(sketches, group_keys, "hll_union_agg(sketch) AS sketch")
    window_7d = (
        "PARTITION BY contract_address ORDER BY unix_date(block_date) RANGE 6 PRECEDING"
    )
    return daily_sketches.selectExpr(
        "contract_address",
        "block_date",
        "hll_sketch_estimate(sketch) AS active_1d",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window_7d})) AS active_7d",
    )


def address_sketches_job(chain: Chain) -> Job:
    """Create the incremental job that writes address sketches.

    Sketches are mergeable, so the job appends as blocks arrive without waiting for a full day.
    """

    def build(step: Step) -> DataFrame:
        return address_sketches(step.read(chain.logs))

    output = chain.table("address_sketches", "token")
    return Job(output, (chain.logs,), build, DAILY_SUMMARY_LAYOUT, repeatable=True)


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of blocks, transactions and contracts in the logs."""
    return estimate_daily_distinct_counts(Export(spark, data_dir)["evm_logs"])


def approx_gas_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 gas prices per day and transaction type."""
    return estimate_gas_price_quantiles(Export(spark, data_dir)["evm_transactions"])


def approx_rolling_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate daily and weekly active addresses per token."""
    warehouse = Export(spark, data_dir).in_full(CHAIN.logs)
    return estimate_rolling_active_addresses(
        build_table(warehouse, address_sketches_job(CHAIN))
    )
