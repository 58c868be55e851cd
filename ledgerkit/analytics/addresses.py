"""Graph analytics on token transfers between addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import Export
from ledgerkit.functions.words import ZERO_ADDRESS, ZERO_WORD
from ledgerkit.operators.events import CHAIN_ORDER, EVENT_KEY, filter_transfer_logs
from ledgerkit.operators.graph import connected_components, page_rank
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.stages import StagingArea
from ledgerkit.session import materialize
from ledgerkit.sources.uploads import parse_fund_wallets

MAX_TRACE_HOPS = 4


def extract_payments(logs: DataFrame) -> DataFrame:
    """Return transfers of a positive amount to any address other than the zero address."""
    is_payment = f"amount_word != '{ZERO_WORD}' AND to_address != '{ZERO_ADDRESS}'"
    return filter_transfer_logs(logs).filter(is_payment)


def build_payment_edges(logs: DataFrame) -> DataFrame:
    """Return a (``source``, ``target``) edge per payment, excluding mints and self-transfers."""
    payments = extract_payments(logs).filter(
        f"from_address NOT IN (to_address, '{ZERO_ADDRESS}')"
    )
    return payments.selectExpr("from_address AS source", "to_address AS target")


def trace_token_flows(
    logs: DataFrame, origins: DataFrame, max_hops: int = MAX_TRACE_HOPS
) -> DataFrame:
    """Find the addresses reachable per token from the ``address`` values in ``origins``.

    A path follows payments of a single token in strictly increasing chain order. Only the earliest
    arrival at an address affects reachability, so each hop keeps one row per token and address,
    regardless of the number of paths.
    """
    holder_keys = ["contract_address", "address"]
    recipient_keys = ["contract_address", "to_address AS address"]
    origins = origins.select("address")
    with StagingArea(logs.sparkSession) as staging:
        payments = staging.write(
            extract_payments(logs).selectExpr(
                "contract_address", "from_address AS address", "to_address", *EVENT_KEY
            )
        )
        frontier, arrivals_by_hop = (
            join_dimension(payments, origins, ["address"], "inner"),
            [],
        )
        for hop in range(1, max_hops + 1):
            arrivals = staging.write(
                summarize(frontier, recipient_keys, f"min({CHAIN_ORDER}) AS arrival")
            )
            arrivals_by_hop.append(arrivals.selectExpr("*", f"{hop} AS hop"))
            frontier = join_dimension(payments, arrivals, holder_keys, "inner").filter(
                f"{CHAIN_ORDER} > arrival"
            )
        reachable = summarize(
            reduce(DataFrame.union, arrivals_by_hop),
            holder_keys,
            "min(hop) AS hops",
            "min(arrival.block_number) AS first_block",
        )
        return materialize(
            join_dimension(reachable, origins, ["address"], "left_anti").select(
                reachable.columns
            )
        )


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payment graph's connected components to expose isolated wallet rings and chains."""
    components = connected_components(
        build_payment_edges(Export(spark, data_dir)["evm_logs"])
    )
    return components.withColumnRenamed("node", "address")


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's degrees and its PageRank after ten iterations."""
    ranks = page_rank(build_payment_edges(Export(spark, data_dir)["evm_logs"]))
    return ranks.withColumnRenamed("node", "address")


def trace_etf_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that tokens from the fund wallets may have reached within four hops."""
    export = Export(spark, data_dir)
    return trace_token_flows(
        export["evm_logs"], parse_fund_wallets(export["etf_csv_lines"])
    )
