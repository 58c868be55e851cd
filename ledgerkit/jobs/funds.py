"""Token inflows and outflows for exchange-traded fund (ETF) wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions.utc import utc_date
from ledgerkit.jobs.transfers import (
    IS_VALID_VALUE,
    STORED_EVENT_KEY,
    get_latest_transfers,
)
from ledgerkit.names import Chain
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.plans.job import Job, Step
from ledgerkit.session import materialize
from ledgerkit.sources.uploads import FUND_WALLETS, load_fund_wallets
from ledgerkit.warehouse.layout import Layout


def filter_wallet_events(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return all stored versions of each event where any version involves one of ``wallets``.

    There are few wallets, so filtering first usually avoids shuffling the whole table.
    """
    addresses = transfers.selectExpr(
        *STORED_EVENT_KEY,
        "explode(array(lower(from_address), lower(to_address))) AS address",
    )
    event_keys = (
        join_dimension(addresses, wallets, ["address"], "inner")
        .select(*STORED_EVENT_KEY)
        .distinct()
    )
    return join_dimension(transfers, materialize(event_keys), STORED_EVENT_KEY, "inner")


def compute_daily_flows(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """Compute inflow, outflow and running net flow per fund, token and day.

    Each leg of a transfer is counted separately if its wallet tracks that direction. Inflows and
    outflows are swapped for wallets with ``inverse_values`` set.
    """
    legs = (
        get_latest_transfers(filter_wallet_events(transfers, wallets))
        .filter(IS_VALID_VALUE)
        .selectExpr(
            "lower(contract_address) AS contract_address",
            f"{utc_date('block_time')} AS block_date",
            "value",
            "stack(2, lower(to_address), true, lower(from_address), false) AS (address, receives)",
        )
    )
    is_tracked = "if(receives, track_inflow, track_outflow)"
    flows = join_dimension(legs, wallets, ["address"], "inner").filter(is_tracked)
    daily_totals = summarize(
        flows,
        ["etf_ticker", "contract_address", "block_date"],
        "count(*) AS flow_count",
        "sum(if(receives != inverse_values, value, 0)) AS inflow",
        "sum(if(receives = inverse_values, value, 0)) AS outflow",
    )
    window_spec = "PARTITION BY etf_ticker, contract_address ORDER BY block_date"
    return daily_totals.selectExpr(
        "*",
        "inflow - outflow AS net_flow",
        f"sum(inflow - outflow) OVER ({window_spec}) AS running_net_flow",
    )


def fund_flows_job(chain: Chain) -> Job:
    """Create the job for the daily fund flows snapshot table.

    A new wallet upload affects the table's entire history, so follow it with a repair run.
    """
    transfers_table = chain.transfers

    def build(step: Step) -> DataFrame:
        return compute_daily_flows(step.read(transfers_table), step.whole(FUND_WALLETS))

    layout = Layout(index_columns=3)
    return Job(
        chain.table("daily_etf_flows", "token"),
        (transfers_table,),
        build,
        layout,
        overwrite=True,
    )


def etf_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded fund wallets, build their daily flow table and return it."""
    export = Export(spark, data_dir)
    warehouse = export.in_full(CHAIN.transfers)
    load_fund_wallets(warehouse, export["etf_csv_lines"])
    return build_table(warehouse, fund_flows_job(CHAIN))
