"""Daily pipeline that loads a chain's node responses into warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerkit.analytics import estimates
from ledgerkit.export import Export
from ledgerkit.jobs import (
    calls,
    decode,
    dex,
    extract,
    funds,
    origin,
    summaries,
    tokens,
    transfers,
)
from ledgerkit.jobs.liquidity import liquidity_job
from ledgerkit.names import ABI_FILES, VIEW_CALLS, Chain
from ledgerkit.plans.job import Job
from ledgerkit.plans.runner import run_job
from ledgerkit.plans.settings import NO_LIMIT, Settings
from ledgerkit.plans.sql_job import JOB_FILES
from ledgerkit.warehouse.maintenance import retain_latest_dates
from ledgerkit.warehouse.tables import StoredTable, Warehouse


def core_jobs(chain: Chain) -> list[Job]:
    """Return the eight jobs from raw responses to enriched transfers, in dependency order."""
    return [
        origin.raw_blocks_job(chain),
        origin.raw_receipts_job(chain),
        extract.blocks_job(chain),
        extract.transactions_job(chain),
        extract.logs_job(chain),
        decode.event_job(chain, decode.TOKEN_TRANSFER),
        tokens.tokens_job(chain),
        transfers.transfers_job(chain),
    ]


def derived_jobs(chain: Chain) -> list[Job]:
    """Return the optional jobs downstream of the core tables."""
    return [
        summaries.daily_summary_job(chain),
        summaries.debuts_job(chain),
        summaries.active_contracts_job(chain),
        summaries.hourly_gas_job(chain),
        summaries.minute_activity_job(chain),
        summaries.sender_first_seen_job(chain),
        summaries.hourly_senders_job(chain),
        transfers.token_totals_job(chain),
        transfers.daily_volume_job(chain),
        funds.fund_flows_job(chain),
        dex.pools_job(chain),
        dex.trades_job(chain),
        dex.candles_job(chain),
        dex.token_volume_job(chain),
        liquidity_job(chain),
        calls.call_arguments_job(chain),
        decode.standard_transfers_job(chain),
        estimates.address_sketches_job(chain),
    ]


def get_job(chain: Chain, table_name: str) -> Job:
    """Return the built-in job for a table, including any ``<chain>_decoded.<abi>_evt_<event>``."""
    jobs = {job.output: job for job in (*core_jobs(chain), *derived_jobs(chain))}
    if table_name in jobs:
        return jobs[table_name]
    if table_name.startswith(chain.table("", "decoded")):
        return decode.event_job(chain, table_name.partition(".")[2])
    raise LookupError(
        f"no built-in job writes {table_name}; there are jobs for {sorted(jobs)}"
    )


def load_chain(
    warehouse: Warehouse, settings: Settings, jobs: Sequence[Job] | None = None
) -> list[StoredTable]:
    """Run the given jobs, or the chain's core jobs by default. Rerun to resume an interrupted load.

    Each job waits for its dependencies earlier in the list, including the job for the blocks table
    used to compute its date bounds. Independent jobs run concurrently. Retention is applied last,
    so date partitions do not expire before downstream jobs have read them.
    """
    jobs = jobs or core_jobs(settings.chain)
    futures: dict[str, Future[StoredTable]] = {}

    def run_when_ready(
        dependencies: list[Future[StoredTable]], job: Job
    ) -> StoredTable:
        for future in dependencies:
            future.result()
        return run_job(warehouse, job, replace(settings, retained_dates=NO_LIMIT))

    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in jobs:
            required_tables = {job.output, *job.upstreams, *job.after, settings.clock}
            dependencies = [
                future for name, future in futures.items() if name in required_tables
            ]
            thread_target = inheritable_thread_target(warehouse.spark)(run_when_ready)
            futures[job.output] = pool.submit(thread_target, dependencies, job)
    tables = [future.result() for future in futures.values()]
    for table in filter(StoredTable.exists, tables):
        retain_latest_dates(table, settings.retained_dates)
    return tables


def prepare_warehouse(export: Export) -> tuple[Warehouse, Settings]:
    """Create a temporary warehouse from an export and return it with its settings.

    The warehouse contains the export's node responses, view calls, ABIs and token registry.
    """
    warehouse = export.mount(export.with_all_replies(), VIEW_CALLS, ABI_FILES)
    tokens.store_registry(warehouse, export)
    return warehouse, Settings.from_file(JOB_FILES / "alpha.properties")


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all core tables from node responses and the token registry, and return the transfers."""
    return (
        load_chain(*prepare_warehouse(Export(spark, data_dir)))[-1]
        .read()
        .drop("updated_time")
    )
