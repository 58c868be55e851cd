"""Backfill a table of per-block aggregates, working backward from the latest block."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export
from ledgerkit.names import Chain
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.grouping import summarize
from ledgerkit.plans.job import Job, Step
from ledgerkit.plans.runner import run_job
from ledgerkit.plans.settings import Settings
from ledgerkit.plans.windows import window_count
from ledgerkit.warehouse.layout import Layout

BACKFILL_ITERATIONS = 5


def block_totals(transactions_df: DataFrame) -> DataFrame:
    """Aggregate transaction count, failure count and gas used per block."""
    return summarize(
        select_distinct_by(
            transactions_df,
            ["hash"],
            "block_date",
            "block_number",
            "success",
            "gas_used",
        ),
        ["block_date", "block_number"],
        "count(*) AS tx_count",
        "count_if(NOT success) AS failed_count",
        "sum(gas_used) AS gas_used",
    )


def block_totals_job(chain: Chain, latest_block: int) -> Job:
    """Create the incremental job for :func:`block_totals`.

    For auditing a backfill, each row records its window number, counted back from
    ``latest_block``, and the iteration that wrote it.
    """

    def build(step: Step) -> DataFrame:
        return block_totals(step.read(chain.transactions)).selectExpr(
            "*",
            f"({latest_block} - block_number) DIV {step.settings.window_blocks} + 1 AS window_no",
            f"{step.iteration} AS iteration",
        )

    layout = Layout(partition_by=("block_date",), index_columns=2)
    return Job(chain.table("block_totals"), (chain.transactions,), build, layout)


def backward_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-block table in five committed iterations, newest first, and return it."""
    warehouse = Export(spark, data_dir).as_committed(CHAIN.transactions)
    span = warehouse.table(CHAIN.transactions).progress().span
    num_windows = window_count(span, Settings.window_blocks)
    settings = Settings(
        CHAIN,
        backward=True,
        windows_per_iteration=max(math.ceil(num_windows / BACKFILL_ITERATIONS), 1),
        max_iterations=BACKFILL_ITERATIONS,
    )
    return run_job(warehouse, block_totals_job(CHAIN, span.last), settings).read()
