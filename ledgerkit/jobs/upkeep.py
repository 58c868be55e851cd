"""Table maintenance jobs that report their results: purge, repair, retention and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.export import CHAIN, Export, get_block_span, build_table
from ledgerkit.functions.text import literal
from ledgerkit.jobs.transfers import recompute_transfers
from ledgerkit.operators.dedupe import deduplicate
from ledgerkit.operators.grouping import summarize
from ledgerkit.plans.clock import read_committed
from ledgerkit.plans.job import UNIQUE_KEY, Job, Step
from ledgerkit.plans.runner import purge_uncommitted, run_job
from ledgerkit.plans.settings import Settings
from ledgerkit.session import materialize
from ledgerkit.warehouse.clones import clone_table
from ledgerkit.warehouse.layout import build_daily_layout
from ledgerkit.warehouse.maintenance import replace_rows, retain_latest_dates
from ledgerkit.warehouse.progress import Progress, Span
from ledgerkit.warehouse.tables import StoredTable, Warehouse

RETAINED_DATES = 7
SAMPLE_ROWS = 10_000


def import_partitioned_by_date(
    warehouse: Warehouse, name: str, source_df: DataFrame
) -> StoredTable:
    """Import an exported table, partitioned by date.

    Rows are in load order, so each task writes only a few partitions without a shuffle.
    """
    return warehouse.stored(name).overwrite(
        source_df, build_daily_layout(), shuffle=False
    )


def import_job(output: str, source: str, key: Sequence[str]) -> Job:
    """Create a job that deduplicates a mounted block table on ``key`` and partitions it by date."""
    properties = {UNIQUE_KEY: ",".join(key)}

    def build(step: Step) -> DataFrame:
        return deduplicate(step.read(source), key)

    return Job(output, (source,), build, build_daily_layout(), properties=properties)


def compute_daily_block_stats(rows: DataFrame) -> DataFrame:
    """Compute the row count, distinct block count and block range per ``block_date``."""
    return summarize(
        rows,
        ["block_date"],
        "count(*) AS row_count",
        "count(DISTINCT block_number) AS block_count",
        "min(block_number) AS min_block",
        "max(block_number) AS max_block",
    )


def compare_daily_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before and after row counts and the remaining block range per ``block_date``."""
    combined = before.selectExpr("block_date", "bigint(NULL) AS block_left").union(
        after.select("block_date", "block_number")
    )
    return summarize(
        combined,
        ["block_date"],
        "count_if(block_left IS NULL) AS rows_before",
        "count(block_left) AS rows_after",
        "min(block_left) AS min_block",
        "max(block_left) AS max_block",
    )


def repair_transfers(
    table: StoredTable, transactions: DataFrame, start: int, end: int
) -> None:
    """Recompute and replace the stored transfers in blocks ``start`` through ``end``."""
    in_range = Span(start, end).holds()
    replace_rows(
        table,
        in_range,
        recompute_transfers(
            table.read().filter(in_range), transactions.filter(in_range)
        ),
    )


def foreign_rows(sample: DataFrame, source: DataFrame) -> DataFrame:
    """Return the rows of a small sample that have no null-safe match in its large source.

    The source is prefiltered by row hash to avoid shuffling its wide rows.
    """
    hashed_sample, hashed_source = (
        df.selectExpr("xxhash64(*) AS digest", "struct(*) AS content")
        for df in (sample, source)
    )
    candidates = hashed_source.join(
        hashed_sample.select("digest"), "digest", "left_semi"
    ).distinct()
    return hashed_sample.join(candidates, ["digest", "content"], "left_anti").select(
        "content.*"
    )


def confirmed_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics for the logs within the committed range."""
    export = Export(spark, data_dir)
    logs = export.as_committed(CHAIN.logs).table(CHAIN.logs)
    return compute_daily_block_stats(read_committed(logs, export["evm_blocks"]))


def purge_unconfirmed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transfers, delete those outside the committed range, and report counts per date."""
    export = Export(spark, data_dir)
    transfers = export["token_transfers"]
    table = import_partitioned_by_date(
        Warehouse.scratch(spark), CHAIN.transfers, transfers
    )
    table.set_properties(Progress(*export.committed(CHAIN.transfers)).to_properties())
    purge_uncommitted(table)
    return compare_daily_counts(transfers, table.read()).selectExpr(
        "block_date",
        "rows_after AS kept_rows",
        "rows_before - rows_after AS deleted_rows",
        "min_block",
        "max_block",
    )


def repair_block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transfers, repair the middle third of their block range, and return the table."""
    export = Export(spark, data_dir)
    transfers = export["token_transfers"]
    table = import_partitioned_by_date(
        Warehouse.scratch(spark), CHAIN.transfers, transfers
    )
    if span := get_block_span(transfers):
        third = (span.last - span.first) // 3
        repair_transfers(
            table, export["evm_transactions"], span.first + third, span.last - third
        )
    return table.read()


def retain_newest_partitions(
    spark: SparkSession, data_dir: str, retained_dates: int = RETAINED_DATES
) -> DataFrame:
    """Load the logs, drop all but the latest date partitions, and report counts per date."""
    logs = Export(spark, data_dir)["evm_logs"]
    table = import_partitioned_by_date(Warehouse.scratch(spark), CHAIN.logs, logs)
    retain_latest_dates(table, retained_dates)
    return compare_daily_counts(logs, table.read()).selectExpr(
        "block_date", "rows_after > 0 AS retained", "rows_before", "rows_after"
    )


def load_with_retention(
    spark: SparkSession, data_dir: str, retained_dates: int = RETAINED_DATES
) -> DataFrame:
    """Load and then backfill transactions under a retention policy, and summarize them by day.

    Each date in the initial load is reported with its initial and current row counts, and with its
    count in the daily table, which is null for expired or incomplete dates.
    """
    export = Export(spark, data_dir)
    source = CHAIN.table("transactions", "export")
    warehouse = export.in_full(CHAIN.blocks)
    warehouse.mount(
        source, export["evm_transactions"], *export.committed(CHAIN.transactions)
    )
    job = import_job(CHAIN.transactions, source, ["hash"])
    retention_settings = Settings(CHAIN, retained_dates=retained_dates)

    def count_rows_per_day(rows: DataFrame, alias: str) -> DataFrame:
        return summarize(rows, ["block_date"], f"count(*) AS {alias}")

    def build_daily_counts(step: Step) -> DataFrame:
        return count_rows_per_day(step.read(job.output), "tx_count")

    initial_counts = materialize(
        count_rows_per_day(build_table(warehouse, job), "loaded_rows")
    )
    run_job(warehouse, job, retention_settings)
    table = run_job(warehouse, job, replace(retention_settings, backward=True))
    daily_job = Job(
        CHAIN.table("daily_transactions"),
        (job.output,),
        build_daily_counts,
        grain="day",
    )
    return (
        initial_counts.join(
            count_rows_per_day(table.read(), "stored_rows"), "block_date", "left"
        )
        .fillna(0)
        .join(build_table(warehouse, daily_job), "block_date", "left")
        .selectExpr("*", f"{table.progress().span.first}L AS from_block")
    )


def clone_dev_sample(
    spark: SparkSession,
    data_dir: str,
    limit: int = SAMPLE_ROWS,
    target: str | None = None,
) -> DataFrame:
    """Clone a sample of the logs into a development table and return a one-row summary."""
    export = Export(spark, data_dir)
    warehouse = export.mount(Warehouse.scratch(spark), CHAIN.logs)
    clone = clone_table(warehouse, CHAIN.logs, target, limit)
    sample = clone.read()
    unmatched = foreign_rows(sample, export["evm_logs"]).select(
        F.lit(True).alias("is_foreign")
    )
    return unmatched.union(sample.select(F.lit(False))).selectExpr(
        f"{literal(clone.name)} AS table_name",
        "count_if(NOT is_foreign) AS row_count",
        f"{len(sample.columns)} AS column_count",
        "count_if(is_foreign) AS foreign_rows",
    )
