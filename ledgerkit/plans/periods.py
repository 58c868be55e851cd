"""Compute the time ranges that catalog tables cover and the periods that are ready to process."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.catalog.lineage import TABLE_CHAIN_EXPR, build_upstream_edges
from ledgerkit.export import CHAIN, Export
from ledgerkit.functions.text import literal
from ledgerkit.functions.utc import PERIOD_SECONDS, period_number, period_start
from ledgerkit.names import Chain
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_ranges
from ledgerkit.operators.ordered import explode_range
from ledgerkit.plans.backlog import committed_blocks


def with_time_bounds(ranges_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add the known block count and the earliest and latest block time to each block range."""
    block_times_df = select_distinct_by(
        blocks_df, ["block_number"], "unix_seconds(block_time) AS second"
    )
    range_columns = ["from_block", "to_block"]
    time_bounds_df = summarize(
        join_ranges(
            block_times_df,
            ranges_df.select(range_columns).distinct(),
            "block_number",
            *range_columns,
        ),
        range_columns,
        "count(*) AS known_blocks",
        "min(second) AS from_epoch_second",
        "max(second) AS to_epoch_second",
    )
    joined_df = ranges_df.join(time_bounds_df, range_columns, "left").fillna(
        0, "known_blocks"
    )
    return joined_df.select(*ranges_df.columns, *time_bounds_df.columns[2:])


def hourly_block_ranges(blocks_df: DataFrame) -> DataFrame:
    """Return each hour's block range and end-of-hour chain head, including hours with no blocks."""
    hourly_df = summarize(
        blocks_df,
        [f"{period_number('block_time', 'hour')} AS mined_hour"],
        "count(DISTINCT block_number) AS block_count",
        "min(block_number) AS first_block",
        "max(block_number) AS last_block",
    )
    # This window is unpartitioned, but its input is only one row per hour (under 9,000 per year).
    over_clause = "OVER (ORDER BY mined_hour)"
    hour_ranges_df = hourly_df.selectExpr(
        "*",
        f"coalesce(lead(mined_hour) {over_clause} - 1, mined_hour) AS idle_until",
        f"max(last_block) {over_clause} AS head_block",
    )
    return explode_range(hour_ranges_df, "mined_hour", "idle_until", "hour").selectExpr(
        f"{period_start('hour', 'hour')} AS hour_start",
        "if(hour = mined_hour, block_count, 0) AS block_count",
        "if(hour = mined_hour, first_block, NULL) AS first_block",
        "if(hour = mined_hour, last_block, NULL) AS last_block",
        "head_block",
    )


def pending_periods(
    tables_df: DataFrame, blocks_df: DataFrame, chain: Chain
) -> DataFrame:
    """Return the uncommitted periods of a chain's time tables that all upstreams fully cover."""
    period_lengths_sql = ", ".join(
        f"'{grain}', {seconds}" for grain, seconds in PERIOD_SECONDS.items()
    )
    time_tables_df = tables_df.selectExpr(
        "*", f"map({period_lengths_sql})[frequent_type] AS length"
    ).filter("length > 0")
    coverage_exprs = [
        "table_name AS upstream",
        "from_epoch_second AS since",
        "to_epoch_second AS until",
    ]
    coverage_df = (
        with_time_bounds(committed_blocks(tables_df), blocks_df)
        .selectExpr(*coverage_exprs)
        .union(time_tables_df.selectExpr(*coverage_exprs))
    )
    chain_tables_df = time_tables_df.filter(
        f"{TABLE_CHAIN_EXPR} = {literal(chain.name)}"
    )
    common_coverage_df = summarize(
        build_upstream_edges(chain_tables_df).join(coverage_df, "upstream", "left"),
        ["table_name"],
        "max(since) AS since",
        "min(until) AS until",
        "every(since IS NOT NULL AND until IS NOT NULL) AS is_covered",
    ).filter("is_covered")
    periods_df = explode_range(
        chain_tables_df.join(common_coverage_df, "table_name"),
        first="ceil(since / length)",
        last="floor(until / length) - 1",
        name="period",
    )
    is_committed = (
        "period * length >= from_epoch_second AND period * length < to_epoch_second"
    )
    return periods_df.filter(f"({is_committed}) IS NOT TRUE").selectExpr(
        "table_name",
        "timestamp_seconds(period * length) AS period_start",
        "timestamp_seconds((period + 1) * length) AS period_end",
        "frequent_type",
    )


def block_range_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the committed range of each of the chain's block tables to a time range."""
    export = Export(spark, data_dir)
    chain_tables_df = export["warehouse_tables"].filter(
        f"{TABLE_CHAIN_EXPR} = {literal(CHAIN.name)}"
    )
    return with_time_bounds(committed_blocks(chain_tables_df), export["evm_blocks"])


def hour_to_block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each hour to its block range, so time-based jobs can read block tables by number."""
    return hourly_block_ranges(Export(spark, data_dir)["evm_blocks"])


def ready_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes, hours and days that the chain's time tables can process next."""
    export = Export(spark, data_dir)
    return pending_periods(export["warehouse_tables"], export["evm_blocks"], CHAIN)
