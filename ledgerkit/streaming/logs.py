"""Streams that maintain the logs table and its hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerkit.functions.utc import PERIOD_SECONDS, date_of_epoch, truncated
from ledgerkit.jobs.extract import explode_logs
from ledgerkit.operators.dedupe import latest_by, deduplicate
from ledgerkit.operators.events import IS_TOKEN_TRANSFER, LOG_KEY, TOPICS
from ledgerkit.operators.grouping import summarize
from ledgerkit.sources import replies
from ledgerkit.streaming.feeds import Feed
from ledgerkit.warehouse.layout import Layout
from ledgerkit.warehouse.progress import Span
from ledgerkit.warehouse.tables import Warehouse

BUCKET_BLOCKS = 2_000

_HOUR = PERIOD_SECONDS["hour"]
_LOG_COLUMNS = (
    *LOG_KEY,
    "fetched_at",
    "block_hash",
    "contract_address",
    *TOPICS,
    "data",
    "tx_hash",
)
# Table property that stores the start of the latest hour, which is not published yet.
_OPEN_HOUR_PROPERTY = "openHourEpochSecond"


def logs_feed(warehouse: Warehouse, name: str, receipt_replies: DataFrame) -> Feed:
    """Build a log extraction feed in which a newer valid response replaces all logs of its block.

    New blocks are appended, and existing ones are rewritten only when a response supersedes them.
    The ``<name>_versions`` table records when each block was fetched, including blocks without
    logs, to detect stale responses that arrive late.
    """
    version_key = ["block_number", "fetched_at", "bucket"]
    valid_df = (
        replies.RECEIPTS_SPEC.checked(receipt_replies)
        .filter("reason IS NULL")
        .selectExpr(
            "block_number",
            "fetched_at",
            f"block_number DIV {BUCKET_BLOCKS} AS bucket",
            "reply",
        )
    )
    layout = Layout(partition_by=("bucket",), index_columns=2)
    table = warehouse.stored(name)
    versions = warehouse.stored(f"{name}_versions")

    def extract_logs(parsed_df: DataFrame) -> DataFrame:
        return explode_logs(parsed_df, *version_key).select(*_LOG_COLUMNS, "bucket")

    def process_batch(batch_df: DataFrame) -> None:
        bounds = summarize(
            batch_df, ["bucket"], "min(block_number)", "max(block_number)"
        ).collect()
        if not bounds:
            return
        buckets, min_blocks, max_blocks = zip(*bounds)
        block_range = Span(min(min_blocks), max(max_blocks))
        predicate = (
            f"bucket IN ({', '.join(map(str, buckets))}) AND {block_range.holds()}"
        )
        versions.append(batch_df.select(version_key), shuffle=False)
        latest_df = latest_by(
            versions.read().filter(predicate), ["block_number"], "fetched_at"
        )
        stored_df = table.read().filter(predicate).select(version_key).distinct()
        # Skip versions that are already stored so that replaying a batch is idempotent.
        missing_df = latest_df.join(stored_df, version_key, "left_anti")
        upserts = deduplicate(
            batch_df.join(missing_df, version_key, "left_semi"), ["block_number"]
        )
        if stale := layout.partitions_of(
            stored_df.join(latest_df, version_key, "left_anti")
        ):
            is_stale = layout.within(stale)
            retained_df = (
                table.read()
                .filter(is_stale)
                .join(missing_df, "block_number", "left_anti")
            )
            table.replace_partitions(
                stale, retained_df.union(extract_logs(upserts.filter(is_stale)))
            )
            process_batch(batch_df.filter(f"NOT {is_stale}"))
        else:
            table.append(extract_logs(upserts))

    table.create(extract_logs(valid_df).schema, layout)
    versions.create(valid_df.select(version_key).schema, layout)
    return Feed(
        valid_df,
        table,
        process_batch,
        lambda df: df.drop("bucket"),
        side_tables=[versions],
    )


def hourly_counts_feed(warehouse: Warehouse, name: str, logs: DataFrame) -> Feed:
    """Build a feed of hourly log counts per contract, publishing an hour once a later one begins.

    The ``<name>_seen`` table stores a narrow projection of each log. Hours that a batch affects or
    closes are recomputed from it, so late logs update their hour and duplicates have no effect.
    """
    projected_df = logs.selectExpr(
        "block_date",
        f"{truncated('block_time', 'hour')} AS hour_start",
        *LOG_KEY,
        "contract_address",
        f"({IS_TOKEN_TRANSFER}) IS TRUE AS is_transfer",
    )
    table = warehouse.stored(name)
    state_table = warehouse.stored(f"{name}_seen")

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return summarize(
            deduplicate(df, LOG_KEY),
            ["block_date", "hour_start", "contract_address"],
            "count(*) AS log_count",
            "count_if(is_transfer) AS transfer_count",
            "max(block_number) AS last_block",
        )

    def process_batch(batch_df: DataFrame) -> None:
        hours_df = batch_df.selectExpr("unix_seconds(hour_start) AS start").distinct()
        hours = {row.start for row in hours_df.collect()}
        if not hours:
            return
        state_table.append(batch_df, shuffle=False)
        if previous_open_hour := table.properties().get(_OPEN_HOUR_PROPERTY):
            hours.add(int(previous_open_hour))
        properties = {_OPEN_HOUR_PROPERTY: str(max(hours))}
        closed_hours = hours - {max(hours)}
        if not closed_hours:
            table.set_properties(properties)
            return
        dates = {(str(date_of_epoch(hour)),) for hour in closed_hours}
        retained_df = table.read().filter(
            f"{layout.within(dates)} AND NOT ({_build_hours_predicate(closed_hours)})"
        )
        recomputed_df = aggregate_hourly(
            state_table.read().filter(_build_hours_predicate(closed_hours))
        )
        table.replace_partitions(
            dates, retained_df.unionByName(recomputed_df), properties
        )

    layout = Layout(partition_by=("block_date",), index_columns=3)
    state_table.create(projected_df.schema, layout)
    table.create(aggregate_hourly(projected_df).schema, layout)
    return Feed(projected_df, table, process_batch, side_tables=[state_table])


def _build_hours_predicate(hour_starts: set[int]) -> str:
    """Build a SQL predicate for the given hours, merging consecutive hours into ranges."""
    range_starts = sorted(
        start for start in hour_starts if start - _HOUR not in hour_starts
    )
    range_ends = sorted(
        start for start in hour_starts if start + _HOUR not in hour_starts
    )
    return " OR ".join(
        f"block_date BETWEEN DATE '{date_of_epoch(first)}' AND DATE '{date_of_epoch(last)}'"
        f" AND hour_start BETWEEN timestamp_seconds({first}) AND timestamp_seconds({last})"
        for first, last in zip(range_starts, range_ends, strict=True)
    )
