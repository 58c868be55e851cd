"""The origin layer: one validated raw reply per block, from which all other tables derive.

Each row stores its reply's fetch time. Later runs use it to detect late-arriving replies for
committed blocks; these are ingested and the changes propagate to downstream tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions.utc import utc_date
from ledgerkit.names import BLOCK_REPLIES, RECEIPT_REPLIES, Chain
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.joins import MAX_BROADCAST_KEYS, filter_by_keys
from ledgerkit.operators.stages import StagingArea
from ledgerkit.plans.job import Job, Step, with_load_time
from ledgerkit.sources import replies
from ledgerkit.warehouse.layout import build_daily_layout
from ledgerkit.warehouse.maintenance import delete_rows
from ledgerkit.warehouse.tables import StoredTable, Warehouse

REJECTED_SUFFIX = "_rejected"
RAW_LAYOUT = replace(build_daily_layout(), row_group_rows=64)
_REPLY_KEY = ["block_number", "fetched_at"]
_LOAD_COLUMNS = ("updated_time", "fetched_at")


def vet_blocks(block_replies: DataFrame) -> DataFrame:
    """Validate block replies, adding a rejection ``reason`` or the time and transaction count."""
    return replies.BLOCK_SPEC.checked(block_replies).selectExpr(
        "* EXCEPT (reply)",
        f"if(reason IS NULL, {replies.BLOCK_TIME}, NULL) AS block_time",
        "array_size(reply.transactions) AS number_tx",
    )


def vet_receipts(receipt_replies: DataFrame) -> DataFrame:
    """Validate receipt replies, adding a rejection ``reason`` or the receipt and log counts."""
    return replies.RECEIPTS_SPEC.checked(receipt_replies).selectExpr(
        "* EXCEPT (reply)",
        "array_size(reply) AS number_tx",
        "aggregate(reply, 0, (logs, receipt) -> logs + array_size(receipt.logs)) AS number_logs",
    )


def raw_blocks(validated_replies: DataFrame) -> DataFrame:
    """Return one row per block, with its latest valid reply unchanged in ``transactions``."""
    return replies.current(
        validated_replies, "block_time", "payload", "number_tx"
    ).selectExpr(
        f"{utc_date('block_time')} AS block_date",
        "block_number",
        "block_time",
        "payload AS transactions",
        "number_tx",
        "fetched_at",
    )


def raw_receipts(validated_replies: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per landed block with receipts, using the block's time as they have none."""
    block_times = blocks.select("block_date", "block_number", "block_time")
    latest_receipts = replies.current(
        validated_replies, "payload AS block_receipt", "number_tx", "number_logs"
    )
    return latest_receipts.join(block_times, "block_number").select(
        *block_times.columns, "block_receipt", "number_tx", "number_logs", "fetched_at"
    )


def raw_blocks_job(chain: Chain) -> Job:
    """Create the landing job for block replies; invalid ones go to ``<table>_rejected``."""
    spec = _LandingSpec(
        BLOCK_REPLIES, vet_blocks, lambda _, df: raw_blocks(df), "transactions"
    )
    return spec.job(chain.raw_blocks)


def raw_receipts_job(chain: Chain) -> Job:
    """Create the job for receipts of landed blocks; invalid replies go to ``<table>_rejected``."""

    def build_raw_receipts(step: Step, validated_replies: DataFrame) -> DataFrame:
        blocks = step.read(chain.raw_blocks).select(
            "block_date", "block_number", "block_time"
        )
        if step.span.size <= MAX_BROADCAST_KEYS:
            # One row per block, so the span bounds the size. Broadcast to avoid shuffling payloads.
            blocks = F.broadcast(blocks)
        return raw_receipts(validated_replies, blocks)

    spec = _LandingSpec(
        RECEIPT_REPLIES, vet_receipts, build_raw_receipts, "block_receipt"
    )
    return spec.job(chain.raw_receipts, chain.raw_blocks)


def with_origin_views(export: Export, *table_names: str) -> Warehouse:
    """Return a temporary warehouse with the given origin tables mounted as lazy views."""
    warehouse = export.with_all_replies()
    blocks = raw_blocks(vet_blocks(export["node_blocks"]))
    views = {
        CHAIN.raw_blocks: blocks,
        CHAIN.raw_receipts: lambda: raw_receipts(
            vet_receipts(export["node_receipts"]), blocks
        ),
    }
    for name in table_names:
        source = warehouse.table(
            BLOCK_REPLIES if name == CHAIN.raw_blocks else RECEIPT_REPLIES
        )
        warehouse.mount(name, views[name], source.progress().span, source)
    return warehouse


def land_transaction_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the node's block replies and return the stored table without its load time."""
    warehouse = Export(spark, data_dir).in_full(BLOCK_REPLIES)
    return build_table(warehouse, raw_blocks_job(CHAIN)).drop(*_LOAD_COLUMNS)


def land_blocks_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the node's receipt replies and return the stored table without its load time."""
    warehouse = with_origin_views(Export(spark, data_dir), CHAIN.raw_blocks)
    return build_table(warehouse, raw_receipts_job(CHAIN)).drop(*_LOAD_COLUMNS)


@dataclass(frozen=True)
class _LandingSpec:
    """Landing job configuration: source table, validator, transformation and payload column."""

    source: str
    vet: Callable[[DataFrame], DataFrame]
    landed: Callable[[Step, DataFrame], DataFrame]
    payload: str

    def job(self, output_table: str, *upstreams: str) -> Job:
        upstreams = (self.source, *upstreams)
        return Job(
            output_table,
            upstreams,
            self.build,
            RAW_LAYOUT,
            ordered=True,
            amended=self.amended,
        )

    def build(self, step: Step) -> DataFrame:
        """Validate the step's replies and return the rows to land.

        Payloads are shuffled once: deduplication and the write share the block range partitioning.
        """
        validated_replies = self.vet(
            step.read(self.source).repartitionByRange("block_number")
        )
        if step.span and not step.only:
            validated_replies = step.keep(validated_replies)
            if (rejected_table := _rejected(step)).exists():
                delete_rows(rejected_table, step.span.holds())
            _quarantine_invalid_rows(rejected_table, validated_replies)
        return with_load_time(self.landed(step, validated_replies))

    def amended(self, step: Step) -> DataFrame | None:
        """Return committed blocks whose new valid reply differs from the stored one, if any.

        New replies are detected by key alone, so no payloads are read when there are none.
        """
        source_replies, existing = step.read(self.source), step.among(step.existing())
        existing_keys = existing.selectExpr("block_number", "fetched_at AS landed_at")
        new_keys = source_replies.select(_REPLY_KEY).join(
            existing_keys, "block_number", "left"
        )
        new_keys = new_keys.filter(
            "landed_at IS NULL OR fetched_at > landed_at"
        ).select(_REPLY_KEY)
        if (rejected_table := _rejected(step)).exists():
            new_keys = new_keys.join(rejected_table.read(), _REPLY_KEY, "left_anti")
        staging = step.resources.enter_context(StagingArea(step.warehouse.spark))
        new_keys, key_count = staging.measure(new_keys.distinct())
        if not key_count:
            return None

        def filter_affected_blocks(df: DataFrame) -> DataFrame:
            return filter_by_keys(
                df, F.col("block_number"), new_keys.select("block_number"), key_count
            )

        validated_replies = step.keep(
            self.vet(
                filter_affected_blocks(source_replies).join(
                    new_keys, _REPLY_KEY, "left_semi"
                )
            )
        )
        if not validated_replies.filter("reason IS NOT NULL").isEmpty():
            _quarantine_invalid_rows(rejected_table, validated_replies)
        existing = filter_affected_blocks(existing)
        old_digests, new_digests = (
            df.selectExpr(
                "block_number", "block_time", f"sha2({self.payload}, 256) AS digest"
            )
            for df in (
                existing.filter(RAW_LAYOUT.within(RAW_LAYOUT.partitions_of(existing))),
                self.landed(step, validated_replies),
            )
        )
        changed_blocks = new_digests.join(
            old_digests, ["block_number", "digest"], "left_anti"
        )
        # A new reply may change a block's timestamp, so rows at the old one must be cleared too.
        return changed_blocks.unionByName(
            old_digests.join(changed_blocks, "block_number", "left_semi")
        )


def _rejected(step: Step) -> StoredTable:
    return step.warehouse.stored(step.job.output + REJECTED_SUFFIX)


def _quarantine_invalid_rows(table: StoredTable, validated_replies: DataFrame) -> None:
    invalid_rows = with_load_time(
        select_distinct_by(
            validated_replies.filter("reason IS NOT NULL"),
            _REPLY_KEY,
            "reason",
            "payload",
        )
    )
    table.create(
        invalid_rows.schema, replace(RAW_LAYOUT, partition_by=(), index_columns=1)
    )
    table.append(invalid_rows)
