"""Completeness and consistency checks for the stored chain: gaps, counts, orphans and forks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export
from ledgerkit.functions.text import literal
from ledgerkit.jobs.transfers import TX_KEY
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.events import filter_transfer_logs
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.ordered import with_previous
from ledgerkit.sources import replies
from ledgerkit.warehouse.progress import Span

# Adjacent blocks are compared within these buckets to avoid a global sort of the chain.
BLOCK_SLICE = "block_number DIV 4096"


def block_gaps(blocks_df: DataFrame) -> DataFrame:
    """Return each range of missing block numbers between the lowest and highest stored block."""
    distinct_blocks_df = select_distinct_by(
        blocks_df,
        ["block_number"],
        "struct(block_number, block_time, block_date) AS block",
    )
    lagged_df = with_previous(
        distinct_blocks_df, [], ["block_number"], BLOCK_SLICE, "block"
    )
    return lagged_df.filter("block_number > previous.block_number + 1").selectExpr(
        "previous.block_number + 1 AS gap_from",
        "block_number - 1 AS gap_to",
        "block_number - previous.block_number - 1 AS missing_blocks",
        "unix_seconds(block.block_time) - unix_seconds(previous.block_time) AS gap_seconds",
        "block.block_date != previous.block_date AS crosses_date",
    )


def count_mismatches(
    blocks_df: DataFrame, count_column: str, rows: DataFrame, row_key: str, span: Span
) -> DataFrame:
    """The blocks of a span whose ``declared`` count differs from their rows in another table."""
    actual_df = summarize(
        rows.filter(span.holds()),
        ["block_number"],
        "count(*) AS stored_rows",
        f"count(DISTINCT {row_key}) AS distinct_rows",
    )
    expected_df = select_distinct_by(
        blocks_df.filter(span.holds()), ["block_number"], f"{count_column} AS declared"
    )
    problem_expr = """CASE WHEN declared IS NULL THEN 'no_block'
        WHEN distinct_rows < declared THEN 'missing'
        WHEN distinct_rows > declared THEN 'extra'
        WHEN stored_rows > distinct_rows THEN 'repeated' END"""
    return (
        expected_df.join(actual_df, "block_number", "full")
        .fillna(0, ["stored_rows", "distinct_rows"])
        .selectExpr("*", f"{problem_expr} AS problem")
        .filter("problem IS NOT NULL")
    )


def daily_orphans(events_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Count, per day, events with a matching transaction and orphans an inner join would drop."""
    event_counts_df = summarize(
        events_df,
        TX_KEY,
        "min(block_date) AS block_date",
        "count(DISTINCT evt_index) AS events",
    )
    tx_keys_df = select_distinct_by(
        transactions_df, ["block_number", "hash AS tx_hash"], "true AS found"
    )
    return summarize(
        event_counts_df.join(tx_keys_df, list(TX_KEY), "left"),
        ["block_date"],
        "sum(events) AS event_count",
        "sum(if(found, events, 0)) AS matched_count",
        "sum(if(found, 0, events)) AS orphan_count",
        "count(DISTINCT if(found, NULL, tx_hash)) AS missing_transactions",
        "min(if(found, NULL, block_number)) AS first_orphan_block",
    )


def inconsistent_replies(
    block_replies_df: DataFrame, receipt_replies_df: DataFrame
) -> DataFrame:
    """Return blocks with a parent hash mismatch or with receipts that do not match the block.

    Both indicate a reply from an abandoned fork.
    """
    blocks_df = replies.current(
        replies.BLOCK_SPEC.checked(block_replies_df),
        "reply.hash AS block_hash",
        "reply.parentHash AS parent_hash",
        "reply.transactions.hash AS sent",
    )
    receipts_df = replies.current(
        replies.RECEIPTS_SPEC.checked(receipt_replies_df),
        "reply.blockHash AS claimed_blocks",
        "reply.transactionHash AS receipted",
    )
    # Also emit each block's hash under the next block number, so replies are parsed only once.
    lagged_df = summarize(
        blocks_df.selectExpr("*", "explode(array(0, 1)) AS ahead"),
        ["block_number + ahead AS block_number"],
        *(
            f"max(if(ahead = 0, {c}, NULL)) AS {c}"
            for c in ("block_hash", "parent_hash", "sent")
        ),
        "max(if(ahead = 1, block_hash, NULL)) AS hash_before",
    ).filter("block_hash IS NOT NULL")
    mismatch_exprs = {
        "foreign_receipts": "array_remove(claimed_blocks, block_hash)",
        "missing_receipts": "array_except(sent, receipted)",
        "extra_receipts": "array_except(receipted, sent)",
    }
    findings_df = lagged_df.join(receipts_df, "block_number", "left").selectExpr(
        "block_number",
        "block_hash",
        "(parent_hash != hash_before) IS TRUE AS parent_mismatch",
        *(
            f"coalesce(array_size({array_expr}), 0) AS {name}"
            for name, array_expr in mismatch_exprs.items()
        ),
    )
    return findings_df.filter(f"parent_mismatch OR {' + '.join(mismatch_exprs)} > 0")


def check_block_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the stored block sequence, including those that cross a date boundary."""
    return block_gaps(Export(spark, data_dir)["evm_blocks"])


def check_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report committed blocks with missing, extra or duplicate transactions or logs."""
    export = Export(spark, data_dir)
    blocks_df = export["evm_blocks"]
    tx_span, log_span = export.committed(CHAIN.transactions, CHAIN.logs)
    tx_mismatches_df = count_mismatches(
        blocks_df, "number_tx", export["evm_transactions"], "hash", tx_span
    )
    log_mismatches_df = count_mismatches(
        blocks_df, "number_logs", export["evm_logs"], "log_index", log_span
    )
    return tx_mismatches_df.selectExpr(
        f"{literal(CHAIN.transactions)} AS table_name", "*"
    ).union(log_mismatches_df.selectExpr(literal(CHAIN.logs), "*"))


def check_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of committed transfers with no matching transaction."""
    export = Export(spark, data_dir)
    log_span, tx_span = export.committed(CHAIN.logs, CHAIN.transactions)
    in_common_span = (log_span & tx_span).holds()
    events_df = filter_transfer_logs(export["evm_logs"].filter(in_common_span))
    return daily_orphans(events_df, export["evm_transactions"].filter(in_common_span))


def check_node_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blocks whose current replies conflict with each other or with the previous block."""
    export = Export(spark, data_dir)
    return inconsistent_replies(export["node_blocks"], export["node_receipts"])
