"""Identify blocks that must be refetched because they have no valid node response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import Export
from ledgerkit.operators.grouping import summarize
from ledgerkit.plans.settings import Settings
from ledgerkit.sources import replies


def blocks_without_valid_reply(
    block_responses: DataFrame,
    receipt_responses: DataFrame,
    max_retries: int = Settings.max_retries,
) -> DataFrame:
    """Report attempts and retry exhaustion for each ``source`` and block with no valid response."""
    columns = ("block_number", "fetched_at", "reason IS NULL AS is_valid")
    attempts = (
        replies.BLOCK_SPEC.checked(block_responses)
        .selectExpr("'blocks' AS source", *columns)
        .union(
            replies.RECEIPTS_SPEC.checked(receipt_responses).selectExpr(
                "'receipts'", *columns
            )
        )
        .distinct()
    )
    source_aggs = ", ".join(
        f"""struct('{source}' AS source,
            count_if(source = '{source}') AS attempts,
            max(if(source = '{source}', fetched_at, NULL)) AS last_attempt,
            bool_or(source = '{source}' AND is_valid) AS is_answered)"""
        for source in ("blocks", "receipts")
    )
    blocks = summarize(attempts, ["block_number"], f"array({source_aggs}) AS sources")
    return (
        blocks.selectExpr("block_number", "inline(sources)")
        .filter("NOT is_answered")
        .selectExpr(
            "source",
            "block_number",
            "attempts",
            "last_attempt",
            f"attempts > {max_retries} AS exhausted",
        )
    )


def blocks_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks with only missing or invalid responses, flagging those with no retries left."""
    export = Export(spark, data_dir)
    return blocks_without_valid_reply(export["node_blocks"], export["node_receipts"])
