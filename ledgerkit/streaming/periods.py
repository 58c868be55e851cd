"""Windowed counts with a watermark, for feeds whose lateness is known to be bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.events import LOG_KEY


def period_counts(logs: DataFrame, grain: str, watermark_delay: str) -> DataFrame:
    """Count distinct logs per contract and UTC minute, hour or day, for any append-mode sink.

    Each window is emitted once, when event time is ``watermark_delay`` (e.g. ``"10 minutes"``) past
    its end, and its state is then evicted. Logs arriving after that are dropped; if that can
    happen, use :func:`ledgerkit.streaming.logs.hourly_counts_feed`, which handles late data.
    """
    deduped_df = (
        logs.select(*LOG_KEY, "block_time", "contract_address")
        .withWatermark("block_time", watermark_delay)
        .dropDuplicates([*LOG_KEY, "block_time"])
    )
    counts = deduped_df.groupBy(
        F.window("block_time", f"1 {grain}"), "contract_address"
    ).count()
    return counts.selectExpr(
        "window.start AS period_start", "contract_address", "count AS logs"
    )
