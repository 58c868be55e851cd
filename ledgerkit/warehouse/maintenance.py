"""Deletes, upserts, retention and compaction for stored tables.

Only partitions with affected rows are rewritten. Each change is atomic, so an interrupted job
leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.text import quoted
from ledgerkit.functions.utc import PERIOD_SECONDS
from ledgerkit.session import cached
from ledgerkit.warehouse.layout import Partition
from ledgerkit.warehouse.progress import BLOCK, RETAINED_FROM_PROPERTY, Progress, Span
from ledgerkit.warehouse.tables import StoredTable

# Table property recording the highest file count of any partition after compaction.
_COMPACTED_FILES_PROPERTY = "tidyFiles"


def delete_rows(table: StoredTable, condition: str) -> set[Partition]:
    """Delete the rows matching a SQL condition and return the affected partitions."""
    existing_df, layout = table.read(), table.layout()
    if affected := layout.partitions_of(existing_df.filter(condition)):
        retained_df = existing_df.filter(
            f"{layout.within(affected)} AND ({condition}) IS NOT TRUE"
        )
        table.replace_partitions(affected, retained_df, shuffle=False)
    return affected


def replace_rows(table: StoredTable, condition: str, rows: DataFrame) -> None:
    """Replace the rows matching a SQL condition with ``rows``, which may be derived from them."""
    existing_df, layout = table.read(), table.layout()
    with cached(rows):
        if affected := layout.partitions_of(
            existing_df.filter(condition).unionByName(rows)
        ):
            retained_df = existing_df.filter(
                f"{layout.within(affected)} AND ({condition}) IS NOT TRUE"
            )
            table.replace_partitions(affected, retained_df.unionByName(rows))


def replace_rows_by_key(
    table: StoredTable,
    keys: DataFrame,
    rows: DataFrame,
    pruning_filter: str = "true",
    properties: Mapping[str, str] | None = None,
    few_keys: bool = False,
) -> None:
    """Upsert and delete by key: replace the existing rows matching ``keys`` with ``rows``.

    The columns of ``keys``, a subset of the table's, form the join key. ``pruning_filter`` limits
    the search for matches and must hold for every row with these keys. ``properties`` are updated
    in the same commit. ``few_keys`` broadcasts the keys and copies retained rows without a shuffle.
    """
    existing_df, layout = table.read(), table.layout()
    keys = F.broadcast(keys) if few_keys else keys
    with cached(rows):
        matched_df = existing_df.filter(pruning_filter).join(
            keys, keys.columns, "left_semi"
        )
        if affected := layout.partitions_of(matched_df.unionByName(rows)):
            retained_df = existing_df.filter(layout.within(affected)).join(
                keys, keys.columns, "left_anti"
            )
            merged_df = retained_df.unionByName(
                layout.arrange(rows) if few_keys else rows
            )
            table.replace_partitions(
                affected, merged_df, properties, shuffle=not few_keys
            )


def retain_latest_dates(table: StoredTable, num_dates: int) -> set[Partition]:
    """Retain the latest ``num_dates`` dates of a table partitioned by date first; -1 retains all.

    No rows are rewritten. The committed range is trimmed in the same commit, so that downstream
    jobs do not mistake an expired date for an empty one. Returns the expired partitions.
    """
    leading_columns = table.layout().partition_by[:1]
    if num_dates < 0 or (*leading_columns, "date") not in table.read().dtypes:
        return set()
    partitions = table.partitions()
    dates = sorted({partition[0] for partition in partitions} - {None}, reverse=True)
    if expired := {
        partition for partition in partitions if partition[0] in set(dates[num_dates:])
    }:
        oldest_retained = {
            partition
            for partition in partitions
            if partition[0] in dates[:num_dates][-1:]
        }
        table.replace_partitions(
            expired, None, _build_retention_properties(table, oldest_retained)
        )
    return expired


def compact(table: StoredTable, max_files: int) -> bool:
    """Compact a table that has more than ``max_files`` files, sorting by its index columns.

    The output uses at most half the limit, so that the next append does not trigger compaction
    again. The limit applies per partition, if partitioned. Returns whether anything was rewritten.
    """
    layout = table.layout()
    to_compact = [
        partition
        for partition, count in table.file_counts().items()
        if count > max_files
    ]
    for partition in to_compact:
        df = table.read().filter(layout.within([partition]))
        # Break ties with a row hash, so that one index value can span several files.
        sort_columns = [*layout.sort_order(df), F.xxhash64(*map(quoted, df.columns))]
        compacted_df = df.repartitionByRange(*sort_columns).coalesce(
            max(max_files // 2, 1)
        )
        table.replace_partitions([partition], compacted_df, shuffle=False)
    return bool(to_compact)


def compact_partitions(
    table: StoredTable,
    max_extra_files: int,
    prune_rows: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact partitions with too many appended files into as few files as their size allows.

    Unlike :func:`compact`, this suits growing tables. The threshold is twice the post-compaction
    file count plus ``max_extra_files``, so compaction gets rarer as the table grows and the
    amortized cost per append stays constant. ``prune_rows`` may drop permanently obsolete rows.
    """
    baseline = int(table.properties().get(_COMPACTED_FILES_PROPERTY, 0))
    counts = table.file_counts()
    if to_compact := {
        partition
        for partition, count in counts.items()
        if count > 2 * baseline + max_extra_files
    }:
        df = table.read().filter(table.layout().within(to_compact))
        df = prune_rows(df) if prune_rows else df
        table.replace_partitions(to_compact, df.hint("rebalance"))
        new_counts = [
            count
            for partition, count in table.file_counts().items()
            if partition in to_compact
        ]
        table.set_properties(
            {_COMPACTED_FILES_PROPERTY: str(max([baseline, *new_counts]))}
        )


def _build_retention_properties(
    table: StoredTable, oldest_retained: set[Partition]
) -> dict[str, str]:
    """Build the properties that start the committed range at the oldest retained date, if any."""
    progress = table.progress()
    if not progress.span:
        return {}
    if not oldest_retained:
        first = progress.span.last + 1
    elif progress.grain != BLOCK:
        midnight = datetime.fromisoformat(next(iter(oldest_retained))[0]).replace(
            tzinfo=UTC
        )
        first = int(midnight.timestamp()) // PERIOD_SECONDS[progress.grain]
    elif "block_number" in (df := table.read()).columns:
        [first] = (
            df.filter(table.layout().within(oldest_retained))
            .selectExpr("min(block_number)")
            .first()
        )
    else:
        return {}
    retained_progress = Progress(
        progress.span & Span(first, progress.span.last), progress.grain
    )
    return {**retained_progress.to_properties(), RETAINED_FROM_PROPERTY: str(first)}
