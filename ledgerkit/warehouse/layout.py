"""Partitioning, clustering and sort order of a table's data files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from ledgerkit.functions.text import literal, quoted

# Partition column values as strings; empty for an unpartitioned table.
Partition = tuple[str | None, ...]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    Attributes:
        partition_by: Columns used for Hive-style directory partitioning.
        cluster_by: Columns used to range-partition rows across files.
        index_columns: Number of leading columns to sort by within each file, which makes
            Parquet's min/max statistics on them selective.
        max_files: Data file count above which the table is compacted.
        row_group_rows: Maximum rows per Parquet row group. This caps the read batch size
            regardless of reader settings, which matters for megabyte-sized rows.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    index_columns: int = 0
    max_files: int | None = None
    row_group_rows: int | None = None

    @property
    def parquet_options(self) -> dict[str, str]:
        row_limit = self.row_group_rows
        return {"parquet.block.row.count.limit": str(row_limit)} if row_limit else {}

    def arrange(self, rows: DataFrame, shuffle: bool = True) -> DataFrame:
        """Repartition and sort rows for writing, so that each task writes to few partitions.

        Pass ``shuffle=False`` if the rows of each partition are already co-located.
        """
        sort_columns = self.sort_order(rows)
        if shuffle and self.cluster_by:
            rows = rows.repartitionByRange(*sort_columns)
        elif shuffle and self.partition_by:
            rows = rows.hint("rebalance", *map(quoted, self.partition_by))
        return rows.sortWithinPartitions(*sort_columns) if sort_columns else rows

    def sort_order(self, rows: DataFrame) -> list[str]:
        """Return the quoted columns that order rows within and across files."""
        columns = (
            *self.partition_by,
            *self.cluster_by,
            *rows.columns[: self.index_columns],
        )
        return [quoted(column) for column in dict.fromkeys(columns)]

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct table partitions that ``rows`` belong to."""
        if not self.partition_by:
            return set() if rows.isEmpty() else {()}
        return {
            tuple(row) for row in rows.selectExpr(*self._values()).distinct().collect()
        }

    def within(self, partitions: Iterable[Partition]) -> str:
        """Build a SQL predicate that selects ``partitions`` and allows partition pruning."""
        if not (partitions := list(partitions)) or not self.partition_by:
            return "true" if partitions else "false"
        in_list = ", ".join(
            f"array({', '.join(map(literal, values))})" for values in partitions
        )
        return f"array({', '.join(self._values())}) IN ({in_list})"

    def partition_at(self, path: str) -> Partition:
        """Parse partition values from a path such as ``.../block_date=2025-03-01``."""
        segments = (
            path.split("/")[-len(self.partition_by) :] if self.partition_by else []
        )
        values = (unquote(segment.partition("=")[2]) for segment in segments)
        return tuple(
            None if value == _NULL_PARTITION_VALUE else value for value in values
        )

    def clause(self, partition: Partition) -> str:
        """Build the SQL ``PARTITION (...)`` clause for a partition."""
        assignments = (
            f"{quoted(column)} = {'NULL' if value is None else literal(value)}"
            for column, value in zip(self.partition_by, partition, strict=True)
        )
        return f"PARTITION ({', '.join(assignments)})"

    def _values(self) -> list[str]:
        return [f"nullif(string({quoted(column)}), '')" for column in self.partition_by]


def build_daily_layout(*cluster_by: str) -> Layout:
    """Build a block table layout: daily partitions, with date, number and time as index columns.

    End ``cluster_by`` with the row key, so that even a very large block can be split across tasks.
    """
    return Layout(partition_by=("block_date",), cluster_by=cluster_by, index_columns=3)


# Layout for summary tables with many rows per day, keyed by their first two columns.
DAILY_SUMMARY_LAYOUT = Layout(partition_by=("block_date",), index_columns=2)
