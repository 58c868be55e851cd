"""Streaming file sources and a runner that writes streams to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.session import cached
from ledgerkit.sources.schemas import SCHEMAS
from ledgerkit.warehouse.maintenance import compact_partitions
from ledgerkit.warehouse.tables import StoredTable


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame, its target table and the function that writes each micro-batch.

    The target has no committed range, so batch jobs will not write to it. Likewise, a feed will
    not write to a batch job's table.

    Attributes:
        current: Transforms the stored rows into the view returned to readers.
        condensed: Drops permanently obsolete rows during compaction.
        side_tables: Additional tables that store the feed's state.
        tidy_every: Number of batches between small-file compactions.
    """

    rows: DataFrame
    table: StoredTable
    apply: Callable[[DataFrame], None]
    current: Callable[[DataFrame], DataFrame] = _identity
    condensed: Callable[[DataFrame], DataFrame] = _identity
    side_tables: Sequence[StoredTable] = ()
    tidy_every: int = 64

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, checkpointing in the table's root directory."""
        if self.table.progress().span:
            raise ValueError(
                f"{self.table.name} is loaded by a job; give the feed its own table"
            )
        writer = self.rows.writeStream.foreachBatch(self._process)
        writer = writer.option("checkpointLocation", f"{self.table.home}/_checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop the stream and read the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.current(self.table.read())

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.apply(batch_df)
        if (batch_id + 1) % self.tidy_every == 0:
            compact_partitions(self.table, self.tidy_every // 2, self.condensed)
            for table in self.side_tables:
                compact_partitions(table, self.tidy_every // 2, DataFrame.distinct)


def read_parquet_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
