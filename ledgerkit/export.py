"""Read an export directory (one ``<table>.parquet`` per input) and run one-off jobs on it.

Every library function that takes ``(spark, data_dir)`` expects this layout. Any output is written
to a scratch warehouse, so the export directory is never modified.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.functions.text import literal
from ledgerkit.names import ABI_FILES, BLOCK_REPLIES, RECEIPT_REPLIES, VIEW_CALLS, Chain
from ledgerkit.plans.job import Job
from ledgerkit.plans.runner import run_job
from ledgerkit.plans.settings import Settings
from ledgerkit.sources.schemas import SCHEMAS
from ledgerkit.warehouse.progress import EMPTY, Span
from ledgerkit.warehouse.tables import Warehouse

CHAIN = Chain("alpha")

# Maps warehouse table names to export names.
STORED_TABLES = {
    CHAIN.blocks: "evm_blocks",
    CHAIN.transactions: "evm_transactions",
    CHAIN.logs: "evm_logs",
    CHAIN.transfers: "token_transfers",
    CHAIN.tokens: "token_registry",
}
_EXPORTS = {
    **STORED_TABLES,
    BLOCK_REPLIES: "node_blocks",
    RECEIPT_REPLIES: "node_receipts",
    VIEW_CALLS: "contract_calls",
    ABI_FILES: "abi_files",
}


class Export:
    """Reader for the tables in an export directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its Parquet files."""
        return self.spark.read.parquet(self.path(table))

    def committed(self, *names: str) -> list[Span]:
        """Return each table's committed block range from the exported catalog."""
        catalog_df = self["warehouse_tables"].filter(
            f"table_name IN ({', '.join(map(literal, names))})"
        )
        rows = catalog_df.select("table_name", "from_block", "to_block").collect()
        spans = {
            name: Span.between(from_block, to_block)
            for name, from_block, to_block in rows
        }
        return [spans.get(name, EMPTY) for name in names]

    def mount(
        self, warehouse: Warehouse, *names: str, committed: Span = EMPTY
    ) -> Warehouse:
        """Mount tables under their warehouse names."""
        for name in names:
            warehouse.mount(name, partial(self.__getitem__, _EXPORTS[name]), committed)
        return warehouse

    def as_committed(self, *names: str) -> Warehouse:
        """Create a scratch warehouse with the tables mounted at their committed block ranges."""
        warehouse = Warehouse.scratch(self.spark)
        for name, span in zip(names, self.committed(*names), strict=True):
            self.mount(warehouse, name, committed=span)
        return warehouse

    def in_full(self, base_table: str, *other_tables: str) -> Warehouse:
        """Create a scratch warehouse with the tables mounted at ``base_table``'s full range."""
        span = get_block_span(self[_EXPORTS[base_table]])
        return self.mount(
            Warehouse.scratch(self.spark), base_table, *other_tables, committed=span
        )

    def with_all_replies(self) -> Warehouse:
        """Create a scratch warehouse covering every block with a block or receipt response."""
        span = get_block_span(self["node_blocks"].union(self["node_receipts"]))
        warehouse = Warehouse.scratch(self.spark)
        return self.mount(warehouse, BLOCK_REPLIES, RECEIPT_REPLIES, committed=span)


def get_block_span(rows: DataFrame) -> Span:
    """Return the span from the minimum to the maximum ``block_number``."""
    return Span.between(
        *rows.selectExpr("min(block_number)", "max(block_number)").first()
    )


def build_table(warehouse: Warehouse, job: Job) -> DataFrame:
    """Run a job on all available input and return its output table."""
    return run_job(warehouse, job, Settings(CHAIN)).read()
