"""Table layout checks: schema, partitioning and row distribution by date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerkit.export import CHAIN, STORED_TABLES, Export
from ledgerkit.functions.text import literal
from ledgerkit.jobs.upkeep import compute_daily_block_stats, import_partitioned_by_date
from ledgerkit.operators.ordered import with_previous
from ledgerkit.quality.chain import BLOCK_SLICE
from ledgerkit.session import local_frame
from ledgerkit.sources.schemas import SCHEMAS
from ledgerkit.warehouse.tables import StoredTable, Table, Warehouse

INDEX_COLUMNS = ("block_date", "block_number", "block_time")

_REPORT_SCHEMA = """table_name string, schema_ok boolean, leading_columns string,
    leading_ok boolean, partition_count bigint, first_partition string, last_partition string"""


def layout_report(
    spark: SparkSession,
    tables: Mapping[str, StoredTable],
    expected_schemas: Mapping[str, str],
    index_columns: Sequence[str] = INDEX_COLUMNS,
) -> DataFrame:
    """Validate each table's schema and leading columns, and summarize its partitions."""
    rows = []
    for name, table in tables.items():
        df, partition_by = table.read(), table.layout().partition_by
        expected = StructType.fromDDL(expected_schemas[name])
        leading_cols = df.columns[: len(index_columns)]
        partitions = [
            "/".join(
                f"{key}={value}"
                for key, value in zip(partition_by, values, strict=True)
            )
            for values in table.partitions()
            if values
        ]
        rows.append(
            (
                name,
                dict(df.dtypes)
                == {field.name: field.dataType.simpleString() for field in expected},
                ",".join(leading_cols),
                leading_cols == list(index_columns),
                len(partitions),
                min(partitions, default=None),
                max(partitions, default=None),
            )
        )
    return local_frame(spark, rows, _REPORT_SCHEMA)


def daily_distribution(rows: DataFrame) -> DataFrame:
    """Count rows and blocks per date, flagging missing dates and non-increasing block ranges."""
    # An unpartitioned window is safe here because there is only one row per date.
    date_window = "OVER (ORDER BY block_date)"
    daily_stats = compute_daily_block_stats(rows).selectExpr(
        "*",
        f"min_block > lag(min_block) {date_window} AND max_block > lag(max_block) {date_window}"
        " AS rising",
        f"coalesce(lag(block_date) {date_window} + 1, block_date) AS first_date",
    )
    date_spine = daily_stats.selectExpr(
        "*", "explode(sequence(first_date, block_date)) AS day"
    )
    return date_spine.selectExpr(
        "day AS block_date",
        *(
            f"if(day = block_date, {name}, 0) AS {name}"
            for name in ("row_count", "block_count")
        ),
        *(
            f"if(day = block_date, {name}, NULL) AS {name}"
            for name in ("min_block", "max_block")
        ),
        "day != block_date AS missing",
        "if(day = block_date, rising, NULL) AS rising",
    )


def range_report(table: Table) -> DataFrame:
    """Return one row counting a table's rows below, inside and above its committed block range."""
    committed_range = table.progress().span
    return table.read().selectExpr(
        f"{literal(table.name)} AS table_name",
        "min(block_number) AS min_block",
        "max(block_number) AS max_block",
        f"count_if(block_number < {committed_range.first}) AS rows_below",
        f"count_if({committed_range.holds()}) AS rows_inside",
        f"count_if(block_number > {committed_range.last}) AS rows_above",
    )


def date_reversals(rows: DataFrame) -> DataFrame:
    """Find blocks where ``block_date`` decreases as ``block_number`` increases.

    Each reversal means some rows are in the wrong partition, so queries that prune by date
    will miss them.
    """
    order_by = ["block_number", "block_date"]
    block_dates = rows.select(order_by).distinct().selectExpr("*", "struct(*) AS place")
    lagged = with_previous(block_dates, [], order_by, BLOCK_SLICE, "place")
    return lagged.filter("block_date < previous.block_date").selectExpr(
        *order_by,
        "previous.block_number AS previous_block",
        "previous.block_date AS previous_date",
    )


def check_committed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows inside and outside the committed block range of each chain table."""
    names = (CHAIN.blocks, CHAIN.transactions, CHAIN.logs, CHAIN.transfers)
    warehouse = Export(spark, data_dir).as_committed(*names)
    return reduce(
        DataFrame.union, (range_report(warehouse.table(name)) for name in names)
    )


def check_block_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks in the transfers table whose dates are out of order."""
    return date_reversals(Export(spark, data_dir)["token_transfers"])


def check_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transfers and logs partitioned by date, then validate the layout of both tables."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    source_to_table = {
        STORED_TABLES[name]: name for name in (CHAIN.transfers, CHAIN.logs)
    }
    tables = {
        source: import_partitioned_by_date(warehouse, name, export.as_stored(source))
        for source, name in source_to_table.items()
    }
    return layout_report(spark, tables, SCHEMAS)


def check_daily_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of stored transfers by date."""
    return daily_distribution(Export(spark, data_dir)["token_transfers"])
