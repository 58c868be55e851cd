"""Table and column profiling for the warehouse catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import STORED_TABLES, Export
from ledgerkit.functions.text import literal, quoted
from ledgerkit.functions.utc import utc_text
from ledgerkit.operators.grouping import summarize
from ledgerkit.warehouse.tables import StoredTable, Warehouse

TABLE_PROFILES = "catalog.tables"
COLUMN_PROFILES = "catalog.columns"
STORAGE_DETAILS = "catalog.storage"
EXAMPLE_LENGTH = 80


def table_profiles(frames: Mapping[str, DataFrame], tables: DataFrame) -> DataFrame:
    """Return each table's committed range from the catalog and its row, block and file stats."""
    stats = reduce(
        DataFrame.union, (_compute_table_stats(name, df) for name, df in frames.items())
    )
    metadata = tables.select("table_name", "frequent_type", "from_block", "to_block")
    return metadata.join(stats, "table_name", "right")


def column_profiles(frames: Mapping[str, DataFrame], tables: DataFrame) -> DataFrame:
    """Return each column's data type, index position, null count and sample value."""
    stats = reduce(
        DataFrame.union, (_describe(name, df) for name, df in frames.items())
    )
    samples = reduce(
        DataFrame.union, (_get_sample_row(name, df) for name, df in frames.items())
    )
    profiles = (
        stats.join(samples, "table_name", "left")
        .join(tables.select("table_name", "index_columns"), "table_name", "left")
        .selectExpr("*", "inline(columns)")
    )
    example_expr = "coalesce(get(sample, position - 1), 'NULL')"
    return profiles.selectExpr(
        "table_name",
        "column_name",
        "position",
        "data_type",
        "if(position <= index_columns, position, NULL) AS index_order",
        "null_count",
        f"""if(length({example_expr}) > {EXAMPLE_LENGTH},
            left({example_expr}, {EXAMPLE_LENGTH - 3}) || '...', {example_expr}) AS example""",
    )


def storage_details(table: StoredTable) -> DataFrame:
    """Return a table's partitioning, its own row count, and creation and modification times."""
    partition_by = table.layout().partition_by
    created_at, rewritten_at = (
        f"timestamp_seconds({seconds:.6f})" for seconds in table.times()
    )
    return table.own_rows().selectExpr(
        f"{literal(table.name)} AS table_name",
        f"{literal(','.join(partition_by))} AS partition_columns",
        f"{len(table.partitions()) if partition_by else 0}L AS partition_count",
        "count(*) AS row_count",
        f"{created_at} AS created_at",
        f"greatest({rewritten_at}, max(_metadata.file_modification_time)) AS modified_at",
    )


def describe_storage(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Overwrite the catalog's :func:`storage_details`, adding changes since the last snapshot.

    A table that should grow daily but has zero ``rows_added`` is stale.
    """
    details = reduce(
        DataFrame.union,
        (storage_details(warehouse.stored(name)) for name in table_names),
    )
    catalog = warehouse.stored(STORAGE_DETAILS)
    previous_snapshot = catalog.read() if catalog.exists() else details.limit(0)
    baseline = previous_snapshot.selectExpr(
        "table_name", "struct(row_count, created_at, modified_at) AS before"
    )
    snapshot = details.join(baseline, "table_name", "left").selectExpr(
        "* EXCEPT (created_at, modified_at, before)",
        "row_count - coalesce(before.row_count, 0) AS rows_added",
        "created_at",
        "modified_at",
        "(created_at != before.created_at) IS TRUE AS created_moved",
        "(modified_at != before.modified_at) IS TRUE AS modified_moved",
    )
    return catalog.overwrite(snapshot).read()


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all stored tables, write the profiles as a catalog table and return it."""
    export = Export(spark, data_dir)
    profiles = table_profiles(_read_stored_tables(export), export["warehouse_tables"])
    return Warehouse.scratch(spark).stored(TABLE_PROFILES).overwrite(profiles).read()


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all stored columns, write the profiles as a catalog table and return it."""
    export = Export(spark, data_dir)
    profiles = column_profiles(_read_stored_tables(export), export["warehouse_tables"])
    return Warehouse.scratch(spark).stored(COLUMN_PROFILES).overwrite(profiles).read()


def _read_stored_tables(export: Export) -> dict[str, DataFrame]:
    return {name: export.as_stored(table) for name, table in STORED_TABLES.items()}


def _compute_table_stats(table_name: str, rows: DataFrame) -> DataFrame:
    block_expr = "block_number" if "block_number" in rows.columns else "bigint(NULL)"
    file_stats = summarize(
        rows,
        ["_metadata.file_path AS path", "_metadata.file_size AS size"],
        "count(*) AS row_count",
        f"min({block_expr}) AS min_block",
        f"max({block_expr}) AS max_block",
    )
    return file_stats.selectExpr(
        f"{literal(table_name)} AS table_name",
        "coalesce(sum(row_count), 0) AS row_count",
        f"{len(rows.columns)} AS column_count",
        "min(min_block) AS min_block",
        "max(max_block) AS max_block",
        "count(*) AS file_count",
        "coalesce(sum(size), 0) AS size_bytes",
    )


def _describe(table_name: str, rows: DataFrame) -> DataFrame:
    column_structs = ", ".join(
        f"""struct({literal(column)} AS column_name, {position} AS position,
            {literal(dtype)} AS data_type, count(*) - count({quoted(column)}) AS null_count)"""
        for position, (column, dtype) in enumerate(rows.dtypes, start=1)
    )
    return rows.selectExpr(
        f"{literal(table_name)} AS table_name", f"array({column_structs}) AS columns"
    )


def _get_sample_row(table_name: str, rows: DataFrame) -> DataFrame:
    values = ", ".join(
        (
            utc_text(quoted(column))
            if dtype == "timestamp"
            else f"string({quoted(column)})"
        )
        for column, dtype in rows.dtypes
    )
    sample = rows.coalesce(1).limit(1)
    return sample.selectExpr(
        f"{literal(table_name)} AS table_name", f"array({values}) AS sample"
    )
