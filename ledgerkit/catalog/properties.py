"""Expose the catalog as a table with one row of progress properties per warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.catalog.lineage import TABLE_CHAIN_EXPR
from ledgerkit.export import Export
from ledgerkit.functions.text import literal
from ledgerkit.operators.grouping import summarize
from ledgerkit.plans.sql_job import STORED_SPELLING
from ledgerkit.session import local_frame
from ledgerkit.sources.schemas import SCHEMAS
from ledgerkit.warehouse.tables import StoredTable, Warehouse

# Map table properties to catalog columns. The important ones are used for operational monitoring.
IMPORTANT_PROPERTIES = {
    "frequentType": "frequent_type",
    "fromBlock": "from_block",
    "toBlock": "to_block",
    "fromEpochSecond": "from_epoch_second",
    "toEpochSecond": "to_epoch_second",
    "isLock": "is_lock",
}
_PROPERTIES = {**IMPORTANT_PROPERTIES, "listInputTables": "list_input_tables"}
_NUMERIC_PROPERTIES = (
    "fromBlock",
    "toBlock",
    "fromEpochSecond",
    "toEpochSecond",
    "isLock",
)


def list_tables(warehouse: Warehouse) -> DataFrame:
    """Return a live warehouse's catalog in the schema used by the lineage and backlog reports."""
    rows = []
    for name in warehouse.names():
        if not isinstance(table := warehouse.table(name), StoredTable):
            continue
        props = table.properties()
        *bounds, lock = (
            int(props[key]) if key in props else None for key in _NUMERIC_PROPERTIES
        )
        rows.append(
            (
                name,
                props.get("frequentType"),
                *bounds,
                props.get("listInputTables"),
                lock,
                table.layout().index_columns,
                props.get("sqlSource"),
            )
        )
    return local_frame(warehouse.spark, rows, SCHEMAS["warehouse_tables"])


def parse_header_settings(tables: DataFrame) -> DataFrame:
    """Parse the header of each table's job file into ``property`` and ``value`` pairs."""
    source_expr = "sql_source"
    for unescaped, escaped in STORED_SPELLING.items():
        source_expr = (
            f"replace({source_expr}, {literal(escaped)}, {literal(unescaped)})"
        )
    header_expr = "slice(lines, 1, int(greatest(array_position(lines, '===') - 1, 0)))"
    lines = tables.selectExpr(
        "table_name", rf"split({source_expr}, '\n') AS lines"
    ).selectExpr("table_name", f"posexplode({header_expr}) AS (line_no, line)")
    settings = summarize(
        lines.filter("contains(line, '=')"),
        ["table_name", "trim(substring_index(line, '=', 1)) AS property"],
        "max_by(trim(substring(line, instr(line, '=') + 1)), line_no) AS value",
    )
    # Split the placeholder in two so Spark's variable substitution does not expand it from config.
    resolved_expr = (
        f"replace(value, '$' || '{{chain_name}}', {TABLE_CHAIN_EXPR}) AS value"
    )
    return settings.selectExpr("table_name", "property", resolved_expr)


def property_report(tables: DataFrame) -> DataFrame:
    """Return one row per non-null table property and per setting in the table's job file."""
    stack_args = ", ".join(
        f"'{key}', string({column}), {key in IMPORTANT_PROPERTIES}"
        for key, column in _PROPERTIES.items()
    )
    table_properties = tables.selectExpr(
        "table_name",
        "'table' AS origin",
        f"stack({len(_PROPERTIES)}, {stack_args}) AS (property, value, important)",
    )
    header_settings = parse_header_settings(tables).selectExpr(
        "table_name", "'header' AS origin", "property", "value", "false AS important"
    )
    return table_properties.filter("value IS NOT NULL").union(header_settings)


def table_property_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress and lock properties and the job settings of all tables."""
    return property_report(Export(spark, data_dir)["warehouse_tables"])
