"""Table-level lineage for existing warehouse tables and proposed table designs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import Export
from ledgerkit.names import NODE
from ledgerkit.operators.graph import longest_depths, shortest_distances
from ledgerkit.operators.grouping import summarize
from ledgerkit.warehouse.tables import Warehouse

LINEAGE_TABLE = "catalog.lineage"
TABLE_CHAIN_EXPR = "regexp_extract(table_name, '^[^_.]*', 0)"

_INPUT_NAMES_EXPR = """array_except(
    transform(split(coalesce(list_input_tables, ''), ','), name -> trim(name)), array(''))"""
_UPSTREAMS_EXPR = f"array_remove({_INPUT_NAMES_EXPR}, '{NODE}')"
_IS_CATALOGUED = "NOT startswith(table_name, 'default.')"


def build_upstream_edges(tables: DataFrame) -> DataFrame:
    """Return one row per ``table_name`` and distinct ``upstream``, excluding the chain node."""
    return tables.selectExpr("table_name", f"explode({_UPSTREAMS_EXPR}) AS upstream")


def neighbours(tables: DataFrame) -> DataFrame:
    """Return direct upstream and downstream tables for each table outside the default schema."""
    catalogued = tables.filter(_IS_CATALOGUED)
    downstream = summarize(
        build_upstream_edges(catalogued),
        ["upstream"],
        "sort_array(collect_list(table_name)) AS readers",
    ).withColumnRenamed("upstream", "table_name")
    return catalogued.join(downstream, "table_name", "left").selectExpr(
        "table_name",
        f"sort_array({_UPSTREAMS_EXPR}) AS upstream",
        "coalesce(readers, array()) AS downstream",
        "array_size(upstream) = 0 AS is_root",
        "readers IS NULL AS is_leaf",
        f"array_contains({_INPUT_NAMES_EXPR}, '{NODE}') AS reads_node",
    )


def get_design_status(designs: DataFrame, tables: DataFrame) -> DataFrame:
    """Report each design's tables and inputs, their status and invalid downstream declarations.

    A declaration is invalid if the downstream table's design does not read the declaring table.
    """
    inputs_expr = f"if(array_size({_INPUT_NAMES_EXPR}) > 0, {_INPUT_NAMES_EXPR}, declared_upstream)"
    inputs = designs.selectExpr(
        "*", f"explode(array_except({inputs_expr}, array('{NODE}'))) AS input"
    )
    edges = inputs.selectExpr(
        "problem",
        "stack(2, table_name, 'upstream', input, input, 'downstream', table_name)"
        " AS (table_name, role, other)",
    )
    declared_edges = designs.selectExpr(
        "problem",
        "table_name",
        "'declared' AS role",
        "explode_outer(declared_downstream) AS other",
    )
    lineage = summarize(
        edges.union(declared_edges),
        ["problem", "table_name"],
        "bool_or(role = 'declared') AS designed",
        *(
            f"sort_array(collect_set(if(role = '{role}', other, NULL))) AS {role}"
            for role in ("upstream", "downstream", "declared")
        ),
    )
    existing_tables = summarize(
        tables.filter(_IS_CATALOGUED),
        ["regexp_replace(table_name, '_dev$', '') AS table_name"],
        "if(every(endswith(table_name, '_dev')), 'dev_only', 'existing') AS status",
    )
    return lineage.join(existing_tables, "table_name", "left").selectExpr(
        "problem",
        "table_name",
        "designed",
        "coalesce(status, 'new') AS status",
        "upstream",
        "downstream",
        "array_except(declared, downstream) AS wrong_downstream",
    )


def impact(tables: DataFrame) -> DataFrame:
    """Return each table's transitive dependents, with the shortest distance measured in jobs."""
    edges = build_upstream_edges(tables).selectExpr(
        "upstream AS source", "table_name AS target"
    )
    return shortest_distances(edges).toDF("source_table", "affected_table", "distance")


def run_order(tables: DataFrame) -> DataFrame:
    """Assign each table a topological ``stage``; tables in one stage can be built in parallel.

    The stage is null if the table depends, directly or transitively, on a cycle or on a table
    missing from the catalog.
    """
    nodes = tables.selectExpr("table_name AS node")
    edges = build_upstream_edges(tables).filter("upstream != table_name")
    edges = edges.selectExpr("upstream AS source", "table_name AS target")
    # A table missing from the catalog can never be built, so model it as a self-loop.
    self_loops = edges.join(nodes, edges.source == nodes.node, "left_anti").select(
        "source", "source"
    )
    depths = longest_depths(nodes, edges.union(self_loops)).join(nodes, "node")
    return depths.selectExpr(
        "node AS table_name", "depth AS stage", "isnotnull(depth) AS runnable"
    )


def catalog_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lineage table, including root and leaf flags."""
    lineage = neighbours(Export(spark, data_dir)["warehouse_tables"])
    return Warehouse.scratch(spark).stored(LINEAGE_TABLE).overwrite(lineage).read()


def design_lineage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the tables in each design as existing, dev-only or new."""
    export = Export(spark, data_dir)
    return get_design_status(export["table_designs"], export["warehouse_tables"])


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables directly or transitively affected by repairing each table."""
    return impact(Export(spark, data_dir)["warehouse_tables"])


def lineage_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's execution stage and flag jobs with unsatisfiable dependencies."""
    return run_order(Export(spark, data_dir)["warehouse_tables"])
