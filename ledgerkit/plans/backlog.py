"""Plan the next ranges for every block table in a catalog without running any jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.catalog.lineage import build_upstream_edges
from ledgerkit.export import CHAIN, Export
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.ordered import explode_range
from ledgerkit.plans.settings import Settings

# Five iterations per run, each covering about one day in hourly windows.
PLAN_SETTINGS = Settings(
    CHAIN, window_blocks=300, windows_per_iteration=24, max_iterations=5
)

_OVERLAPS_OR_ADJOINS = """(
    from_block IS NULL OR (from_block <= available_to + 1 AND to_block >= available_from - 1))"""


def committed_blocks(tables: DataFrame) -> DataFrame:
    """Return ``table_name``, ``from_block`` and ``to_block`` for block tables that have run."""
    has_run = (
        "frequent_type = 'block' AND from_block IS NOT NULL AND to_block IS NOT NULL"
    )
    return tables.filter(has_run).select("table_name", "from_block", "to_block")


def available_ranges(tables: DataFrame) -> DataFrame:
    """Return each block table's committed range and the intersection of its upstream ranges.

    Tables without upstreams are excluded.
    """
    committed_ranges = committed_blocks(tables)
    upstream_ranges = build_upstream_edges(
        tables.filter("frequent_type = 'block'")
    ).join(
        committed_ranges.withColumnRenamed("table_name", "upstream"), "upstream", "left"
    )
    has_overlap = "count(from_block) = count(*) AND max(from_block) <= min(to_block)"
    available = summarize(
        upstream_ranges,
        ["table_name"],
        f"if({has_overlap}, max(from_block), NULL) AS available_from",
        f"if({has_overlap}, min(to_block), NULL) AS available_to",
    )
    return available.join(committed_ranges, "table_name", "left")


def backlog(tables: DataFrame) -> DataFrame:
    """Return each table's count of available but unprocessed blocks, and its ``status``.

    The status is ``blocked`` if no upstream range is available, and ``gap`` if loading it would
    make the table's range non-contiguous. Otherwise it is ``pending`` or ``current``.
    """
    pending_count = """available_to - available_from + 1 - if(from_block IS NULL, 0,
        least(to_block, available_to) - greatest(from_block, available_from) + 1)"""
    return available_ranges(tables).selectExpr(
        "table_name",
        "available_from",
        "available_to",
        f"coalesce(if({_OVERLAPS_OR_ADJOINS}, {pending_count}, 0), 0) AS pending_blocks",
        f"""CASE WHEN available_from IS NULL THEN 'blocked' WHEN NOT {_OVERLAPS_OR_ADJOINS} THEN 'gap'
            WHEN pending_blocks > 0 THEN 'pending' ELSE 'current' END AS status""",
    )


def planned_windows(tables: DataFrame, settings: Settings) -> DataFrame:
    """Return the windows for each block table's next run, numbered in processing order."""
    size = settings.window_blocks
    bounds = settings.bounds
    bounded_ranges = (
        available_ranges(tables)
        .filter("available_from IS NOT NULL")
        .selectExpr(
            "* EXCEPT (available_from, available_to)",
            f"greatest(available_from, {bounds.first}) AS available_from",
            f"least(available_to, {bounds.last}) AS available_to",
        )
        .filter(f"available_from <= available_to AND {_OVERLAPS_OR_ADJOINS}")
    )
    # Treat a table that has never run as having an empty range at the run's starting block.
    start_block = "available_to + 1" if settings.backward else "available_from"
    window_counts = bounded_ranges.selectExpr(
        "*",
        f"coalesce(to_block + 1, {start_block}) AS newer_from",
        f"coalesce(from_block, {start_block}) - 1 AS older_to",
        f"greatest(available_to - newer_from + {size}, 0) DIV {size} AS newer_windows",
        f"if({settings.backward}, greatest(older_to - available_from + {size}, 0) DIV {size}, 0)"
        " AS older_windows",
    )
    total = "(newer_windows + older_windows)"
    per_iteration = (
        settings.windows_per_iteration if settings.windows_per_iteration > 0 else total
    )
    if settings.max_iterations >= 0:
        total = f"least({total}, {settings.max_iterations}L * {per_iteration})"
    forward_start = f"newer_from + (place - 1) * {size}"
    backward_end = f"older_to - (place - newer_windows - 1) * {size}"
    return explode_range(window_counts, "1L", total, "place").selectExpr(
        "table_name",
        "int(place) AS window_no",
        f"int((place - 1) DIV {per_iteration} + 1) AS iteration",
        f"if(place <= newer_windows, {forward_start}, greatest({backward_end} - {size} + 1, available_from))"
        " AS window_from",
        f"if(place <= newer_windows, least({forward_start} + {size} - 1, available_to), {backward_end})"
        " AS window_to",
    )


def available_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available upstream range and the backlog for each block table."""
    return backlog(Export(spark, data_dir)["warehouse_tables"])


def plan_forward_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the windows and iterations for each block table's next forward run."""
    return planned_windows(Export(spark, data_dir)["warehouse_tables"], PLAN_SETTINGS)


def plan_backward_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the windows and iterations for each block table's next backward run.

    New blocks are processed first, then older blocks are backfilled.
    """
    settings = replace(PLAN_SETTINGS, backward=True)
    return planned_windows(Export(spark, data_dir)["warehouse_tables"], settings)
