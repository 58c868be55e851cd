"""Development clones of production tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ledgerkit.warehouse.layout import Layout
from ledgerkit.warehouse.tables import StoredTable, Warehouse

log = logging.getLogger(__name__)

DEV_SUFFIX = "_dev"


def clone_table(
    warehouse: Warehouse,
    source: str,
    target: str | None = None,
    limit: int | None = None,
) -> StoredTable:
    """Create or refresh a development clone, named ``<source>_dev`` by default.

    Without ``limit`` this is a zero-copy snapshot of the source's current rows and progress, and
    later changes to either table do not affect the other. With ``limit`` it is an independent
    copy of up to that many rows, which has no committed range because its data is incomplete.

    An existing target is replaced only if its name ends in ``_dev``.
    """
    source_table = warehouse.table(source)
    if not source_table.exists():
        raise LookupError(f"cannot clone {source}: there is no such table")
    clone = warehouse.stored(target or source + DEV_SUFFIX)
    if clone.exists():
        if clone is source_table or not clone.name.endswith(DEV_SUFFIX):
            raise ValueError(f"cannot clone {source}: {clone.name} already exists")
        log.warning("%s is replaced by a new clone of %s", clone.name, source)
    if limit is None:
        clone.reset_to(source_table, {**source_table.properties(), "cloneOf": source})
    else:
        layout = (
            source_table.layout() if isinstance(source_table, StoredTable) else Layout()
        )
        properties = {**dict.fromkeys(clone.properties(), ""), "cloneOf": source}
        # Coalesce so the scan stops after ``limit`` rows in total rather than per task.
        clone.overwrite(
            source_table.read().coalesce(1).limit(limit), layout, properties
        )
    return clone


def insert_test_rows(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Append test rows to a development table; raise ``ValueError`` for any other table."""
    if not name.endswith(DEV_SUFFIX):
        raise ValueError(
            f"test rows may only go into tables named *{DEV_SUFFIX}, not {name}"
        )
    warehouse.stored(name).append(rows)
