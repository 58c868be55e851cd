"""Helpers for querying an export directory with DuckDB and comparing results, ignoring row order."""

from __future__ import annotations

import importlib
import inspect
import math
import pkgutil
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

import ledgerkit

RELATIVE_TOLERANCE = 1e-9


def get_library_queries() -> list[Callable]:
    """Return all ledgerkit functions whose first two parameters are `spark` and `data_dir`."""
    module_infos = pkgutil.walk_packages(ledgerkit.__path__, "ledgerkit.")
    return [
        function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorting by floating-point columns last since they may differ slightly."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert all(map(_same, got, wanted)), f"got {got}, expected {wanted}"
    got, wanted = len(actual_rows), len(expected_rows)
    assert got == wanted, f"got {got} rows, expected {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1,) if value != value else (2, value)


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=RELATIVE_TOLERANCE)
    return got == wanted
