"""Validate stored transfers against configured per-day and per-symbol expectations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import Export
from ledgerkit.functions.text import literal
from ledgerkit.operators.grouping import summarize

Range = tuple[float, float]


@dataclass(frozen=True)
class Expectations:
    """Expected bounds for transfer data. All ranges are inclusive.

    Attributes:
        decimals: Expected decimals by symbol; unlisted symbols use their most frequent decimals.
        values: Plausible value ranges by symbol.
        values_by_decimals: Fallback ranges for symbols not in ``values``; for unlisted decimals,
            any positive value is accepted.
    """

    blocks_per_day: tuple[int, int] = (900, 1_100)
    decimals: Mapping[str, int] = field(default_factory=dict)
    values: Mapping[str, Range] = field(default_factory=dict)
    values_by_decimals: Mapping[int, Range] = field(
        default_factory=lambda: {6: (100, 1_000), 18: (0.01, 100)}
    )


def bounds_report(
    transfers_df: DataFrame, expectations: Expectations = Expectations()
) -> DataFrame:
    """Return one result row per check and subject (a date or a symbol).

    - ``blocks_per_day`` counts the distinct blocks on a date.
    - ``symbol_decimals`` counts rows with unexpected decimals and passes if there are none.
    - ``symbol_values`` counts rows with the expected decimals and a plausible value, and passes if
      there is at least one, since an incorrectly scaled token has none.
    """
    min_blocks, max_blocks = expectations.blocks_per_day
    daily_checks_df = summarize(
        transfers_df,
        ["block_date"],
        "count(*) AS rows",
        "count(DISTINCT block_number) AS blocks",
    ).selectExpr(
        "'blocks_per_day' AS check_name",
        "string(block_date) AS subject",
        "int(NULL) AS expected_decimals",
        "rows AS rows_checked",
        "blocks AS observed",
        f"blocks BETWEEN {min_blocks} AND {max_blocks} AS passed",
    )
    return daily_checks_df.union(_check_symbols(transfers_df, expectations))


def check_expected_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored transfers' daily block counts and per-symbol decimals and value ranges."""
    return bounds_report(Export(spark, data_dir)["token_transfers"])


def _check_symbols(transfers_df: DataFrame, expectations: Expectations) -> DataFrame:
    ranges = {
        f"symbol = {literal(symbol)}": bounds
        for symbol, bounds in expectations.values.items()
    }
    ranges |= {
        f"decimals = {decimals}": bounds
        for decimals, bounds in expectations.values_by_decimals.items()
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN value BETWEEN {low}D AND {high}D"
        for condition, (low, high) in ranges.items()
    )
    is_plausible = f"CASE WHEN abs(value) >= double('Infinity') THEN false {when_clauses} ELSE value > 0 END"
    decimals_counts_df = summarize(
        transfers_df.filter("symbol IS NOT NULL"),
        ["symbol", "decimals"],
        "count(*) AS rows",
        f"count_if({is_plausible}) AS plausible",
    )
    # Each symbol has one row per distinct decimals value, so the window partitions are tiny.
    decimals_mode_expr = (
        "max_by(decimals, if(decimals IS NULL, NULL, struct(rows, -decimals)))"
    )
    expected_decimals_exprs = [
        *(
            f"if(symbol = {literal(symbol)}, {decimals}, NULL)"
            for symbol, decimals in expectations.decimals.items()
        ),
        f"{decimals_mode_expr} OVER (PARTITION BY symbol)",
    ]
    symbol_stats_df = summarize(
        decimals_counts_df.selectExpr(
            "*", f"coalesce({', '.join(expected_decimals_exprs)}) AS expected"
        ),
        ["symbol", "expected"],
        "sum(rows) AS rows",
        "sum(if(decimals = expected, 0, rows)) AS deviating",
        "sum(if(decimals = expected, plausible, 0)) AS plausible",
    )
    return symbol_stats_df.selectExpr("""stack(2,
        'symbol_decimals', symbol, expected, rows, deviating, deviating = 0,
        'symbol_values', symbol, expected, rows, plausible, plausible > 0)""")
