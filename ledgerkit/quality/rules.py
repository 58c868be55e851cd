"""Generic data quality checks: row-level rules, key uniqueness and source comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerkit.functions.text import literal, quoted
from ledgerkit.functions.utc import utc_date
from ledgerkit.functions.words import is_address
from ledgerkit.operators.grouping import summarize

FAIL, WARN, PASS = "fail", "warn", "pass"


@dataclass(frozen=True)
class Rule:
    """A row-level data quality rule.

    A row violates the rule when the SQL predicate ``violation`` is true; null is not a violation.
    The check passes if the fraction of violating rows is at most ``tolerated``.
    """

    name: str
    violation: str
    severity: str = FAIL
    tolerated: float = 0.0


def any_null(*columns: str) -> str:
    """Build a SQL predicate that is true when any of the columns is null."""
    return " OR ".join(f"{quoted(column)} IS NULL" for column in columns)


def any_bad_address(*columns: str) -> str:
    """Build a SQL predicate that is true when any of the columns contains an invalid address."""
    return " OR ".join(f"NOT {is_address(quoted(column))}" for column in columns)


def date_mismatch(
    date_col: str = "block_date", timestamp_col: str = "block_time"
) -> str:
    """Build a SQL predicate that is true when the date differs from the timestamp's UTC date."""
    return f"{date_col} != {utc_date(timestamp_col)}"


def exceeds_tolerance(value: str, expected: str, tolerance: float) -> str:
    """Build a SQL predicate that is true when either side is null or they differ beyond tolerance.

    The tolerance is relative when ``abs(expected)`` exceeds 1 and absolute otherwise.
    """
    return f"(abs({value} - {expected}) <= {tolerance}D * greatest(1, abs({expected}))) IS NOT TRUE"


def check_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in a single pass and return one result row per rule."""
    counts = rows.selectExpr(
        "count(*) AS rows_checked",
        *(f"count_if({rule.violation}) AS {quoted(rule.name)}" for rule in rules),
    )
    return _unpivot_results(counts, rules)


def check_unique(rows: DataFrame, keys: Sequence[str], check_name: str) -> DataFrame:
    """Check key uniqueness, counting every row after the first for a key as a violation."""
    counts = summarize(rows, keys, "count(*) AS copies").selectExpr(
        "coalesce(sum(copies), 0) AS rows_checked",
        f"coalesce(sum(copies - 1), 0) AS {quoted(check_name)}",
    )
    return _unpivot_results(counts, [Rule(check_name, "copies > 1")])


def violated_rules(rules: Sequence[Rule]) -> str:
    """Build a SQL expression listing a row's violated rules, comma-separated (empty if none)."""
    name_exprs = ", ".join(
        f"if({rule.violation}, {literal(rule.name)}, NULL)" for rule in rules
    )
    return f"concat_ws(',', {name_exprs})"


def column_mismatches(
    joined: DataFrame, keys: Sequence[str], column_map: Mapping[str, str]
) -> DataFrame:
    """Return one row per key and target column that differs from its source column.

    Values are cast to strings and compared using null-safe equality.
    """
    stack_args = ", ".join(
        f"{literal(target)}, string({target}), string({source})"
        for target, source in column_map.items()
    )
    unpivoted = joined.selectExpr(
        *keys,
        f"stack({len(column_map)}, {stack_args}) AS (column_name, stored_value, source_value)",
    )
    return unpivoted.filter("stored_value IS DISTINCT FROM source_value")


def _unpivot_results(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    stack_args = ", ".join(f"""{literal(rule.name)}, rows_checked, {quoted(rule.name)},
            if({quoted(rule.name)} > {rule.tolerated}D * rows_checked,
                '{rule.severity}', '{PASS}')""" for rule in rules)
    return counts.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (check_name, rows_checked, violations, status)"
    )
