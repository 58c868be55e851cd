"""Tests that derived tables match a full load regardless of load or repair order."""

import pytest
from pyspark.sql import functions as F

from ledgerkit.analytics import prices
from ledgerkit.equivalents import equivalent_sql
from ledgerkit.export import CHAIN, STORED_TABLES, get_block_span, build_table
from ledgerkit.jobs.summaries import active_contracts_job
from ledgerkit.names import ABI_FILES, VIEW_CALLS
from ledgerkit.plans.chain import derived_jobs, load_chain
from ledgerkit.plans.settings import Settings
from ledgerkit.sources.uploads import load_fund_wallets
from ledgerkit.warehouse.progress import Span
from ledgerkit.warehouse.tables import Warehouse
from tests.support import assert_same_rows, run_duckdb_query

# Skip sketch tables: a day's sketches may span several rows. Their estimates are tested elsewhere.
JOBS = [job for job in derived_jobs(CHAIN) if not job.output.endswith("sketches")]


def loaded(export, *fractional_ranges):
    """Build a warehouse with one run per committed input range, given as fractions of the chain."""
    warehouse = Warehouse.scratch(export.spark)
    full_span = get_block_span(export["evm_blocks"])
    load_fund_wallets(warehouse, export["etf_csv_lines"])
    for bounds in fractional_ranges:
        committed = Span(
            *(full_span.first + int(fraction * full_span.size) for fraction in bounds)
        )
        export.mount(
            warehouse, *STORED_TABLES, ABI_FILES, VIEW_CALLS, committed=committed
        )
        load_chain(warehouse, Settings(CHAIN, backward=True), JOBS)
    return warehouse


@pytest.fixture(scope="module")
def at_once(export):
    return loaded(export, (0, 1))


@pytest.fixture(scope="module")
def in_parts(export):
    return loaded(export, (0, 0.2), (0, 0.6), (0, 1))


@pytest.fixture(scope="module")
def backward(export):
    return loaded(export, (0.7, 1), (0.2, 1), (0, 1))


@pytest.fixture(scope="module")
def repaired(export, at_once):
    """Load a warehouse with corrupted rows in two block ranges, then repair those ranges."""
    warehouse = Warehouse.scratch(export.spark)
    full_span = at_once.table(CHAIN.logs).progress().span
    first_span = Span(
        *(full_span.first + int(fraction * full_span.size) for fraction in (0.15, 0.2))
    )
    corrupt_spans = [
        first_span,
        Span(
            first_span.first + full_span.size // 4,
            first_span.last + full_span.size // 4,
        ),
    ]
    is_corrupt = " OR ".join(span.holds() for span in corrupt_spans)
    load_fund_wallets(
        export.mount(warehouse, ABI_FILES, VIEW_CALLS), export["etf_csv_lines"]
    )
    for name in STORED_TABLES:
        df = at_once.table(name).read()
        if "block_number" in df.columns:
            corrupt_columns = {"contract_address", "from_address", "number_tx"} & set(
                df.columns
            )
            overrides = {
                column: F.lit(7).cast(df.schema[column].dataType)
                for column in corrupt_columns
            }
            intact_df = df.filter(f"NOT ({is_corrupt})")
            df = intact_df.union(df.filter(is_corrupt).withColumns(overrides))
        warehouse.mount(name, df, full_span)
    load_chain(warehouse, Settings(CHAIN), JOBS)
    export.mount(warehouse, *STORED_TABLES, committed=full_span)
    for span in corrupt_spans:
        load_chain(warehouse, Settings(CHAIN, repair=span), JOBS)
    return warehouse


@pytest.mark.parametrize("name", [job.output for job in JOBS])
@pytest.mark.parametrize("history", ["in_parts", "backward", "repaired"])
def test_incremental_runs_match_full_load(at_once, request, history, name):
    table = request.getfixturevalue(history).table(name)
    assert not at_once.table(name).read().isEmpty()
    assert table.progress() == at_once.table(name).progress()
    assert_same_rows(table.read(), at_once.table(name).read())


def test_active_contracts_from_first_seen_table_match_full_log_scan(export, in_parts):
    job = active_contracts_job(CHAIN)
    expected_df = build_table(export.in_full(*STORED_TABLES), job)
    assert_same_rows(in_parts.table(job.output).read(), expected_df)


def test_prices_are_unchanged_when_skewed_blocks_are_split(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(prices, "CROWDED_BLOCK_LOGS", 100)
    query = prices.transfers_in_quote_token
    assert_same_rows(
        query(spark, data_dir), run_duckdb_query(data_dir, equivalent_sql(query))
    )
