"""Tests for approximate aggregates, model quality on held-out data, and token flow ordering."""

import numpy as np
import pytest

from ledgerkit.analytics import addresses, estimates, failures, senders
from ledgerkit.equivalents import expand_sql
from ledgerkit.export import CHAIN, Export
from ledgerkit.plans.runner import run_job
from ledgerkit.plans.settings import Settings
from ledgerkit.session import local_frame
from tests.builders import ZERO, address, table, transaction, transfer
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_rows


def assert_estimates_close(estimated, exact, num_keys):
    for actual, expected in zip(
        to_sorted_rows(estimated), to_sorted_rows(exact), strict=True
    ):
        assert actual[:num_keys] == expected[:num_keys]
        assert actual[num_keys:] == pytest.approx(expected[num_keys:], rel=0.05, abs=2)


def test_daily_distinct_counts_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_sql = """SELECT block_date, count(*), count(DISTINCT block_number), count(DISTINCT tx_hash),
        count(DISTINCT contract_address) FROM evm_logs GROUP BY 1"""
    assert_estimates_close(
        estimates.approx_daily_distincts(spark, data_dir),
        run_duckdb_query(data_dir, exact_sql),
        2,
    )


def test_active_addresses_are_within_five_percent_for_full_and_incremental_loads(
    spark, export, data_dir
):
    exact = run_duckdb_query(
        data_dir,
        expand_sql("""
        SELECT contract_address, day,
            count(DISTINCT party) FILTER (block_date = day AND NOT @is_zero_address(party)),
            count(DISTINCT party) FILTER (NOT @is_zero_address(party))
        FROM (SELECT DISTINCT contract_address, block_date AS day FROM transfers)
        JOIN (SELECT *, unnest([from_address, to_address]) AS party FROM transfers)
            USING (contract_address)
        WHERE day - block_date BETWEEN 0 AND 6 GROUP BY 1, 2"""),
    )
    assert_estimates_close(
        estimates.approx_rolling_active_addresses(spark, data_dir), exact, 2
    )
    incremental_settings = Settings(CHAIN, window_blocks=100, windows_per_iteration=1)
    sketches = run_job(
        export.in_full(CHAIN.logs),
        estimates.address_sketches_job(CHAIN),
        incremental_settings,
    )
    assert_estimates_close(
        estimates.estimate_rolling_active_addresses(sketches.read()), exact, 2
    )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, export):
    outliers = [
        transaction(0, i, gas_price=10**37 + 10**30 * i + 1) for i in range(300)
    ]
    transactions_df = export["evm_transactions"].union(
        table(spark, "evm_transactions", outliers * 2)
    )
    prices_by_group = {}
    for row in transactions_df.distinct().collect():
        prices_by_group.setdefault((row.block_date, row.tx_type), []).append(
            row.gas_price
        )
    quantiles = estimates.estimate_gas_price_quantiles(transactions_df).collect()
    assert len(quantiles) == len(prices_by_group)
    for row in quantiles:
        prices = prices_by_group[row.block_date, row.tx_type]
        assert row.tx_count == len(prices) and row.p50 <= row.p90 <= row.p99
        for name, fraction in estimates.QUANTILES.items():
            assert row[name] in prices
            assert (
                sum(price < row[name] for price in prices)
                <= (fraction + 0.01) * len(prices) + 1
            )
            at_or_below = sum(price <= row[name] for price in prices)
            assert at_or_below >= (fraction - 0.01) * len(prices) - 1


@pytest.mark.parametrize("scale, least_auc", [("sf0.01", 0.65), ("sf0.1", 0.75)])
def test_failure_model_beats_base_rate_on_holdout_dates(
    spark, data_root, scale, least_auc
):
    data_dir = str(data_root / scale)
    scored_pdf = failures.predict_transaction_failure(spark, data_dir).toPandas()
    failed = scored_pdf.failed.to_numpy()
    probabilities = scored_pdf.failure_probability.to_numpy()
    assert scored_pdf.hash.is_unique and scored_pdf.block_date.nunique() == 7
    assert 0 < probabilities.min() and probabilities.max() < 1
    margins = probabilities[failed][:, None] - probabilities[~failed]
    assert np.mean(np.sign(margins) + 1) / 2 >= least_auc

    transactions_df = Export(spark, data_dir)["evm_transactions"]
    train_df = transactions_df.where(f"block_date < '{min(scored_pdf.block_date)}'")
    base_rate = train_df.distinct().selectExpr("avg(int(NOT success))").first()[0]
    model_loss, baseline_loss = (
        -np.log(np.where(failed, p, 1 - p)).mean() for p in (probabilities, base_rate)
    )
    assert model_loss < baseline_loss


def test_scoring_ignores_outcome_columns_and_handles_unseen_values(spark, tmp_path):
    model_path = str(tmp_path / "model")
    failures.train(
        table(spark, "evm_transactions", [transaction(n) for n in range(20)]),
        model_path,
    )
    unseen = {"to_address": None, "method_id": "0x12345678"}
    test_rows = [
        transaction(30, **unseen),
        transaction(31, success=False, gas_used=1, **unseen),
    ]
    scores = failures.score(
        table(spark, "evm_transactions", test_rows), model_path
    ).collect()
    assert 0 < scores[0].failure_probability == scores[1].failure_probability < 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, data_root, scale):
    data_dir = str(data_root / scale)
    segments_df = senders.sender_segments(spark, data_dir)
    counts_sql = """SELECT from_address, count(DISTINCT hash) AS tx_count,
        count(DISTINCT block_date) AS active_days, count(DISTINCT to_address) AS target_count,
        count(DISTINCT method_id) AS method_count FROM evm_transactions GROUP BY 1"""
    assert_same_rows(
        segments_df.drop("segment"), run_duckdb_query(data_dir, counts_sql)
    )
    pdf = segments_df.drop("from_address").toPandas()
    features = np.log1p(pdf.drop(columns="segment"))
    inertia = (
        ((features - features.groupby(pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.15 * ((features - features.mean()) ** 2).to_numpy().sum()
    assert pdf.segment.between(0, 5).all()
    assert len(pdf.drop_duplicates()) == len(features.drop_duplicates())


@pytest.mark.parametrize("senders_of_blocks", [(1, 2, 3), (1, 1, 2)])
def test_handles_fewer_distinct_profiles_than_segments(spark, senders_of_blocks):
    transactions = [
        transaction(n, from_address=address(s)) for n, s in enumerate(senders_of_blocks)
    ]
    profiles_df = senders.build_sender_profiles(
        table(spark, "evm_transactions", transactions)
    )
    rows = senders.assign_segments(profiles_df).collect()
    assert len({row.segment for row in rows}) == len({row.tx_count for row in rows})


def test_token_flows_respect_transfer_order_token_and_max_hops(spark):
    logs = [
        transfer(10, 5, 1, 2),
        transfer(10, 4, 2, 20),
        transfer(10, 6, 2, 3),
        transfer(11, 0, 2, 21, token=8),
        transfer(11, 1, 2, 22, amount=0),
        transfer(11, 2, 2, ZERO),
        transfer(12, 0, 3, 4),
        transfer(13, 0, 4, 5),
        transfer(14, 0, 5, 23),
        transfer(50, 0, 1, 4),
        transfer(51, 0, 4, 1),
    ]
    origins_df = local_frame(spark, [(address(1),)], "address string")
    reached_df = addresses.trace_token_flows(
        table(spark, "evm_logs", logs), origins_df
    ).drop("contract_address")
    assert to_sorted_rows(reached_df) == [
        (address(2), 1, 10),
        (address(3), 2, 10),
        (address(4), 1, 12),
        (address(5), 4, 13),
    ]


def test_address_graph_matches_payment_links(spark, data_dir):
    edges = to_sorted_rows(run_duckdb_query(data_dir, expand_sql("FROM payment_links")))
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    components_df = addresses.address_components(spark, data_dir)
    assert to_sorted_rows(components_df) == sorted(
        (node, min(c), len(c)) for node, c in components.items()
    )
    totals_df = addresses.address_rank(spark, data_dir).selectExpr(
        "count(*)", "sum(in_degree)", "sum(out_degree)", "sum(score)"
    )
    assert to_sorted_rows(totals_df) == [
        (len(components), len(edges), len(edges), pytest.approx(1))
    ]
