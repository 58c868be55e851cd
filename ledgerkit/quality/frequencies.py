"""Frequency and value profiling of the transfers table, used to spot data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.export import Export
from ledgerkit.jobs.transfers import IS_VALID_VALUE
from ledgerkit.operators.grouping import summarize, top_n
from ledgerkit.operators.median import exact_median

TOP_N = 10
HIGH_DECIMALS = 30


def most_transferred_tokens(transfers: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top tokens by transfer count, excluding rows without token metadata."""
    group_cols = ["contract_address", "symbol", "decimals"]
    with_metadata = transfers.filter("symbol IS NOT NULL AND decimals IS NOT NULL")
    counts = summarize(with_metadata, group_cols, "count(*) AS transfer_count")
    return top_n(counts, limit, F.desc("transfer_count"), *group_cols)


def most_frequent_values(
    transfers: DataFrame, column: str, limit: int = TOP_N
) -> DataFrame:
    """Return a column's most frequent values, including null, with their share of all rows."""
    counts = summarize(transfers, [column], "count(*) AS transfer_count")
    share = F.col("transfer_count") / transfers.selectExpr("count(*)").scalar()
    ranked = top_n(counts, limit, F.desc("transfer_count"), F.asc_nulls_last(column))
    return ranked.withColumn("share", share)


def top_by_transfer_count(
    transfers: DataFrame, column: str, at_least: int = 1, limit: int = TOP_N
) -> DataFrame:
    """Return a column's top values by transfer count, as strings, with distinct token counts."""
    counts = summarize(
        transfers,
        [column],
        "count(*) AS transfer_count",
        "count(DISTINCT contract_address) AS token_count",
    )
    eligible = counts.filter(f"transfer_count >= {at_least}")
    ranked = top_n(eligible, limit, F.desc("transfer_count"), column)
    return ranked.selectExpr(
        "place", f"string({column}) AS item", "transfer_count", "token_count"
    )


def value_profile(transfers: DataFrame) -> DataFrame:
    """Compute the min, max and exact median of valid values, plus anomaly counts, per token."""
    values = transfers.selectExpr(
        "lower(contract_address) AS contract_address",
        "decimals",
        f"if({IS_VALID_VALUE}, value, NULL) AS usable",
    )
    profile = summarize(
        values,
        ["contract_address"],
        "count(*) AS row_count",
        "count_if(usable IS NULL) AS unusable_count",
        "count_if(usable = 0) AS zero_count",
        f"count_if(decimals > {HIGH_DECIMALS}) AS high_decimals_count",
        "min(usable) AS min_value",
        "max(usable) AS max_value",
    )
    medians = exact_median(values, ["contract_address"], "usable")
    return profile.join(medians, "contract_address", "left").selectExpr(
        "* EXCEPT (max_value, median)", "median AS median_value", "max_value"
    )


def ambiguous_symbols(transfers: DataFrame) -> DataFrame:
    """Find symbols used by multiple tokens, with the top token's share of their transfers."""
    token_stats = summarize(
        transfers.filter("symbol IS NOT NULL"),
        ["symbol", "lower(contract_address) AS token"],
        "count(*) AS transfers",
        "min(decimals) AS min_decimals",
        "max(decimals) AS max_decimals",
    )
    symbol_stats = summarize(
        token_stats,
        ["symbol"],
        "count(*) AS token_count",
        "sum(transfers) AS transfer_count",
        "min(min_decimals) AS min_decimals",
        "max(max_decimals) AS max_decimals",
        "min_by(token, struct(-transfers, token)) AS leading_token",
        "max(transfers) / sum(transfers) AS leading_share",
    )
    return symbol_stats.filter("token_count > 1")


def check_shared_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that would conflate tokens in a report, possibly with different decimals."""
    return ambiguous_symbols(Export(spark, data_dir)["token_transfers"])


def top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tokens by transfer count, excluding rows without token metadata."""
    return most_transferred_tokens(Export(spark, data_dir)["token_transfers"])


def top_method_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contract method IDs by transfer count."""
    return most_frequent_values(
        Export(spark, data_dir)["token_transfers"], "tx_method_id"
    )


def busiest_blocks_and_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten blocks and the top ten multi-transfer transactions by transfer count."""
    transfers = Export(spark, data_dir)["token_transfers"]
    blocks = top_by_transfer_count(transfers, "block_number").selectExpr(
        "'block' AS kind", "*"
    )
    return blocks.union(
        top_by_transfer_count(transfers, "tx_hash", at_least=2).selectExpr(
            "'transaction'", "*"
        )
    )


def token_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each token's transfer values to detect scaling errors."""
    return value_profile(Export(spark, data_dir)["token_transfers"])
