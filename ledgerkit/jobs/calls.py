"""Decode contract call arguments from transaction calldata using ABIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions import words
from ledgerkit.jobs.decode import decode_input_as_text
from ledgerkit.names import ABI_FILES, Chain
from ledgerkit.operators.dedupe import deduplicate
from ledgerkit.plans.job import Job, Step
from ledgerkit.session import materialize
from ledgerkit.sources.abi import abi_items
from ledgerkit.warehouse.layout import build_daily_layout


def call_arguments(transactions_df: DataFrame, abi_files_df: DataFrame) -> DataFrame:
    """Return one row per transaction, function with a matching selector, and argument.

    Values are strings, or null if they cannot be decoded. Failed calls are included; contract
    creations are not. ABIs are joined as data, so adding an ABI file needs no code change.
    """
    functions_df = materialize(
        abi_items(abi_files_df)
        .filter("kind = 'function' AND size(inputs) > 0")
        .selectExpr("left(hash, 10) AS selector", "abi", "item_name", "inputs")
    )
    calls_df = transactions_df.filter("to_address IS NOT NULL").selectExpr(
        "block_date",
        "block_number",
        "hash",
        "to_address",
        "success",
        "left(data, 10) AS selector",
        "'0x' || substring(data, 11) AS data",
    )
    matched_df = deduplicate(
        calls_df.join(functions_df, "selector", "left_semi"), ["hash"]
    )
    arguments_df = (
        matched_df.join(functions_df, "selector")
        .selectExpr("*", "inline(inputs)")
        .selectExpr(
            "*", f"{words.slice_words('data', '32 * slot', 'head_size')} AS head"
        )
    )
    return arguments_df.selectExpr(
        "block_date",
        "block_number",
        "hash",
        "abi",
        "position",
        "to_address AS contract_address",
        "success",
        "item_name AS function_name",
        "name AS param_name",
        "type AS param_type",
        f"{decode_input_as_text(functions_df)} AS value",
    )


def call_arguments_job(chain: Chain) -> Job:
    """Create the incremental job for :func:`call_arguments`."""

    def build(step: Step) -> DataFrame:
        return call_arguments(step.read(chain.transactions), step.whole(ABI_FILES))

    return Job(
        chain.table("call_arguments", "decoded"),
        (chain.transactions,),
        build,
        build_daily_layout(),
    )


def decode_transaction_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the calldata of every transaction that matches an ABI and return the output table."""
    warehouse = Export(spark, data_dir).in_full(CHAIN.transactions, ABI_FILES)
    return build_table(warehouse, call_arguments_job(CHAIN))
