"""The normalised layer: blocks, transactions and logs, parsed from the raw node replies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions.quantities import hex_to_decimal, hex_to_int, wei_to_coins
from ledgerkit.functions.utc import utc_date
from ledgerkit.functions.words import method_id
from ledgerkit.jobs.origin import with_origin_views
from ledgerkit.names import BLOCK_REPLIES, RECEIPT_REPLIES, Chain
from ledgerkit.operators.events import TOPICS
from ledgerkit.plans.job import UNIQUE_KEY, Job, Step, with_load_time
from ledgerkit.sources import replies
from ledgerkit.warehouse.layout import build_daily_layout

_OUTCOME_SCHEMA = "array<struct<transactionHash string, gasUsed string, status string>>"
_OUTCOMES_EXPR = "transform(reply, given -> struct(given.transactionHash, given.gasUsed, given.status))"


def parse_raw_blocks(raw_blocks: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Return one row per block present in both origin tables, with transaction and log counts."""
    headers = raw_blocks.select("block_date", "block_number", "block_time", "number_tx")
    blocks_with_counts = headers.join(
        raw_receipts.select("block_number", "number_logs"), "block_number"
    )
    return blocks_with_counts.select(*headers.columns, "number_logs")


def parse_raw_transactions(raw_blocks: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Return one row per transaction with a receipt, which provides its gas used and status."""
    blocks = replies.with_parsed_reply(raw_blocks, "transactions", replies.BLOCK_SCHEMA)
    receipts = replies.with_parsed_reply(raw_receipts, "block_receipt", _OUTCOME_SCHEMA)
    return explode_transactions(blocks, receipts)


def parse_transactions_from_replies(
    block_replies: DataFrame, receipt_replies: DataFrame
) -> DataFrame:
    """Parse transactions directly from node replies, reusing the JSON parsed during validation.

    Equivalent to :func:`parse_raw_transactions`, but bypasses the origin tables.
    """
    validated_blocks = replies.BLOCK_SPEC.checked(block_replies)
    blocks = replies.current(
        validated_blocks, f"{replies.BLOCK_TIME} AS block_time", "reply"
    )
    return explode_transactions(
        blocks,
        replies.current(
            replies.RECEIPTS_SPEC.checked(receipt_replies), f"{_OUTCOMES_EXPR} AS reply"
        ),
    )


def explode_transactions(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Explode blocks into transaction rows, as returned by :func:`parse_raw_transactions`.

    Both inputs must have one parsed ``reply`` per block. They are joined on block number, and
    transactions are matched to receipts within each row. Nodes list both in the same order, so a
    receipt is searched for by hash only if the one at the same index does not match.
    Neither side is broadcast: replies compress so well that file sizes greatly understate them.
    """
    outcomes = receipts.selectExpr("block_number", "reply AS outcomes")
    outcome_expr = """if(get(outcomes, place).transactionHash = sent.hash, outcomes[place],
        get(filter(outcomes, other -> other.transactionHash = sent.hash), 0))"""
    outcome_lambda = f"(sent, place) -> struct(sent, {outcome_expr} AS outcome)"
    tx_with_outcomes = blocks.join(outcomes.hint("merge"), "block_number").selectExpr(
        f"{utc_date('block_time')} AS block_date",
        "block_number",
        "block_time",
        "reply.hash AS block_hash",
        "reply.baseFeePerGas",
        f"inline(transform(reply.transactions, {outcome_lambda}))",
    )
    transactions = tx_with_outcomes.filter("outcome IS NOT NULL").select(
        "*", "sent.*", "outcome.*"
    )
    # The max priority fee applies unless the fee cap is reached; then use gas price minus base fee.
    priority_fee_expr = f"""CASE WHEN gas_price < max_fee_per_gas THEN max_priority_fee_per_gas
        WHEN max_fee_per_gas IS NOT NULL THEN gas_price - {hex_to_decimal("baseFeePerGas")} END"""
    return transactions.selectExpr(
        "block_date",
        "block_number",
        "block_time",
        "hash",
        "accessList AS access_list",
        "block_hash",
        f"{method_id('input')} AS method_id",
        "input AS data",
        "lower(`from`) AS from_address",
        f"{hex_to_decimal('gas')} AS gas_limit",
        f"{hex_to_decimal('gasPrice')} AS gas_price",
        f"{hex_to_decimal('gasUsed')} AS gas_used",
        f"{hex_to_decimal('transactionIndex')} AS tx_index",
        f"{hex_to_decimal('maxFeePerGas')} AS max_fee_per_gas",
        f"{hex_to_decimal('maxPriorityFeePerGas')} AS max_priority_fee_per_gas",
        f"{hex_to_decimal('nonce')} AS nonce",
        f"{priority_fee_expr} AS priority_fee_per_gas",
        "status RLIKE '^0x0*1$' AS success",
        "lower(`to`) AS to_address",
        "type AS tx_type",
        f"{wei_to_coins(hex_to_decimal('value'))} AS value",
    )


def explode_logs(parsed_receipts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode a parsed receipts ``reply`` into one row per log, ``passthrough_columns`` first."""
    return parsed_receipts.selectExpr(
        *passthrough_columns, "inline(flatten(reply.logs))"
    ).selectExpr(
        *passthrough_columns,
        "blockHash AS block_hash",
        "lower(address) AS contract_address",
        *(f"get(topics, {index}) AS {topic}" for index, topic in enumerate(TOPICS)),
        "data",
        "transactionHash AS tx_hash",
        f"{hex_to_int('logIndex')} AS log_index",
        f"{hex_to_int('transactionIndex')} AS tx_index",
    )


def parse_raw_logs(raw_receipts: DataFrame) -> DataFrame:
    """Parse raw receipts into one row per event log."""
    parsed_receipts = replies.with_parsed_reply(
        raw_receipts, "block_receipt", replies.RECEIPTS_SCHEMA
    )
    return explode_logs(parsed_receipts, "block_date", "block_time", "block_number")


def blocks_job(chain: Chain) -> Job:
    """Create the job for the blocks table, which other jobs use to map block numbers to times."""
    upstreams = chain.raw_blocks, chain.raw_receipts

    def build(step: Step) -> DataFrame:
        return parse_raw_blocks(*map(step.read, upstreams))

    return Job(chain.blocks, upstreams, build, build_daily_layout("block_number"))


def transactions_job(chain: Chain) -> Job:
    """Create the job that builds the transactions table from raw blocks and receipts."""
    upstreams = (chain.raw_blocks, chain.raw_receipts)
    properties = {UNIQUE_KEY: "block_number,hash"}

    def build(step: Step) -> DataFrame:
        return with_load_time(
            parse_raw_transactions(*map(step.read, upstreams)), position=4
        )

    return Job(
        chain.transactions,
        upstreams,
        build,
        build_daily_layout(),
        properties=properties,
    )


def logs_job(chain: Chain) -> Job:
    """Create the job for the logs table. It is the largest and is written without a shuffle."""
    properties = {UNIQUE_KEY: "block_number,log_index"}

    def build(step: Step) -> DataFrame:
        return with_load_time(parse_raw_logs(step.read(chain.raw_receipts)))

    return Job(
        chain.logs,
        (chain.raw_receipts,),
        build,
        build_daily_layout(),
        row_wise=True,
        properties=properties,
    )


def extract_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the blocks table from the node's replies and return it."""
    return _run_job(Export(spark, data_dir), blocks_job(CHAIN))


def extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transactions table from the node's replies and return it without its load time."""

    def build(step: Step) -> DataFrame:
        transactions = parse_transactions_from_replies(
            step.read(BLOCK_REPLIES), step.read(RECEIPT_REPLIES)
        )
        return with_load_time(transactions, position=4)

    return _run_job(
        Export(spark, data_dir), replace(transactions_job(CHAIN), build=build)
    )


def extract_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logs table from the node's replies and return it without its load time."""
    return _run_job(Export(spark, data_dir), logs_job(CHAIN))


def _run_job(export: Export, job: Job) -> DataFrame:
    return build_table(with_origin_views(export, *job.upstreams), job).drop(
        "updated_time"
    )
