"""Data quality checks for the transfers table, including consistency with its source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export
from ledgerkit.functions import words
from ledgerkit.functions.keccak import signature_hash
from ledgerkit.functions.quantities import whole_tokens
from ledgerkit.jobs.tokens import get_latest_tokens
from ledgerkit.jobs.transfers import (
    STORED_EVENT_KEY,
    TX_FIELDS,
    TX_KEY,
    get_latest_transfers,
)
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.stages import StagingArea
from ledgerkit.quality import rules
from ledgerkit.quality.rules import WARN, Rule, any_bad_address, any_null, date_mismatch
from ledgerkit.warehouse.layout import build_daily_layout
from ledgerkit.warehouse.tables import Warehouse

VALUE_TOLERANCE = 1e-6
TRANSFER_METHOD = signature_hash("transfer(address,uint256)")[:10]

# A null value is allowed when the token's decimals are unknown.
_VALUE_IS_MISSING = "isnan(value) OR (value IS NULL AND decimals IS NOT NULL)"

ACCEPTANCE_RULES = (
    Rule("null_key", any_null("block_number", "tx_hash")),
    Rule("null_party", any_null("from_address", "to_address")),
    Rule("bad_value", _VALUE_IS_MISSING),
    Rule("negative_value", "value < 0"),
    Rule("date_mismatch", date_mismatch()),
    Rule("bad_contract_address", any_bad_address("contract_address")),
    Rule("bad_tx_address", any_bad_address("tx_from", "tx_to")),
    Rule("missing_metadata", any_null("symbol", "decimals"), WARN),
    Rule("self_transfer", "from_address = to_address", WARN),
    Rule("indirect_call", "tx_to != contract_address", WARN),
    Rule("zero_value", "value = 0", WARN),
)

QUARANTINE_RULES = (
    Rule(
        "bad_address",
        any_bad_address(
            "contract_address", "from_address", "to_address", "tx_from", "tx_to"
        ),
    ),
    Rule(
        "bad_value", f"{_VALUE_IS_MISSING} OR value < 0 OR value = double('Infinity')"
    ),
    Rule("date_mismatch", date_mismatch()),
    Rule("null_party", any_null("from_address", "to_address")),
)


def acceptance_report(transfers: DataFrame) -> DataFrame:
    """Return the violation count and status of each acceptance check."""
    uniqueness_result = rules.check_unique(
        transfers, STORED_EVENT_KEY, "duplicate_event"
    )
    return rules.check_rules(transfers, ACCEPTANCE_RULES).union(uniqueness_result)


def duplicate_events(transfers: DataFrame) -> DataFrame:
    """Find duplicate events, flagged ``conflicting`` if they differ in more than load time."""
    hash_cols = [
        name
        for name in transfers.columns
        if name not in (*STORED_EVENT_KEY, "updated_time")
    ]
    # Hash to avoid shuffling wide rows. xxhash64 skips nulls, so add a null flag per column.
    row_hash = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in hash_cols)})"
    versions = summarize(
        transfers,
        [*STORED_EVENT_KEY, "updated_time", f"{row_hash} AS digest"],
        "count(*) AS copies",
    )
    event_stats = summarize(
        versions,
        STORED_EVENT_KEY,
        "sum(copies) AS row_count",
        "count(*) AS load_count",
        "min(updated_time) AS first_load",
        "max(updated_time) AS last_load",
        "min(digest) != max(digest) AS conflicting",
    )
    return event_stats.filter("row_count > 1")


def value_mismatches(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find transfers whose value differs from the amount in the originating ``transfer`` call."""
    # Calldata arguments start after the "0x" prefix and the eight hex digits of the method ID.
    receiver = "substring(data, 11, 64)"
    amount = "substring(data, 75, 64)"
    direct_calls = select_distinct_by(
        transactions.filter(
            f"method_id = '{TRANSFER_METHOD}' AND octet_length(data) >= 138"
        ),
        ["block_number", "hash AS tx_hash"],
        "lower(to_address) AS called",
        f"lower({words.address(receiver)}) AS receiver",
        f"{words.uint_to_double(amount)} AS raw_amount",
    )
    scaled_transfers = get_latest_transfers(transfers).filter(
        "decimals BETWEEN 0 AND 255"
    )
    return (
        join_dimension(scaled_transfers, direct_calls, TX_KEY, "inner")
        .filter("called = lower(contract_address) AND receiver = lower(to_address)")
        .selectExpr(
            *STORED_EVENT_KEY,
            "called AS contract_address",
            "decimals",
            "nanvl(value, NULL) AS stored_value",
            f"{whole_tokens('raw_amount', 'decimals')} AS expected_value",
        )
        .filter(
            rules.exceeds_tolerance("stored_value", "expected_value", VALUE_TOLERANCE)
        )
    )


def stale_metadata(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Find tokens with transfers whose symbol or decimals differ from the latest registry entry."""
    variants = summarize(
        transfers, ["contract_address", "symbol", "decimals"], "count(*) AS copies"
    )
    tokens = get_latest_tokens(registry).selectExpr(
        "contract_address",
        "true AS registered",
        "symbol AS registry_symbol",
        "decimals AS registry_decimals",
    )
    counts = summarize(
        join_dimension(variants, tokens, ["contract_address"]).fillna(
            False, "registered"
        ),
        tokens.columns,
        "sum(copies) AS row_count",
        "sum(if(symbol <=> registry_symbol, 0, copies)) AS symbol_mismatches",
        "sum(if(decimals <=> registry_decimals, 0, copies)) AS decimals_mismatches",
    )
    return counts.filter("symbol_mismatches + decimals_mismatches > 0")


def transaction_field_mismatches(
    transfers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per event and denormalized field that differs from the source transaction."""
    column_map = {name: f"source_{name}" for name in TX_FIELDS}
    source_txs = select_distinct_by(
        transactions,
        ["hash AS tx_hash"],
        *(f"{TX_FIELDS[name]} AS {alias}" for name, alias in column_map.items()),
    )
    joined = join_dimension(
        get_latest_transfers(transfers), source_txs, ["tx_hash"], "inner"
    )
    return rules.column_mismatches(joined, STORED_EVENT_KEY, column_map)


def quarantine(warehouse: Warehouse, name: str) -> DataFrame:
    """Split transfers into ``<name>_clean`` and ``<name>_quarantine``, and return the latter."""
    flagged = get_latest_transfers(warehouse.table(name).read()).selectExpr(
        "*", f"{rules.violated_rules(QUARANTINE_RULES)} AS reasons"
    )
    with StagingArea(warehouse.spark) as staging:
        # Cluster rows by date once so that both writes can reuse the staged result.
        flagged = staging.write(build_daily_layout().arrange(flagged))
        valid = flagged.filter("reasons = ''").drop("reasons")
        invalid = flagged.filter("reasons != ''")
        warehouse.stored(f"{name}_clean").overwrite(
            valid, build_daily_layout(), shuffle=False
        )
        return (
            warehouse.stored(f"{name}_quarantine")
            .overwrite(invalid, build_daily_layout())
            .read()
        )


def transfer_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve acceptance checks on the transfers table."""
    return acceptance_report(Export(spark, data_dir)["token_transfers"])


def check_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events, distinguishing redundant copies from conflicting versions."""
    return duplicate_events(Export(spark, data_dir)["token_transfers"])


def check_value_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that differ from the transaction's raw amount scaled by the token's decimals."""
    export = Export(spark, data_dir)
    return value_mismatches(export["token_transfers"], export["evm_transactions"])


def check_token_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens whose metadata in the transfers table does not match the registry."""
    export = Export(spark, data_dir)
    return stale_metadata(export["token_transfers"], export["token_registry"])


def check_transaction_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose transaction fields do not match the transactions table."""
    export = Export(spark, data_dir)
    return transaction_field_mismatches(
        export["token_transfers"], export["evm_transactions"]
    )


def quarantine_bad_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine transfers that violate the integrity rules and return their keys and reasons."""
    warehouse = Export(spark, data_dir).mount(Warehouse.scratch(spark), CHAIN.transfers)
    quarantined = quarantine(warehouse, CHAIN.transfers)
    return quarantined.select(*STORED_EVENT_KEY, "block_number", "reasons")
