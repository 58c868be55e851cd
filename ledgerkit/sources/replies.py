"""Raw node responses: JSON schemas, validation and deduplication of retries.

A response table has the columns ``block_number``, ``fetched_at`` and ``payload``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerkit.functions.quantities import hex_to_long
from ledgerkit.functions.text import let
from ledgerkit.operators.columns import with_column_evaluated_once
from ledgerkit.operators.dedupe import latest_by

# Required, non-null keys in the JSON-RPC responses.
BLOCK_KEYS = ("number", "hash", "timestamp", "transactions")
TRANSACTION_KEYS = (
    "hash",
    "nonce",
    "transactionIndex",
    "from",
    "value",
    "gasPrice",
    "gas",
    "input",
    "type",
)
RECEIPT_KEYS = (
    "blockHash",
    "transactionHash",
    "transactionIndex",
    "from",
    "gasUsed",
    "status",
    "logs",
)

BLOCK_SCHEMA = """struct<
    number string, hash string, parentHash string, timestamp string, baseFeePerGas string,
    transactions array<struct<
        hash string, nonce string, transactionIndex string, `from` string, `to` string,
        value string, gasPrice string, gas string, input string, type string,
        maxFeePerGas string, maxPriorityFeePerGas string, accessList string>>>"""
RECEIPTS_SCHEMA = """array<struct<
    blockHash string, transactionHash string, transactionIndex string, `from` string,
    gasUsed string, status string,
    logs array<struct<
        address string, topics array<string>, data string, logIndex string, blockHash string,
        transactionHash string, transactionIndex string>>>>"""

_REPLY = "get(envelope.values, 0)"
_BLOCK_EPOCH_SECONDS = hex_to_long("reply.timestamp")
# SQL expression for the timestamp of a parsed block response.
BLOCK_TIME = f"timestamp_seconds({_BLOCK_EPOCH_SECONDS})"
_LAST_SECOND_OF_YEAR_9999 = 253_402_300_799


@dataclass(frozen=True)
class ReplySpec:
    """The expected schema of a response and the validation rules (``faults``) run after parsing."""

    schema: str
    faults: Mapping[str, str]

    def checked(self, replies_df: DataFrame) -> DataFrame:
        """Add the parsed ``reply`` and a rejection ``reason``, which is null for valid rows."""
        parsed_df = with_column_evaluated_once(replies_df, self._envelope(), "envelope")
        return parsed_df.selectExpr("*", f"{_REPLY} AS reply").selectExpr(
            *replies_df.columns, "reply", f"{self._verdict()} AS reason"
        )

    def reason(self) -> str:
        """Return a SQL expression that computes only the rejection ``reason`` from ``payload``."""
        return let("envelope", self._envelope(), let("reply", _REPLY, self._verdict()))

    def _envelope(self) -> str:
        # from_json ignores text after the first value and accepts an object as a single-element
        # array. Wrapping the payload in an envelope turns both cases into errors.
        return f"""from_json(
            '{{"values":[' || payload || '],"closed":true}}',
            'values array<{self.schema}>, closed boolean, unparsed string',
            map('columnNameOfCorruptRecord', 'unparsed', 'allowSingleQuotes', 'false',
                'allowNonNumericNumbers', 'false'))"""

    def _verdict(self) -> str:
        is_malformed = "(envelope.closed IS NULL OR envelope.unparsed IS NOT NULL)"
        checks = {
            "no_payload": "payload IS NULL",
            "incomplete_json": f"{is_malformed} AND try_parse_json(payload) IS NULL",
            "wrong_shape": f"{is_malformed} OR array_size(envelope.values) != 1",
            "null_result": "reply IS NULL",
            **self.faults,
        }
        cases = " ".join(
            f"WHEN {check} THEN '{reason}'" for reason, check in checks.items()
        )
        return f"CASE {cases} END"


def _missing_keys(struct_expr: str, keys: Sequence[str]) -> str:
    return " OR ".join(f"{struct_expr}.`{key}` IS NULL" for key in keys)


def _any_missing_keys(array_expr: str, keys: Sequence[str]) -> str:
    return f"exists({array_expr}, item -> {_missing_keys('item', keys)})"


BLOCK_SPEC = ReplySpec(
    BLOCK_SCHEMA,
    {
        "missing_block_key": _missing_keys("reply", BLOCK_KEYS),
        "missing_transaction_key": _any_missing_keys(
            "reply.transactions", TRANSACTION_KEYS
        ),
        "bad_timestamp": f"({_BLOCK_EPOCH_SECONDS} <= {_LAST_SECOND_OF_YEAR_9999}) IS NOT TRUE",
    },
)
RECEIPTS_SPEC = ReplySpec(
    RECEIPTS_SCHEMA,
    {
        "missing_receipt_key": _any_missing_keys("reply", RECEIPT_KEYS),
        "missing_log": "exists(reply, receipt -> exists(receipt.logs, log -> log IS NULL))",
    },
)


def current(validated_df: DataFrame, *exprs: str) -> DataFrame:
    """Select ``exprs`` from the most recently fetched valid response for each block."""
    valid_df = validated_df.filter("reason IS NULL").selectExpr(
        "block_number", "fetched_at", *exprs
    )
    return latest_by(valid_df, ["block_number"], "fetched_at")


def with_parsed_reply(df: DataFrame, payload_expr: str, schema: str) -> DataFrame:
    """Add a ``reply`` column parsed from an already validated payload."""
    return with_column_evaluated_once(
        df, f"from_json({payload_expr}, '{schema}')", "reply"
    )
