"""Builders for small test chains. All addresses, hashes and RPC responses are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerkit.names import Chain
from ledgerkit.operators.events import TRANSFER_HASH
from ledgerkit.session import local_frame
from ledgerkit.sources.schemas import SCHEMAS

TEST_CHAIN = Chain("test")
GENESIS = datetime(2025, 1, 1, tzinfo=UTC)
ZERO = 0


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema; omitted columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return local_frame(
        spark, [tuple(map(row.get, columns)) for row in rows], SCHEMAS[name]
    )


def word(number: int) -> str:
    return f"{number % 2**256:064x}"


def address(number: int) -> str:
    return f"0x{number:040x}"


def tx_hash(block_number: int, index: int = 0) -> str:
    return "0x" + word(block_number * 1_000 + index)


def encode_abi_tail(content: bytes) -> str:
    """ABI-encode a dynamic value as a length word followed by its padded content."""
    return word(len(content)) + content.hex() + "00" * (-len(content) % 32)


def encode_string_result(text: str) -> str:
    return "0x" + word(32) + encode_abi_tail(text.encode())


def block_time(block_number: int) -> datetime:
    """Return a block's timestamp, assuming one block per hour."""
    return GENESIS + timedelta(hours=block_number)


def block(number: int, **changes) -> dict:
    timestamp = block_time(number)
    columns = {
        "block_date": timestamp.date(),
        "block_number": number,
        "block_time": timestamp,
    }
    return {
        **columns,
        "updated_time": timestamp,
        "number_tx": 1,
        "number_logs": 2,
        **changes,
    }


def make_log(
    number: int, index: int, topics: list[str], data: str = "0x", contract: int = 9
) -> dict:
    return block(
        number,
        log_index=index,
        tx_index=0,
        tx_hash=tx_hash(number),
        block_hash="0x" + word(number),
        contract_address=address(contract),
        data=data,
        **{f"topic{position}": topic for position, topic in enumerate(topics, start=1)},
    )


def transfer(
    number: int,
    index: int,
    sender: int,
    receiver: int,
    amount: int = 1,
    token: int = 9,
    event: str = TRANSFER_HASH,
) -> dict:
    topics = [event, "0x" + word(sender), "0x" + word(receiver)]
    return make_log(number, index, topics, "0x" + word(amount), token)


def transaction(number: int, index: int = 0, **changes) -> dict:
    columns = {
        "hash": tx_hash(number, index),
        "from_address": address(1),
        "to_address": address(9),
        "data": "0x",
        "gas_limit": 50_000,
        "gas_price": 10,
        "gas_used": 21_000,
        "tx_index": index,
        "nonce": 0,
        "success": True,
        "tx_type": "0x2",
        "value": 0,
        **changes,
    }
    decimal_columns = {
        key: Decimal(value) for key, value in columns.items() if type(value) is int
    }
    return block(number, **{**columns, **decimal_columns})


def call(
    contract: int,
    call_text: str,
    result: str | None,
    abi: str = "erc20",
    block_number: int = 0,
) -> dict:
    return {
        "contract_address": address(contract),
        "abi": abi,
        "call_text": call_text,
        "result_hex": result,
        "called_at": block_time(block_number),
    }


def block_json(number: int, **transaction_changes) -> dict:
    """Build a JSON-RPC block with one transaction."""
    tx = {
        "hash": tx_hash(number),
        "nonce": "0x0",
        "transactionIndex": "0x0",
        "from": address(1),
        "to": address(9),
        "value": "0x0",
        "gasPrice": "0xa",
        "gas": "0x5208",
        "input": "0x",
        "type": "0x0",
        **transaction_changes,
    }
    return {
        "number": hex(number),
        "hash": "0x" + word(number),
        "parentHash": "0x" + word(number - 1),
        "timestamp": hex(int(block_time(number).timestamp())),
        "transactions": [tx],
    }


def receipts_json(number: int, transfers: int = 1) -> list[dict]:
    """Build the receipt for :func:`block_json`'s transaction, with transfer logs for token 9."""
    tx_fields = {
        "blockHash": "0x" + word(number),
        "transactionHash": tx_hash(number),
        "transactionIndex": "0x0",
    }
    topics = [TRANSFER_HASH, "0x" + word(1), "0x" + word(2)]
    logs = [
        dict(
            tx_fields,
            address=address(9),
            topics=topics,
            data="0x" + word(500),
            logIndex=hex(i),
        )
        for i in range(transfers)
    ]
    return [
        {
            **tx_fields,
            "from": address(1),
            "gasUsed": "0x5208",
            "status": "0x1",
            "logs": logs,
        }
    ]


def reply(number: int, payload: object, attempt: int = 0) -> dict:
    serialized = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    fetched_at = GENESIS + timedelta(seconds=attempt)
    return {"block_number": number, "fetched_at": fetched_at, "payload": serialized}
