"""Round-trip tests for decoding tuples and nested arrays, using a synthetic ABI."""

import json
import random

import pytest

from ledgerkit.functions import nested
from ledgerkit.functions.keccak import signature_hash
from ledgerkit.functions.nested import AbiType
from ledgerkit.jobs.calls import call_arguments
from ledgerkit.jobs.decode import explode_leaf_values, decode_parameter_values
from ledgerkit.operators.events import decode_event
from ledgerkit.session import local_frame
from ledgerkit.sources.abi import AbiRegistry
from tests.builders import address, make_log, table, encode_abi_tail, transaction, word
from tests.support import to_sorted_rows

EXAMPLES = {
    "string[]": ["", "né", "x" * 70],
    "bytes[2]": ["0xcafe", "0x"],
    "int8[2][]": [["1", "-2"], ["3", "4"]],
    "(address,bool)": (address(5), True),
    "(uint8,(bytes,uint8[][])[],string)[]": [
        ("1", [("0x00", [[], ["7", "8"]])], "a"),
        ("2", [], ""),
    ],
}
ORDER_FIELDS = [{"type": "address"}, {"type": "uint8[2]"}]
ORDER = {"name": "order", "type": "tuple", "components": ORDER_FIELDS}
NOTES = {"name": "notes", "type": "string[]"}
SIGNATURE = "Filled((address,uint8[2]),string[])"
VALUES = ((address(5), ["1", "2"]), ["a", ""])


def encode(kind, value):
    if kind.text in ("string", "bytes"):
        return encode_abi_tail(
            value.encode() if kind.text == "string" else bytes.fromhex(value[2:])
        )
    if not (kind.fields or kind.element):
        return word(value if isinstance(value, bool) else int(value, 0))
    child_types = kind.fields or [kind.element] * len(value)
    heads = ""
    tails = ""
    tail_offset = 32 * sum(child_type.head_size for child_type in child_types)
    for child_type, encoded in zip(child_types, map(encode, child_types, value)):
        heads += (
            word(tail_offset + len(tails) // 2) if child_type.is_dynamic else encoded
        )
        tails += encoded if child_type.is_dynamic else ""
    return (word(len(value)) if kind.text.endswith("[]") else "") + heads + tails


def encode_abi_data(types, values):
    return "0x" + encode(AbiType.parse(f"({types})"), values)


@pytest.fixture(scope="module")
def abi_files(spark):
    items = [
        {"type": "event", "name": "Filled", "inputs": [ORDER, NOTES]},
        {"type": "event", "name": "Filled", "inputs": [{**ORDER, "indexed": True}]},
        {"type": "function", "name": "Filled", "inputs": [ORDER, NOTES]},
    ]
    return table(spark, "abi_files", [{"abi": "shop", "abi_json": json.dumps(items)}])


@pytest.mark.parametrize("text", EXAMPLES)
def test_values_round_trip_and_corrupt_data_does_not_raise(spark, text):
    data = encode_abi_data(f"bool,{text}", (False, EXAMPLES[text]))
    rng = random.Random(1)
    # Deliberately corrupt the data by truncating it or replacing a word with an edge-case value.
    corrupted = [data[:end] for end in range(2, len(data), 22)] + [
        data[:offset]
        + word(rng.choice([0, 1, 33, 2**27, 2**31, -1]))
        + data[offset + 64 :]
        for offset in list(range(2, len(data), 64)) * 6
    ]
    df = local_frame(
        spark, [(payload,) for payload in (data, *corrupted)], "data string"
    )
    decoded = df.selectExpr(nested.decode(AbiType.parse(text), "data", 1)).collect()
    assert decoded[0][0] == EXAMPLES[text]


def test_overlapping_array_elements_are_decoded_only_once(spark):
    data = "0x" + word(32) + word(3) + word(96) * 3 + encode_abi_tail(b"again")
    df = local_frame(spark, [(data,)], "data string")
    [(decoded,)] = df.selectExpr(
        nested.decode(AbiType.parse("string[]"), "data", 0)
    ).collect()
    assert decoded == [None, None, "again"]


def test_overloaded_events_are_distinguished_by_signature_hash(spark, abi_files):
    abis = AbiRegistry(abi_files, ["shop"])
    topic = signature_hash(SIGNATURE)
    with pytest.raises(LookupError, match=f"shop_evt_filled_{topic[2:10]}"):
        abis.event("shop_evt_filled")
    indexed_log = make_log(
        1, 1, [signature_hash("Filled((address,uint8[2]))"), "0x" + word(9)]
    )
    non_indexed_log = make_log(1, 0, [topic], encode_abi_data(SIGNATURE[7:-1], VALUES))
    logs_df = table(spark, "evm_logs", [non_indexed_log, indexed_log])

    [row] = decode_event(
        logs_df, abis.event(f"shop_evt_filled_{topic[2:10]}")
    ).collect()
    assert (row.order, row.notes) == VALUES
    assert to_sorted_rows(
        decode_parameter_values(logs_df, abi_files).select(
            "evt_index", "position", "value"
        )
    ) == [
        (0, 0, f"({address(5)},[1,2])"),
        (0, 1, "[a,]"),
        (1, 0, "0x" + word(9)),
    ]
    assert to_sorted_rows(
        explode_leaf_values(logs_df, abis.events()).select(
            "param_name", "path", "value"
        )
    ) == [
        ("notes", "0", "a"),
        ("notes", "1", ""),
        ("order", "0", address(5)),
        ("order", "1.0", "1"),
        ("order", "1.1", "2"),
    ]


def test_calls_with_nested_arguments_are_decoded(spark, abi_files):
    calldata = (
        signature_hash(SIGNATURE)[:10] + encode_abi_data(SIGNATURE[7:-1], VALUES)[2:]
    )
    transactions = [
        transaction(n, data=payload)
        for n, payload in enumerate((calldata, calldata[:202], "0x1234"), 1)
    ]
    arguments_df = call_arguments(
        table(spark, "evm_transactions", transactions * 2), abi_files
    )
    assert to_sorted_rows(
        arguments_df.filter("position = 1").select("block_number", "value")
    ) == [
        (1, "[a,]"),
        (2, None),
    ]
