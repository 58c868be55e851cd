"""Round-trip tests for ABI, event and view call decoding, using a synthetic ABI."""

import json

import pytest

from ledgerkit.functions.keccak import signature_hash
from ledgerkit.jobs import decode, tokens
from ledgerkit.operators.events import (
    TRANSFER_HASH,
    decode_event,
    decode_events,
    split_events,
)
from ledgerkit.sources.abi import (
    AbiRegistry,
    abi_parameters,
    load_events,
    read_abi_folder,
)
from tests.builders import (
    address,
    block_time,
    call,
    make_log,
    table,
    encode_abi_tail,
    encode_string_result,
    transfer,
    word,
)
from tests.support import assert_same_rows, to_sorted_rows

INPUTS = [
    ("delta", "int64", False),
    ("pair", "uint8[2]", False),
    ("tag", "string", True),
    ("note", "string", False),
    ("who", "address", True),
    ("flags", "bool[]", False),
    ("", "bytes4", False),
]
NOTED_EVENT_ABI = {
    "type": "event",
    "name": "Noted",
    "inputs": [
        {"name": name, "type": abi_type, "indexed": indexed}
        for name, abi_type, indexed in INPUTS
    ],
}
NOTED_LOG = make_log(
    1,
    0,
    [
        signature_hash("Noted(int64,uint8[2],string,string,address,bool[],bytes4)"),
        "0x" + word(77),
        "0x" + word(5),
    ],
    "0x"
    + word(-3)
    + word(8)
    + word(9)
    + word(192)
    + word(256)
    + "cafebabe"
    + "0" * 56
    + encode_abi_tail("né".encode())
    + word(2)
    + word(1)
    + word(0),
)


@pytest.fixture(scope="module")
def abi_files(spark, tmp_path_factory):
    """Return two ABIs that define the same event, as forks of a contract do."""
    abi_dir = tmp_path_factory.mktemp("abis")
    for name in ("diary", "diary_fork"):
        (abi_dir / f"{name}.json").write_text(
            json.dumps([{"type": "fallback"}, NOTED_EVENT_ABI], indent=2)
        )
    return read_abi_folder(spark, str(abi_dir))


def test_event_round_trips(spark, abi_files):
    [event] = load_events(abi_files, ["Diary_evt_NOTED"])
    [row] = decode_event(table(spark, "evm_logs", [NOTED_LOG] * 2), event).collect()
    assert row[6:] == (
        "-3",
        ["8", "9"],
        "0x" + word(77),
        "né",
        address(5),
        [True, False],
        "0xcafebabe",
    )
    assert row["_6"] == "0xcafebabe"


def test_new_abi_file_is_decoded_without_code_changes(spark, abi_files):
    values_df = decode.decode_parameter_values(
        table(spark, "evm_logs", [NOTED_LOG] * 2), abi_files
    )
    expected_values = [
        "-3",
        "[8,9]",
        "0x" + word(77),
        "né",
        address(5),
        "[true,false]",
        "0xcafebabe",
    ]
    expected = [
        (abi, *item)
        for abi in ("diary", "diary_fork")
        for item in enumerate(expected_values)
    ]
    assert to_sorted_rows(values_df.select("abi", "position", "value")) == expected


def test_log_matching_two_abis_is_decoded_for_both(spark, abi_files):
    events = load_events(abi_files, ["diary_evt_noted", "diary_fork_evt_noted"])
    logs_df = table(spark, "evm_logs", [NOTED_LOG])
    views = split_events(decode_events(logs_df, events), events)
    for event in events:
        assert_same_rows(views[event.table_name], decode_event(logs_df, event))


def test_topic_count_distinguishes_erc20_from_erc721(spark, export):
    address_topic = "0x" + "f" * 24 + "1" * 40
    logs_df = table(
        spark,
        "evm_logs",
        [make_log(1, n, [TRANSFER_HASH, *[address_topic] * n]) for n in range(4)],
    )
    erc20_event, erc721_event = load_events(
        export["abi_files"], ["erc20_evt_transfer", "erc721_evt_transfer"]
    )
    erc20_df = decode_event(logs_df, erc20_event).select("evt_index", "to", "value")
    assert to_sorted_rows(erc20_df) == [(2, "0x" + "1" * 40, None)]
    erc721_df = decode_event(logs_df, erc721_event).select("evt_index", "tokenId")
    assert to_sorted_rows(erc721_df) == [(3, str(int(address_topic, 16)))]


def test_unknown_events_and_functions_are_named_in_the_error(abi_files):
    with pytest.raises(LookupError, match="diary_evt_lost"):
        load_events(abi_files, ["diary_evt_lost"])
    with pytest.raises(LookupError, match="symbol"):
        AbiRegistry(abi_files, ["diary"]).return_type("diary", "symbol")


def test_parameter_table_matches_abi_files(spark, data_dir, export):
    expected = []
    for abi, abi_json in export["abi_files"].collect():
        for item in (
            item
            for item in json.loads(abi_json)
            if item["type"] in ("event", "function")
        ):
            signature = (
                f"{item['name']}({','.join(param['type'] for param in item['inputs'])})"
            )
            selector = signature_hash(signature)[
                : 66 if item["type"] == "event" else 10
            ]
            expected += [
                (
                    abi,
                    item["name"],
                    direction,
                    position,
                    item["type"],
                    param["name"],
                    param["type"],
                    param.get("indexed", False),
                    signature,
                    selector,
                )
                for direction in ("input", "output")
                for position, param in enumerate(item.get(f"{direction}s", []))
            ]
    assert to_sorted_rows(abi_parameters(spark, data_dir)) == sorted(expected)


def test_each_swap_event_is_registered_as_sql_view(spark, data_dir):
    swaps_df = decode.decode_swap_events(spark, data_dir)
    counts = [
        spark.sql(f"SELECT trader FROM {name}").count() for name in decode.SWAP_EVENTS
    ]
    assert all(counts) and sum(counts) == swaps_df.count()


def test_token_upsert_is_idempotent(spark, export, warehouse):
    far_future = block_time(10**6)
    existing_tokens = [
        {
            "contract_address": address(1),
            "updated_time": block_time(0),
            "name": "",
            "decimals": 1,
        },
        dict(
            contract_address=address(2),
            updated_time=far_future,
            symbol="KEPT",
            decimals=2,
        ),
    ]
    name_calls = [call(n, "name", encode_string_result("Fresh")) for n in (1, 2)]
    calls_df = table(
        spark, "contract_calls", [*name_calls, call(2, "decimals", "0x" + word(2**31))]
    )
    logs_df = table(spark, "evm_logs", [transfer(1, 0, 1, 2, token=3)])
    registry = warehouse.stored("test.tokens")
    abis = AbiRegistry(export["abi_files"], ["erc20"])
    registry.overwrite(
        table(spark, "token_registry", existing_tokens * 2), tokens.REGISTRY_LAYOUT
    )
    for expected_actions in (
        ["kept", "retried", "inserted"],
        ["kept", "kept", "retried"],
    ):
        merged_df = tokens.upsert_tokens(registry, logs_df, calls_df, abis)
        assert [row[-1] for row in to_sorted_rows(merged_df)] == expected_actions
        rows = to_sorted_rows(registry.read())
        assert [row[2:] for row in rows] == [
            ("", None, 1),
            ("Fresh", "KEPT", 2),
            (None,) * 3,
        ]
        assert rows[0][1] == block_time(0) and rows[1][1] > far_future
