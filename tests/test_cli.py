"""Tests for the CLI. Each command reopens the warehouse."""

import json

import pytest

from ledgerkit.cli import main
from ledgerkit.session import unique_name
from ledgerkit.sources import nodes
from ledgerkit.sources.rpc import NodePool
from tests.builders import (
    address,
    block_json,
    receipts_json,
    encode_string_result,
    word,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    common_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--schema-prefix",
        unique_name("cli"),
    ]

    def run_command(*args):
        main([*common_args, *map(str, args)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def chain(tmp_path, export, monkeypatch):
    """Return the CLI options for a chain backed by a fake RPC node."""
    results = {
        "eth_getBlockByNumber": {hex(n): block_json(n) for n in range(50)},
        "eth_getBlockReceipts": {hex(n): receipts_json(n) for n in range(50)},
    }
    decimals = "0x" + word(2)
    text = encode_string_result("TST")

    def fake_post(_, body):
        request = json.loads(body)
        first_param = request["params"][0]
        if request["method"] == "eth_call":
            return json.dumps(
                {"result": decimals if first_param["data"] == "0x313ce567" else text}
            )
        return json.dumps({"result": results[request["method"]][first_param]})

    monkeypatch.setattr(
        nodes, "node_pool", lambda _: NodePool(("node",), tasks=2, post=fake_post)
    )
    (tmp_path / "abis").mkdir()
    for abi, abi_json in export["abi_files"].collect():
        (tmp_path / "abis" / f"{abi}.json").write_text(abi_json)
    settings_path = tmp_path / "test.properties"
    settings_path.write_text("chain_name=test\n")
    return (
        "--settings",
        settings_path,
        "--inputs",
        tmp_path / "inputs",
        "--abis",
        tmp_path / "abis",
    )


def test_uploads_can_be_cloned_and_queried(run, tmp_path):
    csv_path = tmp_path / "labels.csv"
    csv_path.write_text(f'label,address\n"Made, up",{address(1)}\n')
    schema = "label string, address string"
    assert (
        run("upload", csv_path, "ext_upload.labels", "--schema", schema) == "1 rows\n"
    )
    assert run("clone", "ext_upload.labels") == "ext_upload.labels_dev\n"
    assert "Made, up" in run("sql", "SELECT label FROM ext_upload.labels_dev")
    assert run("upload-wallets", csv_path) == "0 wallets\n"


def test_unknown_table_exits_with_error_message(run, chain, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("load", *chain, "test.unknown")
    assert (
        exc_info.value.code == 2
        and "no built-in job writes test.unknown" in capsys.readouterr().err
    )
