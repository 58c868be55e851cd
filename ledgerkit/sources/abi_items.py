"""The events and functions in the JSON of one ABI, with their signatures and layout."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from ledgerkit.functions.keccak import signature_hash
from ledgerkit.functions.nested import AbiType

_PARAMETERS = """array<struct<position int, name string, type string, logged_type string,
    indexed boolean, head_size int, slot int>>"""
# The SQL type of a list of items.
ITEMS_TYPE = f"""array<struct<kind string, item_name string, signature string, hash string,
    inputs {_PARAMETERS}, outputs {_PARAMETERS}>>"""


class AbiParameter(NamedTuple):
    """An input or output.

    Attributes:
        type: As signatures spell it, with tuples in parentheses.
        logged_type: The type of what a log holds: of an indexed text, list or tuple, only a hash.
        slot: The place, from 0, among the indexed inputs or else among the words of the data.
    """

    position: int
    name: str
    type: str
    logged_type: str
    indexed: bool
    head_size: int
    slot: int


class AbiItem(NamedTuple):
    """An event or function; ``hash`` is the Keccak-256 of its signature."""

    kind: str
    item_name: str
    signature: str
    hash: str
    inputs: list[AbiParameter]
    outputs: list[AbiParameter]


def parse_items(abi_json: str) -> list[AbiItem]:
    """The events and functions of an ABI, in the order of its file."""
    items = []
    for item in json.loads(abi_json):
        if (kind := item.get("type")) in ("event", "function"):
            inputs = _parse_parameters(
                item.get("inputs") or (), may_be_indexed=kind == "event"
            )
            outputs = _parse_parameters(item.get("outputs") or (), may_be_indexed=False)
            name = item["name"]
            signature = f"{name}({','.join(given.type for given in inputs)})"
            items.append(
                AbiItem(
                    kind, name, signature, signature_hash(signature), inputs, outputs
                )
            )
    return items


def _parse_parameters(
    listed: Sequence[Mapping], may_be_indexed: bool
) -> list[AbiParameter]:
    parameters, next_slot = [], {True: 0, False: 0}
    for position, given in enumerate(listed):
        kind = AbiType.of(given)
        indexed = may_be_indexed and bool(given.get("indexed"))
        is_hashed = indexed and (kind.is_dynamic or kind.element or kind.fields)
        types = kind.text, "bytes32" if is_hashed else kind.text
        name = given.get("name") or ""
        slot = next_slot[indexed]
        parameters.append(
            AbiParameter(position, name, *types, indexed, kind.head_size, slot)
        )
        next_slot[indexed] += 1 if indexed else kind.head_size
    return parameters
