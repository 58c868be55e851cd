"""Decoders for arbitrarily nested ABI values: tuples, string arrays and nested arrays.

Like :mod:`ledgerkit.functions.words`, this module generates Spark SQL, and out-of-bounds reads
return null. Arrays whose element offsets are out of order also decode to null: overlapping
elements could all reference the same bytes, expanding a small log into gigabytes.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from ledgerkit.functions import words
from ledgerkit.functions.text import let


@dataclass(frozen=True)
class AbiType:
    """A tuple of ``fields``, an array of ``element`` with optional ``length``, or a scalar type."""

    text: str
    fields: tuple[AbiType, ...] = ()
    element: AbiType | None = None
    length: int | None = None

    @staticmethod
    def parse(text: str) -> AbiType:
        """Parse a type in signature notation, such as ``(address,bytes[])[2]``."""
        if match := re.fullmatch(r"(.+)\[(\d*)\]", text):
            return AbiType(
                text, (), AbiType.parse(match[1]), int(match[2]) if match[2] else None
            )
        fields, depth = [""], 0
        for char in text[1:-1] if text.startswith("(") else "":
            depth += (char == "(") - (char == ")")
            fields[-1:] = (
                [fields[-1], ""] if char == "," and not depth else [fields[-1] + char]
            )
        return AbiType(text, tuple(map(AbiType.parse, filter(None, fields))))

    @staticmethod
    def of(parameter: Mapping) -> AbiType:
        """Build the type of a JSON ABI parameter, expanding tuples from their components."""
        fields = ",".join(
            AbiType.of(field).text for field in parameter.get("components") or ()
        )
        return AbiType.parse(re.sub("^tuple", f"({fields})", parameter["type"]))

    @property
    def is_dynamic(self) -> bool:
        """Whether values are encoded in the tail, with only an offset in the head."""
        if self.element:
            return self.length is None or self.element.is_dynamic
        return self.text in ("string", "bytes") or any(
            field.is_dynamic for field in self.fields
        )

    @property
    def is_nested(self) -> bool:
        """Whether the type requires this module rather than the simpler ``words`` decoders."""
        return bool(self.fields or self.element) and not re.match(
            words.SUPPORTED_TYPE, self.text
        )

    @property
    def head_size(self) -> int:
        """The number of words a value occupies in the head of the encoding."""
        if self.is_dynamic:
            return 1
        if self.element:
            return self.length * self.element.head_size
        return sum(field.head_size for field in self.fields) or 1


def decode(abi_type: AbiType, data: str, slot: int | str) -> str:
    """Decode the value at word ``slot`` of hex data. Tuple fields are named ``_0``, ``_1``, etc."""
    payload = f"unhex(substring({data}, 3))"
    return let(
        "bytes0", payload, _decode_at_offset(abi_type, "bytes0", f"32 * {slot}", 1)
    )


def format_as_text(abi_type: AbiType, value: str, depth: int = 0) -> str:
    """Format a decoded value like ``[(1,true)]``, rendering nested nulls as ``null``."""
    if abi_type.element:
        item = f"item{depth}"
        items = f"transform({value}, {item} -> {format_as_text(abi_type.element, item, depth + 1)})"
        return f"'[' || array_join({items}, ',', 'null') || ']'"
    if abi_type.fields:
        parts = (
            format_as_text(field, f"{value}._{i}", depth)
            for i, field in enumerate(abi_type.fields)
        )
        joined = f"'(' || array_join(array({', '.join(parts)}), ',', 'null') || ')'"
        return f"if({value} IS NULL, NULL, {joined})"
    return f"string({value})"


def flatten_leaves(abi_type: AbiType, value: str, path: tuple[str, ...] = ()) -> str:
    """Flatten a decoded value into its leaves, each with a ``path`` and ``value_type``.

    A path is a dot-separated sequence of array and tuple indices. An array that could not be
    decoded is emitted as a single leaf with a null value.
    """

    def build_leaf(leaf_value: str) -> str:
        path_args = "".join(f", string({segment})" for segment in path)
        metadata = f"concat_ws('.'{path_args}) AS path, '{abi_type.text}' AS value_type"
        return f"array(struct({metadata}, string({leaf_value}) AS value))"

    if abi_type.element:
        item = f"item{len(path)}"
        index = f"place{len(path)}"
        item_leaves = flatten_leaves(abi_type.element, item, (*path, index))
        flattened = f"flatten(transform({value}, ({item}, {index}) -> {item_leaves}))"
        return f"coalesce({flattened}, {build_leaf('NULL')})"
    fields = enumerate(abi_type.fields)
    parts = [
        flatten_leaves(field, f"{value}._{index}", (*path, str(index)))
        for index, field in fields
    ]
    return f"concat({', '.join(parts)})" if parts else build_leaf(value)


def _decode_at_offset(
    abi_type: AbiType, payload: str, offset: int | str, depth: int
) -> str:
    """Decode the value at a byte offset, following the pointer there if the type is dynamic."""
    if abi_type.is_dynamic:
        return _decode_from_start(
            abi_type, f"substr({payload}, {_decode_size(payload, offset)} + 1)", depth
        )
    return _decode_from_start(
        abi_type, f"substr({payload}, {offset} + 1, {32 * abi_type.head_size})", depth
    )


def _decode_from_start(abi_type: AbiType, payload: str, depth: int) -> str:
    """Decode the value at the start of a binary payload."""
    buffer = f"bytes{depth}"
    if abi_type.element:
        value = _decode_elements(abi_type, buffer, depth)
    elif abi_type.fields:
        fields, offset = [], 0
        for position, field in enumerate(abi_type.fields):
            fields.append(
                f"{_decode_at_offset(field, buffer, offset, depth + 1)} AS _{position}"
            )
            offset += 32 * field.head_size
        value = f"struct({', '.join(fields)})"
    elif abi_type.is_dynamic:
        raw_bytes = (
            f"if(length({buffer}) - 32 >= size, substr({buffer}, 33, size), NULL)"
        )
        raw_bytes = let("size", _decode_size(buffer, 0), raw_bytes)
        is_string = abi_type.text == "string"
        value = (
            f"try_validate_utf8(string({raw_bytes}))"
            if is_string
            else f"'0x' || lower(hex({raw_bytes}))"
        )
    else:
        word = f"if(length({buffer}) = 32, lower(hex({buffer})), NULL)"
        value = let("word", word, words.decode(abi_type.text, "NULL", "word"))
    return let(buffer, payload, value)


def _decode_elements(abi_type: AbiType, payload: str, depth: int) -> str:
    element_type = abi_type.element
    stride = 32 * abi_type.element.head_size
    body, count, heads, index = (
        f"{name}{depth}" for name in ("body", "count", "heads", "at")
    )
    slots = (
        f"if({count} <= length({body}) DIV {stride}, array_repeat(0, {count}), NULL)"
    )
    if element_type.is_dynamic:
        end = f"coalesce(get({heads}, {index} + 1), length({body}))"
        element_bytes = (
            f"substr({body}, {heads}[{index}] + 1, {end} - {heads}[{index}])"
        )
        values = f"transform({heads}, (unused, {index}) -> {_decode_from_start(element_type, element_bytes, depth + 1)})"
        offsets = f"transform({slots}, (unused, {index}) -> {_decode_size(body, f'{stride} * {index}')})"
        is_sorted = f"{heads} = sort_array(array_compact({heads}))"
        values = let(heads, offsets, f"if({is_sorted}, {values}, NULL)")
    else:
        value = _decode_at_offset(element_type, body, f"{stride} * {index}", depth + 1)
        values = f"transform({slots}, (unused, {index}) -> {value})"
    if abi_type.length is None:
        return let(
            count, _decode_size(payload, 0), let(body, f"substr({payload}, 33)", values)
        )
    return let(count, str(abi_type.length), let(body, payload, values))


def _decode_size(payload: str, offset: int | str) -> str:
    """Decode an offset or length; null if the word is missing or too large to be valid."""
    digits = (
        f"regexp_extract(hex(substr({payload}, {offset} + 1, 32)), '^0{{57}}(.{{7}})$')"
    )
    return f"int(conv(nullif({digits}, ''), 16, 10))"
