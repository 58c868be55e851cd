"""Decoding of ABI-encoded hex text.

*Data* is ``0x`` followed by hex digits; a *word* is 64 such digits without the prefix. Whatever
reaches past the end of its data decodes to null, so malformed input never fails a job.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from ledgerkit.functions import bigint
from ledgerkit.functions.text import let

WORD_DIGITS = 64
ZERO_WORD = "0" * WORD_DIGITS
MAX_WORD = "f" * WORD_DIGITS
ZERO_ADDRESS = "0x" + "0" * 40

_WORD_TYPE = "address|bool|u?int[0-9]*|bytes[0-9]+"
# The ABI types decoded here. Tuples, and lists of anything but words, are left to `nested`.
SUPPORTED_TYPE = rf"^(string|bytes|({_WORD_TYPE})(\[[0-9]*\])?)$"
# A list of fixed length lies in place, one word per element; any other value takes one word there.
_FIXED_LENGTH = rf"^(?:{_WORD_TYPE})\[([0-9]+)\]$"


def is_address(text: str) -> str:
    """Whether a text is exactly ``0x`` and 40 hex digits of either case."""
    return f"{text} RLIKE r'\\A0x[0-9a-fA-F]{{40}}\\z'"


def method_id(call_data: str) -> str:
    """The function selector that call data starts with; null if the data is shorter."""
    return f"CASE WHEN octet_length({call_data}) >= 10 THEN substring({call_data}, 1, 10) END"


def slice_words(data: str, byte_offset: int | str = 0, count: int | str = 1) -> str:
    """The word, or ``count`` words, from a byte offset of the data."""
    return _slice_digits(data, byte_offset, f"{WORD_DIGITS} * {count}")


def head_size(abi_type: str) -> int:
    """How many words a value of this type takes in its place in the data."""
    return int(match[1]) if (match := re.match(_FIXED_LENGTH, abi_type)) else 1


def head_size_by_row(abi_type: str) -> str:
    """Like :func:`head_size` for a type that varies by row."""
    return f"greatest(int('0' || regexp_extract({abi_type}, r'{_FIXED_LENGTH}')), 1)"


def address(word: str) -> str:
    """The address in the last 40 digits of a word, whatever its padding."""
    return f"concat('0x', substring({word}, 25, 40))"


def topic_address(topic: str) -> str:
    """The address in a topic, which is a word with its ``0x``."""
    return f"concat('0x', substring({topic}, 27, 40))"


def boolean(word: str) -> str:
    """True unless the word is zero."""
    return f"({word} != '{ZERO_WORD}')"


def uint_text(word: str) -> str:
    """An unsigned word in base 10, exactly."""
    return (
        f"CASE WHEN startswith({word}, '{ZERO_WORD[:48]}') "
        f"THEN conv(substring({word}, 49), 16, 10) "
        f"WHEN startswith({word}, '{ZERO_WORD[:34]}') THEN string({_low_120_bits(word)}) "
        f"WHEN {word} IS NOT NULL THEN {bigint.word_to_text(word, signed=False)} END"
    )


def int_text(word: str) -> str:
    """A two's complement word in base 10, exactly."""
    low = _low_120_bits(word)
    return (
        f"CASE WHEN startswith({word}, '{ZERO_WORD[:34]}') THEN string({low}) "
        f"WHEN startswith({word}, '{MAX_WORD[:34]}') THEN string({low} - {2**120}BD) "
        f"WHEN {word} IS NOT NULL THEN {bigint.word_to_text(word, signed=True)} END"
    )


def uint_to_double(word: str) -> str:
    """An unsigned word as the nearest double, by way of a hexadecimal floating-point literal."""
    return f"double(concat('0x', {word}, 'p0'))"


def int_to_double(word: str) -> str:
    """A two's complement word as a double."""
    inverted = f"translate({word}, '0123456789abcdef', 'fedcba9876543210')"
    return f"if({word} < '8', {uint_to_double(word)}, -1 - {uint_to_double(inverted)})"


def subtract_as_double(left: str, right: str) -> str:
    """One unsigned word less another, as a double that is accurate even if they nearly tie."""
    a, b = (f"bigint(conv(substring({word}, at, 8), 16, 10))" for word in (left, right))
    return (
        f"CASE WHEN {right} = '{ZERO_WORD}' THEN {uint_to_double(left)} "
        f"WHEN {left} = '{ZERO_WORD}' THEN -{uint_to_double(right)} "
        f"ELSE aggregate(sequence(1, 57, 8), 0D, (high, at) -> high * {2**32} + ({a} - {b})) END"
    )


def decode_packed_string(word: str) -> str:
    """Text kept directly in one word, as early tokens return their name."""
    return _decode_utf8(f"regexp_replace({word}, '(00)+$', '')")


def extract_list_words(data: str, head: str) -> str:
    """The element words of the list that the ``head`` word points to."""
    return _split_words(_extract_dynamic_content(data, head, WORD_DIGITS))


def decode(abi_type: str, data: str, head: str) -> str:
    """The value of a known ABI type whose word in ``data`` is ``head``.

    Flags become booleans and lists arrays; everything else, numbers included, becomes text.
    """
    if not re.match(SUPPORTED_TYPE, abi_type):
        raise ValueError(f"cannot decode the ABI type {abi_type!r}")
    if abi_type.endswith("]"):
        elements = (
            extract_list_words(data, head)
            if abi_type.endswith("[]")
            else _split_words(head)
        )
        element = decode(abi_type.partition("[")[0], data, "element")
        return f"transform({elements}, element -> {element})"
    if abi_type == "string":
        return _decode_utf8(_extract_dynamic_content(data, head, 2))
    if abi_type == "bytes":
        return f"concat('0x', {_extract_dynamic_content(data, head, 2)})"
    if abi_type.startswith("bytes"):
        return _decode_fixed_bytes(head, abi_type.removeprefix("bytes"))
    return _WORD_DECODERS[abi_type.rstrip("0123456789")](head)


def decode_as_text(abi_type: str, data: str, head: str) -> str:
    """Like :func:`decode` for a type that varies by row; lists are written ``[1,2]``."""
    cases = " ".join(
        f"WHEN startswith({abi_type}, '{family}') THEN string({decoder('element')})"
        for family, decoder in _WORD_DECODERS.items()
    )
    size = f"try_cast(regexp_extract({abi_type}, '^bytes([0-9]+)') AS int)"
    as_text = f"element -> CASE {cases} ELSE {_decode_fixed_bytes('element', size)} END"
    elements = f"if(endswith({abi_type}, '[]'), {extract_list_words(data, head)}, {_split_words(head)})"
    joined = f"array_join(transform({elements}, {as_text}), ',')"
    # The first two types are by far the commonest, so they bypass the general case.
    return f"""CASE
        WHEN {abi_type} = 'address' THEN {address(head)}
        WHEN {abi_type} = 'uint256' THEN {uint_text(head)}
        WHEN {abi_type} = 'string' THEN {decode("string", data, head)}
        WHEN {abi_type} = 'bytes' THEN {decode("bytes", data, head)}
        WHEN {abi_type} RLIKE r'{SUPPORTED_TYPE}'
        THEN {let("text", joined, f"if(endswith({abi_type}, ']'), '[' || text || ']', text)")}
        END"""


def _slice_digits(data: str, byte_offset: int | str, count: int | str) -> str:
    before = f"2 + 2 * ({byte_offset})"
    return (
        f"CASE WHEN octet_length({data}) >= {before} + {count} "
        f"THEN substring({data}, int({before} + 1), int({count})) END"
    )


def _split_words(digits: str) -> str:
    return f"regexp_extract_all({digits}, '.{{{WORD_DIGITS}}}', 0)"


def _decode_size(word: str) -> str:
    """An offset or length; one beyond 32 bits reaches past the end of any data."""
    return (
        f"CASE WHEN startswith({word}, '{ZERO_WORD[:56]}') "
        f"THEN bigint(conv(substring({word}, 57), 16, 10)) END"
    )


def _extract_dynamic_content(data: str, head: str, digits_per_item: int) -> str:
    """The digits of a dynamic value: ``head`` points to a length word, which they follow."""
    count = f"{_decode_size(slice_words(data, 'place'))} * {digits_per_item}"
    return let("place", _decode_size(head), _slice_digits(data, "place + 32", count))


def _low_120_bits(word: str) -> str:
    high, low = (
        f"bigint(conv(substring({word}, {at}, 15), 16, 10))" for at in (35, 50)
    )
    return f"({high} * {2**60}BD + {low})"


def _decode_fixed_bytes(word: str, size: str) -> str:
    return f"concat('0x', substring({word}, 1, 2 * {size}))"


def _decode_utf8(digits: str) -> str:
    return f"try_validate_utf8(string(unhex({digits})))"


_WORD_DECODERS: dict[str, Callable[[str], str]] = {
    "address": address,
    "bool": boolean,
    "uint": uint_text,
    "int": int_text,
}
