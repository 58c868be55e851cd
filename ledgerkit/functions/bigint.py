"""Exact arithmetic on 256-bit integers, which exceed Spark's 38-digit decimals.

A number is stored as eleven bigint *chunks*, least significant first, and equals the sum of
``chunk[i] * 2 ** (24 * i)``. Chunks may be negative or exceed 24 bits, so numbers are added and
subtracted chunk by chunk with the built-in ``sum``. Totals therefore benefit from partial
aggregation, and carries are propagated only once, when the result is formatted as a string.
"""

from __future__ import annotations

from collections.abc import Sequence

from ledgerkit.functions.text import let

_RADIX = 2**24
# End position of each chunk in a word's 64 hex digits; the last chunk has only four digits.
_CHUNK_ENDS = range(64, 0, -6)

# Decimal output is built from 15-digit limbs: any bigint chunk times one limb of its weight, summed
# over all chunks, still fits in a decimal. The largest weight needs five limbs.
_LIMB_DIGITS = 15
_LIMB_BASE = 10**_LIMB_DIGITS
_CHUNK_WEIGHTS_BY_LIMB = [
    [
        _RADIX**position // _LIMB_BASE**limb % _LIMB_BASE
        for position in range(len(_CHUNK_ENDS))
    ]
    for limb in range(5)
]


def word_to_chunks(word: str) -> list[str]:
    """Split an unsigned word of 64 hex digits into chunks."""
    return [
        f"if(startswith({word}, '{'0' * end}'), 0L, "
        f"bigint(conv(substring({word}, {max(end - 5, 1)}, {min(end, 6)}), 16, 10)))"
        for end in _CHUNK_ENDS
    ]


def columns(prefix: str) -> list[str]:
    """Return the chunk column names for ``prefix``."""
    return [f"{prefix}_{position}" for position in range(len(_CHUNK_ENDS))]


def alias_chunks(chunks: Sequence[str], prefix: str) -> list[str]:
    """Alias each chunk expression to its column name from :func:`columns`."""
    return [
        f"{chunk} AS {column}"
        for chunk, column in zip(chunks, columns(prefix), strict=True)
    ]


def total(chunks: Sequence[str], where: str = "true") -> list[str]:
    """Sum each chunk over the rows matching ``where``. Supports up to 2 ** 39 rows per group."""
    return [f"sum(if({where}, {chunk}, 0))" for chunk in chunks]


def subtract(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Return the exact chunk-wise difference ``left - right``."""
    return [f"({a} - {b})" for a, b in zip(left, right, strict=True)]


def to_text(chunks: Sequence[str]) -> str:
    """Format a number in base 10, with a fast path when it is guaranteed to fit in a decimal."""
    lower, upper = chunks[:5], chunks[5:]
    fits_decimal = f"({' | '.join(upper)}) = 0 AND abs({lower[4]}) < {10**8} AND abs({lower[3]}) < {10**15}"
    value = " + ".join(
        f"{chunk} * {_RADIX**position}BD" for position, chunk in enumerate(lower)
    )
    fallback = _wide_to_text(f"array({', '.join(chunks)})", may_be_negative=True)
    return f"CASE WHEN {fits_decimal} THEN string({value}) ELSE {fallback} END"


def word_to_text(word: str, signed: bool) -> str:
    """Format an unsigned or two's complement word in base 10, without a fast path."""
    chunk = "bigint(conv(substring(padded, at, 6), 16, 10))"
    if signed:
        chunk += f" - if(at = 1 AND padded >= '008', {2**16}, 0)"
    chunk_array = let(
        "padded", f"'00' || {word}", f"transform(sequence(61, 1, -6), at -> {chunk})"
    )
    return _wide_to_text(chunk_array, may_be_negative=signed)


def _wide_to_text(chunk_array: str, may_be_negative: bool) -> str:
    # Encoding the weights as strings costs the analyzer five nodes and still constant-folds.
    rows = ", ".join(
        f"split('{' '.join(map(str, row))}', ' ')" for row in _CHUNK_WEIGHTS_BY_LIMB
    )
    weights = f"cast(array({rows}) AS array<array<bigint>>)"
    zero = "cast(0 AS decimal(38, 0))"
    products = "zip_with(chunk, piece, (a, b) -> if(a = 0 OR b = 0, NULL, a * cast(b AS dec(15))))"
    limb = f"aggregate({products}, {zero}, (so_far, term) -> coalesce(so_far + term, so_far))"
    limbs = let("chunk", chunk_array, f"transform({weights}, piece -> {limb})")
    if not may_be_negative:
        return _propagate_carries(limbs, "+")
    positive = _propagate_carries("limbs", "+")
    negative = _propagate_carries("limbs", "-")
    return let("limbs", limbs, f"coalesce({positive}, '-' || {negative})")


def _propagate_carries(limbs: str, sign: str) -> str:
    """Apply ``sign`` to the limbs and return the base-10 digits, or null for a negative result."""
    limb_with_carry = f"(done.carry {sign} limb)"
    digits = f"pmod({limb_with_carry}, {_LIMB_BASE})"
    return f"""aggregate(
        {limbs},
        struct(cast(0 AS decimal(38, 0)) AS carry, '' AS digits),
        (done, limb) -> struct(
            cast(({limb_with_carry} - {digits}) / {_LIMB_BASE} AS decimal(38, 0)) AS carry,
            lpad(string({digits}), {_LIMB_DIGITS}, '0') || done.digits AS digits),
        done -> CASE WHEN done.carry >= 0
            THEN regexp_replace(string(done.carry) || done.digits, '^0+(?=.)', '') END)"""
