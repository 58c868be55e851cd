"""Parse JSON-RPC hex quantities (``0x1a``) and convert raw amounts to coin and token units."""

from __future__ import annotations

from ledgerkit.functions.text import let


def hex_to_long(quantity: str) -> str:
    """Convert a hex quantity to bigint; null if it is malformed or too large."""
    return (
        f"CASE WHEN {quantity} RLIKE '^0x0*[0-9a-fA-F]{{1,15}}$' "
        f"THEN bigint(conv(substring({quantity}, 3), 16, 10)) END"
    )


def hex_to_int(quantity: str) -> str:
    """Convert a hex quantity to int; null if it is malformed or too large."""
    return f"try_cast({hex_to_long(quantity)} AS int)"


def hex_to_decimal(quantity: str) -> str:
    """Convert a hex quantity to decimal(38,0); null if it exceeds 38 decimal digits."""
    digits = f"substring({quantity}, 3)"
    high, low = (
        f"cast(conv(substring(lpad(wide, 32, '0'), {start}, 16), 16, 10) AS decimal(38, 0))"
        for start in (1, 17)
    )
    combined = f"if(octet_length(wide) > 32, NULL, try_add(try_multiply({high}, {2**64}BD), {low}))"
    uint128_expr = let("wide", f"trim(LEADING '0' FROM {digits})", combined)
    uint64_expr = f"cast(conv({digits}, 16, 10) AS decimal(38, 0))"
    return f"if(octet_length({quantity}) > 18, {uint128_expr}, {uint64_expr})"


def wei_to_coins(wei: str) -> str:
    """Convert a decimal wei amount to coins as decimal(38,18).

    Decimal division would reduce the scale to six, so this casts from scientific notation instead.
    """
    return f"cast(string({wei}) || 'E-18' AS decimal(38, 18))"


def whole_tokens(raw_amount: str, decimals: str) -> str:
    """Divide a raw token amount (a number or base-10 string) by ``10 ** decimals``."""
    return f"try_divide(double({raw_amount}), pow(10, {decimals}))"
