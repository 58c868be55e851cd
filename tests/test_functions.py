"""Tests for scalar functions, using Python integers and strings as the reference."""

import random
from decimal import Decimal

import pytest

from ledgerkit.functions import bigint, quantities, utc, words
from ledgerkit.functions.keccak import keccak256, signature_hash
from ledgerkit.functions.text import literal
from ledgerkit.operators.grouping import summarize
from ledgerkit.session import local_frame
from tests.builders import encode_abi_tail, word

_RANDOM = random.Random(7)
NUMBERS = sorted(
    {2**bits + offset for bits in range(256) for offset in (-1, 0, 1)}
    | {10**digits + offset for digits in range(78) for offset in (-1, 0)}
    | {_RANDOM.getrandbits(_RANDOM.randint(1, 256)) for _ in range(500)}
    | {2**256 - 1}
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, values):
        df = local_frame(
            spark, list(enumerate(values)), "place int, x string"
        ).repartition(2)
        return [row[1] for row in sorted(df.selectExpr("place", expression).collect())]

    return evaluate_expression


def to_int256(number):
    return number - 2**256 if number >= 2**255 else number


def test_words_decode_to_exact_decimal_strings(evaluate):
    encoded = [word(n) for n in NUMBERS] + [word(-n) for n in NUMBERS]
    numbers = [int(hex_word, 16) for hex_word in encoded]
    assert evaluate(words.uint_text("x"), [*encoded, None]) == [
        *map(str, numbers),
        None,
    ]
    assert evaluate(words.int_text("x"), encoded) == [
        str(to_int256(n)) for n in numbers
    ]


def test_words_decode_to_doubles_within_tolerance(evaluate):
    doubles = evaluate(words.uint_to_double("x"), list(map(word, NUMBERS)))
    assert doubles == list(map(float, NUMBERS))
    negated = evaluate(words.int_to_double("x"), [word(-n) for n in NUMBERS])
    expected = [float(to_int256(-n % 2**256)) for n in NUMBERS]
    assert negated == pytest.approx(expected, rel=1e-15, abs=0)


def test_difference_of_nearly_equal_words_preserves_sign(evaluate):
    pairs = [(2**208, 2**208 - 1), (2**255, 2**255 + 3), (2**256 - 1, 2**256 - 1)]
    encoded = [word(a) + word(b) for a, b in [*pairs, (7, 0), (0, 7)]]
    assert evaluate(
        words.subtract_as_double("left(x, 64)", "right(x, 64)"), encoded
    ) == [1, -3, 0, 7, -7]


def test_sums_are_exact_beyond_256_bits(spark):
    rows = [(i % 40, _RANDOM.random() < 0.5, n) for i, n in enumerate(NUMBERS)]
    rows += [(40, True, 2**256 - 1)] * 50 + [(41, True, 2**200), (41, False, 2**200)]
    rows += [(42, True, 2**104), (42, False, 2**104 - 1), (43, False, 5)]
    encoded = [(key, is_positive, word(number)) for key, is_positive, number in rows]
    df = local_frame(spark, encoded, "key int, plus boolean, x string")
    added, subtracted = (
        bigint.total(bigint.word_to_chunks("x"), condition)
        for condition in ("plus", "NOT plus")
    )
    totals_df = summarize(
        df, ["key"], *bigint.alias_chunks(bigint.subtract(added, subtracted), "net")
    )
    actual = dict(
        totals_df.selectExpr("key", bigint.to_text(bigint.columns("net"))).collect()
    )
    assert actual == {
        k: str(sum(n if p else -n for key, p, n in rows if key == k)) for k in range(44)
    }


def test_quantities_beyond_38_digits_are_null(evaluate):
    expected = [Decimal(n) if n < 10**38 else None for n in NUMBERS]
    assert evaluate(quantities.hex_to_decimal("x"), list(map(hex, NUMBERS))) == expected
    assert (
        evaluate(quantities.hex_to_decimal("x"), ["0x" + word(n) for n in NUMBERS])
        == expected
    )


def test_malformed_int_quantities_are_null(evaluate):
    inputs = ["0x1A", "0x" + word(7), "0x80000000", "12", "0x", "0xzz", None]
    assert evaluate(quantities.hex_to_int("x"), inputs) == [
        26,
        7,
        None,
        None,
        None,
        None,
        None,
    ]


def test_wei_conversion_preserves_precision(evaluate):
    coins = evaluate(
        quantities.wei_to_coins("cast(x AS decimal(38, 0))"), ["0", "1", "9" * 38]
    )
    assert coins == [0, Decimal("1E-18"), Decimal("9" * 20 + "." + "9" * 18)]


def test_token_amounts_are_scaled_by_decimals(evaluate):
    scaled = evaluate(
        quantities.whole_tokens("'2903239163'", "int(x)"), ["6", "0", "400", None]
    )
    assert scaled == [2903.239163, 2903239163.0, 0.0, None]


def test_malformed_strings_decode_to_null(evaluate):
    # Synthetic test data, deliberately corrupted.
    cases = {
        word(32) + encode_abi_tail(" Grüße\0".encode()): " Grüße\0",
        word(32) + encode_abi_tail(b""): "",
        word(33) + "ff" + word(2) + "6869": "hi",
        word(32) + word(3) + "6869": None,
        word(32) + encode_abi_tail(b"\xff\xfe"): None,
        word(32) + encode_abi_tail(b"\xed\xa0\x80"): None,
        word(32) + word(2**32 - 1): None,
        word(32) + word(2**64): None,
        word(2**32 - 1) + encode_abi_tail(b"a"): None,
        word(2**64 + 32) + encode_abi_tail(b"a"): None,
        word(32): None,
        "": None,
    }
    decode_expr = words.decode("string", "x", words.slice_words("x"))
    assert evaluate(decode_expr, ["0x" + data for data in cases]) == list(
        cases.values()
    )


def test_types_that_vary_by_row_decode_to_text(evaluate):
    cases = {
        "int8 0x" + word(-5): "-5",
        "bool 0x" + word(2): "true",
        "bytes2 0xabcd" + "0" * 60: "0xabcd",
        "bytes 0x" + word(32) + encode_abi_tail(b""): "0x",
        "int16[] 0x" + word(32) + word(2) + word(-1) + word(2): "[-1,2]",
        "uint256[] 0x" + word(32) + word(0): "[]",
        "uint256[] 0x" + word(32) + word(2) + word(1): None,
        "tuple 0x" + word(1): None,
    }
    data_expr = "split_part(x, ' ', 2)"
    decode_expr = words.decode_as_text(
        "split_part(x, ' ', 1)", data_expr, words.slice_words(data_expr)
    )
    assert evaluate(decode_expr, list(cases)) == list(cases.values())


@pytest.mark.parametrize("abi_type", ["tuple", "string[3]", "uint8[3][]"])
def test_unsupported_types_raise_value_error(abi_type):
    with pytest.raises(ValueError, match="cannot decode"):
        words.decode(abi_type, "data", "head")


def test_is_address_rejects_trailing_newline(evaluate):
    valid = "0x" + "aB" * 20
    assert evaluate(words.is_address("x"), [valid, valid + "\n", valid[:-1]]) == [
        True,
        False,
        False,
    ]


def test_dates_and_hours_use_utc(evaluate):
    timestamp_expr = "timestamp_seconds(bigint(x))"
    assert evaluate(
        f"unix_date({utc.utc_date(timestamp_expr)})", ["-1", "86399", "86400"]
    ) == [-1, 0, 1]
    assert evaluate(
        f"unix_seconds({utc.truncated(timestamp_expr, 'hour')})", ["7199"]
    ) == [3600]


def test_literal_escapes_quotes_and_backslashes(evaluate):
    assert evaluate(literal("it's a \\ test"), ["x"]) == ["it's a \\ test"]


def test_keccak_matches_published_digests():
    assert keccak256(b"").hex() == (
        "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    )
    assert keccak256(b"abc").hex().startswith("4e03657aea45a94fc7d47ba826c8d667")
    assert keccak256(b"\xa3" * 200).hex().startswith("3a57666b048777f2c953dc4456f45a25")
    assert signature_hash("transfer(address,uint256)").startswith("0xa9059cbb")
