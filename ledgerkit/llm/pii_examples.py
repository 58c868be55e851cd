"""Synthetic training examples with labelled PII spans, for corpora that have no annotations.

They teach a detector which formats are PII on their own and which need a context keyword. Every
value is generated from a template, in which ``#`` stands for a digit, ``^`` for an uppercase
letter, ``~`` for a lowercase letter, ``%`` for a hex digit, ``*`` for a letter or digit, ``&`` for
a digit or space and ``$`` for a digit or separator. A trailing ``!`` is a valid Luhn check digit,
and ``?`` an invalid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.functions.text import let, literal
from ledgerkit.llm.pii_candidates import luhn_sum

_DIGITS = "0123456789"
_SMALL = "abcdefghijklmnopqrstuvwxyz"
_PLACEHOLDER_ALPHABETS = {
    "#": _DIGITS,
    "^": _SMALL.upper(),
    "~": _SMALL,
    "%": _DIGITS + "abcdef",
    "*": _DIGITS + _SMALL + _SMALL.upper(),
    "&": _DIGITS + "    ",
    "$": _DIGITS + " .-/",
}

_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "it was ",
    "see ",
    "about ",
    "the total is ",
    "result: ",
    "x = ",
    "(",
)
_NON_PII_PREFIXES = (
    "order ",
    "Invoice no ",
    "ISBN ",
    "serial: ",
    "version ",
    "build ",
    "commit ",
    "sha1=",
    "checksum: ",
    "ticket ",
    "SKU ",
    "model ",
)
_PHONE_PREFIXES = ("call ", "Tel: ", "phone number ", "fax ", "mobile: ", "call me on ")
_SECRET_PREFIXES = ("password=", 'token = "', "api_key: ", "my password is ", "Bearer ")
_SUFFIXES = ("", ".", ", thanks", " and more", ")", " today", '"', "\nNext")
_UNITS = (" USD", " people", " km", " views", " bytes", " euros")

_SPELLED_EMAILS = (
    "~~~~ [at] ~~~~~ [dot] com",
    "~~~.~~~~~(at)~~~~~.org",
    "~~~~## at ~~~~ dot net",
    "~~[at]~~~[dot]de",
    "~~~~~~~~~ {at} ~~~~~~~~ {dot} co {dot} uk",
    "~~~ at ~~~~~~~ dot com",
    "~~~~~~~.~~~~~~ AT ~~~~~ DOT org",
)
_SPACED_EMAILS = ("~~~~ @ ~~~~.com", "~~~.~~~ at ~~~~.org")
_IPV6_ADDRESSES = (
    "2001:db8:%%%%::%%%",
    "fe80::%%%%:%%%%:%%%%:%%%%",
    "2a0%:%%%%:%%:%%%%:%:%%%:%%%%:%%",
)
_CARDS = (
    "4##############!",
    "5###.####.####.###!",
    "4###/####/####/###!",
    "4### #### #### ###!",
)
_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+# (###) ###-####",
    "(0##) #### ####",
)
_NUMBERS = (
    "#######",
    "#########",
    "##########",
    "0##########",
    "### ### ###",
    "###-####",
    "## ### ###",
    "0## ########",
    "0# ## ## ## ##",
    "### ### ####",
    "###.###.###",
    "############",
)
_IBANS = (
    "DE## #### #### #### #### ##",
    "GB## ^^^^ #### #### #### ##",
    "ES##" + " ####" * 4,
)
_CODES = ("^^####################", "^^##^^^^##########", "^^##########")
_API_KEYS = (
    "AKIA^^#^^^#^^^^#^^^^",
    "ghp_#" + "*" * 35,
    "sk_live_#" + "*" * 23,
    "AIza#" + "*" * 34,
)
_TOKENS = (
    "#a" + "%" * 6,
    "#a" + "%" * 16,
    "#a" + "%" * 30,
    "#a" + "%" * 38,
    "#a" + "%" * 62,
    "^~~~~~##",
    "~~~~~~####",
    "#~" + "*" * 10,
    "#~" + "*" * 22,
    "^^^-####-^^",
    "^^#^^^#^^^^#^^^^",
    "%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%",
)
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/1#/20##",
    "19##-20##",
    "1#:3#:0#",
    "#:##:##",
    "#.##.#.####",
    "978-#-###-#####-#",
    "#.########",
    "# # # # # # # #",
    "## ## ## ##",
    "1###########?",
    "# " * 20,
    "## " * 12,
    "### " * 8,
    "&" * 12,
    "&" * 30,
    "$" * 10,
    "$" * 30,
)

# Each entry is (PII kind, prefixes, value templates, suffixes). Negative examples have an empty kind.
_PATTERNS = (
    (
        "email",
        (*_NEUTRAL_PREFIXES, "email: ", "contact ", "write to "),
        _SPELLED_EMAILS,
        _SUFFIXES,
    ),
    ("email", ("email: ", "mail ", "contact "), _SPACED_EMAILS, _SUFFIXES),
    (
        "",
        _NEUTRAL_PREFIXES,
        ("look at ~~~~~~.com", "~~~~~~~~~ at www.~~~~.org", "~~~ at ##.##"),
        _SUFFIXES,
    ),
    (
        "ip",
        (*_NEUTRAL_PREFIXES, "IP ", "client ", "address: "),
        _IPV6_ADDRESSES,
        _SUFFIXES,
    ),
    (
        "card",
        (*_NEUTRAL_PREFIXES, "card ", "Visa: ", "card number "),
        _CARDS,
        _SUFFIXES,
    ),
    (
        "card",
        ("card ", "Visa: "),
        ("4##############?", "5### #### #### ###?"),
        _SUFFIXES,
    ),
    ("phone", (*_NEUTRAL_PREFIXES, "call ", "Tel: "), _PHONES, _SUFFIXES),
    ("phone", _PHONE_PREFIXES, _NUMBERS, _SUFFIXES),
    ("national_id", (*_NEUTRAL_PREFIXES, "SSN "), ("###-##-####",), _SUFFIXES),
    (
        "national_id",
        ("SSN: ", "tax id ", "passport "),
        ("#########", "### ## ####"),
        _SUFFIXES,
    ),
    ("bank_account", (*_NEUTRAL_PREFIXES, "IBAN "), _IBANS, _SUFFIXES),
    ("bank_account", ("IBAN: ", "account ", "transfer to "), _CODES, _SUFFIXES),
    ("secret", (*_NEUTRAL_PREFIXES, "key: "), _API_KEYS, _SUFFIXES),
    ("secret", _SECRET_PREFIXES, _TOKENS, _SUFFIXES),
    ("", _NEUTRAL_PREFIXES, _NUMBERS, _SUFFIXES + _UNITS),
    ("", _NEUTRAL_PREFIXES, _TOKENS + _CODES, _SUFFIXES),
    (
        "",
        _NEUTRAL_PREFIXES,
        ("#" * 15 + "?", "#### #### #### ###?", "#" * 17 + "?"),
        _SUFFIXES,
    ),
    (
        "",
        _NON_PII_PREFIXES,
        _NUMBERS + _TOKENS + _CODES + ("###-###-####", "###-##-####"),
        _SUFFIXES,
    ),
    (
        "",
        (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES, "call on ", "server time "),
        _NON_PII_TEMPLATES,
        _SUFFIXES,
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` (kind, start, end), reproducible by seed."""

    def array_literal(values: tuple[str, ...]) -> str:
        return f"array({', '.join(map(literal, values))})"

    def random_element(array_expr: str) -> str:
        return f"{array_expr}[pmod(hash({seed}, id, {literal(array_expr)}), size({array_expr}))]"

    patterns = ", ".join(
        f"struct({literal(kind)} AS kind, {array_literal(prefixes)} AS leads, {array_literal(templates)} AS templates,"
        f" {array_literal(suffixes)} AS endings)"
        for kind, prefixes, templates, suffixes in _PATTERNS
    )
    alphabets = ", ".join(
        literal(text) for pair in _PLACEHOLDER_ALPHABETS.items() for text in pair
    )
    sampled_char = let(
        "letters",
        f"coalesce(map({alphabets})[sign], sign)",
        f"substr(letters, pmod(hash({seed}, id, place), length(letters)) + 1, 1)",
    )
    checksum = luhn_sum("concat(regexp_replace(value, '[^0-9]', ''), '0')")
    check_digits = let(
        "total", checksum, "concat(pmod(-total, 10), pmod(1 - total, 10))"
    )
    return (
        spark.range(count)
        .selectExpr("id", f"array({patterns})[int(id % {len(_PATTERNS)})] AS pattern")
        .selectExpr(
            "pattern.kind",
            f"{random_element('pattern.leads')} AS lead",
            f"array_join(transform(split({random_element('pattern.templates')}, ''),"
            f" (sign, place) -> {sampled_char}), '') AS value",
            f"{random_element('pattern.endings')} AS ending",
        )
        .selectExpr(
            f"concat(lead, translate(value, '!?', {check_digits}), ending) AS text",
            "filter(array(struct(kind, length(lead) AS start, length(lead || value) AS end)),"
            " span -> span.kind != '') AS spans",
        )
    )
