r"""Candidate span patterns for PII detection, and the features used to classify the candidates.

Everything here builds row-level Spark SQL expressions. The four *base* patterns match formats that
are always treated as PII if they pass validation:

- email ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+``
- ip ``[0-9]+(\.[0-9]+){3}``, with octets of at most 255
- card ``[0-9]([ -]?[0-9])+``, with 13 to 19 digits that pass the Luhn check
- phone ``\+[0-9][ ().0-9-]+[0-9]``, with 9 to 15 digits

They are written below with possessive quantifiers and lookbehinds, which find the same matches in
linear time and constant stack space. The other patterns favour recall: their spans overlap, and
many are false positives such as dates, order numbers or checksums.
"""

from __future__ import annotations

from dataclasses import dataclass

from ledgerkit.functions.text import let, literal

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "bank_account", "secret")
BASE_PII_KINDS = PII_KINDS[:4]
_CONTEXT_CHARS = 32
_MARKER_LITERAL = "'\\u0001'"


def luhn_sum(digits: str) -> str:
    """Build SQL for the Luhn sum of a digit string, a multiple of 10 for a valid card number."""
    doubled = "int(digit) * 2 % 10 + int(digit) DIV 5"
    weight_fn = f"(digit, place) -> if(place % 2 = 0, int(digit), {doubled})"
    return f"aggregate(transform(split(reverse({digits}), ''), {weight_fn}), 0L, (a, b) -> a + b)"


def prefix_scan(values: str, combine: str) -> str:
    """Build SQL for an O(n log n) inclusive scan of an array. ``combine`` must be associative."""
    steps = "sequence(0, int(log2(greatest(size(items), 1))))"
    previous = "totals[place - shiftleft(1, step)]"
    update = (
        f"if(place < shiftleft(1, step), total, {combine.format('total', previous)})"
    )
    step_fn = f"(totals, step) -> transform(totals, (total, place) -> {update})"
    return let("items", values, f"aggregate({steps}, items, {step_fn})")


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE {literal(pattern)}"


_IS_LUHN = f"if(length(digits) BETWEEN 13 AND 19, {luhn_sum('digits')} % 10 = 0, false)"


@dataclass(frozen=True)
class CandidatePattern:
    """A regex whose leftmost matches are candidates for one PII kind.

    ``needs`` is a cheap SQL prefilter that must hold for the pattern to match. Base patterns also
    set ``valid``, a SQL predicate on ``value`` and ``digits``; matches that fail it are dropped.
    """

    kind: str
    pattern: str
    needs: str = "has_digit"
    valid: str | None = None


CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(source, '@')",
        valid="true",
    ),
    CandidatePattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        valid="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", valid=_IS_LUHN),
    CandidatePattern(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", valid="length(digits) BETWEEN 9 AND 15"
    ),
    CandidatePattern(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[({]at[\])}] ?| at | @ )"
        r"[a-z0-9-]++(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[a-z0-9-]++)++",
        needs=_matches(
            "source",
            r"(?i)[ \[({](?:at|@)[ \])}]{1,2}[a-z0-9-]++(?:\.\w|[ \[({]{1,2}dot\b)",
        ),
    ),
    CandidatePattern(
        "ip",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}+[0-9a-f]{1,4}+(?![\w:])",
        needs="has_digit AND contains(source, ':')",
    ),
    CandidatePattern(
        "card", r"(?=\d)(?<!\w)(?:\d{13,19}+|\d{4}([ ./_-])\d{4}\1\d{4}\1\d{4})(?!\w)"
    ),
    CandidatePattern(
        "phone",
        r"(?=[\d(+])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])"
        r"\d{3,4}[ .-]\d{3,4}(?!\w)",
    ),
    CandidatePattern("phone", r"\d(?<![\w+(].)(?:[ ./-]?\d){6,14}+(?!\w)"),
    CandidatePattern("national_id", r"\d(?<![\w-].)\d\d[ -]?\d\d[ -]?\d{4}(?![\w-])"),
    CandidatePattern(
        "bank_account",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}+(?: ?\d{1,3})?(?!\w)",
    ),
    CandidatePattern(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{8,}+"
    ),
)

# Keywords that precede each PII kind, keywords that precede non-PII numbers, and trailing units.
CONTEXT_KEYWORDS = {
    "email": r"e-?mail|mail|contact|write|reach|correo|courriel",
    "ip": r"ip|ipv6|host|address|client|server",
    "card": r"card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": r"call|phone|tel|telefon|tél|teléfono|mobile|cell|fax|whatsapp",
    "national_id": r"ssn|social security|tax id|national id|passport",
    "bank_account": r"iban|account|konto|compte|cuenta|transfer",
    "secret": r"password|passwort|passwd|pwd|secret|token|key|bearer",
}
NON_PII_KEYWORDS = (
    r"order|invoice|isbn|serial|version|build|commit|sha\d*|checksum|ticket|sku|model"
)
UNITS = r"usd|eur|euros?|dollars|kg|km|bytes|people|views|units|%|€"
# API key and token prefixes of well-known services.
KEY_PREFIXES = r"AKIA|ASIA|AIza|gh[pousr]_|[sp]k[_-]|xox[abp]-"


def _preceded_by_keyword(keywords: str) -> str:
    return _matches(
        "candidate.before",
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^.\n]{{0,16}}$",
    )


def _count_matches(pattern: str) -> str:
    return f"least(regexp_count(candidate.value, {literal(pattern)}), 63)"


# Every feature is an integer from 0 to 63.
FEATURES = {
    "kind": "candidate.kind",
    "length": "least(length(candidate.value), 63)",
    "digits": _count_matches(r"\d"),
    "capitals": _count_matches("[A-Z]"),
    "letters_beyond_hex": _count_matches("[G-Zg-z]"),
    "groups": _count_matches("[A-Za-z0-9]+"),
    "spaces": _count_matches(" "),
    "hyphens": _count_matches("-"),
    "dots": _count_matches(r"\."),
    "brackets": _count_matches(r"[\[({+]"),
    "spelled_dots": _count_matches(r"(?i)\bdot\b"),
    "last_group": "least(length(regexp_extract(reverse(candidate.value), '^[0-9]*', 0)), 63)",
    "leading_zero": "startswith(candidate.value, '0')",
    "luhn": let("digits", "regexp_replace(candidate.value, '[^0-9]', '')", _IS_LUHN),
    "date_like": _matches(
        "candidate.value", r"^(19|20)\d\d[ ./-]|^\d\d?[./-]\d\d?[./-]\d{4}$"
    ),
    "key_prefix": _matches("candidate.value", f"^(?:{KEY_PREFIXES})"),
    "own_cue": "CASE candidate.kind "
    + " ".join(
        f"WHEN {PII_KINDS.index(kind)} THEN {_preceded_by_keyword(keywords)}"
        for kind, keywords in CONTEXT_KEYWORDS.items()
    )
    + " END",
    "harmless_cue": _preceded_by_keyword(NON_PII_KEYWORDS),
    "assigned": _matches("candidate.before", r"""[=:] *["']?$"""),
    "unit_follows": _matches("candidate.after", rf"(?iu)^ ?(?:{UNITS})(?!\p{{L}})"),
}


def feature_vector() -> str:
    """Build SQL for the feature array of a lambda variable or column named ``candidate``."""
    return (
        "array(" + ", ".join(f"int({feature})" for feature in FEATURES.values()) + ")"
    )


def find_candidates(text: str) -> str:
    """Build SQL that extracts all candidate spans from a non-null text.

    Each has a ``kind`` (its index in ``PII_KINDS``), ``start`` and ``end`` offsets in code points,
    a ``base`` flag, the matched ``value``, and the context ``before`` and ``after`` it.
    """
    # Wrap each match in markers and split on them, so the odd-indexed parts are the matches.
    splits = ", ".join(
        f"struct({index} AS generator, {PII_KINDS.index(spec.kind)} AS kind,"
        f" {spec.valid is not None} AS base, if({spec.needs}, split(regexp_replace("
        f"source, {literal(spec.pattern)}, concat({_MARKER_LITERAL}, '$0', {_MARKER_LITERAL})), {_MARKER_LITERAL}), NULL)"
        " AS parts)"
        for index, spec in enumerate(CANDIDATE_PATTERNS)
    )
    validation_cases = " ".join(
        f"WHEN {index} THEN {spec.valid}"
        for index, spec in enumerate(CANDIDATE_PATTERNS)
        if spec.valid
    )
    is_valid = f"CASE cut.generator {validation_cases} ELSE true END"
    is_valid = let("digits", "regexp_replace(value, '[^0-9]', '')", is_valid)
    is_valid = let("value", "cut.parts[odd]", is_valid)
    valid_indices = f"filter(sequence(1, size(cut.parts) - 2, 2), odd -> {is_valid})"
    candidate_struct = (
        "struct(cut.kind AS kind, ends[odd - 1] AS start, ends[odd] AS end, cut.base AS base,"
        f" cut.parts[odd] AS value, right(cut.parts[odd - 1], {_CONTEXT_CHARS}) AS before,"
        f" left(cut.parts[odd + 1], {_CONTEXT_CHARS}) AS after)"
    )
    pattern_candidates = let(
        "ends",
        prefix_scan("transform(cut.parts, part -> length(part))", "{} + {}"),
        f"transform({valid_indices}, odd -> {candidate_struct})",
    )
    matched_splits = f"filter(array({splits}), cut -> size(cut.parts) > 1)"
    candidates = f"flatten(transform({matched_splits}, cut -> {pattern_candidates}))"
    sanitized = f"replace({text}, {_MARKER_LITERAL}, '\\u0002')"
    return let(
        "source", sanitized, let("has_digit", _matches("source", "[0-9]"), candidates)
    )
