"""Decode event logs using their ABI definitions.

A log matches an event if its first topic is the event's signature hash and it has one additional
topic per indexed parameter. The topic count is required because token and NFT transfers have the
same signature hash.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerkit.functions import nested, words
from ledgerkit.functions.keccak import signature_hash
from ledgerkit.functions.text import literal, quoted
from ledgerkit.names import EVENT_INFIX
from ledgerkit.operators.dedupe import deduplicate

LOG_KEY = ("block_number", "log_index")
EVENT_KEY = ("block_number", "evt_index")
CHAIN_ORDER = "struct(block_number, evt_index)"
TOPICS = ("topic1", "topic2", "topic3", "topic4")
TOPIC_COUNT = "(" + " + ".join(f"int({topic} IS NOT NULL)" for topic in TOPICS) + ")"

# Leading columns of every decoded table.
EVENT_COLUMNS = (
    "block_date",
    "block_number",
    "block_time",
    "contract_address",
    "tx_hash",
    "evt_index",
)

TRANSFER_HASH = signature_hash("Transfer(address,address,uint256)")
IS_TOKEN_TRANSFER = f"topic1 = '{TRANSFER_HASH}' AND topic2 IS NOT NULL AND topic3 IS NOT NULL AND topic4 IS NULL"


@dataclass(frozen=True)
class Parameter:
    """An input parameter of an ABI event.

    Attributes:
        type: Type of the value stored in the log. Indexed strings and arrays store only a hash.
        slot: Zero-based position among the indexed parameters, or the word offset into the log
            data if the parameter is not indexed.
    """

    name: str
    type: str
    indexed: bool
    slot: int


@dataclass(frozen=True)
class Event:
    """An ABI event definition. ``hash`` is the signature hash, stored as a log's first topic.

    If the event name is ``overloaded``, the table name is suffixed with the hash's leading digits.
    """

    abi: str
    name: str
    hash: str
    parameters: tuple[Parameter, ...]
    overloaded: bool = False

    @property
    def table_name(self) -> str:
        suffix = f"_{self.hash[2:10]}" if self.overloaded else ""
        return f"{self.abi}{EVENT_INFIX}{self.name}{suffix}".lower()

    @property
    def topic_count(self) -> int:
        return 1 + sum(parameter.indexed for parameter in self.parameters)

    def parameter(self, name: str) -> Parameter:
        for parameter in self.parameters:
            if parameter.name == name:
                return parameter
        raise LookupError(f"{self.table_name} has no parameter {name!r}")


def matches(event: Event) -> str:
    """Return a SQL predicate that matches the event's logs."""
    return f"(topic1 = '{event.hash}' AND {TOPIC_COUNT} = {event.topic_count})"


def filter_event_logs(logs: DataFrame, events: Sequence[Event]) -> DataFrame:
    """Filter to logs matching any of the events and rename ``log_index`` to ``evt_index``."""
    return logs.filter(" OR ".join(map(matches, events))).withColumnRenamed(
        "log_index", "evt_index"
    )


def parameter_word(parameter: Parameter) -> str:
    """Return a SQL expression for the ABI word containing a parameter's value or offset."""
    if parameter.indexed:
        return f"substring({TOPICS[1 + parameter.slot]}, 3)"
    return words.slice_words(
        "data", 32 * parameter.slot, words.head_size(parameter.type)
    )


def decode_parameter(parameter: Parameter) -> str:
    """Return a SQL expression that decodes a parameter."""
    if (abi_type := nested.AbiType.parse(parameter.type)).is_nested:
        return nested.decode(abi_type, "data", parameter.slot)
    return words.decode(parameter.type, "data", parameter_word(parameter))


def decode_event(logs: DataFrame, event: Event, drop_repeats: bool = True) -> DataFrame:
    """Decode an event into one row per log, with parameter columns named as in the ABI."""
    exprs = (
        f"{decode_parameter(param)} AS {quoted(param.name)}"
        for param in event.parameters
    )
    decoded = filter_event_logs(logs, [event]).selectExpr(*EVENT_COLUMNS, *exprs)
    return deduplicate(decoded, EVENT_KEY) if drop_repeats else decoded


def decode_events(logs: DataFrame, events: Sequence[Event]) -> DataFrame:
    """Decode multiple events in a single pass, tagging each row with its ``source_table``.

    Parameters with the same name share a column, which is null for events without that parameter.
    """
    sources = ", ".join(
        f"if({matches(e)}, {literal(e.table_name)}, NULL)" for e in events
    )
    tagged = filter_event_logs(logs, events).selectExpr(
        "*", f"explode(array_compact(array({sources}))) AS source_table"
    )
    variants_by_name: dict[str, dict[str, Parameter]] = {}
    for event in events:
        for parameter in event.parameters:
            variants_by_name.setdefault(parameter.name, {})[
                event.table_name
            ] = parameter
    by_frequency = sorted(variants_by_name.items(), key=lambda item: -len(item[1]))
    exprs = (
        f"{_merge_parameter_variants(variants)} AS {quoted(name)}"
        for name, variants in by_frequency
    )
    decoded = tagged.selectExpr(*EVENT_COLUMNS, "source_table", *exprs)
    return deduplicate(decoded, [*EVENT_KEY, "source_table"])


def split_events(decoded: DataFrame, events: Sequence[Event]) -> dict[str, DataFrame]:
    """Split :func:`decode_events` output into one DataFrame per event, keyed by table name."""
    return {
        event.table_name: decoded.filter(
            f"source_table = {literal(event.table_name)}"
        ).selectExpr(
            *EVENT_COLUMNS, *(quoted(parameter.name) for parameter in event.parameters)
        )
        for event in events
    }


def filter_transfer_logs(logs: DataFrame) -> DataFrame:
    """Filter to standard token transfer logs, without deduplicating. No ABI file is required.

    The amount stays undecoded in ``amount_word`` (null if the data is too short), so each job can
    apply only the conversion it needs: to a double, to an exact string, or none.
    """
    return logs.filter(IS_TOKEN_TRANSFER).selectExpr(
        f"* EXCEPT ({', '.join(TOPICS)}, data, log_index)",
        "log_index AS evt_index",
        f"{words.topic_address('topic2')} AS from_address",
        f"{words.topic_address('topic3')} AS to_address",
        f"{words.slice_words('data')} AS amount_word",
    )


def _merge_parameter_variants(variants: dict[str, Parameter]) -> str:
    """Build a CASE expression for a shared parameter, cast to string if decoded types differ."""
    exprs = {name: decode_parameter(parameter) for name, parameter in variants.items()}
    if (
        len({re.sub(r"\b(?!bool)\w+", "", param.type) for param in variants.values()})
        > 1
    ):
        exprs = {name: f"string({expr})" for name, expr in exprs.items()}
    cases = " ".join(
        f"WHEN {literal(name)} THEN {expr}" for name, expr in exprs.items()
    )
    return f"CASE source_table {cases} END"
