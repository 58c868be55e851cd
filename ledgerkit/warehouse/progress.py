"""The committed range of a table and the properties that record it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from ledgerkit.functions.utc import PERIOD_SECONDS

BLOCK = "block"
GRAINS = (BLOCK, *PERIOD_SECONDS)
# Table property recording the first retained block or period; earlier ones are never loaded.
RETAINED_FROM_PROPERTY = "retainedFrom"


@dataclass(frozen=True)
class Span:
    """An inclusive range of block or period numbers. An empty span is falsy."""

    first: int
    last: int

    def __bool__(self) -> bool:
        return self.first <= self.last

    def __str__(self) -> str:
        return f"{self.first}..{self.last}" if self else "nothing"

    @property
    def size(self) -> int:
        return max(self.last - self.first + 1, 0)

    def __and__(self, other: Span) -> Span:
        """Return the intersection of the two spans."""
        return Span(max(self.first, other.first), min(self.last, other.last)) or EMPTY

    def __or__(self, other: Span) -> Span:
        """Return the smallest span that contains both."""
        if not (self and other):
            return self or other
        return Span(min(self.first, other.first), max(self.last, other.last))

    def touches(self, other: Span) -> bool:
        """Return whether the spans overlap or are adjacent, so that their union is contiguous."""
        return (self | other).size <= self.size + other.size

    def holds(self, expression: str = "block_number") -> str:
        """Build a SQL predicate that checks whether ``expression`` is within the span."""
        return f"({expression} >= {self.first} AND {expression} <= {self.last})"

    def seconds(self, grain: str) -> tuple[int, int]:
        """Convert a span of periods to a half-open range of epoch seconds."""
        return (
            self.first * PERIOD_SECONDS[grain],
            (self.last + 1) * PERIOD_SECONDS[grain],
        )

    @staticmethod
    def between(first: int | None, last: int | None) -> Span:
        """Return the span with the given inclusive bounds; empty if either is None."""
        return EMPTY if first is None or last is None else Span(first, last)

    @staticmethod
    def of_whole_periods(grain: str, start: int | None, end: int | None) -> Span:
        """Return the periods fully contained in ``[start, end)``, given in epoch seconds."""
        if start is None or end is None:
            return EMPTY
        period_seconds = PERIOD_SECONDS[grain]
        return Span(-(-start // period_seconds), end // period_seconds - 1) or EMPTY


EMPTY = Span(0, -1)


@dataclass(frozen=True)
class Progress:
    """A table's committed range, in blocks, minutes, hours or days."""

    span: Span = EMPTY
    grain: str = BLOCK

    @staticmethod
    def from_properties(properties: Mapping[str, str]) -> Progress:
        def get_int(key: str) -> int | None:
            return int(properties[key]) if properties.get(key) else None

        grain = (
            properties.get("frequentType") or properties.get("frequenceType") or BLOCK
        )
        if grain == BLOCK:
            return Progress(Span.between(get_int("fromBlock"), get_int("toBlock")))
        epoch_bounds = get_int("fromEpochSecond"), get_int("toEpochSecond")
        return Progress(Span.of_whole_periods(grain, *epoch_bounds), grain)

    def to_properties(self) -> dict[str, str]:
        """Serialize as an inclusive block range or a half-open range of epoch seconds."""
        if self.grain == BLOCK:
            bounds = {"fromBlock": self.span.first, "toBlock": self.span.last}
        else:
            bounds = dict(
                zip(("fromEpochSecond", "toEpochSecond"), self.span.seconds(self.grain))
            )
        properties = {
            key: str(bound) if self.span else "" for key, bound in bounds.items()
        }
        return {"frequentType": self.grain, **properties}
