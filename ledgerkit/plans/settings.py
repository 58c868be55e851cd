"""Run settings, loaded from a chain's properties file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from ledgerkit.functions.utc import PERIOD_SECONDS
from ledgerkit.names import Chain
from ledgerkit.warehouse.progress import BLOCK, Span

NO_LIMIT = -1
_HIGHEST_BLOCK = 2**62

# Maps properties file keys to numeric Settings fields.
_NUMBER_KEYS = {
    "start_number": "start_block",
    "end_number": "end_block",
    "number_block_per_partition": "window_blocks",
    "max_number_partition": "windows_per_iteration",
    "max_time_run": "max_iterations",
    "max_retry": "max_retries",
    "wait_miliseconds": "retry_wait_ms",
    "number_partition_retention": "retained_dates",
    "max_concurrent_blocks": "concurrent_requests",
    "fetch_tasks": "fetch_tasks",
}


@dataclass(frozen=True)
class Settings:
    """Limits and processing direction for a run. ``-1`` disables a bound or limit.

    Attributes:
        backward: Process new blocks first and then backfill history, instead of only going forward.
        window_blocks: Block numbers per window. For time tables, a window is one day of periods.
        windows_per_iteration: Number of windows written and committed together. Limits the work
            lost on failure and the amount of data in a step.
        fetch_tasks: Number of tasks that send requests to nodes; defaults to one per cluster core.
        repair: Recompute these committed blocks instead of processing new ones.
        clock_table: The table that maps blocks to timestamps; defaults to ``<chain>.blocks``.
        variables: All entries in the properties file, for use in SQL job files.
    """

    chain: Chain
    backward: bool = False
    start_block: int = NO_LIMIT
    end_block: int = NO_LIMIT
    window_blocks: int = 300
    windows_per_iteration: int = 240
    max_iterations: int = NO_LIMIT
    max_retries: int = 10
    retry_wait_ms: int = 100
    retained_dates: int = NO_LIMIT
    concurrent_requests: int = 16
    fetch_tasks: int = NO_LIMIT
    repair: Span | None = None
    clock_table: str | None = None
    variables: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not isinstance(self.chain, Chain):
            raise TypeError(f"expected a Chain, such as Chain({self.chain!r})")
        if self.window_blocks < 1 or self.windows_per_iteration == 0:
            raise ValueError(
                "a window needs at least one block, and an iteration one window"
            )

    @property
    def bounds(self) -> Span:
        """The block range that a run may process."""
        return _span_from_bounds(self.start_block, self.end_block)

    @property
    def clock(self) -> str:
        return self.clock_table or self.chain.blocks

    def window(self, grain: str) -> int:
        """Return the window size in blocks or periods."""
        if grain == BLOCK:
            return self.window_blocks
        return PERIOD_SECONDS["day"] // PERIOD_SECONDS[grain]

    @staticmethod
    def from_properties(properties: Mapping[str, str]) -> Settings:
        mode = properties.get("run_mode", "forward")
        if mode not in ("forward", "backward"):
            raise ValueError(f"run_mode must be forward or backward, not {mode!r}")
        if "chain_name" not in properties:
            raise ValueError("the settings lack chain_name")
        repair = None
        if properties.get("repair_mode", "false").lower() == "true":
            repair_bounds = (
                properties.get(f"{prefix}_repair_number", NO_LIMIT)
                for prefix in ("start", "end")
            )
            repair = _span_from_bounds(*map(int, repair_bounds))
        return Settings(
            chain=Chain(properties["chain_name"]),
            backward=mode == "backward",
            repair=repair,
            clock_table=properties.get("origin_table"),
            variables=dict(properties),
            **{
                _NUMBER_KEYS[key]: int(properties[key])
                for key in properties.keys() & _NUMBER_KEYS
            },
        )

    @staticmethod
    def from_file(
        path: str | Path, overrides: Mapping[str, str] | None = None
    ) -> Settings:
        properties = parse_properties(Path(path).read_text(encoding="utf-8"))
        return Settings.from_properties({**properties, **(overrides or {})})


def parse_properties(text: str) -> dict[str, str]:
    """Parse and trim ``key=value`` lines, skipping comments; duplicate keys keep the last value."""
    lines = (
        line.partition("=")
        for line in text.splitlines()
        if not line.lstrip().startswith("#")
    )
    return {key.strip(): value.strip() for key, separator, value in lines if separator}


def _span_from_bounds(start: int, end: int) -> Span:
    return Span(max(start, 0), _HIGHEST_BLOCK if end == NO_LIMIT else end)
