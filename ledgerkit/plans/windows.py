"""Plan the spans to process in one run of a job."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from ledgerkit.plans.settings import Settings
from ledgerkit.warehouse.progress import EMPTY, Span


def pending_spans(
    available: Span, committed: Span, window_size: int, settings: Settings
) -> Iterator[tuple[int, Span]]:
    """Yield the ``(iteration, span)`` pairs of a run, numbering iterations from 1.

    Each span is adjacent to the range committed so far, so a table's range stays contiguous.
    A backward iteration that catches up on new data and starts the backfill yields two spans.
    """
    if not (available and available.touches(committed)):
        return
    if committed:
        newer = Span(committed.last + 1, available.last)
        older = (
            Span(available.first, committed.first - 1) if settings.backward else EMPTY
        )
    else:
        newer, older = (EMPTY, available) if settings.backward else (available, EMPTY)

    for iteration in count(1):
        if not (newer or older) or 0 <= settings.max_iterations < iteration:
            return
        windows_left = settings.windows_per_iteration
        if windows_left < 0:
            windows_left = window_count(newer, window_size) + window_count(
                older, window_size
            )
        if forward_span := newer & Span(
            newer.first, newer.first + windows_left * window_size - 1
        ):
            yield iteration, forward_span
            newer = Span(forward_span.last + 1, newer.last)
            windows_left -= window_count(forward_span, window_size)
        if backfill_span := older & Span(
            older.last - windows_left * window_size + 1, older.last
        ):
            yield iteration, backfill_span
            older = Span(older.first, backfill_span.first - 1)


def window_count(span: Span, window_size: int) -> int:
    """Return the number of windows needed to cover a span; the last may be partial."""
    return -(-span.size // window_size)
