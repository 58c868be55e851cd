"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

PERIOD_SECONDS = {"minute": 60, "hour": 3_600, "day": 86_400}


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(timestamp, 'day')}))"


def period_number(timestamp: str, grain: str) -> str:
    """Return the number of whole minutes, hours or days from the epoch to a timestamp."""
    return f"floor(unix_seconds({timestamp}) / {PERIOD_SECONDS[grain]})"


def period_start(period_index: str, grain: str) -> str:
    """Return the start timestamp of a period, given its index since the epoch."""
    return f"timestamp_seconds(({period_index}) * {PERIOD_SECONDS[grain]})"


def truncated(timestamp: str, grain: str) -> str:
    """Truncate a timestamp to the minute, hour or day."""
    return period_start(period_number(timestamp, grain), grain)


def utc_text(timestamp: str) -> str:
    """Format a timestamp as a UTC date-time string."""
    return f"string(timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970'))"


def date_of_epoch(epoch_seconds: int) -> date:
    """Convert epoch seconds to a UTC date for use in filters."""
    return date(1970, 1, 1) + timedelta(days=epoch_seconds // PERIOD_SECONDS["day"])
