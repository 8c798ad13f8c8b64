"""Time bucketing in epoch milliseconds, independent of the session time zone.

A *tick* is an epoch-aligned multiple of a step. A *pane* is the interval between two
consecutive ticks, identified by its end tick.
"""

from datetime import UTC, datetime, timedelta

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# How often counts and anomaly profiles are refreshed.
REFRESH_INTERVAL_MS = 10 * SECOND
PROFILE_REFRESH_INTERVAL_MS = 10 * MINUTE


def epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO 8601 timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_timestamp)
    since_epoch = parsed.replace(tzinfo=parsed.tzinfo or UTC) - datetime.fromtimestamp(
        0, UTC
    )
    return since_epoch // timedelta(milliseconds=1)


def timestamp_literal(time_ms: int) -> str:
    """Build a timestamp literal. Comparing it directly with a column allows predicate pushdown."""
    return f"timestamp_millis({time_ms}L)"


def floor_to(number: str, step: int) -> str:
    """Round ``number`` down (towards negative infinity) to a multiple of ``step``."""
    return f"({number} - pmod({number}, {step}L))"


def tick_after(timestamp: str, step_ms: int) -> str:
    """Return the end tick of the pane ``[tick - step, tick)`` containing ``timestamp``."""
    return f"({floor_to(f'unix_millis({timestamp})', step_ms)} + {step_ms}L)"


def tick_at_or_after(timestamp: str, step_ms: int) -> str:
    """Return the end tick of the pane ``(tick - step, tick]`` containing ``timestamp``."""
    return tick_after(f"timestamp_micros(unix_micros({timestamp}) - 1)", step_ms)


def utc_day(timestamp: str) -> str:
    """Format the UTC date of ``timestamp`` as 'yyyy-MM-dd'."""
    epoch_days = f"{floor_to(f'unix_millis({timestamp})', DAY)} div {DAY}L"
    return f"CAST(date_from_unix_date(CAST({epoch_days} AS INT)) AS STRING)"
