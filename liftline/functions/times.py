"""Wall-clock timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

# yyyy-MM-dd (year 0001 or later), optionally followed by a space or "T" and HH:mm:ss.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def timestamp_literal(timestamp: datetime | None) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal, or a typed null for ``None``."""
    literal = "NULL" if timestamp is None else f"'{timestamp.isoformat()}'"
    return f"CAST({literal} AS TIMESTAMP_NTZ)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO date with an optional time. Other formats and invalid dates give null.

    A plain cast would also accept year-only values, unpadded fields and time zone offsets.
    """
    trimmed = f"trim({text})"
    return f"IF({trimmed} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({trimmed} AS TIMESTAMP_NTZ), NULL)"


def elapsed_days(start: str, end: str) -> str:
    """Count 24-hour periods from ``start`` to ``end``, rounding down (minus one hour gives -1)."""
    calendar_days = f"datediff({end}, {start})"
    return f"({calendar_days} - CAST({start} + make_dt_interval({calendar_days}) > {end} AS BIGINT))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour. ``date_trunc`` would apply the session time zone."""
    return f"(CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"
