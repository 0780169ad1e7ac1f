"""Date and time expressions evaluated in UTC, regardless of the session time zone."""

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_period_start(timestamp: str, period: str) -> str:
    """Truncate a timestamp to the first day of its UTC ``"month"``, ``"quarter"`` or ``"year"``."""
    epoch_day = f"int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}))"
    return f"trunc(date_from_unix_date({epoch_day}), '{period}')"


def more_than_hours_after(end_ts: str, start_ts: str, hours: int) -> str:
    """Check whether ``end_ts`` is strictly more than ``hours`` hours after ``start_ts``."""
    return (
        f"(unix_micros({end_ts}) - unix_micros({start_ts}) > {hours * MICROS_PER_HOUR})"
    )
