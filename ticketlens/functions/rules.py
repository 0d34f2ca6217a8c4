"""Ticket rules defined once: open, breached, month and age arithmetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSED_STATUSES = ("resolved", "closed")
DEFAULT_AS_OF = "2023-10-01T00:00:00Z"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_open(status="status") -> Column:
    """Open: status not resolved or closed (exact text). A null status is not open."""
    s = col(status)
    return s.isNotNull() & ~s.isin(*CLOSED_STATUSES)


def breach_flag(resolution="resolution_minutes", target="sla_target_hours") -> Column:
    """True when resolution took longer than the target; null when either is null."""
    return col(resolution) > col(target) * 60


def is_breached(resolution="resolution_minutes", target="sla_target_hours") -> Column:
    """Breach as a plain boolean: unresolved tickets and exact hits are not breaches."""
    return F.coalesce(breach_flag(resolution, target), F.lit(False))


def month_start(ts="created_at") -> Column:
    """First instant of the UTC calendar month (session time zone is UTC)."""
    return F.date_trunc("month", col(ts))


def parse_instant(text: str | datetime | None) -> datetime | None:
    """Parse an ISO-8601 instant given as a parameter into an aware UTC datetime."""
    if text is None or isinstance(text, datetime):
        return text if text is None or text.tzinfo else text.replace(tzinfo=timezone.utc)
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_lit(text: str | datetime | None) -> Column:
    """A timestamp literal for an instant parameter (null stays a typed null)."""
    value = parse_instant(text)
    if value is None:
        return F.lit(None).cast("timestamp")
    micros = (value - EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def seconds_between(later, earlier) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as a double (microsecond precision)."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def rate(numerator: Column, denominator: Column) -> Column:
    """Division that yields null for a zero or null denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
