"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.columns import floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(dt: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC. Plain `lit` would apply the system time zone."""
    if dt and dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat() if dt else None).cast("timestamp_ntz")


def elapsed(start: Column, end: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole units from `start` to `end`, floored even when negative."""
    micros = F.call_function("div", end - start, F.lit(MICROSECOND))
    return micros if unit == MICROSECOND else floor_div(micros, unit // MICROSECOND)


def since_epoch(timestamp: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the Unix time in whole units."""
    return elapsed(timestamp_ntz_lit(EPOCH), timestamp, unit)


def period_start(timestamp: Column, period: timedelta) -> Column:
    """Truncate `timestamp` to the start of its period, aligned to the Unix epoch (midnight)."""
    offset_micros = F.pmod(since_epoch(timestamp), F.lit(period // MICROSECOND))
    return timestamp - F.lit(MICROSECOND) * offset_micros


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_lit(EPOCH) + F.lit(MICROSECOND) * F.unix_micros(timestamp)
