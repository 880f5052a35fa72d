"""Timestamps without time zone, handled independently of the session zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2025, 1, 1)


def as_datetime(value: datetime | str) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def ntz_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; a string cast avoids any zone conversion."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_minus_minutes(value: datetime | str, minutes: float) -> Column:
    return ntz_literal(as_datetime(value) - timedelta(minutes=minutes))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``.

    Built from the date and time fields, which do not depend on the session
    time zone; ``timestamp_diff`` on these columns would go through the
    session zone and gain or lose an hour across a daylight-saving change.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds of wall-clock time."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds (microsecond exact)."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def day_of(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp as stored."""
    return F.to_date(ts)


def as_utc_instant(ts: Column) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as a UTC instant (``timestamp``),
    whatever the session time zone; event-time watermarks need this type."""
    return F.timestamp_micros(epoch_micros(ts))
