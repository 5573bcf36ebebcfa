"""Date and time expressions for weather and incident rows.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.  Epoch keys are computed as whole seconds, which keeps them
independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year hour:minute:second AM/PM on a 12-hour clock; single-digit
# fields and lower-case am/pm are accepted, anything around the text is not.
INCIDENT_DATE_PATTERN = "M/d/yyyy h:m:s a"

HOUR = 3600
DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch_seconds: str | Column) -> Column:
    """Epoch seconds as a timestamp (an instant)."""
    return F.timestamp_seconds(_col(epoch_seconds))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Year, month, day of month and hour of a timestamp in the session zone."""
    t = _col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
    }


def parse_incident_date(text: str | Column) -> Column:
    """Parse an incident date such as ``03/01/2024 12:00:00 AM``; null when it fails."""
    return F.try_to_timestamp(_col(text), F.lit(INCIDENT_DATE_PATTERN))


def hhmm_parts(hhmm: str | Column) -> tuple[Column, Column]:
    """Split an HHMM clock number into signed hours and minutes.

    The number is written in decimal and zero-padded to four characters,
    counting a leading minus sign; the first two characters are the hours and
    the rest the minutes.  No range check: 2400 is 24 h, 1275 is 12 h 75 min,
    12345 is 12 h 345 min and -130 is -1 h 30 min.
    """
    n = _col(hhmm)
    text = F.when(n < 0, F.concat(F.lit("-"), F.format_string("%03d", -n))).when(
        n >= 0, F.format_string("%04d", n)
    )
    hours = F.substring(text, 1, 2).cast("int")
    minutes = F.substring(text, 3, 1 << 20).cast("int")
    return hours, minutes


def occurrence_epoch(date_text: str | Column, hhmm: str | Column) -> Column:
    """Occurrence instant in epoch seconds: the parsed date plus the HHMM offset.

    The offset is added to whatever clock time the date already carries, so
    overflow carries into the next day.  Null when the date does not parse or
    the clock is null.
    """
    hours, minutes = hhmm_parts(hhmm)
    base = F.unix_seconds(parse_incident_date(date_text))
    return base + hours.cast("bigint") * HOUR + minutes.cast("bigint") * 60


def add_clock_offset(ts: str | Column, hours: str | Column, minutes: str | Column) -> Column:
    """Add signed hours and minutes to a timestamp; overflow carries into the next day."""
    return _col(ts) + F.make_dt_interval(F.lit(0), _col(hours), _col(minutes), F.lit(0))


def floor_to_hour(ts: str | Column) -> Column:
    """Zero the minutes and below of a timestamp (never rounds up)."""
    return F.date_trunc("hour", _col(ts))


def timestamp_to_epoch(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC; zone-less values are read as UTC wall clocks."""
    return F.unix_seconds(F.from_utc_timestamp(_col(ts).cast("timestamp"), F.current_timezone()))


def floor_epoch_to_hour(epoch_seconds: str | Column) -> Column:
    """Round epoch seconds down to the start of their hour."""
    e = _col(epoch_seconds)
    return e - F.pmod(e, F.lit(HOUR))


def utc_day(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.to_date(F.timestamp_seconds(_col(epoch_seconds)))
